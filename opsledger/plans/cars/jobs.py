"""Car-sales dimensions, fact and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.functions import exact_mean, rounded_ratio, split_token
from opsledger.operators import assign_ids, lookup_or_default, row_counts
from opsledger.session import ensure_checkpoint_dir
from opsledger.sources import Change, TableStore

# titles skipped at the start of a customer's name (compared in lower case)
TITLES = ["mrs.", "mr.", "dr.", "miss"]
DEFAULT_ORIGIN = "Germany"
MAX_TEXT = 30


def parseable() -> Column:
    """True when ``auto`` holds a space and a comma and so can be parsed."""
    return F.coalesce((F.instr("auto", " ") > 0) & (F.instr("auto", ",") > 0), F.lit(False))


def good_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose ``auto`` can be parsed."""
    return raw.where(parseable())


def parse_auto(df: DataFrame) -> DataFrame:
    """Add ``brand`` (text before the first space), ``model`` (after it, up to
    the first comma) and ``color`` (from two characters after the comma)."""
    space, comma = F.instr("auto", " "), F.instr("auto", ",")
    return df.select(
        "*",
        F.substring_index("auto", " ", 1).alias("brand"),
        F.substring(F.col("auto"), space + 1, comma - space - 1).alias("model"),
        F.substring(F.col("auto"), comma + 2, F.lit(2 ** 31 - 1)).alias("color"))


def countries(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL brand origins, as ``name``."""
    return raw.where(F.col("brand_origin").isNotNull()) \
        .select(F.col("brand_origin").alias("name")).distinct()


def brands(good: DataFrame, country: DataFrame, default_origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Distinct (brand, origin); a NULL origin means ``default_origin`` when
    that country exists, else it stays NULL."""
    keyed = parse_auto(good).select("brand", "brand_origin").distinct()
    return lookup_or_default(keyed, "brand_origin", country, "name", default_origin) \
        .select("brand", F.col("name").alias("origin")).distinct()


def models(good: DataFrame) -> DataFrame:
    """Distinct (brand, model, gasoline_consumption)."""
    return parse_auto(good).select("brand", "model", "gasoline_consumption").distinct()


def colors(good: DataFrame) -> DataFrame:
    """Distinct colour texts, case kept."""
    return parse_auto(good).select("color").distinct()


def customer_names(titles: list[str] = TITLES) -> tuple[Column, Column]:
    """First and last name in ``person``: a leading title is skipped and
    trailing tokens such as suffixes are dropped."""
    titled = F.lower(split_token(F.col("person"), " ", 1)).isin(titles)
    first = F.when(titled, split_token(F.col("person"), " ", 2)).otherwise(
        split_token(F.col("person"), " ", 1))
    last = F.when(titled, split_token(F.col("person"), " ", 3)).otherwise(
        split_token(F.col("person"), " ", 2))
    return first, last


def customers(raw: DataFrame, titles: list[str] = TITLES) -> DataFrame:
    """Distinct (first_name, last_name, phone), named as by :func:`customer_names`."""
    first, last = customer_names(titles)
    return raw.select(first.alias("first_name"), last.alias("last_name"), "phone").distinct()


def sales_fact(good: DataFrame, model: DataFrame, customer: DataFrame) -> DataFrame:
    """Sales resolved to every matching model variant and every customer
    sharing the phone; identical resulting rows merge. Colours are those of the
    sales themselves; rows without one are left out."""
    sales = parse_auto(good).select("brand", "model", "color", "phone", "price", "discount", "date")
    return (sales.join(model, ["brand", "model"])
            .where(F.col("color").isNotNull())
            .join(customer, "phone")
            .select("brand", "model", "gasoline_consumption", "color", "first_name",
                    "last_name", "phone", "price", "discount", "date")
            .distinct())


def null_consumption_pct(model: DataFrame) -> DataFrame:
    """Whole-number percentage of model rows without fuel consumption."""
    return model.agg(rounded_ratio(
        F.count_if(F.col("gasoline_consumption").isNull()) * 100, F.count(F.lit(1)))
        .cast("int").alias("nulls_percentage_gasoline_consumption"))


def brand_year_price(fact: DataFrame) -> DataFrame:
    """Mean price per brand and year, rounded once to cents."""
    return fact.groupBy(F.col("brand").alias("brand_name"), F.year("date").alias("year")) \
        .agg(exact_mean(F.sum("price"), F.count("price"), 2, 2, 9).alias("price_avg"))


def _month_spine(spark: SparkSession) -> DataFrame:
    return spark.range(1, 13).select(F.col("id").cast("int").alias("spine_month"))


def monthly_price(fact: DataFrame, year: int = 2022) -> DataFrame:
    """Mean price per month of ``year``, grouped by the sale's month, so all
    empty months of the spine fall into one all-NULL row."""
    sales = fact.where(F.year("date") == year) \
        .select(F.month("date").alias("_m"), F.year("date").alias("_y"), "price")
    spine = _month_spine(fact.sparkSession)
    means = sales.groupBy("_m", "_y").agg(exact_mean(F.sum("price"), F.count("price"), 2, 2, 9).alias("price_avg"))
    return spine.join(means, spine["spine_month"] == means["_m"], "left") \
        .select(F.col("_m").alias("month"), F.col("_y").alias("year"), "price_avg").distinct()


def monthly_price_filled(fact: DataFrame, year: int = 2022) -> DataFrame:
    """Mean price for each of the twelve months of ``year``; NULL when empty."""
    sales = fact.where(F.year("date") == year).groupBy(F.month("date").alias("spine_month")) \
        .agg(exact_mean(F.sum("price"), F.count("price"), 2, 2, 9).alias("price_avg"))
    return _month_spine(fact.sparkSession).join(sales, "spine_month", "left").select(
        F.col("spine_month").alias("month"), F.lit(year).alias("year"), "price_avg")


def customer_purchases(fact: DataFrame) -> DataFrame:
    """Per customer: ``first last`` and a sorted ``, ``-list of ``brand model``."""
    car = F.concat_ws(" ", "brand", "model")
    return fact.groupBy("first_name", "last_name", "phone").agg(
        F.array_join(F.array_sort(F.collect_list(car)), ", ").alias("cars")).select(
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "),
                 F.coalesce("last_name", F.lit(""))).alias("person"), "phone", "cars")


def origin_price_range(country: DataFrame, brand: DataFrame, fact: DataFrame) -> DataFrame:
    """Highest and lowest pre-discount price per country; countries without
    sales keep NULLs."""
    list_price = rounded_ratio(F.col("price") * 10000, (100 - F.col("discount")) * 100, 2, 11)
    extremes = fact.select("brand", list_price.alias("list_price")).groupBy("brand") \
        .agg(F.max("list_price").alias("highest"), F.min("list_price").alias("lowest"))
    priced = extremes.join(brand, "brand")
    return (country.join(priced, country["name"] == priced["origin"], "left")
            .groupBy(F.col("name").alias("brand_origin"))
            .agg(F.max("highest").alias("price_max"), F.min("lowest").alias("price_min")))


def phone_prefix_count(customer: DataFrame, prefix: str = "+1") -> DataFrame:
    """Number of customers whose phone starts with ``prefix``."""
    return customer.agg(F.count_if(F.col("phone").startswith(prefix)).cast("long")
                        .alias("customers"))


def reconcile(raw: DataFrame, fact: DataFrame, brand: DataFrame,
              default_origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Distinct raw (id, auto) whose sale cannot be rebuilt from the fact and
    brand tables (NULLs compare equal; names are not compared)."""
    rebuilt = fact.join(brand, "brand").select(
        F.concat("brand", F.lit(" "), "model", F.lit(", "), "color").alias("auto"),
        "gasoline_consumption", "price", "discount", "date", "phone",
        F.col("origin").alias("brand_origin")).distinct()
    cols = ["auto", "gasoline_consumption", "price", "discount", "date", "phone", "brand_origin"]
    found = raw.select("id", *[F.coalesce("brand_origin", F.lit(default_origin)).alias(c)
                               if c == "brand_origin" else F.col(c) for c in cols]).distinct()
    cond = None
    for c in cols:
        term = found[c].eqNullSafe(rebuilt[c])
        cond = term if cond is None else cond & term
    return found.join(rebuilt, cond, "left_anti").select("id", "auto").distinct()


def broken_rows(raw: DataFrame, max_text: int = MAX_TEXT) -> DataFrame:
    """Raw rows that break a declared constraint, once for each ``rule`` they break."""
    checks = {
        "auto_unparsed": F.col("auto").isNull() | (F.instr("auto", " ") == 0)
        | (F.instr("auto", ",") == 0),
        "auto_too_long": F.length("auto") > max_text,
        "person_too_long": F.length("person") > max_text,
        "phone_too_long": F.length("phone") > max_text,
        "price_missing": F.col("price").isNull(),
        "consumption_range": F.col("gasoline_consumption").isNotNull()
        & ((F.col("gasoline_consumption") <= 0) | (F.col("gasoline_consumption") > 100)),
        "discount_range": F.col("discount").isNull() | (F.col("discount") < 0)
        | (F.col("discount") > 100),
    }
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks.items()]),
                      lambda r: r.isNotNull())
    row_rules = raw.select("*", F.explode(broken).alias("rule"))
    conflicts = (raw.groupBy(F.col("id").alias("_id")).agg(F.count_distinct(F.struct(*raw.columns)).alias("_n"))
                 .where(F.col("_n") > 1))
    in_conflict = raw.join(conflicts, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    return row_rules.unionByName(in_conflict.withColumn("rule", F.lit("id_conflict")))


def raw_validation(store: TableStore, raw: DataFrame) -> DataFrame:
    """Store the rows that break a constraint as table ``quarantine``, each with its
    rule; returns the distinct (id, rule) among them."""
    with store.change() as change:
        return change.replace("quarantine", broken_rows(raw)).select("id", "rule").distinct()


def load_normalise(store: TableStore, raw: DataFrame) -> DataFrame:
    """Validate the export and store the six normalised tables plus a
    quarantine of unparseable rows, all or none.

    The de-duplicated export is checkpointed once and every table is built
    from it; the sales fact joins the written dimension tables, so no
    dimension is computed twice. Ids are dense integers in natural-key order,
    so a rerun on the same input rewrites identical tables. Returns
    (table_name, rows) per written table.
    """
    with store.change() as change:
        return row_counts(_write_tables(change, raw))


def _write_tables(change: Change, raw: DataFrame) -> dict[str, DataFrame]:
    ensure_checkpoint_dir(raw.sparkSession)
    rows = raw.distinct().withColumn("_ok", parseable()).checkpoint()
    good = rows.where("_ok").drop("_ok")
    parsed = parse_auto(good)

    def write(df: DataFrame, name: str) -> DataFrame:
        return change.replace(name, df)

    country = write(assign_ids(countries(good), ["name"]).select("id", "name"), "countries")
    brand = write(assign_ids(brands(good, country.select("name")), ["brand", "origin"])
                  .join(country.select(F.col("id").alias("origin_id"), F.col("name").alias("origin")),
                        "origin", "left")
                  .select("id", F.col("brand").alias("name"), "origin_id", "origin"), "brands")
    brand_key = brand.groupBy(F.col("name").alias("brand")).agg(F.min("id").alias("brand_id"))
    model = write(assign_ids(parsed.select("brand", "model", "gasoline_consumption").distinct(),
                             ["brand", "model", "gasoline_consumption"])
                  .join(brand_key, "brand")
                  .select("id", F.col("model").alias("name"), "brand_id", "gasoline_consumption",
                          "brand"), "models")
    color = write(assign_ids(parsed.select("color").distinct(), ["color"])
                  .select("id", F.col("color").alias("name")), "colors")
    customer = write(assign_ids(customers(good), ["first_name", "last_name", "phone"])
                     .select("id", "first_name", "last_name",
                             F.col("phone").alias("phone_number")), "customers")
    fact = (parsed.select("brand", "model", "color", "phone", "price", "discount", "date")
            .join(model.select(F.col("id").alias("model_id"), "brand",
                               F.col("name").alias("model")), ["brand", "model"])
            .join(color.select(F.col("id").alias("color_id"), F.col("name").alias("color")), "color")
            .join(customer.select(F.col("id").alias("customer_id"),
                                  F.col("phone_number").alias("phone")), "phone")
            .select("model_id", "color_id", "customer_id", "price", "discount", "date").distinct())
    sale = write(assign_ids(fact, ["model_id", "color_id", "customer_id", "price", "discount",
                                   "date"])
                 .select("id", "model_id", "color_id", "price", "discount", "customer_id", "date"),
                 "sales")
    quarantine = write(rows.where(~F.col("_ok")).select(*raw.columns), "quarantine")
    return {"countries": country, "brands": brand, "models": model, "colors": color,
            "customers": customer, "sales": sale, "quarantine": quarantine}


def fact_from_raw(raw: DataFrame) -> DataFrame:
    """The sales fact built from a raw export, as the reports use it: models
    and colours from parseable rows, customers from every row."""
    good = good_rows(raw)
    return sales_fact(good, models(good), customers(raw))


"""Venue dimensions, facts and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.functions import exact_mean, rounded_ratio
from opsledger.functions.json import quote_numbers
from opsledger.operators import (closest_pair as pick_closest, duplicated_keys,
                                 nearest_neighbours, points_in_polygons, row_counts, rule_report,
                                 top_n, uuid_from_key)
from opsledger.sources import TableStore

# venue types in declaration order, with their display labels
VENUE_TYPES = ["coffee_shop", "restaurant", "bar", "pizzeria"]
TYPE_LABELS = {"coffee_shop": "Кофейня", "restaurant": "Ресторан", "bar": "Бар",
               "pizzeria": "Пиццерия"}
PIZZA_SECTION = "Пицца"

# 5 x 5 district grid over the city: origin, cell height and width in degrees
GRID_LAT0, GRID_LON0, GRID_DLAT, GRID_DLON, GRID_SIZE = 55.55, 37.35, 0.074, 0.1, 5

_SECTIONS = T.MapType(T.StringType(), T.StringType())
_MENU = T.MapType(T.StringType(), _SECTIONS)


def _menu(column: str) -> Column:
    """A menu as sections of dishes with the text of their prices, exactly as given."""
    return F.from_json(quote_numbers(F.col(column)), _MENU)


def type_label(col: Column | str = "restaurant_type") -> Column:
    """Display label of a venue type; NULL for an unknown type."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for key, label in TYPE_LABELS.items():
        expr = F.when(c == key, label) if expr is None else expr.when(c == key, label)
    return expr


def type_order(col: str = "restaurant_type") -> Column:
    """Sort key following the declaration order of venue types."""
    return F.array_position(F.array(*[F.lit(t) for t in VENUE_TYPES]), F.col(col))


def restaurants(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Distinct (name, type, point), each with every distinct menu of that name."""
    places = reports.select(F.col("cafe_name").alias("name"),
                            F.col("type").alias("restaurant_type"), "latitude",
                            "longitude").distinct()
    menu = menus.select(F.col("cafe_name").alias("name"), "menu").distinct()
    return places.join(menu, "name", "left") \
        .select("name", "restaurant_type", "latitude", "longitude", "menu")


def managers(reports: DataFrame) -> DataFrame:
    """Distinct (manager name, phone)."""
    return reports.select(F.col("manager").alias("name"),
                          F.col("manager_phone").alias("phone")).distinct()


def manager_tenure(reports: DataFrame) -> DataFrame:
    """First and last report day of each manager (by phone) at each venue."""
    return reports.groupBy(F.col("cafe_name").alias("venue_name"), "manager_phone").agg(
        F.min("report_date").alias("start_date"), F.max("report_date").alias("end_date"))


def manager_overlap(reports: DataFrame) -> DataFrame:
    """Managers (by phone) who ran two venues at once, with the shared date ranges.

    A manager's days at a venue form one spell as long as nobody else reported for
    it on a day in between; someone who left and came back has two."""
    days = reports.where(F.col("manager_phone").isNotNull()) \
        .groupBy("manager_phone", F.col("cafe_name").alias("venue"), F.col("report_date").alias("day")) \
        .agg(F.min("manager").alias("manager"))
    # numbering the venue's days and the manager's own ones drifts apart at every foreign day
    spell = F.dense_rank().over(Window.partitionBy("venue").orderBy("day")) \
        - F.row_number().over(Window.partitionBy("venue", "manager_phone").orderBy("day"))
    spells = days.withColumn("spell", spell).groupBy("manager_phone", "venue", "spell").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.min("manager").alias("manager")) \
        .withColumn("manager", F.min("manager").over(Window.partitionBy("manager_phone")))
    a, b = spells.alias("a"), spells.alias("b")
    shared = (F.col("a.manager_phone") == F.col("b.manager_phone")) & (F.col("a.venue") < F.col("b.venue")) \
        & (F.col("a.first_day") <= F.col("b.last_day")) & (F.col("b.first_day") <= F.col("a.last_day"))
    return a.join(b, shared).select(
        "a.manager_phone", "a.manager", F.col("a.venue").alias("venue_1"), F.col("b.venue").alias("venue_2"),
        F.greatest("a.first_day", "b.first_day").alias("overlap_start"),
        F.least("a.last_day", "b.last_day").alias("overlap_end"))


def sales(reports: DataFrame) -> DataFrame:
    """Distinct daily checks per venue; NULL checks are skipped."""
    return reports.where(F.col("avg_check").isNotNull()).select(
        F.col("cafe_name").alias("venue_name"), F.col("report_date").alias("date"),
        "avg_check").distinct()


def _venues(restaurant: DataFrame) -> DataFrame:
    return restaurant.select("name", "restaurant_type").distinct()


def _mean_check(sale: DataFrame, *keys: Column | str) -> DataFrame:
    return sale.groupBy(*keys).agg(
        exact_mean(F.sum("avg_check"), F.count("avg_check"), 2, 2, 8).alias("avg_check"))


def top_by_type(restaurant: DataFrame, sale: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` venues of each type by mean daily check (NULL ranks first)."""
    means = _mean_check(sale, F.col("venue_name").alias("name"))
    ranked = top_n(_venues(restaurant).join(means, "name", "left"), ["restaurant_type"],
                   [F.col("avg_check").desc_nulls_first(), F.col("name").asc()], n)
    return ranked.select("name", "restaurant_type", type_label().alias("type_label"),
                         "avg_check", F.col("rank").cast("int")) \
        .orderBy(type_order(), F.col("rank"))


def yearly_checks(sale: DataFrame) -> DataFrame:
    """Per venue and year: the sum of the daily checks and their number."""
    return sale.groupBy(F.col("venue_name").alias("name"), F.year("date").alias("year")) \
        .agg(F.sum("avg_check").cast("decimal(24,2)").alias("total"), F.count("avg_check").alias("days"))


def yoy_check(restaurant: DataFrame, yearly: DataFrame, exclude_year: int = 2023) -> DataFrame:
    """Yearly mean check per venue, from :func:`yearly_checks`, with the previous present
    year's mean and the percentage change; ``exclude_year`` is dropped before comparing."""
    means = yearly.where(F.col("year") != exclude_year) \
        .select("name", "year", exact_mean("total", "days", 2, 2, 8).alias("avg_check"))
    prev = F.lag("avg_check").over(Window.partitionBy("name").orderBy("year"))
    means = means.withColumn("previous_avg_check", prev)
    change = rounded_ratio((F.col("avg_check") - F.col("previous_avg_check")) * 10000,
                           F.col("previous_avg_check") * 100, 6, 20)
    return means.join(_venues(restaurant), "name").select(
        F.col("year").cast("int"), "name", "restaurant_type", type_label().alias("type_label"),
        "avg_check", "previous_avg_check", change.alias("change_pct"))


def refresh_yoy(store: TableStore, reports: DataFrame, exclude_year: int = 2023, rebuild: bool = False) -> DataFrame:
    """Replace the stored year-over-year table and return it.

    ``reports`` are those of days not taken in yet: they are added to the stored sums, and no
    earlier report is read again. With ``rebuild`` they are all reports, and the sums start anew.
    """
    venue = reports.select(F.col("cafe_name").alias("name"), F.col("type").alias("restaurant_type"))
    yearly = yearly_checks(sales(reports))
    with store.change() as change:
        if not rebuild and "yearly_checks" in change.names():
            venue = venue.unionByName(change.read("venues"))
            yearly = yearly.unionByName(change.read("yearly_checks")).groupBy("name", "year") \
                .agg(F.sum("total").cast("decimal(24,2)").alias("total"), F.sum("days").alias("days"))
        venue, yearly = change.replace("venues", venue.distinct()), change.replace("yearly_checks", yearly)
        return change.replace("yoy_check", yoy_check(venue, yearly, exclude_year))


def check_forecast(sale: DataFrame, year: int) -> DataFrame:
    """Forecast the mean check of each venue for every month of ``year`` that has checks.

    The mean of the venue's latest earlier year is scaled by the growth from one year to the next
    and by the month's usual ratio to its year. Both are taken over all venues, since one venue has
    few checks a month, and from earlier years alone. ``actual`` and ``previous`` are for comparison."""
    months = sale.groupBy("venue_name", F.trunc("date", "month").alias("month")) \
        .agg(F.sum("avg_check").alias("total"), F.count("avg_check").alias("days")).where("days > 0") \
        .withColumn("year", F.year("month"))
    mean = F.sum("total").cast("double") / F.sum("days")
    past = months.where(F.col("year") < year)
    yearly = past.groupBy("venue_name", "year").agg(mean.alias("mean"))

    following = yearly.select("venue_name", (F.col("year") - 1).alias("year"), F.col("mean").alias("next"))
    growth = yearly.join(following, ["venue_name", "year"]) \
        .agg(F.try_divide(F.sum("next"), F.sum("mean")).alias("growth"))
    season = past.join(yearly, ["venue_name", "year"]).groupBy(F.month("month").alias("month_no")) \
        .agg(F.try_divide(F.sum(F.col("total").cast("double") / F.col("days")), F.sum("mean")).alias("season"))
    latest = yearly.groupBy("venue_name").agg(F.max("year").alias("last"), F.max_by("mean", "year").alias("previous"))

    wanted = months.where(F.col("year") == year).select(
        "venue_name", "month", F.month("month").alias("month_no"), (F.col("total").cast("double") / F.col("days")).alias("actual"))
    scale = F.pow(F.coalesce("growth", F.lit(1.0)), F.lit(year) - F.col("last")) * F.coalesce("season", F.lit(1.0))
    return wanted.join(latest, "venue_name").join(F.broadcast(season), "month_no", "left").crossJoin(F.broadcast(growth)) \
        .select("venue_name", "month", (F.col("previous") * scale).alias("forecast"), "actual", "previous")


def manager_turnover(tenure: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` venues with the most distinct manager phones."""
    counts = tenure.groupBy(F.col("venue_name").alias("name")).agg(
        F.count_distinct("manager_phone").alias("managers_count"))
    return counts.orderBy(F.col("managers_count").desc(), F.col("name").asc()).limit(n)


def _section_dishes(restaurant: DataFrame, venue_type: str, section: str) -> DataFrame:
    """(name, section map) of venues of ``venue_type`` whose menu has ``section``."""
    typed = restaurant.where((F.col("restaurant_type") == venue_type) & F.col("menu").isNotNull()) \
        .select("name", "menu").distinct()
    return typed.select("name", _menu("menu")[section].alias("dishes")) \
        .where(F.col("dishes").isNotNull() & (F.size("dishes") > 0))


def largest_menu(restaurant: DataFrame, venue_type: str = "pizzeria",
                 section: str = PIZZA_SECTION) -> DataFrame:
    """Venues whose ``section`` has the most entries; ties kept."""
    counts = _section_dishes(restaurant, venue_type, section) \
        .groupBy("name").agg(F.max(F.size("dishes")).cast("long").alias("pizza_count"))
    top = counts.agg(F.max("pizza_count").alias("pizza_count"))
    return counts.join(F.broadcast(top), "pizza_count").select("name", "pizza_count")


def priciest_dish(restaurant: DataFrame, venue_type: str = "pizzeria",
                  section: str = PIZZA_SECTION, numeric: bool = False) -> DataFrame:
    """Per venue, the dish of ``section`` with the highest price; prices
    compare as JSON text unless ``numeric``. Ties go to the first dish name."""
    dishes = _section_dishes(restaurant, venue_type, section) \
        .select("name", F.explode("dishes").alias("pizza_name", "price"))
    if numeric:
        dishes = dishes.withColumn("price", F.col("price").cast(T.DecimalType(12, 2)))
    best = top_n(dishes, ["name"], [F.col("price").desc_nulls_last(), F.col("pizza_name").asc()], 1)
    return best.select("name", F.lit(section).alias("dish_type"), "pizza_name", "price")


def menu_items(menus: DataFrame) -> DataFrame:
    """One row per venue, section and dish of every distinct menu."""
    sections = menus.select("cafe_name", "menu").distinct() \
        .select("cafe_name", F.explode(_menu("menu")).alias("section", "dishes"))
    return sections.select("cafe_name", "section", F.explode("dishes").alias("dish", "price")) \
        .select("cafe_name", "section", "dish", F.col("price").cast(T.DecimalType(12, 2)))


def _first_points(restaurant: DataFrame) -> DataFrame:
    first = restaurant.groupBy("name").agg(
        F.min(F.struct("latitude", "longitude", "restaurant_type")).alias("p"))
    return first.select("name", "p.latitude", "p.longitude", "p.restaurant_type")


def nearest_same_type(restaurant: DataFrame) -> DataFrame:
    """Each venue's nearest other venue of the same type, in metres."""
    return nearest_neighbours(_first_points(restaurant), "restaurant_type", "name",
                              "latitude", "longitude")


def closest_pair(restaurant: DataFrame) -> DataFrame:
    """The single closest same-type pair of venues, over every point a venue was reported at."""
    points = restaurant.select("name", "restaurant_type", "latitude", "longitude").distinct()
    pair = pick_closest(points, "restaurant_type", "name", "latitude", "longitude")
    return pair.select("name1", "name2", F.col("group").alias("restaurant_type"),
                       type_label("group").alias("type_label"), "distance_m")


def districts(spark: SparkSession) -> DataFrame:
    """The city's district grid as polygons: ``D_r_c`` is the square of row
    ``r`` (latitude) and column ``c`` (longitude)."""
    rows = []
    for r in range(GRID_SIZE):
        for c in range(GRID_SIZE):
            lat0, lat1 = GRID_LAT0 + GRID_DLAT * r, GRID_LAT0 + GRID_DLAT * (r + 1)
            lon0, lon1 = GRID_LON0 + GRID_DLON * c, GRID_LON0 + GRID_DLON * (c + 1)
            ring = [(lon0, lat0), (lon1, lat0), (lon1, lat1), (lon0, lat1)]
            rows.append((f"D_{r}_{c}", [ring]))
    schema = "district_name string, rings array<array<struct<lon: double, lat: double>>>"
    return spark.createDataFrame(rows, schema)


def district_extremes(district: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Districts with the most and the fewest venues strictly inside."""
    points = restaurant.select("name", "latitude", "longitude").distinct()
    inside = points_in_polygons(points, district, "latitude", "longitude",
                                poly_col="district_name", cell_deg=0.05)
    counts = inside.groupBy("district_name").agg(F.count_distinct("name").alias("n"))
    per = district.select("district_name").join(counts, "district_name", "left") \
        .select("district_name", F.coalesce("n", F.lit(0)).cast("long").alias("restaurants_count"))
    most = per.orderBy(F.col("restaurants_count").desc(), "district_name").limit(1)
    fewest = per.orderBy(F.col("restaurants_count").asc(), "district_name").limit(1)
    return most.union(fewest).distinct()


def constraint_report(restaurant: DataFrame, manager: DataFrame, tenure: DataFrame,
                      sale: DataFrame) -> DataFrame:
    """Counts of keys breaking the declared venue-table rules."""
    return rule_report([
        duplicated_keys(restaurant, ["name"], "restaurant_name_unique"),
        restaurant.where(~F.col("restaurant_type").isin(VENUE_TYPES)
                         | F.col("restaurant_type").isNull())
        .agg(F.count_distinct("name").alias("violations"))
        .select(F.lit("restaurant_type_domain").alias("rule"), "violations"),
        duplicated_keys(manager, ["phone"], "manager_phone_unique", distinct_on=["name"]),
        duplicated_keys(sale, ["venue_name", "date"], "sales_key_unique"),
        sale.where(F.col("avg_check").isNull()).select("venue_name", "date").distinct()
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("sales_check_not_null").alias("rule"), "violations"),
    ])


def judge_reports(reports: DataFrame) -> DataFrame:
    """Distinct report rows with the ``reason`` for which each is rejected, or null."""
    rows = reports.distinct()
    conflicts = rows.where(F.col("avg_check").isNotNull()) \
        .groupBy("cafe_name", "report_date") \
        .agg(F.count_distinct("avg_check").alias("_checks")).where(F.col("_checks") > 1) \
        .select("cafe_name", "report_date", F.lit(True).alias("_conflict"))
    reason = (F.when(~F.coalesce(F.col("type").isin(VENUE_TYPES), F.lit(False)), "type_domain")
              .when(F.col("avg_check").isNull(), "check_missing")
              .when(F.col("manager_phone").isNull(), "manager_phone_missing")
              .when(F.col("_conflict"), "conflicting_checks"))
    return rows.join(conflicts, ["cafe_name", "report_date"], "left").withColumn("reason", reason).drop("_conflict")


def load_normalise(store: TableStore, reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Validate reports and store restaurants, managers, manager work dates,
    daily sales and the rejected rows, all or none.

    Rows of an unknown venue type feed no other table; other rejected rows still tell of their
    restaurant and manager, but their check is no sale. UUID keys come from the natural keys
    (venue name; manager phone, or name where there is no phone). Returns row counts."""
    with store.change() as change:
        judged = change.replace("judged_reports", judge_reports(reports))
        known = judged.where("reason is null or reason <> 'type_domain'")
        parsed_menus = menus.withColumn("_parsed", F.from_json("menu", _SECTIONS)) \
            .where(F.col("_parsed").isNotNull()).drop("_parsed")
        manager = F.when(F.col("phone").isNull(), uuid_from_key("phone", "name")).otherwise(uuid_from_key("phone"))
        tables = {
            "restaurants": restaurants(known, parsed_menus).select(
                uuid_from_key("name").alias("restaurant_uuid"), "name", "restaurant_type", "latitude", "longitude", "menu"),
            "managers": managers(known).select(manager.alias("manager_uuid"), "name", "phone"),
            "manager_work_dates": manager_tenure(known).select(
                uuid_from_key("venue_name").alias("restaurant_uuid"),
                F.when(F.col("manager_phone").isNotNull(), uuid_from_key("manager_phone")).alias("manager_uuid"), "start_date", "end_date"),
            "sales": sales(judged.where("reason is null")).select(
                uuid_from_key("venue_name").alias("restaurant_uuid"), "date", "avg_check"),
            "rejected": judged.where("reason is not null"),
        }
        return row_counts({name: change.replace(name, df) for name, df in tables.items()})

"""Removal of lines that are boilerplate on their site.

A line is boilerplate on a site if it stands on more than a given share of the site's
pages: menus, footers, licence notes. The same line stays on sites where it is rare.
A long line is a whole passage, which hardly repeats by chance, so a far smaller share
is enough for it; it stays on one page, as it may be the text of an article that others copy.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import word_count

LONG_WORDS = 50         # a line of more words is long


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def site_boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                     ratio: float = 0.05, min_pages: int = 5,
                     long_ratio: float = 0.0001, long_min_pages: int = 3) -> DataFrame:
    """``(host, boilerplate)``: the lines on over ``ratio`` of a host's pages, by hash.

    The map's value is the hash of the text that keeps a long line, and zero for other lines.

    A page counts once for a line however often it holds it. Lines on fewer than
    ``min_pages`` pages never qualify, so tiny sites keep their text. Lines of over
    ``LONG_WORDS`` words qualify from ``long_ratio`` and ``long_min_pages`` on, unless all
    their pages are copies of one text. A host has at most (mean lines a page) / (the
    ratio for them) such lines, whatever its number of pages.
    """
    pages = docs.groupBy(F.col(host_col).alias("host")).agg(F.count("*").alias("pages"))
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda x: F.trim(x) != "")
    is_long = lambda x: (F.length(x) > 2 * LONG_WORDS) & (word_count(F.trim(x)) > LONG_WORDS)
    hashed = F.transform(lines, lambda x: F.struct(_line_hash(x).alias("line"), is_long(x).alias("long")))
    counts = (docs.select(F.col(host_col).alias("host"), F.xxhash64(text_col).alias("page"), F.explode(F.array_distinct(hashed)).alias("l"))
              .groupBy("host", "l.line", "l.long").agg(F.count("*").alias("n"), F.min("page").alias("keeper"), (F.min("page") < F.max("page")).alias("differ"))
              .where((F.col("n") >= min_pages) | F.col("long") & F.col("differ") & (F.col("n") >= long_min_pages)))
    common = counts.alias("c").join(pages.alias("p"), F.col("c.host").eqNullSafe(F.col("p.host"))) \
        .where((F.col("n") >= min_pages) & (F.col("n") > ratio * F.col("pages"))
               | F.col("long") & F.col("differ") & (F.col("n") >= long_min_pages) & (F.col("n") > long_ratio * F.col("pages")))
    return common.groupBy("c.host", "line").agg(F.max(F.when(F.col("long"), F.col("keeper")).otherwise(0)).alias("keeper")) \
        .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("line", "keeper"))).alias("boilerplate"))


def drop_boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                           ratio: float = 0.05, min_pages: int = 5,
                           long_ratio: float = 0.0001, long_min_pages: int = 3) -> DataFrame:
    """``docs`` without the lines that exceed the boilerplate ratio on their host. Of long lines one page keeps its own.

    Adds ``n_lines`` and ``n_dropped``, in place of columns of these names. Other lines, blank ones among them, keep their
    order and bytes; every row stays, also one that loses all lines. Rows without a host
    form a site of their own. A null text stays null with no lines, an empty one has one
    blank line.
    """
    site = site_boilerplate(docs, host_col, text_col, ratio, min_pages, long_ratio, long_min_pages) \
        .select(F.col("host").alias("__host"), F.col("boilerplate").alias("__boilerplate"))
    lines = F.split(F.col(text_col), "\n")
    kept = F.when(F.col("__boilerplate").isNull(), lines).otherwise(
        F.filter(lines, lambda x: (F.trim(x) == "") | F.coalesce(F.try_element_at("__boilerplate", _line_hash(x)) == F.xxhash64(text_col), F.lit(True))))
    joined = docs.join(site, F.col(host_col).eqNullSafe(F.col("__host")), "left").withColumn("__kept", kept)
    before = F.coalesce(F.size(lines), F.lit(0))
    after = F.coalesce(F.size("__kept"), F.lit(0))
    columns = [F.when(after < before, F.array_join("__kept", "\n")).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c)
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, F.when(F.col(text_col).isNull(), 0).otherwise(before).cast("long").alias("n_lines"),
                         F.when(F.col(text_col).isNull(), 0).otherwise(before - after).cast("long").alias("n_dropped"))

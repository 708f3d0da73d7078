"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The leading bits of a hash name its bin and each bin
keeps its least hash. An empty bin borrows from a full one drawn by a hash of the two bin
numbers, the same for all documents, so that equal bins stay as likely as texts are alike.
Of each bin only the low-order bits are stored, eight bins to a long; the likeness of two
fingerprints is corrected for bits that agree by chance.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsledger.llm.common import SPACES

BINS = 256
BIN_SHIFT = 55                     # a hash of 63 bits has its bin in the upper 8
BIN_MASK = (1 << BIN_SHIFT) - 1    # largest value in a bin, put into each to mark its end
DRAWS = 6                          # bins asked in turn before all full ones are compared
KEPT_BITS = 8


def _is_mark(value: Column) -> Column:
    return value.bitwiseAND(F.lit(BIN_MASK)) == BIN_MASK


def add_fingerprint(df: DataFrame, text_col: str, out_col: str, shingle_words: int = 5) -> DataFrame:
    """``df`` with the packed fingerprint of ``text_col``: 32 longs of eight bins each.

    Case and white space don't matter. A text with fewer words than a shingle is one
    shingle; a null or blank text has no fingerprint (null).
    """
    text = F.btrim(F.lower(F.col(text_col)), F.lit(" \t\n\v\f\r"))
    words = F.when(F.length(text) > 0, F.split(text, SPACES))
    df = df.withColumn("__words", words)

    # Each step is a column of its own, so that no step is computed again for every element.
    def shingle(i: Column) -> Column:
        return F.xxhash64(F.slice("__words", i, shingle_words)).bitwiseAND(F.lit((1 << 63) - 1))

    # -1 ends a bin before the first, so the least hash of every bin follows a mark
    marks = F.lit([-1, *[(b << BIN_SHIFT) + BIN_MASK for b in range(BINS)]])
    last = F.greatest(F.size("__words") - shingle_words, F.lit(0)) + 1
    df = df.withColumn("__sorted", F.when(F.col("__words").isNotNull(), F.sort_array(
        F.concat(F.transform(F.sequence(F.lit(1), last), shingle), marks)))).drop("__words")
    df = df.withColumn("__least", F.filter("__sorted", lambda _, i: _is_mark(F.get("__sorted", i - 1)))).drop("__sorted")
    df = df.withColumn("__full", F.filter("__least", lambda h: ~_is_mark(h)))

    def kept(b: Column) -> Column:
        def at(bin_: Column) -> Column:
            h = F.get("__least", bin_.cast("int"))
            return F.when(~_is_mark(h), h)
        drawn = [at(F.pmod(F.xxhash64(b, F.lit(t)), F.lit(BINS))) for t in range(DRAWS)]
        nearest = F.array_min(F.transform("__full", lambda h: F.struct(
            F.xxhash64(b, F.shiftright(h, BIN_SHIFT)).alias("order"), h.alias("h"))))["h"]
        return F.coalesce(at(b), *drawn, nearest).bitwiseAND(F.lit((1 << KEPT_BITS) - 1))

    df = df.withColumn("__kept", F.when(F.size("__full") > 0, F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), kept)))
    per_long = 64 // KEPT_BITS
    packed = F.transform(F.sequence(F.lit(0), F.lit(BINS // per_long - 1)), lambda w: F.aggregate(
        F.slice("__kept", w * per_long + 1, per_long), F.lit(0).cast("long"),
        lambda done, x: F.shiftleft(done, KEPT_BITS).bitwiseOR(x)))
    return df.withColumn(out_col, F.when(F.col("__kept").isNotNull(), packed)).drop("__least", "__full", "__kept")


def fingerprint_text(packed: Column) -> Column:
    """A packed fingerprint as hexadecimal digits, two for each bin; no digits for no fingerprint."""
    return F.coalesce(F.array_join(F.transform(packed, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), ""), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, from two packed fingerprints.

    Bins whose low-order bits differ are counted by folding each byte onto its last bit.
    Two texts without words are alike (1), one without words is unlike any other (0).
    """
    def differing(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        for shift in (4, 2, 1):
            d = d.bitwiseOR(F.shiftrightunsigned(d, shift))
        return F.bit_count(d.bitwiseAND(F.lit(0x0101010101010101)))

    apart = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda n, x: n + x)
    chance = 2.0 ** -KEPT_BITS
    share = (1 - apart / F.lit(float(BINS)) - chance) / (1 - chance)
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(F.greatest(share, F.lit(0.0)))


def with_next(df: DataFrame, id_col: str, hash_col: str, carried: list[str], blocks: int) -> DataFrame:
    """``df`` with ``next_<column>`` of the row with the next higher id; the last row gets the first one's.

    Rows are dealt into about ``blocks`` ranges of ids of equal size, found from the id column
    alone. The first row of each range also goes to the range before it, so every row meets
    its successor in one shuffle. Rows that share an id follow each other by ``hash_col``;
    those without an id come first.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    shares = F.array(*[F.lit(i / blocks) for i in range(1, blocks)])
    found = df.select(key.alias("k")).agg(F.min("k"), F.percentile_approx("k", shares, 100 * blocks)).first()
    starts = sorted({found[0], *(found[1] or [])}) if found[0] is not None else [0]
    edges = F.array(*[F.lit(s).cast("long") for s in starts])
    own = F.size(F.filter(edges, lambda s: s <= F.col("__key"))) - 1
    twin = F.when(F.get(edges, F.col("__block")) == F.col("__key"), F.array(
        F.struct(F.lit(False).alias("real"), F.pmod(F.col("__block") - 1, F.lit(len(starts))).alias("block"), (F.col("__block") == 0).alias("wraps"))))
    real = F.array(F.struct(F.lit(True).alias("real"), F.col("__block").alias("block"), F.lit(False).alias("wraps")))
    rows = df.withColumn("__key", key).withColumn("__block", own) \
        .withColumn("__at", F.explode(F.concat(real, F.coalesce(twin, F.array().cast("array<struct<real:boolean,block:int,wraps:boolean>>")))))
    # In a range's first id all rows but the first would be met twice, so copies stand behind the real rows.
    order = Window.partitionBy("__at.block").orderBy("__at.wraps", "__key", F.desc("__at.real"), hash_col)
    following = F.lead(F.struct(*carried)).over(order)
    return rows.withColumn("__next", following).where("__at.real").select(
        *df.columns, *[F.col(f"__next.{c}").alias(f"next_{c}") for c in carried])

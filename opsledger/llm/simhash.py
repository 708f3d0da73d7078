"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint takes the majority of each bit over the XXH64
hashes of its word shingles, so texts that share most shingles differ in few
bits. Two fingerprints within ``max_distance`` bits must nearly agree on one of
a few segments: each fingerprint is stored under its segment values and looked up
under every value in a small Hamming ball around them, and the full distance of
each match is verified.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed, short_batches
from opsledger.llm.graph import connected_components

BITS = 64


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    if len(words) <= shingle_words:
        hashes = digest(joined, 42)
    else:
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts = [0, *(spaces[:len(words) - shingle_words] + 1).tolist()]
        ends = [*spaces[shingle_words - 1:].tolist(), len(joined)]
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends)])
    count, ones = len(hashes) // 8, np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 19):
        part = np.frombuffer(hashes[at:at + (1 << 19)], np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """64-bit fingerprint of ``text`` as a bigint.

    ASCII letters are lower-cased and words split at ASCII white space. A text with
    fewer words than a shingle is one shingle; a null or blank text gives zero.
    """
    short_batches()

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _segments(max_distance: int, count: int) -> list[tuple[int, int, int]]:
    """``(first bit, bits, radius)`` of each segment that has to be searched.

    If every segment differed by more than its radius, the distances would add up
    to more than ``max_distance``.
    """
    radius, extra = divmod(max_distance, count)
    edges = [i * BITS // count for i in range(count + 1)]
    out = [(a, b - a, radius - (i > extra)) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    return [s for s in out if s[2] >= 0]


def _segment_count(prints: int, max_distance: int) -> int:
    """Number of segments that makes the search of ``prints`` fingerprints cheapest.

    Few wide segments need many lookups each, many narrow ones find many fingerprints in
    each. Any number finds the same links.
    """
    def rows(count: int) -> float:
        return sum((1 + prints / 2 ** bits) * sum(comb(bits, r) for r in range(radius + 1))
                   for _, bits, radius in _segments(max_distance, count))

    return min(range(2, max(max_distance, 1) + 2), key=rows)


def _masks(bits: int, radius: int) -> list[int]:
    return [sum(1 << i for i in at) for r in range(radius + 1) for at in combinations(range(bits), r)]


def _stored(fp: Column, first: int, bits: int) -> Column:
    value = F.shiftrightunsigned(fp, first).bitwiseAND(F.lit((1 << bits) - 1))
    return F.struct(F.lit(first).alias("segment"), value.alias("value"))


def _probes(fp: Column, first: int, bits: int, radius: int) -> Column:
    """Segment values within ``radius`` bits of a fingerprint's own.

    Two values that differ are met from one side only: the one that has a zero at the
    lowest differing bit.
    """
    value = _stored(fp, first, bits)["value"]
    masks = F.filter(F.array(*[F.lit(m).cast("long") for m in _masks(bits, radius)]),
                     lambda m: m.bitwiseAND(-m).bitwiseAND(value) == 0)
    return F.transform(masks, lambda m: F.struct(F.lit(first).alias("segment"), value.bitwiseXOR(m).alias("value")))


def _close_pairs(prints: DataFrame, max_distance: int, segments: int, dense_bucket: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance`` bits."""
    searched = _segments(max_distance, segments)
    stored = [_stored(F.col("fp"), first, bits) for first, bits, _ in searched]
    probes = [_probes(F.col("fp"), *segment) for segment in searched]
    table = prints.select("fp", F.explode(F.array(*stored)).alias("k")).select("fp", "k.segment", "k.value")
    asked = prints.select("fp", F.explode(F.concat(*probes)).alias("k")).select(F.col("fp").alias("by"), "k.segment", "k.value")
    full = checkpointed(table.groupBy("segment", "value").count().where(F.col("count") > dense_bucket).drop("count"))
    links = []
    if not full.isEmpty():
        crowd = table.join(full, ["segment", "value"], "left_semi").select("fp") \
            .unionByName(asked.join(full, ["segment", "value"], "left_semi").select(F.col("by").alias("fp"))).distinct()
        links.append(_midpoint_links(crowd, max_distance))
        table = table.join(full, ["segment", "value"], "left_anti")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("by"))) <= max_distance
    links.append(asked.join(table, ["segment", "value"]).where((F.col("fp") != F.col("by")) & near)
                 .select(F.col("fp").alias("a"), F.col("by").alias("b")))
    return links[0] if len(links) == 1 else links[0].unionByName(links[1])


def _midpoint_links(crowd: DataFrame, max_distance: int) -> DataFrame:
    """Links between crowded fingerprints without comparing them in pairs.

    Two fingerprints are within ``max_distance`` bits exactly if some value is
    within half of it from both, so each one is listed under the values around it
    and linked to the least one listed there. Work grows with the number of
    fingerprints, however alike they are. For an odd distance one side of each pair
    has to reach a bit further.
    """
    reach, odd = divmod(max_distance, 2)

    def around(radius: int) -> DataFrame:
        masks = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in _masks(BITS, radius)])
        return crowd.select("fp", F.explode(masks).alias("m")).select("fp", F.col("fp").bitwiseXOR(F.col("m")).alias("mid"))

    if odd:  # a value listed at the shorter reach is linked to all that reach it at the longer one
        least = around(reach).groupBy("mid").agg(F.min("fp").alias("b"))
        return around(reach + 1).join(least, "mid").select(F.col("fp").alias("a"), "b").where("a <> b").distinct()
    least = around(reach).groupBy("mid").agg(F.min("fp").alias("b"))
    return around(reach).join(least, "mid").select(F.col("fp").alias("a"), "b").where("a <> b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_distance: int = 4, segments: int | None = None, dense_bucket: int = 4096) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per input row: the id, ``text_hash`` (XXH64 of the text, to tell
    apart rows that share an id), ``fingerprint`` (bigint), ``component_id``, the least id
    of the group, and ``group_fingerprint``, the same for all rows of a group and no others. Rows with equal fingerprints, blank texts among them,
    belong together; a group whose ids are all null has a null ``component_id``.

    Copies are collapsed to distinct fingerprints before the search. Their number decides into
    how many ``segments`` they are cut, if that is not given. Buckets holding
    more than ``dense_bucket`` of those are linked through shared midpoints instead
    of pairs, which finds the same groups.
    """
    marked = checkpointed(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                      simhash(F.col(text_col), shingle_words).alias("fp")))
    prints = checkpointed(marked.groupBy("fp").agg(F.min("id").alias("least_id")))
    segments = segments or _segment_count(prints.count(), max_distance)
    roots = connected_components(_close_pairs(prints.select("fp"), max_distance, segments, dense_bucket))
    rooted = prints.join(roots, prints["fp"] == roots["node"], "left") \
        .select("fp", "least_id", F.coalesce("root", "fp").alias("root"))
    groups = checkpointed(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")))
    found = checkpointed(rooted.join(groups, "root").select("fp", "component_id", "root"))
    return marked.join(found, "fp").select(F.col("id").alias(id_col), "text_hash", F.col("fp").alias("fingerprint"),
                                           "component_id", F.col("root").alias("group_fingerprint"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the least id.

    Among rows that share this id the one with the least text hash stays, and of
    exact repeats one. Rows of a group without any id are reduced the same way.
    All columns are kept as they are.
    """
    groups = near_duplicates(docs, id_col, text_col, **options)
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("text_hash").alias("hash"))
    best = groups.groupBy("group_fingerprint").agg(F.min(key).alias("k"))
    copies = groups.groupBy(F.col(id_col).alias("id"), F.col("text_hash").alias("hash")).count()
    best = checkpointed(best.select("k.id", "k.hash").join(
        copies.select(F.col("id").alias("i"), F.col("hash").alias("h"), "count"),
        F.col("id").eqNullSafe(F.col("i")) & (F.col("hash") == F.col("h"))).select("id", "hash", "count"))
    chosen = best.select(F.col("id").alias("__id"), F.col("hash").alias("__hash"), F.col("count").alias("__copies"))
    kept = docs.join(chosen, docs[id_col].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text_col]) == F.col("__hash")))
    single = kept.where("__copies = 1").select(*[docs[c] for c in docs.columns])
    if best.where("count > 1").isEmpty():
        return single
    repeats = kept.where("__copies > 1").dropDuplicates(["__id", "__hash"]).select(*[docs[c] for c in docs.columns])
    return single.unionByName(repeats)

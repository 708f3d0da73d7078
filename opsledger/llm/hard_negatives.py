"""Hard negatives for contrastive training, found with length buckets and sorted coordinate lists.

A hard negative scores nearly as high with its anchor as a positive does, but has another label.
Vectors are sorted by length into buckets, each with one sorted list of values per coordinate. A
score that has to be reached limits the angle between anchor and vector, and so the values that
the anchor's largest (focus) coordinates can have in it: only vectors within all these ranges are
scored. The score to reach rises as better rows are found, and once no vector of a bucket is long
enough, the whole bucket is skipped. Ranges that hold most of a bucket rule out too little to
pay for the lookup, so there the scores are taken for all its vectors at once.

Anchors travel to the tasks in blocks of bounded size, and every block meets every bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed
from opsledger.llm.vectors import is_usable, matrix, whole_components
from opsledger.operators import assign_ids, top_n
from opsledger.session import run_dir

ANCHORS_PER_BLOCK = 20_000
BUCKET_ROWS = 8192
FOCUS = 4                       # coordinates of an anchor whose ranges are intersected
SCORES_AT_ONCE = 1 << 22        # bounds the memory of a task
NEVER = 1 << 62                 # a score that no pair of vectors reaches


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, in the fastest type that holds them."""
    most = _lengths(left).max(initial=0) * _lengths(right).max(initial=0)
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return left.astype(kind) @ right.astype(kind).T


class Bucket:
    """Vectors of similar length, with a sorted list of their values for every coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = _lengths(vectors)
        self.longest, self.shortest = lengths.max(initial=0), lengths.min(initial=np.inf)
        self.unit = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.values = np.take_along_axis(self.unit, self.order, axis=0)

    def search(self, anchors: np.ndarray, floor: np.ndarray):
        """``(anchor, row, score)`` arrays of all pairs whose score reaches the anchor's ``floor``."""
        lengths = _lengths(anchors)
        reach = np.where(floor >= 0, self.longest, self.shortest) * lengths
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(reach > 0, floor / reach, np.where(floor > 0, 2, -1))
        alive = cosine <= 1 + 1e-9
        unit = anchors / np.maximum(lengths, 1)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        away = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        angle = np.arccos(np.clip(cosine, -1, 1))[:, None]
        low = np.cos(np.minimum(away + angle, np.pi)) - 1e-9
        high = np.cos(np.maximum(away - angle, 0)) + 1e-9
        start, stop = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for c in np.unique(focus):
            at = focus == c
            start[at] = np.searchsorted(self.values[:, c], low[at], "left")
            stop[at] = np.searchsorted(self.values[:, c], high[at], "right")
        narrow = (stop - start).min(axis=1) < len(self.ids) // 32

        hits = [(np.empty(0, np.int64),) * 3]
        for i in np.flatnonzero(alive & narrow):
            best = (stop[i] - start[i]).argmin()
            rows = self.order[start[i, best]:stop[i, best], focus[i, best]]
            seen = self.unit[rows[:, None], focus[i]]
            rows = rows[((seen >= low[i]) & (seen <= high[i])).all(axis=1)]
            score = _scores(anchors[i:i + 1], self.vectors[rows])[0].astype(np.int64)
            enough = score >= floor[i]
            hits.append((np.full(enough.sum(), i), rows[enough], score[enough]))
        rest = np.flatnonzero(alive & ~narrow)
        step = max(1, SCORES_AT_ONCE // max(1, len(self.ids)))
        for part in (rest[i:i + step] for i in range(0, len(rest), step)):
            score = _scores(anchors[part], self.vectors)
            i, rows = np.nonzero(score >= floor[part, None])
            hits.append((part[i], rows, score[i, rows].astype(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*hits))


class Best:
    """The ``top`` best rows found so far for every slot, equal scores by smaller id."""

    def __init__(self, floor: np.ndarray, top: int):
        self.floor, self.top = floor.copy(), top
        self.below = np.full(len(floor), np.iinfo(np.int64).max)      # ids that may still tie with the floor
        self.slot = self.score = self.id = np.empty(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        new = (score > self.floor[slot]) | ((score == self.floor[slot]) & (ids <= self.below[slot]))
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot[new]), (self.score, score[new]), (self.id, ids[new])))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot, "left")
        full = rank == self.top - 1
        self.floor[slot[full]], self.below[slot[full]] = score[full], ids[full]
        keep = rank < self.top
        self.slot, self.score, self.id = slot[keep], score[keep], ids[keep]


class Anchors:
    """A block of anchors with ``slots`` searches each: what scores count, and for which labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, floor: np.ndarray, ceiling: np.ndarray, same_label: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.floor, self.ceiling, self.same_label = floor, ceiling, same_label

    def look(self, bucket: Bucket, best: Best) -> None:
        """Take the bucket's rows into ``best``."""
        slots = self.floor.shape[1]
        step = max(1, SCORES_AT_ONCE // max(1, len(bucket.ids)))
        for start in range(0, len(self.ids), step):
            least = best.floor.reshape(-1, slots)[start:start + step].min(axis=1)
            anchor, row, score = bucket.search(self.vectors[start:start + step], least)
            anchor += start
            fits = ((bucket.labels[row] == self.labels[anchor]) == self.same_label) & (bucket.ids[row] != self.ids[anchor])
            anchor, row, score = anchor[fits], row[fits], score[fits]
            for i in range(slots):
                under = score <= self.ceiling[anchor, i]
                best.add(anchor[under] * slots + i, score[under], bucket.ids[row[under]])

    def search(self, top: int):
        """Task function over vectors sorted by length: the ``top`` rows of every slot."""
        def run(batches):
            best = Best(self.floor.ravel(), top)
            # anchors are vectors too: what some of them reach is a first score to beat
            self.look(Bucket(self.ids[:BUCKET_ROWS // 4], self.labels[:BUCKET_ROWS // 4], self.vectors[:BUCKET_ROWS // 4]), best)
            best = Best(best.floor, top)
            for batch in batches:
                for start in range(0, batch.num_rows, BUCKET_ROWS):
                    part = batch.slice(start, BUCKET_ROWS)
                    self.look(Bucket(part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"])), best)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.slot, best.score, best.id)], names=["slot", "score", "id"])
        return run


def _best(table: DataFrame, anchors: Anchors, top: int) -> DataFrame:
    found = table.mapInArrow(anchors.search(top), "slot long, score long, id long")
    return top_n(found, ["slot"], [F.desc("score"), F.asc("id")], top)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        size: int = 64, positives: int = 5, negatives: int = 5, nearness: tuple[int, int] = (80, 100),
                        block: int = ANCHORS_PER_BLOCK) -> DataFrame:
    """The hardest negatives of every anchor and each of its best ``positives``.

    Scores are inner products of components scaled to whole numbers. A negative has another
    label than its anchor and a score within ``nearness`` percent of the positive's; the
    ``negatives`` highest count, equal scores by smaller id. ``is_anchor`` picks the anchors among
    the rows. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.

    Ids are whole numbers. Rows without id or label, and vectors that are null, not finite or not
    of ``size`` components take no part. Of several rows with one id the one with the smallest label and
    vector counts. Anchors without positives, or without negatives near enough, have no rows; an
    empty table gives an empty result. Other columns are only read by ``is_anchor``.
    """
    spark = rows.sparkSession
    kept = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("vector"), size))
    one = kept.groupBy("id").agg(F.min(F.struct("label", whole_components(F.col("vector")).alias("vector"), "anchor")).alias("row")) \
        .select("id", "row.*")
    length = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    table = checkpointed(one.withColumn("length", length).repartitionByRange(F.desc("length"), "id")
                         .sortWithinPartitions(F.desc("length"), "id"))
    anchors = checkpointed(assign_ids(table.where("anchor").select("id", "label", "vector"), ["id"], "number", 0))
    vectors, out = table.select("id", "label", "vector"), run_dir(spark, "hard_negatives")
    for first in range(0, max(1, anchors.count()), block):
        _mine_block(vectors, anchors.where(F.col("number").between(first, first + block - 1)), size, positives, negatives, nearness) \
            .write.mode("append").parquet(out)
    return spark.read.parquet(out)


def _mine_block(vectors: DataFrame, anchors: DataFrame, size: int, positives: int, negatives: int, nearness: tuple[int, int]) -> DataFrame:
    """Hard negatives of one block of anchors, which the driver holds."""
    spark = vectors.sparkSession
    block = anchors.toArrow()
    n = block.num_rows
    ids, labels, own = block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"]).reshape(n, size)
    ask = Anchors(ids, labels, own, np.full((n, 1), -NEVER), np.full((n, 1), NEVER), same_label=True)
    best = _best(vectors, ask, positives).toArrow()
    at = best["slot"].to_numpy(), best["rank"].to_numpy() - 1
    score, positive = np.full((n, positives), NEVER), np.zeros((n, positives), np.int64)
    score[at], positive[at] = best["score"].to_numpy(), best["id"].to_numpy()
    low, high = nearness
    known = score < NEVER
    base = np.where(known, score, 0)
    floor, ceiling = np.where(known, -(-low * base // 100), NEVER), np.where(known, high * base // 100, -NEVER)
    found = _best(vectors, Anchors(ids, labels, own, floor, ceiling, same_label=False), negatives)
    slots = spark.createDataFrame(pa.table({
        "slot": np.arange(n * positives), "anchor_id": np.repeat(ids, positives), "positive_id": positive.ravel(), "positive_score": score.ravel()}))
    return found.join(slots, "slot").select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                            F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

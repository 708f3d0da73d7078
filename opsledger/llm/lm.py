"""Language-model scores from a hashed maximum-entropy model.

The probability of a word is that of its class given the words before it, times that of
the word within its class. Frequent words are classes of their own, all others are
classed by their ending. A class is predicted in two steps, first its group and then the class
among the group's members, each by a softmax over hashed features: the classes one to four
words back (skips) and the last two together (an n-gram).

Tasks step down the gradient over every word of their own documents and the weights are averaged over
tasks after each pass. Word counts cover the whole training text; the most frequent
``HEAD`` words go to every task, the counts of all others are joined to the texts that
hold them, so the vocabulary has no limit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed, short_batches

HEAD = 100_000          # words whose counts every task holds
OWN_CLASS = 64          # most frequent words, each a class
ENDINGS = 63            # most frequent endings of the others; one more class takes the rest
CLASSES = OWN_CLASS + ENDINGS + 1
MEMBERS = 12            # classes of one group
GROUPS = -(-CLASSES // MEMBERS)
SKIPS = 4
NGRAM_ROWS = 4096
ROWS = SKIPS * (CLASSES + 1) + NGRAM_ROWS
CACHED_WORDS = 300_000  # distinct words a task remembers at a time
PASSES = 2
BATCH = 1024            # positions of the first gradient steps; later ones take more, up to LARGE
LARGE = 8192
RATE = 0.4
END = b""               # closes every text; no word is empty
SCORED = "struct<n_tokens:bigint,n_known:bigint,base:double,score:double,rare:array<struct<word:bigint,n:int>>>"


def _hash(word: bytes) -> int:
    h = xxhash.xxh64_intdigest(word, 42)
    return h - (1 << 64) if h >> 63 else h


def _words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with ASCII letters lower-cased, then the end."""
    return [*text.lower().split(), END] if text else [END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, ending, n)`` over the one text column: hash, last two bytes and count of every word."""

    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array([_hash(w) for w in seen], pa.int64()),
                                           "ending": pa.array([w[-2:] for w in seen], pa.binary()),
                                           "n": pa.array(seen.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(_words(text.as_py()))
                if len(seen) > CACHED_WORDS:
                    yield rows(seen)
                    seen = Counter()
        yield rows(seen)

    return texts.mapInArrow(count, "word long, ending binary, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


class _Codes(dict):
    """Word to code: its place among the frequent words, or their number plus its class."""

    def __init__(self, model: SimpleNamespace):
        self.head, self.endings, self.size = model.head, model.endings, len(model.head)

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        code = self.head.get(_hash(word))
        if code is None:
            code = self.size + self.endings.get(word[-2:], CLASSES - 1)
        self[word] = code
        return code


def _histories(classes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all words in a row, and the feature rows of the history of each."""
    start = np.full(SKIPS, CLASSES, np.int32)
    line = np.concatenate([part for c in classes for part in (start, c)]).astype(np.int32)
    real = np.flatnonzero(line < CLASSES)
    back = [line[real - k] for k in range(1, SKIPS + 1)]
    ngram = (back[0] * 7919 + back[1] * 104_729) % NGRAM_ROWS + SKIPS * (CLASSES + 1)
    return line[real], np.stack([*[b + k * (CLASSES + 1) for k, b in enumerate(back)], ngram], axis=1)


def _views(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the groups by feature, and of their members by feature and group."""
    return weights[:ROWS * GROUPS].reshape(ROWS, GROUPS), weights[ROWS * GROUPS:].reshape(ROWS * GROUPS, MEMBERS)


def _logits(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Unnormalised log probabilities of all choices, the largest of each row at zero."""
    logits = weights.take(rows[:, 0], axis=0)       # several times as fast as indexing, for short rows
    for k in range(1, rows.shape[1]):
        logits += weights.take(rows[:, k], axis=0)
    logits += bias
    logits -= np.ascontiguousarray(logits.T).max(axis=0)[:, None]
    return logits


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[1], values.dtype)


def _choices(model: SimpleNamespace, weights: np.ndarray, classes: np.ndarray, features: np.ndarray) -> Iterator[tuple]:
    """Both steps towards the classes: weights, their rows, the bias and the wanted choice."""
    group, member = classes // MEMBERS, classes % MEMBERS
    tops, inner = _views(weights)
    yield tops, features, model.group_bias, group
    yield inner, features * GROUPS + group[:, None], model.member_bias.take(group, axis=0), member


def _class_logs(model: SimpleNamespace, classes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log probability of each word's class after its history."""
    out = np.zeros(len(classes))
    for at in range(0, len(classes), LARGE):
        for weights, rows, bias, wanted in _choices(model, model.weights, classes[at:at + LARGE], features[at:at + LARGE]):
            logits = _logits(weights, bias, rows)
            own = logits[np.arange(len(logits)), wanted]
            out[at:at + LARGE] += own - np.log(_row_sums(np.exp(logits, out=logits)))
    return out


def _descend(model: SimpleNamespace, all_weights: np.ndarray, classes: np.ndarray, features: np.ndarray, seen: int = 0) -> None:
    """One gradient step per feature row and batch, in place; batches grow with the positions ``seen``."""
    at = 0
    while at < len(classes):
        size = min(LARGE, max(BATCH, (seen + at) // 16))
        batch, at = slice(at, at + size), at + size
        for weights, rows, bias, wanted in _choices(model, all_weights, classes[batch], features[batch]):
            error = np.exp(_logits(weights, bias, rows))
            error /= _row_sums(error)[:, None]
            error[np.arange(len(wanted)), wanted] -= 1
            for column in rows.T:
                order = np.argsort(column.astype(np.uint16), kind="stable")     # short numbers sort in linear time
                first = np.flatnonzero(np.diff(column[order], prepend=-1))
                often = np.diff(first, append=len(order))
                # the mean error of a rare feature is uncertain, so it moves the weights less
                weights[column[order[first]]] -= RATE * np.add.reduceat(error.take(order, axis=0), first, axis=0) / (often + 4)[:, None].astype(np.float32)


def _class_bytes(texts: DataFrame, model: SimpleNamespace) -> DataFrame:
    """The texts as one byte a word, its class, stored so that no pass has to look words up again."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, class_of = _Codes(shared.value), shared.value.class_of.astype(np.uint8)
        for batch in batches:
            lines = [class_of[np.fromiter(map(codes.__getitem__, w := _words(t.as_py())), np.int64, len(w))].tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], names=["classes"])

    return checkpointed(texts.mapInArrow(encode, "classes binary"))


def _averaged(texts: DataFrame, model: SimpleNamespace) -> np.ndarray:
    """Weights after one pass: every task descends over its texts, given by :func:`_class_bytes`, then they are averaged.

    Weights travel in blocks, which are added up in two levels so that no task gathers
    more than about the square root of the number of tasks.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    blocks, groups = 16, max(1, math.isqrt(texts.rdd.getNumPartitions()))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        weights, seen, task = known.weights.copy(), 0, 0
        for batch in batches:
            lines = [np.frombuffer(t.as_py(), np.uint8) for t in batch.column(0)]
            if lines:
                classes, features = _histories(lines)
                _descend(known, weights, classes, features, seen)
                seen, task = seen + len(classes), task or len(classes)
        if seen:
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(range(blocks), pa.int32()), "part": pa.array([task % groups] * blocks, pa.int32()),
                "seen": pa.array([float(seen)] * blocks), "total": pa.array([(b * seen).astype(np.float32).tobytes() for b in np.array_split(weights, blocks)], pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in rows["total"])
        return pa.table({"block": rows["block"][:1], "part": pa.array([0], pa.int32()),
                         "seen": [sum(rows["seen"].to_pylist())], "total": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "block int, part int, seen double, total binary"
    sums = texts.mapInArrow(train, schema).groupBy("block", "part").applyInArrow(add, schema).groupBy("block").applyInArrow(add, schema)
    found = sorted(sums.collect(), key=lambda r: r["block"])
    if not found:
        return model.weights
    return np.concatenate([np.frombuffer(r["total"], np.float32) / np.float32(r["seen"]) for r in found]).reshape(model.weights.shape)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model; ``tokens`` and ``vocabulary`` count the training text with its ends."""

    counts: DataFrame
    tokens: int
    vocabulary: int
    shared: SimpleNamespace

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with log10 probabilities of every text.

        Adds ``n_tokens`` (words and the end), ``n_known`` (those of the training text),
        ``base_score`` (word frequencies alone, half a count added to each and to one unknown
        word) and ``score`` (this model). A null text is empty.
        """
        names = ["n_tokens", "n_known", "base_score", "score"]
        scored = checkpointed(docs.withColumn("__s", self._frequent(F.col(text_col)))
                              .select(*[c for c in docs.columns if c not in (text_col, *names)], "__s")
                              .withColumn("__row", F.monotonically_increasing_id()))
        rare = scored.select("__row", F.explode("__s.rare").alias("w")).select("__row", "w.word", "w.n")
        known = F.coalesce(F.col("c.n"), F.lit(0))
        sums = rare.alias("r").join(self.counts.alias("c"), "word", "left").groupBy("__row").agg(
            F.sum(F.col("r.n") * F.log10(known + 0.5)).alias("__logs"), F.sum(F.when(known > 0, F.col("r.n")).otherwise(0)).alias("__known"))
        logs = F.coalesce("__logs", F.lit(0.0))
        return scored.join(sums, "__row", "left").select(
            *[c for c in scored.columns if c not in ("__s", "__row")], F.col("__s.n_tokens").alias("n_tokens"),
            (F.col("__s.n_known") + F.coalesce("__known", F.lit(0))).alias("n_known"),
            (F.col("__s.base") + logs).alias("base_score"), (F.col("__s.score") + logs).alias("score"))

    def _frequent(self, text: Column) -> Column:
        """Scores without the log counts of rare words, which are listed instead."""
        shared = self.counts.sparkSession.sparkContext.broadcast(self.shared)
        spread = math.log10(self.tokens + 0.5 * (self.vocabulary + 1))

        @F.arrow_udf(SCORED)
        def scores(texts: pa.Array) -> pa.Array:
            known, out = shared.value, []
            codes = _Codes(known)
            for at in range(0, len(texts), 64):
                lines = [_words(t.as_py()) for t in texts[at:at + 64]]
                found = [np.fromiter(map(codes.__getitem__, w), np.int64, len(w)) for w in lines]
                classes, features = _histories([known.class_of[f] for f in found])
                log_class = _class_logs(known, classes, features)
                ends = np.cumsum([len(f) for f in found])
                for words, f, end in zip(lines, found, ends):
                    rare = Counter(words[i] for i in np.flatnonzero(f >= len(known.head)))
                    out.append({"n_tokens": len(f), "n_known": len(f) - rare.total(),
                                "base": float(known.log_count[f].sum()) - len(f) * spread,
                                "score": float(log_class[end - len(f):end].sum()) / math.log(10) + float(known.log_within[f].sum()),
                                "rare": [{"word": _hash(w), "n": n} for w, n in rare.items()]})
            word = pa.struct([("word", pa.int64()), ("n", pa.int32())])
            return pa.array(out, pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
                                            ("score", pa.float64()), ("rare", pa.list_(word))]))

        return scores(text.cast("binary"))


def _frequent_words(counts: DataFrame) -> list[Row]:
    """The most frequent words, at most ``HEAD``: those above a count found from a coarse histogram."""
    step = F.floor(8 * F.log2("n")).cast("int")
    most, cut = 0, 0
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):
        most += r["count"]
        if most > HEAD:
            cut = r["step"] + 1
            break
    return counts.where(step >= cut).collect()


def train_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learn word counts and class weights from all texts of ``docs``; null texts are empty."""
    short_batches()
    texts = docs.select(F.col(text_col).cast("binary"))
    counts = checkpointed(word_counts(texts))
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    head = sorted(_frequent_words(counts), key=lambda r: (-r["n"], r["word"]))
    singles = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(r["word"],) for r in head[:OWN_CLASS]], "word long")), "word", "left_anti")
    endings = singles.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()   # two bytes: at most 65,793
    endings.sort(key=lambda r: (-r["n"], bytes(r["ending"])))

    class_of_ending = {bytes(r["ending"]): OWN_CLASS + i for i, r in enumerate(endings[:ENDINGS])}
    # A class of endings has half a count for each of its words and for one unknown word besides what was seen.
    # Classes that no word can have, in small vocabularies, keep next to nothing.
    mass = np.full(CLASSES, 1e-9)
    mass[:min(OWN_CLASS, len(head))] = [r["n"] for r in head[:OWN_CLASS]]
    mass[[*class_of_ending.values(), CLASSES - 1]] = 0.5
    for r in endings:
        mass[class_of_ending.get(bytes(r["ending"]), CLASSES - 1)] += r["n"] + 0.5 * r["words"]
    spread = np.log10(mass)
    codes = np.concatenate([[i if i < OWN_CLASS else class_of_ending.get(bytes(r["ending"]), CLASSES - 1) for i, r in enumerate(head)],
                            np.arange(CLASSES)]).astype(np.int64)
    logs = np.concatenate([np.log10(np.array([r["n"] for r in head], float) + 0.5), np.zeros(CLASSES)])
    within = logs - spread[codes]
    within[:min(OWN_CLASS, len(head))] = 0.0
    members = np.full(GROUPS * MEMBERS, 1e-9)
    members[:CLASSES] = mass / mass.sum()
    members = members.reshape(GROUPS, MEMBERS)
    groups = members.sum(axis=1)
    model = SimpleNamespace(head={r["word"]: i for i, r in enumerate(head)}, endings=class_of_ending, class_of=codes, log_count=logs,
                            log_within=within, group_bias=np.log(groups).astype(np.float32),
                            member_bias=np.log(members / groups[:, None]).astype(np.float32),
                            weights=np.zeros(ROWS * GROUPS * (1 + MEMBERS), np.float32))
    encoded = _class_bytes(texts, model)
    for _ in range(PASSES):
        model.weights = _averaged(encoded, model)
    return LanguageModel(counts.select("word", "n"), total["tokens"] or 0, total["words"], model)

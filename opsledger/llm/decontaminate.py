"""Benchmark passages in training documents, found through an FM-index per shard.

Benchmark texts are cut into windows of consecutive words. Tasks index the words of
their documents shard by shard, search all windows in each index and merge the
occurrences into removal spans. Only documents move through the tasks; nothing is
shuffled.

An index holds the words that benchmark texts use: any other word ends a passage,
since no window can run across it, and passages shorter than the shortest window are
not indexed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed, short_batches
from opsledger.llm.fm_index import FMIndex

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
SHARD_WORDS = 1_000_000
FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"


class Phrases:
    """Windows of a set of benchmark items, as numbers of their words."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items: list[str | None] = []
        owners: dict[tuple[int, ...], set[int]] = {}
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text.encode().translate(FOLD).split()]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[at:at + window]), set()).add(len(self.items))
            self.items.append(item_id)
        self.windows = np.zeros((len(owners), window), np.int64)
        for row, words in zip(self.windows, owners):
            row[window - len(words):] = words
        self.lengths = (self.windows > 0).sum(axis=1)
        self.owners = [sorted(x) for x in owners.values()]


def _indexed(ids: np.ndarray, shortest: int) -> np.ndarray:
    """Positions to index: runs of known words that can hold a window, each with the zero after it."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ids > 0]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= shortest
    change = np.zeros(len(ids) + 2, np.int32)
    change[starts[long]] += 1
    change[ends[long] + 1] -= 1
    return np.flatnonzero(np.cumsum(change[:-2]))


def _char_spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as character offsets, end exclusive."""
    letters = np.frombuffer(text.translate(FOLD), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letters, [False]]).astype(np.int8)))
    runs = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    chars = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    return [{"start": int(chars[edges[2 * a]]), "end": int(chars[edges[2 * b - 1]])} for a, b in zip(runs[::2], runs[1::2])]


def _search(texts: list[bytes], ids: list[np.ndarray], phrases: SimpleNamespace) -> Iterator[dict]:
    """Findings for each document of one shard."""
    ends = np.cumsum([len(x) for x in ids])
    words = np.concatenate(ids)
    hit = np.zeros(len(words) + 1, np.int32)
    owners: dict[int, set[int]] = {}
    kept = _indexed(words, int(phrases.lengths.min())) if len(phrases.windows) else words[:0]
    if len(kept):
        which, start = FMIndex(words[kept]).find(phrases.windows)
        start = kept[start]
        np.add.at(hit, start, 1)
        np.add.at(hit, start + phrases.lengths[which], -1)
        doc = np.searchsorted(ends, start, side="right")
        for pair in np.unique(doc * len(phrases.windows) + which).tolist():
            owners.setdefault(pair // len(phrases.windows), set()).update(phrases.owners[pair % len(phrases.windows)])
    covered = np.cumsum(hit) > 0
    for i, text in enumerate(texts):
        mine = covered[ends[i] - len(ids[i]):ends[i] - 1]
        names = {phrases.items[o] for o in owners.get(i, ())} - {None}
        yield {"n_words": len(mine), "n_hit": int(mine.sum()), "items": sorted(names),
               "spans": _char_spans(text, mine) if i in owners else []}


def _passages(text: Column, shared: Broadcast) -> Column:
    """Findings for every text, indexing the texts of a task in shards."""

    short_batches()

    @F.arrow_udf(FOUND)
    def passages(column: pa.Array) -> pa.Array:
        phrases, texts, ids, size, out = shared.value, [], [], 0, []
        number = phrases.vocabulary.get
        for value in column:
            text = value.as_py() or b""
            texts.append(text)
            ids.append(np.array([number(w, 0) for w in text.translate(FOLD).split()] + [0], np.int64))
            size += len(ids[-1])
            if size >= SHARD_WORDS:
                out.extend(_search(texts, ids, phrases))
                texts, ids, size = [], [], 0
        if texts:
            out.extend(_search(texts, ids, phrases))
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                        ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]))

    return passages(text.cast("binary"))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, block_chars: int) -> Iterator[Phrases]:
    """Benchmark items in blocks of bounded size; at least one block, which may be empty."""
    block, size, made = [], 0, False
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("string"), text_col)
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= block_chars:
            yield Phrases(block, window)
            block, size, made = [], 0, True
    if block or not made:
        yield Phrases(block, window)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = 10, block_chars: int = 50_000_000) -> DataFrame:
    """``docs`` with a struct column ``passages`` that tells what they share with a benchmark.

    ``n_words`` counts the document's words, ``n_hit`` those inside any occurrence of a
    window of ``window`` consecutive item words (an item of fewer words is one window),
    ``items`` names the items found, sorted, and ``spans`` has the merged occurrences as
    character offsets. ASCII case and punctuation don't matter. A null text has no words;
    items with a null text are left out, those with a null id count as hits without a name.

    The benchmark is sent to the tasks in blocks of about ``block_chars`` characters. A
    larger one takes a pass for each block, between which the findings are written out.
    """
    sc, out = docs.sparkSession.sparkContext, None
    for phrases in _blocks(benchmark, item_col, item_text_col, window, block_chars):
        # plain data, which tasks can load without this package
        found = _passages(F.col(text_col), sc.broadcast(SimpleNamespace(**vars(phrases))))
        if out is None:
            out = docs.withColumn("passages", found)
            continue
        both = checkpointed(out).withColumn("__more", found)
        out = both.withColumn("passages", F.struct(
            F.col("passages.n_words").alias("n_words"), F.lit(None).cast("long").alias("n_hit"),
            F.array_sort(F.array_union("passages.items", "__more.items")).alias("items"),
            _merged(F.concat("passages.spans", "__more.spans")).alias("spans"))).drop("__more")
        out = out.withColumn("passages", F.col("passages").withField("n_hit", _words_in(F.col(text_col), F.col("passages.spans"))))
    return out


def _merged(spans: Column) -> Column:
    """Overlapping spans joined into one, in order."""
    kind = "array<struct<start:int,end:int>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        return F.when((F.size(done) > 0) & (span["start"] <= last["end"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                          last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))) \
            .otherwise(F.concat(done, F.array(span))).cast(kind)

    return F.aggregate(F.array_sort(spans), F.array().cast(kind), add)


def _words_in(text: Column, spans: Column) -> Column:
    """Number of words inside the spans, which start and end at word edges."""
    word = F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + F.regexp_count(
        F.substring(text, s["start"] + 1, s["end"] - s["start"]), word).cast("long"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the characters inside ``spans``; what stood around one is put on separate lines."""
    pieces = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: F.substring(
        text, F.when(i == 0, 1).otherwise(F.get(spans, i - 1)["end"] + 1),
        F.when(i == F.size(spans), F.length(text)).otherwise(F.get(spans, i)["start"])
        - F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])))
    return F.when(F.size(spans) > 0, F.array_join(pieces, "\n")).otherwise(text)

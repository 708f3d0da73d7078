"""The index and the passages it finds against plain searches."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from opsledger.llm.decontaminate import benchmark_passages, without_spans
from opsledger.llm.fm_index import FMIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_overlap(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        w = words_of(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i:i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found - {None})


def test_index_finds_every_occurrence():
    rnd = np.random.default_rng(3)
    for size, letters in ((1, 1), (60, 2), (3000, 3)):
        words = np.concatenate([rnd.integers(0, letters + 1, size), [0]])
        order = suffix_order(words)
        assert sorted(order) == list(range(len(words)))
        phrases = np.array([[0] * (4 - n) + rnd.integers(1, letters + 2, n).tolist() for n in (1, 2, 3, 4) for _ in range(6)])
        which, start = FMIndex(words).find(phrases)
        expected = {(p, s) for p, row in enumerate(phrases.tolist()) for s in range(len(words))
                    if words[s:s + len([x for x in row if x])].tolist() == [x for x in row if x]}
        assert set(zip(which.tolist(), start.tolist())) == expected and len(which) == len(expected)


def cases():
    rnd = random.Random(1)
    pool = "red blue green Größe ÉTÉ x1 42 lime".split()
    items = [(str(i), " ".join(rnd.choices(pool, k=k))) for i, k in enumerate([0, 3, 9, 10, 11, 30, 30])]
    items += [("9", "!!"), (None, "no name but words enough to be found here at last"), ("6", items[5][1]), ("10", None)]
    texts = [None, "", "...", "unrelated"]
    for _ in range(40):
        part = rnd.choice(items[1:7])[1].split()
        cut = part[rnd.randrange(len(part)):] if rnd.random() < 0.3 else part
        texts.append("Lead-in, " * rnd.randrange(3) + ", ".join(cut).upper().replace("ÉTÉ", "ÉTÉ") + rnd.choice([" tail", "", "; red blue"]))
    return items, texts + [items[8][1] + " x " + items[8][1], "red " * 50_000]


def test_overlap_matches_plain_search(spark):
    items, texts = cases()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    expected = {i: plain_overlap(t, [x for x in items if x[1]]) for i, t in enumerate(texts)}
    for block_chars in (10**7, 60):
        got = benchmark_passages(docs, bench, block_chars=block_chars).select("doc_id", "items", "passages.*").collect()
        assert {r[0]: (r["n_words"], r["n_hit"], list(r[4])) for r in got} == expected


def test_spans_cut_the_passages(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"é. {item.upper()}! rest"), (2, "clean\ntext"), (3, item), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([("a", item)], "item_id string, text string")
    found = benchmark_passages(docs, bench)
    left = {r[0]: r[1] for r in found.select("doc_id", without_spans(F.col("text"), F.col("passages.spans"))).collect()}
    assert left == {1: "é. \n! rest", 2: "clean\ntext", 3: "\n", 4: None}
    assert benchmark_passages(docs, bench.limit(0)).where("passages.n_hit > 0").count() == 0
    assert benchmark_passages(docs.limit(0), bench).count() == 0

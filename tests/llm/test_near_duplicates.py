"""Fingerprints and groups against a plain Python version."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from opsledger.llm.simhash import _masks, _segment_count, _segments, drop_near_duplicates, near_duplicates

WORDS = "ash oak elm fir yew bay box fig gum ivy may nut pea rye sal tea".split()


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_distance):
    """Least id reachable from each id, by comparing all pairs."""
    least = {i: i for i, _ in prints}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i
    for (a, x), (b, y) in combinations(prints, 2):
        if (x ^ y).bit_count() <= max_distance:
            a, b = sorted((root(a), root(b)))
            least[b] = a
    return {i: root(i) for i, _ in prints}


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    out = [None, "", "  \n ", "One", "one two", "ONE  two\tthree four", "é Å straße ñandú"]
    for _ in range(12):
        words = rnd.choices(WORDS, k=rnd.choice([30, 90, 200]))
        for _ in range(8):
            out.append(" ".join(words))
            words[rnd.randrange(len(words))] = rnd.choice(WORDS)
    return out + ["long " * 30_000 + "end", out[9]]


@pytest.mark.parametrize("max_distance", [4, 3, 8])
@pytest.mark.parametrize("dense_bucket", [4096, 2])
def test_groups_match_all_pairs(spark, texts, max_distance, dense_bucket):
    if dense_bucket == 2 and max_distance == 8:
        pytest.skip("midpoints of eight bits are too many for a small machine")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates(docs, max_distance=max_distance, dense_bucket=dense_bucket).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == dict(prints)
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_groups(prints, max_distance)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(WORDS)
    rows = [(3, text, "a"), (2, text, "b"), (2, text, "b"), (None, text, "c"), (7, "other words", None), (7, None, "d"), (None, " ", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, count string").withColumn("hash", F.lit(1))
    kept = [tuple(r) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(2, text, "b", 1), (7, "other words", None, 1), (7, None, "d", 1)], key=str)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_lookups_stay_level_as_fingerprints_grow():
    def rows(prints):       # lookups and expected finds of one fingerprint
        searched = _segments(4, _segment_count(prints, 4))
        return sum(len(_masks(bits, radius)) * (1 + prints / 2 ** bits) for _, bits, radius in searched)

    assert rows(10 ** 9) < 1000 and rows(10 ** 10) < 3 * rows(10 ** 9)


@pytest.mark.parametrize("segments", [2, 4, 5])
def test_any_number_of_segments_finds_the_same_groups(spark, texts, segments):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates(docs, segments=segments).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_groups([(i, plain_fingerprint(t)) for i, t in enumerate(texts)], 4)

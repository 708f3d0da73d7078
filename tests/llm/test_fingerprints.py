"""MinHash fingerprints against exact shares of common shingles."""

import random

from pyspark.sql import functions as F

from opsledger.llm.minhash import add_fingerprint, fingerprint_text, likeness, with_next


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_follows_common_shingles(spark):
    rnd = random.Random(2)
    pairs = [(None, ""), ("", "word"), ("One two", "one  TWO"), ("a b c d e f", "x y z"), ("long " * 40_000, "long " * 50_000)]
    for n in (3, 12, 100, 600, 5000):
        for edits in (0, 1, n // 20, n // 4):
            words = [str(rnd.randrange(10**6)) for _ in range(n)]
            other = list(words)
            for _ in range(edits):
                other[rnd.randrange(n)] = "changed"
            pairs.append((" ".join(words), " ".join(other)))
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    df = add_fingerprint(add_fingerprint(df, "a", "fa"), "b", "fb")
    rows = df.select("i", fingerprint_text(F.col("fa")), fingerprint_text(F.col("fb")), likeness(F.col("fa"), F.col("fb"))).collect()
    assert len(rows) == len(pairs)
    for i, fa, fb, near in rows:
        a, b = map(shingles, pairs[i])
        exact = len(a & b) / len(a | b) if a or b else 1.0
        assert abs(near - exact) < 0.15, (i, near, exact)
        assert {len(fa), len(fb)} <= {0, 512} and (fa == fb or a != b)


def test_next_row_across_ranges(spark):
    ids = [None, None, 5, 5, *range(10, 900, 7)]
    df = spark.createDataFrame([(x, i, f"t{i}") for i, x in enumerate(ids)], "id long, h long, text string")
    got = {r["h"]: r["next_text"] for r in with_next(df, "id", "h", ["text"], 16).collect()}
    assert got == {i: f"t{(i + 1) % len(ids)}" for i in range(len(ids))}
    assert with_next(df.limit(0), "id", "h", ["text"], 16).count() == 0
    assert with_next(df.where("h = 3"), "id", "h", ["text"], 4).first()["next_text"] == "t3"

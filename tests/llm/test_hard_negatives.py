"""Hard negatives against a plain version that scores all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsledger.llm.hard_negatives import Bucket, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_negatives(rows, size, is_anchor, positives=5, negatives=5):
    kept = {}
    for i, v, label, _ in rows:
        if i is None or label is None or v is None or len(v) != size or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in v])
        kept[i] = min(row, kept.get(i, row))
    out = set()
    for a, (label, vector) in kept.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in kept.items() if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(-s, i) for s, i, other in scored if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            out |= {(a, p, rank, i, -score, s) for rank, (s, i) in enumerate(near[:negatives], 1)}
    return out


def _mined(spark, rows, **options):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0, **options).collect()]


@pytest.mark.parametrize("size,spread", [(6, 0.2), (64, 1.0)])
def test_all_negatives_found(spark, size, spread):
    rng = random.Random(size)
    middles = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = []
    for i in range(400):
        length = rng.choice([0.05, 1, 3])       # buckets of very different lengths
        rows.append((i, [length * (x + rng.gauss(0, spread)) for x in rng.choice(middles)], rng.randrange(3), "x"))
    rows += [(1000 + i, rows[20][1], i % 2, None) for i in range(40)]          # copies tie
    rows += [(2000, [0.0] * size, 1, "x"), (2010, [0.0] * size, 2, "x"), (30, rows[3][1], 0, "x"),
             (3000, None, 1, "x"), (3010, [1.0] * (size - 1), 1, "x"), (3020, [float("nan")] * size, 1, "x"), (3030, rows[1][1], None, "x")]
    got = _mined(spark, rows, size=size, block=17)
    assert len(got) == len(set(got))
    assert set(got) == plain_negatives(rows, size, lambda i: i % 10 == 0)


def test_ranges_hold_every_vector_that_reaches_the_score():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-200, 200, (4000, 5)) * rng.integers(1, 5, (4000, 1))
    bucket = Bucket(np.arange(4000), np.zeros(4000), vectors)
    anchors = rng.integers(-200, 200, (60, 5))
    scores = anchors @ vectors.T
    for share in (0.5, 0.99, 0.9999, 1):
        floor = np.quantile(scores, share, axis=1).astype(np.int64)
        anchor, row, score = bucket.search(anchors, floor)
        assert set(zip(anchor, row)) == set(zip(*np.nonzero(scores >= floor[:, None])))
        assert (score == scores[anchor, row]).all()


def test_no_rows(spark):
    assert _mined(spark, []) == []
    assert _mined(spark, [(10, [1.0] * 64, 1, None), (11, [1.0] * 64, 2, None)]) == []

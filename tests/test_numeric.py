"""Exact rounding: one rounding step, halves away from zero."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsledger.functions import exact_mean, rounded_ratio


def test_rounded_ratio_halves_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (1, 0), (None, 3), (10, -4)], "n long, d long")
    got = [(r.a, r.b) for r in df.select(rounded_ratio("n", "d").alias("a"),
                                          rounded_ratio("n", "d", 2, 9).alias("b")).collect()]
    assert got == [(3, Decimal("2.50")), (-3, Decimal("-2.50")), (2, Decimal("2.33")),
                   (None, None), (None, None), (-3, Decimal("-2.50"))]


def test_mean_is_rounded_once(spark):
    # 10000 cents among 20001 values: the exact mean 0.00499975 reads 0.005000 at six places
    df = spark.range(20001).select(
        F.when(F.col("id") < 10000, F.lit(Decimal("0.01"))).otherwise(F.lit(Decimal("0.00")))
        .cast("decimal(9,2)").alias("p"))
    naive = df.agg(F.round(F.avg("p"), 2)).first()[0]
    exact = df.agg(exact_mean(F.sum("p"), F.count("p"), 2, 2, 9)).first()[0]
    assert exact == Decimal("0.00")
    assert naive == Decimal("0.01")


@settings(max_examples=15, deadline=None, phases=[Phase.explicit, Phase.generate], database=None)
@given(st.lists(st.decimals(min_value=-9999, max_value=9999, places=2, allow_nan=False),
                min_size=1, max_size=30))
def test_exact_mean_matches_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p decimal(9,2)")
    got = df.agg(exact_mean(F.sum("p"), F.count("p"), 2, 2, 9)).first()[0]
    want = (sum(values) / Decimal(len(values))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == want

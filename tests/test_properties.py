"""Property checks of the column rules on generated values."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from triplake.functions import guarded_ratio, round2

cents = st.integers(min_value=-100_000, max_value=100_000)


def _half_up(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(cents, cents.filter(lambda c: c != 0)), min_size=1, max_size=300))
def test_round2_is_half_up_on_the_shortest_decimal(spark, pairs):
    rows = [(a / 100, b / 100) for a, b in pairs]
    df = spark.createDataFrame(rows, "num double, den double")
    got = df.select("num", "den", round2(F.col("num") / F.col("den")).alias("r")).collect()
    for r in got:
        assert r.r == _half_up(r.num / r.den)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), cents), st.one_of(st.none(), cents)), min_size=1, max_size=200))
def test_guarded_ratio_is_zero_unless_denominator_positive(spark, pairs):
    rows = [(None if a is None else a / 100, None if b is None else b / 100) for a, b in pairs]
    df = spark.createDataFrame(rows, "num double, den double")
    for r in df.select("num", "den", guarded_ratio("num", "den", 100.0).alias("g")).collect():
        if r.den is None or r.den <= 0:
            assert r.g == 0.0
        elif r.num is None:
            assert r.g is None
        else:
            assert r.g == _half_up((r.num / r.den) * 100.0)

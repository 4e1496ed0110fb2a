"""Exact rounding and zone-free time arithmetic."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geopulse.functions import lag_seconds, ntz_literal, ratio_round_half_away


def _expected(n: int, d: int, scale: int):
    if d == 0:
        return None
    x = Fraction(n, d) * 10**scale
    q = int(abs(x) + Fraction(1, 2))
    return float(Fraction(q if x >= 0 else -q, 10**scale))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**6)), min_size=50, max_size=200))
def test_ratio_rounding_matches_exact_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs + [(23, 40), (-23, 40), (1, 0), (5, 2)], "n long, d long")
    for scale in (1, 2):
        rows = df.select("n", "d", ratio_round_half_away(F.col("n"), F.col("d"), scale).alias("r")).collect()
        for r in rows:
            assert r.r == _expected(r.n, r.d, scale), (r.n, r.d, scale)


def test_known_midpoints(spark):
    (r,) = spark.range(1).select(
        ratio_round_half_away(F.lit(23), F.lit(40), 2).alias("a"),
        ratio_round_half_away(F.lit(-23), F.lit(40), 2).alias("b"),
        ratio_round_half_away(F.lit(9), F.lit(10), 0).alias("c"),
    ).collect()
    assert (r.a, r.b, r.c) == (0.58, -0.58, 1.0)


def test_lag_of_literals(spark):
    a = dt.datetime(2026, 1, 1, 0, 0, 0, 900_000)
    b = dt.datetime(2026, 1, 1, 0, 0, 31, 100_000)
    (r,) = spark.range(1).select(lag_seconds(ntz_literal(a), ntz_literal(b)).alias("lag")).collect()
    assert r.lag == 31

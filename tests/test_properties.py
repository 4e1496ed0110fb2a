"""Properties: laws between layers, and independence from partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geopulse.operators import gold, reports, silver
from tests.conftest import data_dir


def _bronze(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/raw_iot_events.parquet")


def test_gold_laws(spark):
    s = silver.silver_events(_bronze(spark))
    g = gold.daily_device_metrics(s)
    (row,) = g.agg(
        F.sum("reading_count").alias("n"),
        F.count_if(F.col("on_time_readings") + F.col("delayed_readings") + F.col("invalid_location_readings") != F.col("reading_count")).alias("bad"),
        F.sum("invalid_location_readings").alias("invalid"),
    ).collect()
    assert row.n == s.count() and row.bad == 0 and row.invalid == 0


def test_silver_plus_rejects_is_bronze(spark):
    b = _bronze(spark)
    assert silver.silver_events(b).count() + silver.silver_rejects(b).count() == b.count()


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=13), st.sampled_from(["UTC", "America/New_York", "Pacific/Chatham"]))
def test_reports_do_not_depend_on_partitioning_or_zone(spark, parts, zone):
    base = gold.daily_device_metrics(silver.silver_events(_bronze(spark)))
    expected = sorted(map(tuple, reports.device_summary(base).collect()))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        shuffled = gold.daily_device_metrics(silver.silver_events(_bronze(spark).repartition(parts)))
        got = sorted(map(tuple, reports.device_summary(shuffled).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert got == expected

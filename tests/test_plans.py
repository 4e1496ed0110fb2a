"""Plan shape: no Python in the hot path, no shuffle in Silver, filters reach the scan."""

from __future__ import annotations

import datetime as dt

from geopulse.operators import reports, silver
from geopulse.operators.selection import Selection
from geopulse.plans import fleet, layers
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_is_one_map_stage_without_python(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_iot_events.parquet")
    plan = _plan(silver.silver_events(raw))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_gold_has_partial_aggregation(spark):
    plan = _plan(layers.gold_of(spark, data_dir("sf0.01")))
    assert plan.count("HashAggregate") >= 2 and "partial_" in plan
    assert "Python" not in plan


def test_device_and_date_filters_reach_the_gold_scan(spark, scratch_dir):
    from geopulse.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch_dir)
    layers.store_gold(wh, layers.gold_of(spark, data_dir("sf0.001")))
    sel = Selection(devices=["a", "b"], start=dt.date(2026, 3, 9), end=dt.date(2026, 3, 15))
    plan = _plan(reports.fleet_kpis(layers.stored_gold(wh), sel))
    assert "PartitionFilters" in plan and "event_date" in plan
    assert "In(device_id" in plan or "device_id IN" in plan.replace("in(", "IN(")


def test_top_k_uses_take_ordered(spark):
    plan = _plan(fleet.top_devices(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan
    plan = _plan(reports.latest_events(silver.silver_events(layers.bronze(spark, data_dir("sf0.01")))))
    assert "TakeOrderedAndProject" in plan


def test_recommended_settings_keep_launch_values(spark):
    from geopulse.session import RECOMMENDED, apply_recommended

    before = spark.conf.get("spark.sql.shuffle.partitions")
    old = {k: spark.conf.get(k, None) for k in RECOMMENDED}
    try:
        apply_recommended(spark)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        # Given at launch by the test session, so kept.
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    finally:
        for k, v in old.items():
            if v is not None:
                spark.conf.set(k, v)

"""Reports on a stored warehouse, data tests that must fail, and the order of equal readings."""

from __future__ import annotations

import datetime as dt
import inspect
import os

from pyspark.sql import functions as F

from geopulse.__main__ import main
from geopulse.operators import checks, gold, reports, silver
from geopulse.plans import fleet, layers
from geopulse.sources.warehouse import Warehouse
from tests.builders import bronze, envelope
from tests.conftest import data_dir


def test_reports_read_the_stored_layers_and_not_bronze(spark, scratch_dir):
    tables = data_dir("sf0.001")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    layers.medallion_refresh(spark, tables, warehouse=wh)
    no_tables = os.path.join(scratch_dir, "no-tables")
    for job in (fleet.fleet_kpis, fleet.daily_volume, fleet.top_devices, fleet.latest_events, fleet.lag_profile, fleet.live_count):
        assert job(spark, no_tables, warehouse=wh).collect() == job(spark, tables).collect(), job.__name__
    events = fleet.watchlist_events(spark, tables, warehouse=wh)
    expected = fleet.watchlist_events(spark, tables)
    assert events.columns == expected.columns
    assert events.exceptAll(expected).isEmpty() and events.count() == expected.count()

    out = os.path.join(scratch_dir, "kpis")
    assert main(["fleet_kpis", no_tables, "--warehouse", wh.root, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_every_report_job_takes_a_warehouse():
    jobs = [fn for _, fn in inspect.getmembers(fleet, inspect.isfunction) if fn.__module__ == fleet.__name__ and fn is not fleet.watchlist]
    assert jobs and all("warehouse" in inspect.signature(job).parameters for job in jobs)


def test_data_tests_count_planted_faults(spark):
    rows = silver.silver_events(bronze(spark, [envelope(id_=i, device=f"dev-{i}") for i in range(5)]))
    days = gold.daily_device_metrics(rows)
    number = F.substring("device_id", 5, 1).cast("int")
    severity = F.when(number < 2, "wrong").when(number == 2, F.lit(None)).otherwise(F.col("data_quality_severity"))
    faulty = rows.withColumn("data_quality_severity", severity)
    assert [tuple(r) for r in checks.accepted_values_failures(faulty).collect()] == [("wrong", 2)]

    column = checks.GOLD_NOT_NULL[0]
    faulty_days = days.withColumn(column, F.when(number != 4, F.col(column)))
    found = {(r.table_name, r.column_name, r.check_name): (r.failures, r.passed) for r in checks.data_tests(faulty, faulty_days).collect()}
    assert found.pop((checks.SILVER_TABLE, "data_quality_severity", checks.ACCEPTED_VALUES)) == (2, False)
    assert found.pop((checks.GOLD_TABLE, column, checks.NOT_NULL)) == (1, False)
    nulls = {key: value for key, value in found.items() if key[1] == "data_quality_severity"}
    assert all(value == (1, False) for value in nulls.values())
    assert all(value == (0, True) for key, value in found.items() if key not in nulls)


def test_latest_readings_break_ties_by_device_then_event(spark):
    late, early = dt.datetime(2026, 3, 6), dt.datetime(2026, 3, 5)
    # The latitude tells the readings apart and gives their place in the report.
    readings = [(7, "b", late, 5.0), (None, "a", late, 4.0), (9, "a", late, 3.0), (3, "a", late, 2.0), (1, "a", early, 6.0), (2, "B", late, 1.0)]
    rows = silver.silver_events(bronze(spark, [envelope(id_=i, device=d, evt=t, lat=lat) for i, d, t, lat in readings]))
    assert [r.latitude for r in reports.latest_events(rows).collect()] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]

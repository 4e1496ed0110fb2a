"""Report semantics on hand-built Gold rows: weighting, ties, empty selections."""

from __future__ import annotations

import datetime as dt

from geopulse.operators import reports
from geopulse.operators.selection import Selection
from geopulse.plans import layers
from geopulse.sources.warehouse import SILVER, SILVER_TABLE, Warehouse
from tests.conftest import data_dir

GOLD_SCHEMA = (
    "device_id string, event_date date, reading_count long, avg_latitude double, avg_longitude double, "
    "min_latitude double, max_latitude double, min_longitude double, max_longitude double, "
    "first_reading_at timestamp_ntz, last_reading_at timestamp_ntz, avg_ingestion_lag_seconds double, "
    "max_ingestion_lag_seconds long, on_time_readings long, delayed_readings long, "
    "invalid_location_readings long, on_time_pct double"
)
D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def g(device, day, n, lag, on_time, delayed=None, lat=1.0):
    ts = dt.datetime(day.year, day.month, day.day, 12)
    delayed = n - on_time if delayed is None else delayed
    return (device, day, n, lat, 2.0, lat, lat, 2.0, 2.0, ts, ts, lag, None, on_time, delayed, 0, 100.0 * on_time / n)


def test_summary_means_of_daily_means(spark):
    # Made-up device: day 1 one reading with lag 100, day 2 nine with lag 0.
    gold = spark.createDataFrame([g("dev", D1, 1, 100.0, 0), g("dev", D2, 9, 0.0, 9)], GOLD_SCHEMA)
    (row,) = reports.device_summary(gold).collect()
    assert (row.readings, row.avg_lag_s, row.on_time_pct) == (10, 50.0, 90.0)
    (k,) = reports.fleet_kpis(gold).collect()
    assert (k.total_devices, k.total_readings, k.avg_lag_seconds, k.on_time_pct) == (1, 10, 50.0, 90.0)


def test_ties_break_by_device_id(spark):
    rows = [g(f"dev-{i:02d}", D1, 5, 0.0, 4) for i in range(11)]
    gold = spark.createDataFrame(rows[::-1], GOLD_SCHEMA)
    top = [r.device_id for r in reports.top_devices(gold).collect()]
    assert top == [f"dev-{i:02d}" for i in range(10)]
    worst = [r.device_id for r in reports.worst_devices(gold).collect()]
    assert worst == [f"dev-{i:02d}" for i in range(10)]


def test_empty_selection(spark):
    gold = spark.createDataFrame([g("dev", D1, 3, 1.0, 3)], GOLD_SCHEMA)
    none = Selection(devices=[])
    (k,) = reports.fleet_kpis(gold, none).collect()
    assert tuple(k) == (0, None, None, None)
    assert reports.daily_volume(gold, none).count() == 0
    assert reports.quality_breakdown(gold, none).count() == 0
    (q,) = reports.quality_totals(gold, none).collect()
    assert tuple(q) == (None, None, None)


def test_quote_in_device_id_and_exact_match(spark):
    # Made-up odd ids: a quote, padding and an upper-case twin.
    gold = spark.createDataFrame(
        [g("unit-o'brien", D1, 2, 0.0, 2), g(" padded ", D1, 3, 0.0, 3), g("PADDED", D1, 4, 0.0, 4)], GOLD_SCHEMA
    )
    assert [r.device_id for r in reports.top_devices(gold, Selection(devices=["unit-o'brien", " padded "])).collect()] == [
        " padded ",
        "unit-o'brien",
    ]
    ids = spark.createDataFrame([(" padded ",), (" padded ",), ("padded",)], "device_id string")
    assert [r.total_readings for r in reports.top_devices(gold, Selection(devices=ids)).collect()] == [3]


def test_single_start_date_means_that_day(spark):
    gold = spark.createDataFrame([g("a", D1, 1, 0.0, 1), g("a", D2, 2, 0.0, 2)], GOLD_SCHEMA)
    (k,) = reports.fleet_kpis(gold, Selection(start=D2)).collect()
    assert k.total_readings == 2


def test_breakdown_keeps_zero_rows(spark):
    gold = spark.createDataFrame([g("a", D1, 4, 0.0, 4)], GOLD_SCHEMA)
    rows = [tuple(r) for r in reports.quality_breakdown(gold).collect()]
    assert rows == [("On-Time", 4, 100.0), ("Delayed", 0, 0.0), ("Invalid Location", 0, 0.0)]


def test_live_count_window(spark):
    as_of = dt.datetime(2026, 3, 29, 12, 0, 0)
    silver = spark.createDataFrame(
        [
            ("a", as_of - dt.timedelta(minutes=5)),
            ("a", as_of + dt.timedelta(hours=1)),
            ("a", as_of - dt.timedelta(minutes=5, microseconds=1)),
            ("a", None),
        ],
        "device_id string, ingested_at timestamp_ntz",
    )
    (r,) = reports.live_count(silver, as_of).collect()
    assert r.live_count == 2
    (r,) = reports.live_count(silver, as_of, devices=[]).collect()
    assert r.live_count == 0


def test_status_labels(spark):
    df = spark.createDataFrame([("on_time",), ("delayed",), ("invalid_location",), ("weird",), (None,)], "data_quality_severity string")
    labels = [r.status for r in reports.with_status_label(df).collect()]
    assert labels == ["🟢 On-time", "🟡 Delayed", "🔴 Invalid", "⚪ Unknown", "⚪ Unknown"]


def test_latest_events_on_stored_silver_reads_newest_days_only(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    computed = layers.silver_of(spark, data_dir("sf0.01"))
    layers.store_silver(wh, computed)
    stored = wh.read(SILVER, SILVER_TABLE)
    for n in (1, 300, 5000, 10**6):
        assert reports.latest_events(stored, n=n).collect() == reports.latest_events(computed, n=n).collect()
    plan = reports.latest_events(stored)._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan and "Subquery" in plan


def test_lag_percentiles_nearest_rank(spark):
    day = dt.datetime(2026, 3, 5, 10)
    silver = spark.createDataFrame(
        [("a", day, lag) for lag in (4, 1, 3, 2, None)] + [("b", day + dt.timedelta(days=1), 7)],
        "device_id string, event_timestamp timestamp_ntz, ingestion_lag_seconds long",
    )
    rows = [tuple(r) for r in reports.lag_percentiles(silver).collect()]
    assert rows == [(dt.date(2026, 3, 5), 4, 2, 4), (dt.date(2026, 3, 6), 1, 7, 7)]

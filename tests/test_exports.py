"""CSV exports read back to the same values, with NULLs, quotes and odd ids."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from geopulse.plans import exports
from geopulse.operators import reports
from geopulse.plans.layers import gold_of, silver_of
from geopulse.sources import export
from geopulse.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_round_trip_of_awkward_values(spark, scratch_dir):
    # Made-up ids with a comma, a quote, a line break, an empty string and a NULL.
    df = spark.createDataFrame(
        [
            ("a,b", 1, 0.000123, dt.datetime(2026, 3, 5, 1, 2, 3, 456789), dt.date(2026, 3, 5)),
            ('say "hi"', 2, 12345678.5, None, None),
            ("line\nbreak", None, None, dt.datetime(2026, 3, 5), dt.date(2026, 3, 6)),
            ("", 3, -1.0, None, None),
            (None, 4, 1e20, None, None),
            (" padded ", 5, 1.5, None, None),
            ("tab\tend\t", 6, 2.5, None, None),
        ],
        "device_id string, n long, x double, ts timestamp_ntz, d date",
    )
    path = os.path.join(scratch_dir, "out")
    export.export_csv(df, path, export.SPACE_MILLIS)
    back = {r.N: r for r in export.read_csv_text(spark, path).collect()}
    assert back["1"].DEVICE_ID == "a,b" and float(back["1"].X) == 0.000123 and "E" not in back["1"].X.upper()
    assert back["1"].TS == "2026-03-05 01:02:03.456" and back["1"].D == "2026-03-05"
    assert back["2"].DEVICE_ID == 'say "hi"' and float(back["2"].X) == 12345678.5
    assert back["3"].DEVICE_ID == "" and back["4"].DEVICE_ID is None
    assert float(back["4"].X) == 1e20 and "E" not in back["4"].X.upper()
    assert back["5"].DEVICE_ID == " padded " and back["6"].DEVICE_ID == "tab\tend\t"
    assert [r.DEVICE_ID for r in export.read_csv_text(spark, path).where("N is null").collect()] == ["line\nbreak"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gold_export_matches_gold(spark, scratch_dir, folder):
    tables = data_dir(folder)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    text = exports.gold_csv_export(spark, tables, wh)
    assert text.columns[0] == "DEVICE_ID" and len(text.columns) == 17
    g = {(r.device_id, r.event_date.isoformat()): r for r in gold_of(spark, tables).collect()}
    rows = text.collect()
    assert len(rows) == len(g)
    for r in rows:
        src = g[(r.DEVICE_ID, r.EVENT_DATE)]
        assert float(r.AVG_LATITUDE) == src.avg_latitude and int(r.READING_COUNT) == src.reading_count
        assert r.FIRST_READING_AT == src.first_reading_at.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def test_explorer_and_summary_exports_match_their_reports(spark, scratch_dir):
    tables = data_dir("odd")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    latest = reports.latest_events(silver_of(spark, tables)).collect()
    text = exports.explorer_csv_export(spark, tables, wh).collect()
    labels = {"on_time": "🟢 On-time", "delayed": "🟡 Delayed", "invalid_location": "🔴 Invalid"}
    expected = sorted(
        (
            r.device_id,
            r.event_timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3],
            r.latitude,
            r.longitude,
            r.ingestion_lag_seconds,
            labels.get(r.data_quality_severity, "⚪ Unknown"),
            r.cdc_operation,
        )
        for r in latest
    )
    got = sorted(
        (
            r.DEVICE_ID,
            r.EVENT_TIMESTAMP,
            float(r.LATITUDE),
            float(r.LONGITUDE),
            None if r.INGESTION_LAG_SECONDS is None else int(r.INGESTION_LAG_SECONDS),
            r.STATUS,
            r.CDC_OPERATION,
        )
        for r in text
    )
    assert got == expected

    summary = {r.device_id: r for r in reports.device_summary(gold_of(spark, tables)).collect()}
    rows = exports.device_summary_csv_export(spark, tables, wh).collect()
    assert len(rows) == len(summary)
    for r in rows:
        src = summary[r.DEVICE_ID]
        assert int(r.READINGS) == src.readings and float(r.ON_TIME_PCT) == src.on_time_pct
        assert (r.AVG_LAG_S is None and src.avg_lag_s is None) or float(r.AVG_LAG_S) == src.avg_lag_s
        assert r.LAST_SEEN == src.last_seen.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3]

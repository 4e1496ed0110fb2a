"""Silver semantics on hand-built envelopes: lag, classes, dirt, time zones."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from geopulse.operators import gold, silver
from tests.builders import bronze, envelope

T0 = dt.datetime(2026, 3, 5, 0, 0, 0)


def _one(spark, content, fn=silver.silver_events):
    rows = fn(bronze(spark, [content])).collect()
    return rows


def test_lag_counts_second_boundaries(spark):
    just_under = envelope(evt=T0, ing=T0 + dt.timedelta(seconds=30, microseconds=999_999))
    crossing = envelope(evt=T0 + dt.timedelta(microseconds=900_000), ing=T0 + dt.timedelta(seconds=31, microseconds=100_000))
    early = envelope(evt=T0 + dt.timedelta(seconds=10), ing=T0 + dt.timedelta(seconds=5))
    rows = silver.silver_events(bronze(spark, [just_under, crossing, early])).orderBy("ingested_at").collect()
    got = sorted((r.ingestion_lag_seconds, r.data_quality_severity) for r in rows)
    assert got == [(-5, "on_time"), (30, "on_time"), (31, "delayed")]


def test_lag_before_1970_uses_floor(spark):
    evt = dt.datetime(1969, 12, 31, 23, 59, 59, 500_000)
    ing = dt.datetime(1970, 1, 1, 0, 0, 0, 100_000)
    (row,) = _one(spark, envelope(evt=evt, ing=ing))
    assert row.ingestion_lag_seconds == 1


def test_null_ingested_at_is_kept_on_time(spark):
    (row,) = _one(spark, envelope(ing=None))
    assert row.ingestion_lag_seconds is None and row.data_quality_severity == "on_time"


def test_missing_coordinates_dropped_from_silver_but_classified_alone(spark):
    content = envelope(lat=None)
    assert _one(spark, content) == []
    (row,) = _one(spark, content, silver.severity_classes)
    assert row.data_quality_severity == "invalid_location"


def test_out_of_range_latitude_is_kept(spark):
    (row,) = _one(spark, envelope(lat=999.0))
    assert row.latitude == 999.0


@pytest.mark.parametrize("drop", ["device_id", "event_timestamp", "latitude", "longitude"])
def test_required_fields(spark, drop):
    assert _one(spark, envelope(drop_keys=(drop,))) == []
    (rej,) = silver.silver_rejects(bronze(spark, [envelope(drop_keys=(drop,))])).collect()
    assert rej.reason == "missing_field"


def test_null_event_id_and_empty_device_are_kept(spark):
    (row,) = _one(spark, envelope(id_=None, device=""))
    assert row.event_id is None and row.device_id == ""


def test_deletes_and_empty_records(spark):
    contents = [envelope(op="d"), None, "{}", json.dumps({"payload": {"after": {}, "op": "c"}}), "not json"]
    assert silver.silver_events(bronze(spark, contents)).count() == 0
    kept = silver.drop_deletes(bronze(spark, contents)).collect()
    assert [r.kafka_offset for r in kept] == [3]  # only the empty after object counts as present
    reasons = sorted(r.reason for r in silver.silver_rejects(bronze(spark, contents)).collect())
    assert reasons == ["missing_field", "no_after", "no_after", "no_after", "no_after"]
    flat = silver.flatten_changes(bronze(spark, contents)).collect()
    assert len(flat) == 5


def test_quoted_number_accepted_and_garbage_fails(spark):
    quoted = envelope(after_override={"id": 1, "device_id": "d", "latitude": "51.5", "longitude": 1.0, "event_timestamp": 1, "ingested_at": 2})
    (row,) = _one(spark, quoted)
    assert row.latitude == 51.5
    # Made-up Base64 text where a number belongs: a strict cast fails the job.
    garbage = envelope(after_override={"id": 1, "device_id": "d", "latitude": "AxHy", "longitude": 1.0, "event_timestamp": 1, "ingested_at": 2})
    with pytest.raises(Exception):
        _one(spark, garbage)


def test_updates_and_redeliveries_are_not_deduplicated(spark):
    first = envelope(id_=7, op="c")
    update = envelope(id_=7, op="u", lat=1.5)
    rows = silver.silver_events(bronze(spark, [first, first, update, envelope(id_=7, op="d")])).collect()
    assert len(rows) == 3


def test_result_independent_of_session_zone(spark):
    evt = dt.datetime(2026, 3, 8, 23, 59, 59, 900_000)
    ing = dt.datetime(2026, 3, 9, 0, 0, 1)
    content = envelope(evt=evt, ing=ing)
    out = {}
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        s = silver.silver_events(bronze(spark, [content]))
        g = gold.daily_device_metrics(s).collect()
        out[zone] = (s.collect(), g)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert out["UTC"] == out["America/New_York"] == out["Asia/Kolkata"]
    (row,), (g,) = out["UTC"]
    assert row.event_timestamp == evt and row.ingestion_lag_seconds == 2
    assert g.event_date == dt.date(2026, 3, 8)


def test_gold_rounding_and_laws(spark):
    # 40 readings whose lags sum to 23: the mean 0.575 rounds half away from zero.
    contents = []
    for i in range(40):
        lag = 1 if i < 23 else 0
        contents.append(envelope(id_=i, evt=T0, ing=T0 + dt.timedelta(seconds=lag)))
    s = silver.silver_events(bronze(spark, contents))
    (g,) = gold.daily_device_metrics(s).collect()
    assert g.avg_ingestion_lag_seconds == 0.58
    assert g.reading_count == 40 == g.on_time_readings + g.delayed_readings + g.invalid_location_readings
    assert g.on_time_pct == 100.0


def test_gold_all_null_lags(spark):
    s = silver.silver_events(bronze(spark, [envelope(ing=None), envelope(ing=None, id_=2)]))
    (g,) = gold.daily_device_metrics(s).collect()
    assert g.avg_ingestion_lag_seconds is None and g.max_ingestion_lag_seconds is None and g.reading_count == 2


def test_lag_inside_daylight_saving_gap(spark):
    # 2026-03-08 02:30 does not exist in America/New_York; zone-less values
    # must not be shifted by the session zone.
    evt = dt.datetime(2026, 3, 8, 1, 59, 59)
    ing = dt.datetime(2026, 3, 8, 2, 30, 0)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    (row,) = _one(spark, envelope(evt=evt, ing=ing))
    assert row.ingestion_lag_seconds == 1801 and row.ingested_at == ing

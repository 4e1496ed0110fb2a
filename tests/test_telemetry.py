"""Telemetry messages: acceptance, field typing, quarantine and the publish round trip."""

from __future__ import annotations

import datetime as dt
import json

from geopulse.sources import telemetry

MSG = "msg_key binary, msg_value binary, topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp"


def _messages(spark, values):
    ts = dt.datetime(2026, 3, 5, 12)
    return spark.createDataFrame(
        [(None, v, "iot-events", 0, i, ts) for i, v in enumerate(values)], MSG
    )


def test_acceptance_and_typing(spark):
    # Made-up messages, including truncated, array, scalar and invalid UTF-8 ones.
    values = [
        b'{"deviceId": "a", "latitude": 1.5, "longitude": -2, "timestamp": "2026-03-05T12:00:07.179575"}',
        b'{"deviceId": "b", "latitude": "51.5", "longitude": null, "timestamp": "2026-03-05 12:00:07"}',
        b'{"deviceId": 7, "latitude": "n/a", "longitude": true, "timestamp": "n/a", "battery": 3}',
        b'  {"deviceId": " padded ", "timestamp": "2026-02-30T00:00:00"}',
        b'{"deviceId": "c", "latitude": 1.0, "longitude": 2.0, "timestamp": "2026-03-05T12:00:07.1234567"}',
        b'{"deviceId": "t", "latitude": 1.0, "longi',
        b'[{"deviceId": "arr"}]',
        b'42',
        b'{"deviceId": "\xff\xfe", "latitude": 1.0}',
    ]
    df = _messages(spark, values)
    rows = {r.kafka_offset: r for r in telemetry.read_telemetry(df).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 8]
    assert (rows[0].device_id, rows[0].latitude, rows[0].longitude) == ("a", 1.5, -2.0)
    assert rows[0].event_timestamp == dt.datetime(2026, 3, 5, 12, 0, 7, 179575)
    assert (rows[1].latitude, rows[1].longitude, rows[1].event_timestamp) == (51.5, None, dt.datetime(2026, 3, 5, 12, 0, 7))
    assert (rows[2].device_id, rows[2].latitude, rows[2].longitude, rows[2].event_timestamp) == (None, None, None, None)
    assert rows[3].device_id == " padded " and rows[3].event_timestamp is None
    assert rows[4].event_timestamp is None
    assert rows[8].device_id == "��"
    rejects = {r.kafka_offset: r.raw_value for r in telemetry.telemetry_rejects(df).collect()}
    assert sorted(rejects) == [5, 6, 7]
    assert rejects[7] == "42"


def test_publish_then_read_gives_back_readings(spark):
    # Made-up readings with an odd id, a NULL and a quote.
    readings = spark.createDataFrame(
        [("o'brien", 0.1 + 0.2, -180.0, "2026-03-05T12:00:07.000001"), ("é-unit", None, 1e-7, "2026-03-05T12:00:08.000000")],
        "deviceId string, latitude double, longitude double, timestamp string",
    )
    msgs = telemetry.telemetry_messages(readings)
    assert msgs.where("msg_key is not null").count() == 0
    back = msgs.selectExpr(
        "msg_key", "cast(msg_value as binary) as msg_value", "topic", "0 as kafka_partition",
        "monotonically_increasing_id() as kafka_offset", "current_timestamp() as kafka_ts",
    )
    got = {tuple(r)[2:] for r in telemetry.read_telemetry(back).collect()}
    assert got == {
        ("o'brien", 0.1 + 0.2, -180.0, dt.datetime(2026, 3, 5, 12, 0, 7, 1)),
        ("é-unit", None, 1e-7, dt.datetime(2026, 3, 5, 12, 0, 8)),
    }
    for r in msgs.collect():
        keys = set(json.loads(r.msg_value))
        assert keys == {"deviceId", "latitude", "longitude", "timestamp"}

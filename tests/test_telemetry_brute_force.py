"""Telemetry parsing on random messages equals a direct Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from geopulse.sources import telemetry

MSG = "msg_key binary, msg_value binary, topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp"
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")

# Made-up message fields of every JSON kind.
_ANY = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-1000, 1000),
    st.floats(-200, 200, allow_nan=False).map(lambda x: round(x, 5)),
    st.sampled_from(["51.5", "-0.25", "n/a", "1e5", ".5", " 7", "x"]),
    st.lists(st.integers(0, 3), max_size=2),
)
_TIMES = st.one_of(
    st.sampled_from([
        "2026-03-05T12:00:07.179575", "2026-03-05 12:00:07", "2026-03-05T12:00:07.1", "n/a",
        "2026-02-30T00:00:00", "2026-03-05T12:00:07.1234567", "2026-03-08T02:30:00", "2026-03-05T12:00:07Z",
    ]),
    st.none(),
    st.integers(0, 5),
)


@st.composite
def messages(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "array", "truncated", "scalar"]))
    body = {}
    for key, values in (("deviceId", st.one_of(_ANY, st.sampled_from(["dev-1", " pad ", "é"]))), ("latitude", _ANY),
                        ("longitude", _ANY), ("timestamp", _TIMES)):
        if draw(st.booleans()) or key == "deviceId":
            body[key] = draw(values)
    text = json.dumps(body)
    if kind == "array":
        text = json.dumps([body])
    elif kind == "truncated":
        text = text[: max(1, len(text) // 2)]
    elif kind == "scalar":
        text = "42"
    return text.encode("utf-8")


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _DEC.fullmatch(v):
        return float(v)
    return None


def _timestamp(v):
    if not isinstance(v, str) or not _TS.fullmatch(v):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace(" ", "T"))
    except ValueError:
        return None


def expected(values):
    accepted, rejected = [], []
    for i, raw in enumerate(values):
        text = raw.decode("utf-8")
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            rejected.append((i, text))
            continue
        dev = obj.get("deviceId")
        accepted.append((i, dev if isinstance(dev, str) else None, _number(obj.get("latitude")),
                         _number(obj.get("longitude")), _timestamp(obj.get("timestamp"))))
    return accepted, rejected


@settings(max_examples=8, deadline=None)
@given(st.lists(messages(), min_size=20, max_size=60))
def test_parsing_matches_the_rules(spark, values):
    ts = dt.datetime(2026, 3, 5, 12)
    df = spark.createDataFrame([(None, v, "iot-events", 0, i, ts) for i, v in enumerate(values)], MSG)
    acc, rej = expected(values)
    rows = telemetry.read_telemetry(df).select("kafka_offset", *telemetry.READING_COLUMNS).collect()
    got = sorted((r.kafka_offset, r.device_id, r.latitude, r.longitude, r.event_timestamp) for r in rows)
    assert got == sorted(acc, key=lambda x: x[0])
    got_rej = sorted((r.kafka_offset, r.raw_value) for r in telemetry.telemetry_rejects(df).collect())
    assert got_rej == sorted(rej)

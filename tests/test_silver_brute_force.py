"""Silver on random envelopes equals a direct Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from geopulse.operators import silver
from tests.builders import bronze

EPOCH = dt.datetime(1970, 1, 1)
_MISSING = object()

# Made-up field values: micro- and millisecond epochs around 1970 and the
# 2026 daylight-saving change, coordinates as numbers or quoted numbers.
_US = st.one_of(
    st.integers(min_value=-5_000_000, max_value=5_000_000),
    st.integers(min_value=1_772_935_000_000_000, max_value=1_772_945_000_000_000),
)
_COORD = st.one_of(st.floats(min_value=-180, max_value=999, allow_nan=False).map(lambda x: round(x, 6)), st.just(12.5).map(str))
def _maybe(values):
    return st.one_of(st.just(_MISSING), st.none(), values)


@st.composite
def envelopes(draw):
    kind = draw(st.sampled_from(["row", "row", "row", "delete", "empty_after", "no_payload", "null"]))
    if kind == "null":
        return None
    if kind == "no_payload":
        return "{}"
    after = {}
    for key, values in (
        ("id", st.integers(min_value=1, max_value=10**6)),
        ("device_id", st.sampled_from(["dev-a", "", " pad ", "é"])),
        ("latitude", _COORD),
        ("longitude", _COORD),
        ("event_timestamp", _US),
        ("ingested_at", _US),
    ):
        v = draw(_maybe(values))
        if v is not _MISSING:
            after[key] = v
    op = draw(st.sampled_from(["c", "u", "r"]))
    if kind == "delete":
        after, op = None, "d"
    elif kind == "empty_after":
        after = {}
    payload = {"before": None, "after": after, "source": {"ts_ms": draw(st.integers(0, 2 * 10**12))}, "op": op,
               "ts_ms": draw(st.integers(0, 2 * 10**12))}
    return json.dumps({"payload": payload})


def _floor_s(us: int) -> int:
    return us // 1_000_000


def expected_silver(contents):
    out = []
    for c in contents:
        if c is None:
            continue
        p = json.loads(c).get("payload")
        after = None if p is None else p.get("after")
        if after is None:
            continue
        lat = None if after.get("latitude") is None else float(after["latitude"])
        lon = None if after.get("longitude") is None else float(after["longitude"])
        dev, evt, ing = after.get("device_id"), after.get("event_timestamp"), after.get("ingested_at")
        if dev is None or lat is None or lon is None or evt is None:
            continue
        lag = None if ing is None else _floor_s(ing) - _floor_s(evt)
        sev = "delayed" if lag is not None and lag > 30 else "on_time"
        out.append((
            after.get("id"), dev, lat, lon,
            EPOCH + dt.timedelta(microseconds=evt),
            None if ing is None else EPOCH + dt.timedelta(microseconds=ing),
            p.get("op"),
            EPOCH + dt.timedelta(milliseconds=p["source"]["ts_ms"]),
            EPOCH + dt.timedelta(milliseconds=p["ts_ms"]),
            lag, sev,
        ))
    return sorted(out, key=repr)


@settings(max_examples=8, deadline=None)
@given(st.lists(envelopes(), min_size=20, max_size=60))
def test_silver_matches_the_rules(spark, contents):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    got = sorted(map(tuple, silver.silver_events(bronze(spark, contents)).collect()), key=repr)
    assert got == expected_silver(contents)

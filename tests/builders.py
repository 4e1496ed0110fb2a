"""Small hand-built inputs for edge-case tests.

All device ids, coordinates and envelopes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

BRONZE_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, create_time timestamp, record_key string, record_content string"
EPOCH = dt.datetime(1970, 1, 1)


def us(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def envelope(
    id_=1,
    device="dev-a",
    lat=1.0,
    lon=2.0,
    evt: dt.datetime | None = dt.datetime(2026, 3, 5, 0, 0, 0),
    ing: dt.datetime | None = dt.datetime(2026, 3, 5, 0, 0, 1),
    op="c",
    after_override=None,
    drop_keys=(),
    src_ms=1_772_668_800_000,
    ts_ms=1_772_668_800_100,
) -> str:
    after = {
        "id": id_,
        "device_id": device,
        "latitude": lat,
        "longitude": lon,
        "event_timestamp": us(evt) if evt is not None else None,
        "ingested_at": us(ing) if ing is not None else None,
    }
    for k in drop_keys:
        after.pop(k, None)
    if after_override is not None:
        after = after_override
    if op == "d":
        after = None
    return json.dumps({"payload": {"before": None, "after": after, "source": {"ts_ms": src_ms}, "op": op, "ts_ms": ts_ms}})


def bronze(spark: SparkSession, contents: list[str | None]) -> DataFrame:
    rows = [
        ("cdc.public.iot_events", 0, i, dt.datetime(2026, 3, 5), json.dumps({"id": i}), c)
        for i, c in enumerate(contents)
    ]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)

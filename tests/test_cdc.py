"""Change capture and the replica: applying the changes to the old snapshot gives the new one."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from geopulse.operators import cdc, silver
from geopulse.plans import ingest
from geopulse.sources.warehouse import Warehouse
from tests.builders import bronze
from tests.conftest import data_dir

ROW = "id long, device_id string, latitude decimal(9,6), longitude decimal(9,6), event_timestamp timestamp_ntz, ingested_at timestamp_ntz"
T = dt.datetime(2026, 3, 20, 10, 0, 0, 123456)
CAPTURED = dt.datetime(2026, 3, 29)


def _rows(spark, rows):
    return spark.createDataFrame(rows, ROW)


def test_ops_and_envelopes(spark):
    from decimal import Decimal as D

    old = _rows(spark, [(1, "a", D("1.5"), D("2"), T, T), (2, "b", D("1"), D("1"), T, None), (3, None, None, None, None, None)])
    new = _rows(spark, [(1, "a", D("2.0"), D("2"), T, T), (2, "b", D("1"), D("1"), T, None), (3, None, None, None, None, None), (4, "d", D("0.1"), D("0.2"), T, T)])
    # Made-up snapshots: id 1 moved, 2 and 3 unchanged (NULL equals NULL), 4 new; 5 deleted below.
    old = old.unionByName(_rows(spark, [(5, "e", D("3"), D("3"), T, T)]))
    changes = {r.id: r for r in cdc.capture_changes(old, new, CAPTURED).collect()}
    assert {k: v.op for k, v in changes.items()} == {1: "u", 4: "c", 5: "d"}
    u = changes[1]
    assert u.after_latitude == 2.0 and u.after_event_timestamp == (T - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    env = json.loads(u.record_content)["payload"]
    assert env["op"] == "u" and env["after"]["latitude"] == 2.0 and env["source"]["ts_ms"] == u.source_ts_ms
    assert env["ts_ms"] >= env["source"]["ts_ms"] and "before" in env
    d = json.loads(changes[5].record_content)["payload"]
    assert d["after"] is None and changes[5].after_device_id is None


def test_changes_round_trip_through_silver(spark):
    from decimal import Decimal as D

    new = _rows(spark, [(9, "x", D("1.25"), D("-2.5"), T, T + dt.timedelta(seconds=40))])
    changes = cdc.initial_snapshot(new, CAPTURED)
    b = bronze(spark, [r.record_content for r in changes.collect()])
    (row,) = silver.silver_events(b).collect()
    assert (row.event_id, row.latitude, row.longitude, row.event_timestamp, row.cdc_operation) == (9, 1.25, -2.5, T, "r")
    assert row.data_quality_severity == "delayed"


def test_applying_changes_to_old_gives_new(spark):
    tables = data_dir("sf0.01")
    old, new = ingest.operational_snapshots(spark, tables)
    changes = cdc.capture_changes(old, new, CAPTURED)
    records = cdc.change_records(changes).select(
        "msg_key", "msg_value", "topic", F.lit(0).alias("kafka_partition"), F.col("msg_key").alias("_k")
    )
    # Old snapshot as replica state, captured before the changes.
    old_state = cdc.capture_changes(None, old, CAPTURED - dt.timedelta(days=7))
    state = cdc.apply_changes(
        cdc.latest_per_id(cdc.decode_changes(cdc.change_records(old_state))), cdc.decode_changes(records)
    )
    applied = cdc.visible_replica(state).select("id", "device_id", "latitude", "longitude", "event_timestamp", "ingested_at")
    expected = new.select(
        "id", "device_id", F.col("latitude").cast("double"), F.col("longitude").cast("double"), "event_timestamp", "ingested_at"
    )
    assert applied.exceptAll(expected).count() == 0 and expected.exceptAll(applied).count() == 0


def test_replica_is_idempotent_under_replay(spark):
    tables = data_dir("sf0.01")
    wh = Warehouse.fresh(spark, "replica-test")
    records = spark.read.parquet(f"{tables}/cdc_topic.parquet")
    first = ingest.apply_to_replica(wh, records).collect()
    again = ingest.apply_to_replica(wh, records).collect()
    assert sorted(first) == sorted(again)
    # Replaying only an older slice changes nothing either.
    part = ingest.apply_to_replica(wh, records.where("kafka_partition = 0")).collect()
    assert sorted(part) == sorted(first)


_IDS = st.integers(min_value=1, max_value=40)
_ROW = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.sampled_from([Decimal("1.5"), Decimal("2.000001"), None]),
    st.sampled_from([Decimal("-3"), None]),
    st.sampled_from([T, None]),
    st.sampled_from([T, T + dt.timedelta(microseconds=1), None]),
)


@settings(max_examples=5, deadline=None)
@given(st.dictionaries(_IDS, _ROW, max_size=25), st.dictionaries(_IDS, _ROW, max_size=25))
def test_ops_match_a_brute_force_diff(spark, old_rows, new_rows):
    # Made-up snapshots: ids, devices and coordinates are random test values.
    old = _rows(spark, [(k, *v) for k, v in old_rows.items()])
    new = _rows(spark, [(k, *v) for k, v in new_rows.items()])
    expected = {}
    for k in set(old_rows) | set(new_rows):
        if k not in old_rows:
            expected[k] = "c"
        elif k not in new_rows:
            expected[k] = "d"
        elif old_rows[k] != new_rows[k]:
            expected[k] = "u"
    got = {r.id: r.op for r in cdc.capture_changes(old, new, CAPTURED).collect()}
    assert got == expected

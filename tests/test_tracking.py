"""Row history, trips, map tiles, message fields and positions: against DuckDB, brute force and their own laws."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from geopulse.operators import cdc, history, inventory, positions, tiles, trips
from geopulse.plans import ingest, tracking
from geopulse.sources import telemetry
from geopulse.sources.warehouse import Warehouse
from geopulse.streaming import jobs
from geopulse.streaming.sources import folder_stream
from tests.builders import BRONZE_SCHEMA, envelope
from tests.compare import duck, same_rows
from tests.conftest import data_dir

CASES = {
    "reading_history": (tracking.reading_history, tracking.READING_HISTORY_SQL),
    "device_trips": (tracking.device_trips, tracking.DEVICE_TRIPS_SQL),
    "activity_map_tiles": (tracking.activity_map_tiles, tracking.ACTIVITY_MAP_TILES_SQL),
    "telemetry_field_inventory": (tracking.telemetry_field_inventory, tracking.TELEMETRY_FIELD_INVENTORY_SQL),
    "last_known_positions": (jobs.last_known_positions, jobs.LAST_KNOWN_POSITIONS_SQL),
}
DAY = dt.datetime(2026, 3, 5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, folder):
    job, statement = CASES[name]
    actual = [tuple(row) for row in job(spark, data_dir(folder)).collect()]
    assert same_rows(actual, duck(data_dir(folder), statement)) is None


def _change(key: int, captured: int, **fields) -> tuple:
    content = envelope(id_=key, src_ms=captured, ts_ms=captured + 1, **fields)
    return ("cdc.public.iot_events", 0, captured, DAY, json.dumps({"id": key}), content)


def test_versions_end_where_the_next_change_begins(spark):
    insert, update, delete = _change(1, 1000, op="c"), _change(1, 2000, op="u", lat=None), _change(1, 3000, op="d")
    back = _change(1, 4000, op="c", device=None)
    no_time = ("cdc.public.iot_events", 0, 9, DAY, '{"id": 1}', '{"payload": {"after": {"id": 1}}}')
    rows = [insert, update, insert, delete, back, update, no_time, (*insert[:5], None)]
    found = history.reading_versions(spark.createDataFrame(rows, BRONZE_SCHEMA)).orderBy("version").collect()
    at = lambda seconds: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)
    assert [(r.version, r.op, r.valid_from, r.valid_to) for r in found] == [(1, "c", at(1), at(2)), (2, "u", at(2), at(3)), (3, "c", at(4), None)]
    assert found[1].latitude is None and found[2].device_id is None
    assert history.reading_versions(spark.createDataFrame([], BRONZE_SCHEMA)).count() == 0


def test_history_gives_the_table_as_of_an_instant(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/raw_iot_events.parquet")
    instant = dt.datetime(2026, 3, 14, 9, 30)
    then = (instant - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
    records = cdc.decode_changes(bronze.select(F.col("record_key").alias("msg_key"), F.col("record_content").alias("msg_value")))
    expected = cdc.visible_replica(cdc.latest_per_id(records.where(F.col("source_ts_ms") <= then)))
    columns = ["id", *history.IMAGE_COLUMNS]
    got = history.as_of(history.reading_versions(bronze), instant)
    assert got.count() == got.select("id").distinct().count() > 100
    assert same_rows([tuple(r) for r in got.select(*columns).collect()], [tuple(r) for r in expected.select(*columns).collect()]) is None


def test_trips_match_a_walk_over_ordered_readings(spark):
    # Made-up readings; one device sends most of them, and some gaps are exactly six hours.
    rng = random.Random(3)
    rows, at = [], {name: DAY for name in ("busy", "Busy", "")}
    for number in range(1500):
        device = rng.choice(["busy"] * 8 + ["Busy", ""])
        at[device] += rng.choice([dt.timedelta(0), dt.timedelta(minutes=50), dt.timedelta(hours=6), dt.timedelta(hours=6, microseconds=1), dt.timedelta(days=2)])
        rows.append((number, device, rng.uniform(-90, 90), rng.uniform(-180, 180), at[device]))
    rows += [(9001, None, 1.0, 1.0, DAY), (9002, "busy", None, 1.0, DAY), (9003, "busy", 1.0, 1.0, None)]

    def km(a, b):
        north, east = math.radians(b[2] - a[2]) / 2, math.radians(b[3] - a[3]) / 2
        h = math.sin(north) ** 2 + math.cos(math.radians(a[2])) * math.cos(math.radians(b[2])) * math.sin(east) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))

    expected = []
    for device in at:
        mine = sorted((r for r in rows[:1500] if r[1] == device), key=lambda r: (r[4], r[0]))
        walks = [[mine[0]]]
        for before, reading in zip(mine, mine[1:]):
            walks.append([reading]) if reading[4] - before[4] > dt.timedelta(hours=6) else walks[-1].append(reading)
        expected += [(device, w[0][4], w[-1][4], len(w), w[0][2], w[0][3], w[-1][2], w[-1][3], sum(map(km, w, w[1:]))) for w in walks]
    readings = spark.createDataFrame(rows, "id bigint, device_id string, latitude double, longitude double, event_timestamp timestamp_ntz")
    shuffled = readings.orderBy(F.rand(1))
    assert same_rows([tuple(r) for r in trips.device_trips(shuffled).collect()], expected, tol=1e-6) is None
    assert trips.device_trips(readings.limit(0)).count() == 0


def test_tiles_add_up_at_every_zoom(spark):
    rows = [("a", 0.1, 0.1), ("a", 0.1, 0.1), ("b", 0.1, 0.1), ("a", 85.0, -180.0), ("a", 86.0, 0.0), ("a", 0.0, 180.0), ("b", -85.0, 179.9)]
    found = tiles.activity_map_tiles(spark.createDataFrame(rows, "device_id string, latitude double, longitude double")).collect()
    assert {zoom: sum(r.readings for r in found if r.zoom == zoom) for zoom in tiles.ZOOMS} == dict.fromkeys(tiles.ZOOMS, 5)
    world = next(r for r in found if r.zoom == 0)
    assert (world.tile_x, world.tile_y, world.devices) == (0, 0, 2)
    assert {(r.tile_x, r.tile_y) for r in found if r.zoom == 4} == {(8, 7), (0, 0), (15, 15)}


def test_field_inventory_names_kinds_and_missing_fields(spark):
    # Made-up messages with fields that no device sends.
    texts = [
        '{"deviceId": "x", "latitude": 1, "longitude": "2", "timestamp": null, "a.b": [1], "ok": true}',
        '{"deviceId": "x", "latitude": 1.5, "longitude": {"n": 1}, "DeviceId": 7}',
        "[1]",
        "not json",
        "{}",
    ]
    messages = spark.createDataFrame([(t.encode(), DAY + dt.timedelta(hours=i)) for i, t in enumerate(texts)], "msg_value binary, kafka_ts timestamp")
    found = {(r.field, r.kind): r.messages for r in inventory.telemetry_field_inventory(messages).collect()}
    assert found == {
        ("deviceId", "string"): 2, ("deviceId", "absent"): 1, ("latitude", "number"): 2, ("latitude", "absent"): 1,
        ("longitude", "string"): 1, ("longitude", "object"): 1, ("longitude", "absent"): 1,
        ("timestamp", "null"): 1, ("timestamp", "absent"): 2, ("a.b", "array"): 1, ("ok", "boolean"): 1, ("DeviceId", "number"): 1,
    }


def test_positions_do_not_depend_on_order_batches_or_restarts(spark, sf001, scratch_dir):
    messages = spark.read.parquet(f"{sf001}/iot_messages.parquet")
    accepted, _ = telemetry.split_messages(messages)
    expected = [tuple(r) for r in positions.positions(positions.latest_readings(accepted)).collect()]
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    for newest_first, part in enumerate(reversed(messages.randomSplit([1.0, 1.0, 1.0], seed=5))):
        part.orderBy(F.desc("kafka_ts")).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
        # The last start has a new checkpoint, so it reads every message again.
        checkpoint = f"{scratch_dir}/checkpoint-{newest_first // 2}"
        stream = folder_stream(spark, f"{scratch_dir}/topic", messages.schema, 1)
        jobs.stream_positions(stream, wh, checkpoint, available_now=True).awaitTermination()
    assert same_rows([tuple(r) for r in positions.positions(jobs.positions_table(wh).read()).collect()], expected) is None


def test_an_unfinished_version_of_the_position_table_is_ignored(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    table = jobs.positions_table(wh)
    assert table.read().count() == 0
    row = spark.createDataFrame([("a", DAY, DAY, 0, 1, 1.0, 2.0)], table.schema)
    table.replace(row)
    table.replace(table.read().union(row.withColumn("device_id", F.lit("b"))))
    # The next version's folder is half written when its writer dies.
    wh.overwrite(row.limit(0), jobs.FLEET, f"{jobs.POSITIONS_TABLE}_0")
    assert {r.device_id for r in table.read().collect()} == {"a", "b"}
    table.replace(table.read())
    assert table.read().count() == 2


def test_empty_topics_give_empty_tables(spark, scratch_dir):
    records = spark.read.parquet(f"{data_dir('sf0.001')}/cdc_topic.parquet").limit(0)
    assert ingest.apply_to_replica(Warehouse(spark, scratch_dir), records).count() == 0

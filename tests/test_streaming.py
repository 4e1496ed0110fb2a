"""Streams equal batch: after every micro-batch, across restarts, with late rows and replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.operators import gold, silver
from geopulse.plans import ingest, layers
from geopulse.sources import bronze as bronze_io
from geopulse.sources.warehouse import Warehouse
from geopulse.streaming import jobs
from geopulse.streaming.sources import folder_stream
from tests.builders import bronze, envelope
from tests.conftest import data_dir


def _chunks(spark, table: str, order_col: str, n: int):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{table}.parquet"))
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(order_col, "kafka_partition", "kafka_offset")))
    return df.schema, [ranked.where(F.col("_chunk") == i + 1).drop("_chunk") for i in range(n)]


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_layers_stream_equals_rebuild_after_each_batch_and_restart(spark, scratch_dir):
    schema, chunks = _chunks(spark, "raw_iot_events", "create_time", 4)
    src = os.path.join(scratch_dir, "bronze-src")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    consumed = None
    query = None
    for i, chunk in enumerate(chunks):
        chunk.write.mode("append").parquet(src)
        if query is None:
            query = jobs.refresh_layers(folder_stream(spark, src, schema), wh, trigger="1 second")
        query.processAllAvailable()
        consumed = chunk if consumed is None else consumed.unionByName(chunk)
        expected_silver = silver.silver_events(consumed)
        assert _same(layers.stored_silver(wh), expected_silver), f"silver after batch {i}"
        assert _same(layers.stored_gold(wh), gold.daily_device_metrics(expected_silver)), f"gold after batch {i}"
        if i == 1:
            query.stop()
            query = None  # restart from the checkpoint with the next chunk
    query.stop()


def test_late_reading_updates_its_old_day(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    day = dt.datetime(2026, 3, 3, 10)
    first = bronze(spark, [envelope(id_=1, device="late-dev", evt=day, ing=day)])
    layers.refresh_all(wh, first)
    # Made-up reading of the same day, arriving a week later.
    late = bronze(spark, [envelope(id_=2, device="late-dev", evt=day, ing=day + dt.timedelta(days=7))])
    touched = layers.merge_new_bronze(wh, late, "late-1").collect()
    assert len(touched) == 1 and touched[0].reading_count == 2 and touched[0].delayed_readings == 1
    again = layers.merge_new_bronze(wh, late, "late-1").collect()
    assert again == touched  # replaying the same load changes nothing


def test_bronze_stream_is_exactly_once_across_restarts(spark, scratch_dir):
    schema, chunks = _chunks(spark, "cdc_topic", "kafka_ts", 3)
    src = os.path.join(scratch_dir, "topic")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    for chunk in chunks:
        chunk.write.mode("append").parquet(src)
        q = jobs.stream_bronze(folder_stream(spark, src, schema, max_files_per_trigger=1), wh, available_now=True)
        q.awaitTermination()
    expected = bronze_io.bronze_rows(spark.read.parquet(os.path.join(data_dir("sf0.01"), "cdc_topic.parquet")))
    assert _same(bronze_io.read_bronze(wh), expected)


def test_silver_replay_of_a_load_changes_nothing(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    b = spark.read.parquet(os.path.join(data_dir("sf0.01"), "raw_iot_events.parquet"))
    rows = silver.silver_events(b)
    layers.store_silver(wh, rows, "stream-000000000001", replace=False)
    layers.store_silver(wh, rows, "stream-000000000001", replace=False)
    assert layers.stored_silver(wh).count() == rows.count()


def test_telemetry_stream_lands_every_accepted_message(spark, scratch_dir):
    schema, chunks = _chunks(spark, "iot_messages", "kafka_ts", 2)
    src = os.path.join(scratch_dir, "messages")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    for chunk in chunks:
        chunk.write.mode("append").parquet(src)
        q = jobs.stream_operational(folder_stream(spark, src, schema), wh, available_now=True)
        q.awaitTermination()
    table = ingest.read_operational(wh)
    accepted = ingest.read_telemetry(spark, data_dir("sf0.01"))
    assert table.count() == accepted.count() == table.select("id").distinct().count()
    assert table.where(F.col("ingested_at").isNull()).count() == 0
    assert _same(table.select(*[c for c in ("device_id", "latitude", "longitude", "event_timestamp")]),
                 accepted.select("device_id", "latitude", "longitude", "event_timestamp"))


def test_replayed_batches_leave_gold_right(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    b = spark.read.parquet(os.path.join(data_dir("sf0.01"), "raw_iot_events.parquet"))
    first, second = b.randomSplit([0.5, 0.5], seed=7)
    for i, part in enumerate((first, second)):
        written = layers.store_silver(wh, silver.silver_events(part), f"stream-{i:012d}", replace=False)
        layers.advance_gold(wh, written)
    # The second batch again, as after a failure before its commit.
    written = layers.store_silver(wh, silver.silver_events(second), "stream-000000000001", replace=False)
    layers.advance_gold(wh, written)
    expected = gold.daily_device_metrics(silver.silver_events(b))
    got = layers.stored_gold(wh)
    key = ["device_id", "event_date"]
    exact = [c for c in gold.GOLD_COLUMNS if c not in ("avg_latitude", "avg_longitude")]
    assert _same(got.select(*exact), expected.select(*exact))
    diff = got.alias("g").join(expected.alias("e"), key).where(
        (F.abs(F.col("g.avg_latitude") - F.col("e.avg_latitude")) > 1.01e-6)
        | (F.abs(F.col("g.avg_longitude") - F.col("e.avg_longitude")) > 1.01e-6)
    )
    assert diff.count() == 0

"""Stored layers stay equal to a rebuild however jobs are combined, and inputs keep their exact values."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from geopulse.operators import silver
from geopulse.plans import layers
from geopulse.sources import export, telemetry
from geopulse.sources.warehouse import Warehouse
from geopulse.streaming import jobs
from geopulse.streaming.sources import folder_stream, table_stream
from tests.builders import bronze, envelope


def _readings(wh: Warehouse) -> int:
    return layers.stored_gold(wh).agg(F.sum("reading_count")).first()[0]


def test_streams_continue_refreshed_layers_under_any_checkpoint(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    layers.refresh_all(wh, bronze(spark, [envelope(i) for i in range(5)]))
    source = os.path.join(scratch_dir, "src")
    for step, ids in enumerate(((5,), (6, 7), (8,))):
        folder = f"{source}-{step}"
        bronze(spark, [envelope(i) for i in ids]).write.parquet(folder)
        schema = spark.read.parquet(folder).schema
        jobs.refresh_layers(folder_stream(spark, folder, schema), wh, f"{folder}-checkpoint", available_now=True).awaitTermination()
    assert layers.stored_silver(wh).count() == _readings(wh) == 9


def test_a_first_batch_of_deletes_gives_empty_layers(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    source = os.path.join(scratch_dir, "src")
    bronze(spark, [envelope(1, op="d")]).write.parquet(source)
    stream = folder_stream(spark, source, spark.read.parquet(source).schema)
    jobs.refresh_layers(stream, wh, available_now=True).awaitTermination()
    assert layers.stored_silver(wh).count() == layers.stored_gold(wh).count() == 0


def test_a_day_without_readings_leaves_gold_and_other_days_are_not_read(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    first, second = dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 6)
    rows = bronze(spark, [envelope(1, evt=first, ing=first), envelope(2, evt=second, ing=second)])
    layers.refresh_all(wh, rows)
    layers.store_silver(wh, silver.silver_events(rows).where(F.to_date("event_timestamp") == F.lit(second.date())))
    days = spark.createDataFrame([(first.date(),)], "event_date date")
    layers.refresh_gold_dates(wh, days)
    assert [r.event_date for r in layers.stored_gold(wh).collect()] == [second.date()]
    read = layers.stored_silver_of(wh, spark.createDataFrame([(second.date(),)], "event_date date"))
    assert "PartitionFilters: [isnotnull(event_date" in read._jdf.queryExecution().executedPlan().toString()


def test_table_streams_read_files_and_folders(spark, scratch_dir):
    spark.range(10).repartition(3).write.parquet(os.path.join(scratch_dir, "many.parquet"))
    part = next(f for f in os.listdir(os.path.join(scratch_dir, "many.parquet")) if f.endswith(".parquet"))
    os.link(os.path.join(scratch_dir, "many.parquet", part), os.path.join(scratch_dir, "one.parquet"))
    for name in ("many", "one"):
        seen: list[int] = []
        stream = table_stream(spark, scratch_dir, name).writeStream.foreachBatch(lambda batch, _, seen=seen: seen.append(batch.count()))
        stream.option("checkpointLocation", os.path.join(scratch_dir, f"{name}-checkpoint")).trigger(availableNow=True).start().awaitTermination()
        assert sum(seen) == spark.read.parquet(os.path.join(scratch_dir, f"{name}.parquet")).count()


def test_only_exactly_one_object_is_telemetry(spark):
    texts = ['{"deviceId":"a"}', '{"deviceId":"a"} trailing', '{"deviceId":"a"},{"deviceId":"b"}', '{"deviceId":"a"}{}', ' {"deviceId":"b"} \n', "[1]", '{"a":1}],["x', ""]
    messages = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(texts)], "kafka_partition int, kafka_offset bigint, msg_value binary")
    messages = messages.withColumn("kafka_ts", F.current_timestamp())
    assert {r.kafka_offset for r in telemetry.read_telemetry(messages).collect()} == {0, 4}
    assert {r.kafka_offset for r in telemetry.telemetry_rejects(messages).collect()} == {1, 2, 3, 5, 6, 7}


def test_exported_times_ignore_the_session_zone(spark):
    skipped = spark.sql("select timestamp_ntz'2026-03-08 02:30:00.1239' as at union all select timestamp_ntz'2026-03-08 02:30:00'")
    assert {r.at for r in export.as_text(skipped, export.SPACE_MILLIS).collect()} == {"2026-03-08 02:30:00.123", "2026-03-08 02:30:00.000"}

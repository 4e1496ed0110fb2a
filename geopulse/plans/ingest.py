"""Ingest jobs: telemetry topic -> operational table -> change topic -> Bronze.

The operational table and the topics are external systems in production
(PostgreSQL, Kafka). Here each has a Spark reader and writer: the topics can
be Kafka or a folder of records with the same columns, the operational table
JDBC or a Parquet folder. The jobs below read the given input tables as those
systems' contents.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions.time import epoch_micros, ntz_literal
from geopulse.operators import cdc, gold, silver
from geopulse.plans.layers import store_gold, store_silver, stored_silver
from geopulse.sources import bronze as bronze_io
from geopulse.sources import telemetry
from geopulse.sources.warehouse import Warehouse, ensure_checkpoint_dir, source_table

MESSAGES_SOURCE = "iot_messages"
CHANGES_SOURCE = "cdc_topic"
ROWS_SOURCE = "iot_event_rows"

OPERATIONAL = "operational"
OPERATIONAL_TABLE = "iot_events"
ID_RANGES_TABLE = "iot_events_id_ranges"
QUARANTINE = "quarantine"
MESSAGE_REJECTS_TABLE = "iot_messages_rejects"
REPLICA = "replica"
REPLICA_TABLE = "iot_events"
CHANGE_FOLDER = "topics"
ID_BLOCK = "id_block"
# Ids per replica block: 2**20. A merge reads and rewrites only the blocks it touches.
ID_BLOCK_BITS = 20

OPERATIONAL_COLUMNS = ("id", "device_id", "latitude", "longitude", "event_timestamp", "ingested_at")

# The two snapshot times held by the operational-table extract.
OLD_SNAPSHOT = dt.datetime(2026, 3, 22)
NEW_SNAPSHOT = dt.datetime(2026, 3, 29)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The telemetry topic's records."""
    return source_table(spark, tables_dir, MESSAGES_SOURCE)


def change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change topic's records."""
    return source_table(spark, tables_dir, CHANGES_SOURCE)


def read_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted telemetry messages as typed readings, keyed by partition and offset."""
    return telemetry.read_telemetry(messages(spark, tables_dir))


def telemetry_rejects(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the messages that are not JSON objects to the quarantine; return them."""
    wh = warehouse or Warehouse.fresh(spark, "quarantine")
    path = f"{wh.path(QUARANTINE, MESSAGE_REJECTS_TABLE)}/load_id=batch-{uuid.uuid4().hex}"
    telemetry.telemetry_rejects(messages(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def next_operational_id(wh: Warehouse) -> int:
    """First id that no load of the operational table has reserved or used."""
    if wh.exists(OPERATIONAL, ID_RANGES_TABLE):
        last = wh.read(OPERATIONAL, ID_RANGES_TABLE).agg(F.max("last_id"))
    elif wh.exists(OPERATIONAL, OPERATIONAL_TABLE):
        last = read_operational(wh).agg(F.max("id"))
    else:
        return 0
    (last_id,) = last.first()
    return 0 if last_id is None else last_id + 1


def reserve_ids(wh: Warehouse, msgs: DataFrame, load_id: str) -> DataFrame:
    """For each topic partition of a load, the number that turns its offsets into row ids.

    The ids follow those of all earlier loads. They are stored before any row
    is written, so a retry of the load gives every message the same id again.
    Loads of one table must reserve their ids one after another.
    """
    name = f"{ID_RANGES_TABLE}/load_id={load_id}"
    if not wh.exists(OPERATIONAL, name):
        offsets = msgs.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"))
        # One row for each topic partition, so a single task can number them.
        earlier = Window.orderBy("kafka_partition").rowsBetween(Window.unboundedPreceding, -1)
        used = F.coalesce(F.sum(F.col("high") - F.col("low") + 1).over(earlier), F.lit(0))
        shift = F.lit(next_operational_id(wh)) + used - F.col("low")
        ranges = offsets.select("kafka_partition", shift.cast("bigint").alias("shift"), (shift + F.col("high")).cast("bigint").alias("last_id"))
        ranges.write.mode("overwrite").parquet(wh.path(OPERATIONAL, name))
    return msgs.sparkSession.read.parquet(wh.path(OPERATIONAL, name)).select("kafka_partition", "shift")


def operational_rows(accepted: DataFrame, ids: DataFrame, landed_at: dt.datetime) -> DataFrame:
    """Accepted readings as operational-table rows with a row id and landing time."""
    return accepted.join(ids, "kafka_partition", "left").select(
        (F.col("kafka_offset") + F.col("shift")).alias("id"),
        *telemetry.READING_COLUMNS,
        ntz_literal(landed_at).alias("ingested_at"),
    )


def load_operational(wh: Warehouse, msgs: DataFrame, load_id: str, landed_at: dt.datetime) -> tuple[str, str]:
    """Append accepted messages to the operational table and rejects to the quarantine.

    Both go to folders named by ``load_id``; writing the same load again
    replaces it, so a retried load never duplicates rows.
    """
    accepted, rejected = telemetry.split_messages(msgs)
    rows_path = f"{wh.path(OPERATIONAL, OPERATIONAL_TABLE)}/load_id={load_id}"
    rej_path = f"{wh.path(QUARANTINE, MESSAGE_REJECTS_TABLE)}/load_id={load_id}"
    operational_rows(accepted, reserve_ids(wh, msgs, load_id), landed_at).write.mode("overwrite").parquet(rows_path)
    rejected.write.mode("overwrite").parquet(rej_path)
    return rows_path, rej_path


def _id_block(id_col):
    return F.shiftright(id_col, ID_BLOCK_BITS)


def read_operational(wh: Warehouse) -> DataFrame:
    """The operational table, over every load."""
    return wh.spark.read.parquet(wh.path(OPERATIONAL, OPERATIONAL_TABLE)).select(*OPERATIONAL_COLUMNS)


def write_jdbc(
    rows: DataFrame, url: str, table: str, ingested_at: dt.datetime | None = None, properties: dict | None = None
) -> None:
    """Append readings to the operational table over JDBC, stamping their arrival time.

    ``ingested_at`` defaults to the current UTC time; rows that already carry
    one keep it. Without an ``id`` column the database's default assigns it.
    JDBC appends are at-least-once under task retry.
    """
    stamp = ntz_literal(ingested_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    if "ingested_at" in rows.columns:
        rows = rows.withColumn("ingested_at", F.coalesce(F.col("ingested_at"), stamp))
    else:
        rows = rows.withColumn("ingested_at", stamp)
    rows.write.mode("append").jdbc(url, table, properties=properties or {})


def operational_batch_load(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Backfill the operational table from a dump of the telemetry topic; return the appended rows."""
    wh = warehouse or Warehouse.fresh(spark, "operational")
    landed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows_path, _ = load_operational(wh, messages(spark, tables_dir), f"batch-{uuid.uuid4().hex}", landed_at)
    return spark.read.parquet(rows_path).select(*OPERATIONAL_COLUMNS)


def bronze_ingest(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append every change record to Bronze, untouched; return the appended rows."""
    wh = warehouse or Warehouse.fresh(spark, "bronze")
    return bronze_io.ingest_bronze(wh, change_records(spark, tables_dir))


def operational_snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The older and the newer snapshot of the operational-table extract."""
    rows = source_table(spark, tables_dir, ROWS_SOURCE)
    return cdc.snapshot(rows, OLD_SNAPSHOT), cdc.snapshot(rows, NEW_SNAPSHOT)


def _write_changes(wh: Warehouse, changes: DataFrame, name: str) -> DataFrame:
    """Write change rows (and thereby their envelopes) to a folder standing in for the change topic."""
    path = wh.path(CHANGE_FOLDER, name)
    changes.write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def capture_changes(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Diff the two operational snapshots by id into change envelopes."""
    wh = warehouse or Warehouse.fresh(spark, "capture")
    old, new = operational_snapshots(spark, tables_dir)
    return _write_changes(wh, cdc.capture_changes(old, new, NEW_SNAPSHOT), "cdc_public_iot_events")


def initial_snapshot_capture(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Snapshot envelopes for every row of the newest operational snapshot."""
    wh = warehouse or Warehouse.fresh(spark, "snapshot")
    _, new = operational_snapshots(spark, tables_dir)
    return _write_changes(wh, cdc.initial_snapshot(new, NEW_SNAPSHOT), "cdc_public_iot_events_snapshot")


def apply_to_replica(wh: Warehouse, records: DataFrame) -> DataFrame:
    """Merge change records into the stored replica state; return the visible replica.

    The state is partitioned by id block (ids >> ``ID_BLOCK_BITS``). A merge
    reads and rewrites only the blocks its changes touch, so new inserts, which
    carry the newest ids, rewrite the newest blocks and leave the rest of the
    table alone. The merged blocks are checkpointed before they replace the
    stored ones, so the write never reads the folder it overwrites.
    """
    changes = cdc.latest_per_id(cdc.decode_changes(records)).withColumn(ID_BLOCK, _id_block(F.col("id"))).checkpoint()
    if wh.exists(REPLICA, REPLICA_TABLE):
        blocks = changes.select(ID_BLOCK).distinct()
        old = wh.read(REPLICA, REPLICA_TABLE).join(blocks, ID_BLOCK, "left_semi")
        merged = cdc.apply_changes(old, changes).withColumn(ID_BLOCK, _id_block(F.col("id")))
        merged = merged.checkpoint()
    else:
        merged = changes
    wh.overwrite_partitions(merged.hint("rebalance", ID_BLOCK), REPLICA, REPLICA_TABLE, (ID_BLOCK,))
    return cdc.visible_replica(wh.read(REPLICA, REPLICA_TABLE, merged.schema))


def replica_apply_changes(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fold the whole change topic into a current-state replica of the operational table."""
    ensure_checkpoint_dir(spark)
    wh = warehouse or Warehouse.fresh(spark, "replica")
    return apply_to_replica(wh, change_records(spark, tables_dir))


def insert_records(rows: DataFrame) -> DataFrame:
    """Operational rows as insert (``c``) change records, captured at their landing time.

    ``rows`` carries the operational columns plus the broker coordinates
    (``kafka_partition``, ``kafka_offset``, ``kafka_ts``) that the records keep.
    """
    ing_us = epoch_micros(F.col("ingested_at"))
    ing_ms = F.floor(ing_us / F.lit(1000)).cast("long")
    after = F.struct(
        F.col("id").alias("id"),
        F.col("device_id").alias("device_id"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
        epoch_micros(F.col("event_timestamp")).alias("event_timestamp"),
        ing_us.alias("ingested_at"),
    )
    payload = F.struct(
        F.lit(None).cast("string").alias("before"),
        after.alias("after"),
        F.struct(ing_ms.alias("ts_ms")).alias("source"),
        F.lit("c").alias("op"),
        ing_ms.alias("ts_ms"),
    )
    return rows.select(
        F.to_json(F.struct(F.col("id").alias("id"))).alias("msg_key"),
        F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"}).alias("msg_value"),
        F.lit(bronze_io.CHANGE_TOPIC).alias("topic"),
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
    )


def messages_to_gold(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Telemetry messages all the way to Gold, when the topic feeds the warehouse directly.

    Without an operational database in between, the broker's arrival time is
    the landing time: each accepted reading becomes an insert envelope with
    ``ingested_at`` = broker time (UTC, zone-less), lands in Bronze, and Silver
    and Gold are built from it exactly as from any other Bronze rows.
    """
    wh = warehouse or Warehouse.fresh(spark, "messages")
    accepted, _ = telemetry.split_messages(messages(spark, tables_dir))
    rows = accepted.select(
        telemetry.message_row_id(F.col("kafka_partition"), F.col("kafka_offset")).alias("id"),
        *telemetry.READING_COLUMNS,
        telemetry.broker_time_as_landing(F.col("kafka_ts")).alias("ingested_at"),
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
    )
    landed = bronze_io.ingest_bronze(wh, insert_records(rows))
    store_silver(wh, silver.silver_events(landed))
    return store_gold(wh, gold.daily_device_metrics(stored_silver(wh)))


def replica_gold(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Gold over the current-state replica: corrected readings replace their first image.

    The change log counts an insert and its later correction as two readings;
    the replica keeps only the latest image of each row and drops deleted
    rows, so this Gold counts each operational row once, where it is now.
    """
    current = replica_apply_changes(spark, tables_dir, warehouse)
    return gold.daily_device_metrics(gold.readings_as_silver(current))

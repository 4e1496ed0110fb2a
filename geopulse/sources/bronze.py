"""Bronze: every change record from the change topic, kept untouched.

Ingest maps broker records to Bronze rows without parsing, filtering or
deduplicating anything: tombstones keep a NULL ``record_content`` and a
record delivered twice lands twice. Bronze is append-only. Every write goes
to its own ``load_id=...`` folder under the table, so a replayed streaming
micro-batch overwrites exactly the folder it wrote before and earlier loads
are never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.sources.warehouse import BRONZE, BRONZE_TABLE, Warehouse

CHANGE_TOPIC = "cdc.public.iot_events"
BRONZE_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "create_time", "record_key", "record_content")
BRONZE_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, create_time timestamp, record_key string, record_content string"
LOAD_COLUMN = "load_id"

# Bronze table per topic, as the sink maps them.
TOPIC_TABLES = {CHANGE_TOPIC: BRONZE_TABLE}


def bronze_rows(records: DataFrame) -> DataFrame:
    """Broker records (``msg_key``, ``msg_value``, ``topic``, partition, offset, ``kafka_ts``) as Bronze rows."""
    return records.select(
        F.col("topic"),
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        F.col("kafka_ts").alias("create_time"),
        F.col("msg_key").cast("string").alias("record_key"),
        F.col("msg_value").cast("string").alias("record_content"),
    )


def kafka_records(stream: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the broker-record names used here."""
    return stream.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
    )


def bronze_path(wh: Warehouse, topic: str = CHANGE_TOPIC) -> str:
    """Folder of the Bronze table a topic is mapped to."""
    return wh.path(BRONZE, TOPIC_TABLES.get(topic, topic.replace(".", "_")))


def write_load(wh: Warehouse, rows: DataFrame, load_id: str, topic: str = CHANGE_TOPIC) -> str:
    """Write one load of Bronze rows into its own folder; rewriting the same load replaces it."""
    path = f"{bronze_path(wh, topic)}/{LOAD_COLUMN}={load_id}"
    rows.select(*BRONZE_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def write_loads_by_day(wh: Warehouse, rows: DataFrame, topic: str = CHANGE_TOPIC) -> None:
    """Land a Bronze extract as one load for each day (UTC) on which the broker received records; replaces these loads."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("create_time") / 86400).cast("int"))
    by_day = rows.select(*BRONZE_COLUMNS, F.concat(F.lit("day-"), day.cast("string")).alias(LOAD_COLUMN))
    wh.overwrite_partitions(by_day, BRONZE, TOPIC_TABLES.get(topic, topic.replace(".", "_")), (LOAD_COLUMN,))


def ingest_bronze(wh: Warehouse, records: DataFrame, topic: str = CHANGE_TOPIC) -> DataFrame:
    """Append every record to the topic's Bronze table; return the rows this load appended."""
    path = write_load(wh, bronze_rows(records), f"batch-{uuid.uuid4().hex}", topic)
    return wh.spark.read.parquet(path).select(*BRONZE_COLUMNS)


def bronze_by_load(wh: Warehouse, topic: str = CHANGE_TOPIC) -> DataFrame:
    """All Bronze rows of a topic with the load that brought them, by which Spark skips other loads."""
    return wh.spark.read.schema(f"{BRONZE_SCHEMA}, {LOAD_COLUMN} string").parquet(bronze_path(wh, topic))


def read_bronze(wh: Warehouse, topic: str = CHANGE_TOPIC) -> DataFrame:
    """All Bronze rows of a topic, over every load."""
    return bronze_by_load(wh, topic).select(*BRONZE_COLUMNS)

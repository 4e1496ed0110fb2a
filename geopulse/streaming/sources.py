"""Streaming reads of the topics: Kafka in production, a folder of records in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.sources.bronze import kafka_records


#: Files in one micro-batch of a table or folder, unless a job asks for another number.
FILES_PER_TRIGGER = 200


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files of one table, ``<name>.parquet`` in ``tables_dir``: a single file or a folder of part files.

    The schema is taken from the files once, so the stream never infers it
    again. ``max_files_per_trigger`` bounds each micro-batch.
    """
    base = tables_dir.rstrip("/")
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path matches a file as well as a folder; a plain path must be a folder.
    return reader.parquet(f"{base}/{{{name}.parquet}}")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream every Parquet file that appears in ``folder``."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    **options,
) -> DataFrame:
    """Stream a Kafka topic as broker records (``msg_key``, ``msg_value``, partition, offset, ``kafka_ts``).

    ``min_partitions`` splits the offset ranges of a micro-batch into at least
    that many tasks, so the JSON parse uses every executor core even when
    the topic has fewer partitions. Needs the Spark Kafka connector.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_records(reader.load())

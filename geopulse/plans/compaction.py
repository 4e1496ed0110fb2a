"""Compaction of stored Silver: many small files per day become few large ones.

Every micro-batch leaves a file for each event date it touches, late readings
included. Compaction rewrites the days with more files than their size calls
for. It works in steps that can each be repeated:

1. The merged rows of these days are stored beside the table.
2. Which loads they come from is noted. From then on, a replay of one of these
   micro-batches leaves the day alone.
3. Each day's folder is replaced by its merged rows. If the run is cut short
   here, whichever job writes Silver next finishes it first.

The stream that writes Silver can compact it between its own micro-batches.
Nothing else may write Silver meanwhile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.plans import layers
from geopulse.sources.warehouse import SILVER, Warehouse, ensure_checkpoint_dir

MERGED_LOAD = "merged"
TARGET_BYTES = 256 << 20
#: A day keeps its files while they are at most this many times as many as it needs,
#: so that one late reading does not have a large day written again.
TOLERANCE = 1.1


def days_to_compact(wh: Warehouse, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Event dates that got new files and have too many, with the number of files of ``target_bytes`` they need."""
    files = layers.stored_silver_by_day(wh).select(*layers.SILVER_PARTITIONS, "_metadata.file_path", "_metadata.file_size").distinct()
    days = files.groupBy("event_date").agg(
        F.count("*").alias("files"),
        F.count_if(F.col(layers.LOAD_COLUMN) != MERGED_LOAD).alias("new_files"),
        F.ceil(F.sum("file_size") / target_bytes).alias("needed"),
    )
    return days.where((F.col("new_files") > 0) & (F.col("files") > F.col("needed") * TOLERANCE)).select("event_date", "needed")


def compact_silver(wh: Warehouse, target_bytes: int = TARGET_BYTES) -> list[dt.date]:
    """Merge the small files of stored Silver; returns the event dates that were rewritten.

    No row changes, and a second run finds nothing to do.
    """
    ensure_checkpoint_dir(wh.spark)
    layers.publish_merged_days(wh)
    days = days_to_compact(wh, target_bytes).checkpoint()
    listed = sorted(day for day, _ in days.collect())
    if not listed:
        return []
    rows = layers.stored_silver_of(wh, days)
    # A day's rows are dealt into as many parts as it needs files.
    part = F.pmod(F.xxhash64("device_id", "event_timestamp", "event_id"), "needed")
    dealt = rows.join(days, "event_date").withColumn(layers.LOAD_COLUMN, F.lit(MERGED_LOAD)).repartition("event_date", part)
    merged = dealt.sortWithinPartitions("event_date", "device_id", "event_timestamp").select(*rows.columns)
    wh.overwrite(merged, SILVER, layers.STAGED_TABLE, partition_by=layers.SILVER_PARTITIONS)

    loads = rows.select(*layers.SILVER_PARTITIONS).where(F.col(layers.LOAD_COLUMN) != MERGED_LOAD).distinct()
    loads.write.mode("append").parquet(wh.path(SILVER, layers.MERGED_TABLE))
    wh.overwrite(days.select("event_date").coalesce(1), SILVER, layers.PENDING_TABLE)
    layers.publish_merged_days(wh)
    return listed

"""Backup of a message topic as Parquet files, from which it can be restored message by message.

A broker deletes messages after a while; the backup keeps them. Each run adds
the messages that the backup doesn't hold yet, known by topic, partition and
offset. So a run that was cut short, or is started twice, is made good by the
next one, and messages that the broker has since deleted stay in the backup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from geopulse.functions.time import ntz_from_instant_utc
from geopulse.sources.warehouse import Warehouse

BACKUP = "backup"
DATE_COLUMN = "backup_date"
MESSAGE_ID = ("topic", "kafka_partition", "kafka_offset")


def _dated(messages: DataFrame) -> DataFrame:
    return messages.withColumn(DATE_COLUMN, ntz_from_instant_utc(F.col("kafka_ts")).cast("date"))


def _stored(wh: Warehouse, name: str, message_schema: StructType) -> DataFrame:
    schema = StructType([*message_schema.fields]).add(DATE_COLUMN, DateType())
    if not wh.exists(BACKUP, name):
        return wh.spark.createDataFrame([], schema)
    return wh.read(BACKUP, name, schema)


def restore_messages(wh: Warehouse, name: str, message_schema: StructType) -> DataFrame:
    """All messages of a backup, with the columns and exact bytes they had in the topic."""
    return _stored(wh, name, message_schema).drop(DATE_COLUMN)


def back_up_messages(wh: Warehouse, messages: DataFrame, name: str) -> DataFrame:
    """Add the messages that the backup ``name`` lacks; return the backup as stored, with each message's date.

    Messages are written in the order of date, partition and offset, in tasks
    of even size, so a day has few files and a busy partition has several.
    """
    held = _stored(wh, name, messages.schema).select(*MESSAGE_ID)
    new = _dated(messages.join(held, [*MESSAGE_ID], "left_anti").select(*messages.columns))
    in_order = new.repartitionByRange(DATE_COLUMN, *MESSAGE_ID).sortWithinPartitions(DATE_COLUMN, *MESSAGE_ID)
    in_order.write.mode("append").partitionBy(DATE_COLUMN).parquet(wh.path(BACKUP, name))
    return _stored(wh, name, messages.schema)


def _digests(messages: DataFrame) -> DataFrame:
    """Number of messages and sum of their hashes per partition and day; null and absent values hash differently."""
    values = [F.xxhash64(F.lit(place), F.col(c), F.col(c).isNull()) for place, c in enumerate(messages.columns)]
    digest = F.sum(F.xxhash64(*values).cast("decimal(38,0)"))
    return _dated(messages).groupBy("topic", "kafka_partition", DATE_COLUMN).agg(F.count("*").alias("messages"), digest.alias("digest"))


def backup_deviations(wh: Warehouse, messages: DataFrame, name: str) -> DataFrame:
    """Partitions and days on which the backup, as read back, differs from the topic; none if it is whole.

    Only the offsets that the topic still has are compared. Both sides are added up
    before the shuffle, so no message moves.
    """
    kept = messages.groupBy("topic", "kafka_partition").agg(F.min("kafka_offset").alias("from"), F.max("kafka_offset").alias("to"))
    restored = restore_messages(wh, name, messages.schema).join(kept, ["topic", "kafka_partition"])
    restored = restored.where(F.col("kafka_offset").between(F.col("from"), F.col("to"))).select(*messages.columns)
    ours, theirs = _digests(restored), _digests(messages)
    return ours.exceptAll(theirs).unionByName(theirs.exceptAll(ours)).select("topic", "kafka_partition", DATE_COLUMN).distinct()


def backup_contents(stored: DataFrame) -> DataFrame:
    """What a backup holds per topic, partition and date: messages, bytes and the range of offsets."""
    return stored.groupBy("topic", "kafka_partition", DATE_COLUMN).agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )

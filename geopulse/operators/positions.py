"""The latest known position of every device.

Which reading is a device's latest is a maximum over the readings' own times
and places in the topic. A maximum does not depend on the order in which it is
taken, and taking a reading into account twice changes nothing. So the table
comes out the same however late, often or mixed up the messages arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.sources.telemetry import READING_COLUMNS

#: What decides between two readings of a device, first to last, and what the winner brings along.
_RANK = ("event_timestamp", "kafka_ts", "kafka_partition", "kafka_offset")
STATE_COLUMNS = ("device_id", *_RANK, "latitude", "longitude")
STATE_SCHEMA = (
    "device_id string, event_timestamp timestamp_ntz, kafka_ts timestamp, kafka_partition int, kafka_offset bigint, latitude double, longitude double"
)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Each device's latest complete reading; among equal times the one that reached the broker last."""
    complete = F.lit(True)
    for name in READING_COLUMNS:
        complete = complete & F.col(name).isNotNull()
    latest = F.max(F.struct(*STATE_COLUMNS[1:])).alias("latest")
    return readings.where(complete).groupBy("device_id").agg(latest).select("device_id", "latest.*")


def positions(state: DataFrame) -> DataFrame:
    """The position table as its readers see it."""
    return state.select("device_id", "latitude", "longitude", F.col("event_timestamp").alias("last_reading_at"))

"""Trips: a device's readings, split where it was silent for long.

A device that sends a third of all readings must not be put in order by one
task. Readings are therefore cut into blocks of time as long as the silence
that ends a trip. No such silence fits inside a block, so a block's readings
belong to one trip, whatever surrounds them. Tasks order and add up single
blocks; what is left for the window over a whole device is one row per
block with readings, four a day for a silence of six hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.time import epoch_micros

SILENCE = dt.timedelta(hours=6)
#: Mean radius of the Earth in kilometres.
EARTH_RADIUS_KM = 6371.0088

TRIP_COLUMNS = (
    "device_id",
    "started_at",
    "ended_at",
    "readings",
    "start_latitude",
    "start_longitude",
    "end_latitude",
    "end_longitude",
    "distance_km",
)


def great_circle_km(start: Column, end: Column) -> Column:
    """Distance between two positions (structs with latitude and longitude in degrees), by the haversine formula."""
    phi_1, phi_2 = F.radians(start["latitude"]), F.radians(end["latitude"])
    half_north = F.sin((phi_2 - phi_1) / 2)
    half_east = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    chord = half_north * half_north + F.cos(phi_1) * F.cos(phi_2) * half_east * half_east
    # Rounding can take the value of opposite points just above one.
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(chord > 1, 1.0).otherwise(F.sqrt(chord)))


def device_trips(readings: DataFrame, silence: dt.timedelta = SILENCE) -> DataFrame:
    """One row per trip of each device, with its ends, size and length.

    ``readings`` has id, device_id, latitude, longitude and event_timestamp;
    rows where one of the last four is NULL are left out. A trip goes on
    while a device's next reading, by event_timestamp and then id, comes
    no later than ``silence`` after the one before.
    """
    silence_us = silence // dt.timedelta(microseconds=1)
    at = epoch_micros(F.col("event_timestamp"))
    reading = F.struct(at.alias("at"), "id", "event_timestamp", "latitude", "longitude").alias("reading")
    known = readings.dropna("any", subset=["device_id", "event_timestamp"]).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    dated = known.select("device_id", F.floor(at / silence_us).alias("block"), reading)

    earlier = F.lag("reading").over(Window.partitionBy("device_id", "block").orderBy("reading"))
    step = F.coalesce(great_circle_km(earlier, F.col("reading")), F.lit(0.0))
    blocks = dated.withColumn("km", step).groupBy("device_id", "block").agg(
        F.count("*").alias("readings"), F.min("reading").alias("first"), F.max("reading").alias("last"), F.sum("km").alias("km")
    )

    by_time = Window.partitionBy("device_id").orderBy("block")
    before = F.lag("last").over(by_time)
    new_trip = F.coalesce(F.col("first.at") - before["at"] > silence_us, F.lit(True))
    border = F.when(new_trip, 0.0).otherwise(great_circle_km(before, F.col("first")))
    linked = blocks.withColumn("new_trip", new_trip).withColumn("km", F.col("km") + border)
    numbered = linked.withColumn("trip", F.count_if("new_trip").over(by_time))
    trips = numbered.groupBy("device_id", "trip").agg(
        F.sum("readings").alias("readings"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("km").alias("distance_km")
    )
    return trips.select(
        "device_id",
        F.col("first.event_timestamp").alias("started_at"),
        F.col("last.event_timestamp").alias("ended_at"),
        "readings",
        *[F.col(f"{end}.{axis}").alias(f"{name}_{axis}") for end, name in (("first", "start"), ("last", "end")) for axis in ("latitude", "longitude")],
        "distance_km",
    )

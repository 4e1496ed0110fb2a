"""Audits of what the layers hold: impossible positions, holes in the change history, rows that differ from their source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.time import epoch_micros
from geopulse.operators import silver
from geopulse.operators.history import IMAGE_COLUMNS, record_id
from geopulse.operators.trips import great_circle_km

#: Faster than any vehicle that carries a device.
MAX_KM_PER_HOUR = 1000.0
_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000

OUT_OF_RANGE = "out_of_range"
TOO_FAST = "too_fast"

NO_CHANGE = "no_change"
NO_START = "no_start"
AFTER_DELETE = "after_delete"


def _too_fast(before: Column, reading: Column, max_km_per_hour: float) -> Column:
    """The fault row of a reading that lies too far from the one before it, else NULL."""
    km = great_circle_km(before, reading)
    reachable = (reading["at"] - before["at"]) / F.lit(float(_HOUR_MICROS)) * F.lit(max_km_per_hour)
    fault = F.struct(
        reading["id"].alias("id"),
        reading["event_timestamp"].alias("event_timestamp"),
        F.lit(TOO_FAST).alias("reason"),
        before["id"].alias("previous_id"),
        km.alias("distance_km"),
    )
    return F.when(km > reachable, fault)


def position_faults(readings: DataFrame, max_km_per_hour: float = MAX_KM_PER_HOUR) -> DataFrame:
    """Readings outside the range of coordinates, or too far from the device's previous reading.

    ``readings`` has id, device_id, latitude, longitude and event_timestamp;
    rows where one of the last four is NULL are left out. Readings out of
    range are reported as such and are no one's previous reading. The others
    are compared in the order of event_timestamp and then id.

    A device that sends a third of all readings must not be put in order by
    one task. Tasks order single days of a device; the first reading of a day
    is compared with the last one of the device's day before, for which one
    row a day is enough.
    """
    at = epoch_micros(F.col("event_timestamp"))
    known = readings.dropna("any", subset=["device_id", "event_timestamp"]).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    in_range = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    outside = known.where(~in_range).select(
        "id",
        "device_id",
        "event_timestamp",
        F.lit(OUT_OF_RANGE).alias("reason"),
        F.lit(None).cast("bigint").alias("previous_id"),
        F.lit(None).cast("double").alias("distance_km"),
    )
    reading = F.struct(at.alias("at"), "id", "event_timestamp", "latitude", "longitude").alias("reading")
    dated = known.where(in_range).select("device_id", F.floor(at / _DAY_MICROS).alias("day"), reading)

    earlier = F.lag("reading").over(Window.partitionBy("device_id", "day").orderBy("reading"))
    within_days = dated.select("device_id", earlier.alias("before"), "reading")
    days = dated.groupBy("device_id", "day").agg(F.min("reading").alias("reading"), F.max("reading").alias("last"))
    last_before = F.lag("last").over(Window.partitionBy("device_id").orderBy("day"))
    between_days = days.select("device_id", last_before.alias("before"), "reading")

    steps = within_days.unionByName(between_days).where("before IS NOT NULL")
    faults = steps.select("device_id", _too_fast(F.col("before"), F.col("reading"), max_km_per_hour).alias("fault")).where("fault IS NOT NULL")
    return outside.unionByName(faults.select("device_id", "fault.*"))


def lost_changes(bronze: DataFrame, root: str = silver.DEFAULT_ROOT) -> DataFrame:
    """Row ids whose changes in Bronze have a hole, with the first reason that applies.

    ``no_change``: no record of the id can be read. ``no_start``: its first
    change neither inserts the row nor takes it over from a snapshot.
    ``after_delete``: a deleted row changes without having been inserted again.
    A record can be read if it tells its capture time. Records of an id with
    the same capture and processing times are copies of one change; they are
    folded before the first shuffle, so that a record delivered very often
    does not meet in one task. Records whose key holds no id are left out.
    """
    envelope = F.try_parse_json("record_content")
    records = bronze.select(
        record_id(F.col("record_key")).alias("id"),
        "create_time",
        F.struct(
            F.try_variant_get(envelope, f"{root}.source.ts_ms", "bigint").alias("captured_ms"),
            F.try_variant_get(envelope, f"{root}.ts_ms", "bigint").alias("processed_ms"),
            F.try_variant_get(envelope, f"{root}.op", "string").alias("op"),
        ).alias("change"),
    )
    readable = F.col("change.captured_ms").isNotNull()
    changes = (
        records.where("id IS NOT NULL")
        .groupBy("id", F.col("change.captured_ms").alias("captured_ms"), F.when(readable, F.col("change.processed_ms")).alias("processed_ms"))
        .agg(F.max("change.op").alias("op"), F.count("*").alias("records"), F.max("create_time").alias("last_arrival"))
    )
    # Unreadable records have no time, so they come before all changes of their id.
    in_order = Window.partitionBy("id").orderBy("captured_ms", "processed_ms")
    is_change = F.col("captured_ms").isNotNull()
    starts = F.coalesce(F.col("op").isin("r", "c"), F.lit(False))
    followed = changes.select(
        "*",
        (is_change & ~starts & F.lag("captured_ms").over(in_order).isNull()).alias("no_start"),
        (is_change & ~starts & F.lag(F.when(is_change, F.col("op"))).over(in_order).eqNullSafe("d")).alias("after_delete"),
    )
    rows = followed.groupBy("id").agg(
        F.when(F.count("captured_ms") == 0, NO_CHANGE).when(F.bool_or("no_start"), NO_START).when(F.bool_or("after_delete"), AFTER_DELETE).alias("reason"),
        F.sum("records").alias("bronze_rows"),
        F.max("last_arrival").alias("last_arrival"),
    )
    return rows.where("reason IS NOT NULL")


def silver_images(records: DataFrame, root: str = silver.DEFAULT_ROOT) -> DataFrame:
    """The readings that Silver takes from change records, each with the row id of its record's key."""
    envelope = F.try_parse_json(F.col("msg_value").cast("string"))
    fields = dict(zip(silver.FLAT_COLUMNS, silver.flat_fields(envelope, root), strict=True))
    keep = silver.has_after_image(envelope, root)
    for name in silver.REQUIRED_FIELDS:
        keep = keep & fields[name].isNotNull()
    row = F.struct(record_id(F.col("msg_key").cast("string")).alias("id"), *[fields[name] for name in IMAGE_COLUMNS])
    return silver.rows_where(records, keep, row)


def deviating_rows(source: DataFrame, images: DataFrame) -> DataFrame:
    """Compare Silver with the table it came from, row id by row id, and list all ids but those in perfect order.

    ``source`` holds the current rows, one per id; ``images`` the Silver rows
    with their ids. An id is in order if the source has it and Silver has
    exactly one row for it, with the same values. Silver rows without an id
    are counted together under NULL, so that no row goes missing. Copies are
    counted before the join, so an id that was delivered very often joins as few rows.
    """
    image = F.struct(*IMAGE_COLUMNS).alias("image")
    held = images.select("id", image).groupBy("id", "image").agg(F.count("*").alias("copies"))
    current = source.select("id", image).withColumnRenamed("image", "expected").withColumn("present", F.lit(True))
    compared = held.join(current, "id", "full_outer")
    matches = F.col("present") & F.col("image").eqNullSafe(F.col("expected"))
    found = compared.groupBy("id").agg(
        F.coalesce(F.bool_or("present"), F.lit(False)).alias("in_source"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("silver_rows"),
        F.coalesce(F.sum(F.when(matches, F.col("copies"))), F.lit(0)).alias("matching_rows"),
    )
    return found.where(~(F.col("in_source") & (F.col("silver_rows") == 1) & (F.col("matching_rows") == 1)))

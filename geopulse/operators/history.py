"""Version history of the operational table: what each row said, and when.

Every change envelope in Bronze is a new state of one row. Ordered by capture
time, a row's states follow each other without gaps, so each one is valid
until the next begins; a delete ends the last one. The history is therefore
a table of intervals, from which the captured table can be read as of any instant.

A change may be delivered many times. Copies are folded by an aggregate that
already runs before the first shuffle, so a record that was repeated very often
adds one row per map task. What is left per row id are its own distinct
changes, which one window puts in order (spilling to disk if it must).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.time import ntz_from_epoch_millis, ntz_literal
from geopulse.operators import silver

IMAGE_COLUMNS = ("device_id", "latitude", "longitude", "event_timestamp", "ingested_at")
HISTORY_COLUMNS = ("id", "version", "op", *IMAGE_COLUMNS, "valid_from", "valid_to")


def record_id(record_key: Column) -> Column:
    """The row id in a change record's key, ``{"id":N}``; NULL if the key holds none."""
    return F.try_variant_get(F.try_parse_json(record_key), "$.id", "bigint")


def row_changes(bronze: DataFrame, root: str = silver.DEFAULT_ROOT) -> DataFrame:
    """One row per distinct change of each row id, with its image if it has one.

    Records without a capture time or a row id say nothing about any row's
    history and are left out. Records of one id with the same capture and
    processing times are copies of one change.
    """
    envelope = F.try_parse_json("record_content")
    captured = F.variant_get(envelope, f"{root}.source.ts_ms", "bigint")
    fields = dict(zip(silver.FLAT_COLUMNS, silver.flat_fields(envelope, root), strict=True))
    change = F.struct(
        record_id(F.col("record_key")).alias("id"),
        captured.alias("captured_ms"),
        F.variant_get(envelope, f"{root}.ts_ms", "bigint").alias("processed_ms"),
        F.struct(
            silver.has_after_image(envelope, root).alias("has_image"),
            fields["cdc_operation"].alias("op"),
            *[fields[name] for name in IMAGE_COLUMNS],
        ).alias("image"),
    )
    changes = silver.rows_where(bronze, captured.isNotNull(), change).where(F.col("id").isNotNull())
    return changes.groupBy("id", "captured_ms", "processed_ms").agg(F.max("image").alias("image"))


def reading_versions(bronze: DataFrame, root: str = silver.DEFAULT_ROOT) -> DataFrame:
    """Every version of every row with its period of validity, ``[valid_from, valid_to)``.

    A version's period ends with the row's next change, deletes included;
    ``valid_to`` is NULL for the state that still holds. Deletes end a period
    and give no version. Missing fields stay NULL and drop nothing.
    """
    in_order = Window.partitionBy("id").orderBy("captured_ms", "processed_ms")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = row_changes(bronze, root).select(
        "id",
        F.count_if("image.has_image").over(so_far).cast("int").alias("version"),
        "image.*",
        ntz_from_epoch_millis(F.col("captured_ms")).alias("valid_from"),
        ntz_from_epoch_millis(F.lead("captured_ms").over(in_order)).alias("valid_to"),
    )
    return states.where("has_image").select(*HISTORY_COLUMNS)


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The captured table at an instant: the version of each row that was valid then."""
    at = ntz_literal(instant)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))

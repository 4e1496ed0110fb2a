"""Change data capture on the operational table, and a current-state replica.

``capture_changes`` diffs two snapshots of the table by primary key with one
full outer join: an id only in the new snapshot is an insert (``c``), only in
the old one a delete (``d``), in both with any column different (NULL equals
NULL) an update (``u``). Several changes between two snapshots collapse into
one. The join shuffles both snapshots once on ``id``; ids are unique per
snapshot, so no key is hot. Each change becomes a JSON envelope
``{"payload": {"before", "after", "source": {"ts_ms"}, "op", "ts_ms"}}`` with
decimals as doubles and row timestamps as epoch microseconds.

``apply_changes`` folds change records into a replica keyed by id. The record
with the largest ``(source.ts_ms, ts_ms)`` decides each id; that rule is a
max over a struct, which Spark aggregates partially before the shuffle.
Deletes are kept as markers in the replica state so that replaying older
records can never bring a deleted row back; the visible replica hides them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from geopulse.functions.time import epoch_micros, ntz_from_epoch_micros, ntz_from_epoch_millis, ntz_literal

ROW_COLUMNS = ("device_id", "latitude", "longitude", "event_timestamp", "ingested_at")
CHANGE_COLUMNS = (
    "id",
    "op",
    "after_device_id",
    "after_latitude",
    "after_longitude",
    "after_event_timestamp",
    "after_ingested_at",
    "source_ts_ms",
    "record_content",
)
REPLICA_COLUMNS = ("id", "device_id", "latitude", "longitude", "event_timestamp", "ingested_at", "last_op", "changed_at")
# The connector's processing step follows the capture; envelopes carry both times.
PROCESSING_DELAY_MS = 0


def _micros(df: DataFrame, name: str) -> Column:
    """Epoch microseconds of a timestamp column, whichever timestamp type it has."""
    typ = df.schema[name].dataType
    if isinstance(typ, TimestampType):
        return F.unix_micros(F.col(name))
    if isinstance(typ, TimestampNTZType):
        return epoch_micros(F.col(name))
    return F.col(name).cast("long")


def _image(df: DataFrame) -> list[Column]:
    """The row image as envelope values: doubles and epoch microseconds."""
    return [
        F.col("device_id").cast("string").alias("device_id"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        _micros(df, "event_timestamp").alias("event_timestamp"),
        _micros(df, "ingested_at").alias("ingested_at"),
    ]


def _epoch_millis(at: dt.datetime) -> int:
    return (at - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)


def _envelope(op: Column, key: Column, after_prefix: str, source_ts_ms: Column) -> Column:
    after = F.struct(
        key.alias("id"),
        *[F.col(f"{after_prefix}{c}").alias(c) for c in ROW_COLUMNS],
    )
    after = F.when(op == F.lit("d"), F.lit(None)).otherwise(after)
    payload = F.struct(
        F.lit(None).cast("string").alias("before"),
        after.alias("after"),
        F.struct(source_ts_ms.alias("ts_ms")).alias("source"),
        op.alias("op"),
        (source_ts_ms + F.lit(PROCESSING_DELAY_MS)).alias("ts_ms"),
    )
    return F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})


def _change_rows(df: DataFrame, op: Column, source_ts_ms: int) -> DataFrame:
    """Change rows from ``id`` and ``new_*`` columns; the after image is NULL for deletes."""
    ts = F.lit(source_ts_ms).cast("long")
    is_delete = op == F.lit("d")
    out = df.select(
        F.col("id").cast("long").alias("id"),
        op.alias("op"),
        *[F.when(is_delete, F.lit(None)).otherwise(F.col(f"new_{c}")).alias(f"after_{c}") for c in ROW_COLUMNS],
    )
    return out.select(
        *CHANGE_COLUMNS[:-2],
        ts.alias("source_ts_ms"),
        _envelope(F.col("op"), F.col("id"), "after_", ts).alias("record_content"),
    )


def _images(df: DataFrame, key: str, prefix: str) -> DataFrame:
    img = df.select(F.col(key).cast("long").alias("id"), *_image(df))
    return img.toDF("id", *[f"{prefix}{c}" for c in ROW_COLUMNS])


def capture_changes(old: DataFrame | None, new: DataFrame, captured_at: dt.datetime, key: str = "id") -> DataFrame:
    """One change row and envelope per inserted, updated or deleted id (``r`` for all rows if ``old`` is None)."""
    ts_ms = _epoch_millis(captured_at)
    new_img = _images(new, key, "new_")
    if old is None:
        return _change_rows(new_img, F.lit("r"), ts_ms)
    old_img = _images(old, key, "old_")
    # Presence flags, since every image column may itself be NULL.
    both = old_img.withColumn("_old", F.lit(True)).join(new_img.withColumn("_new", F.lit(True)), "id", "full_outer")
    differs = F.lit(False)
    for c in ROW_COLUMNS:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    op = F.when(F.col("_old").isNull(), F.lit("c")).when(F.col("_new").isNull(), F.lit("d")).when(differs, F.lit("u"))
    changed = both.withColumn("_op", op).where(F.col("_op").isNotNull())
    return _change_rows(changed, F.col("_op"), ts_ms)


def initial_snapshot(new: DataFrame, captured_at: dt.datetime, key: str = "id") -> DataFrame:
    """Snapshot envelopes (``op`` r) for every row, when capture starts without an older snapshot."""
    return capture_changes(None, new, captured_at, key)


def change_records(changes: DataFrame, topic: str = "cdc.public.iot_events") -> DataFrame:
    """Change rows as broker records: key ``{"id":N}``, value the envelope."""
    return changes.select(
        F.to_json(F.struct(F.col("id").alias("id"))).alias("msg_key"),
        F.col("record_content").alias("msg_value"),
        F.lit(topic).alias("topic"),
    )


# -- replica ----------------------------------------------------------------


def decode_changes(records: DataFrame, root: str = "$.payload") -> DataFrame:
    """Typed change records from broker records; tombstones (NULL value) are skipped."""
    live = records.where(F.col("msg_value").isNotNull())
    parsed = live.select(
        F.variant_get(F.try_parse_json(F.col("msg_key").cast("string")), "$.id", "bigint").alias("id"),
        F.try_parse_json(F.col("msg_value").cast("string")).alias("_e"),
    )
    e = F.col("_e")
    after = f"{root}.after"
    return parsed.select(
        "id",
        F.variant_get(e, f"{root}.source.ts_ms", "bigint").alias("source_ts_ms"),
        F.variant_get(e, f"{root}.ts_ms", "bigint").alias("ts_ms"),
        F.variant_get(e, f"{root}.op", "string").alias("op"),
        F.variant_get(e, f"{after}.device_id", "string").alias("device_id"),
        F.variant_get(e, f"{after}.latitude", "double").alias("latitude"),
        F.variant_get(e, f"{after}.longitude", "double").alias("longitude"),
        ntz_from_epoch_micros(F.variant_get(e, f"{after}.event_timestamp", "bigint")).alias("event_timestamp"),
        ntz_from_epoch_micros(F.variant_get(e, f"{after}.ingested_at", "bigint")).alias("ingested_at"),
    ).where(F.col("id").isNotNull())


STATE_COLUMNS = ("id", "source_ts_ms", "ts_ms", "op", "device_id", "latitude", "longitude", "event_timestamp", "ingested_at")


def latest_per_id(changes: DataFrame) -> DataFrame:
    """The deciding change per id: largest (source.ts_ms, ts_ms); ties are identical copies."""
    winner = F.max(F.struct(*[F.col(c) for c in STATE_COLUMNS[1:]])).alias("_w")
    return changes.groupBy("id").agg(winner).select("id", *[F.col(f"_w.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def apply_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """New replica state (deletes kept as markers) from the old state and decoded changes.

    Applying the same changes again gives the same state: the rule is a max.
    """
    rows = changes.select(*STATE_COLUMNS)
    if state is not None:
        rows = state.select(*STATE_COLUMNS).unionByName(rows)
    return latest_per_id(rows)


def visible_replica(state: DataFrame) -> DataFrame:
    """The current rows of the replica: deleted ids are absent."""
    return state.where(F.col("op") != F.lit("d")).select(
        "id",
        "device_id",
        "latitude",
        "longitude",
        "event_timestamp",
        "ingested_at",
        F.col("op").alias("last_op"),
        ntz_from_epoch_millis(F.col("source_ts_ms")).alias("changed_at"),
    )


def snapshot(df: DataFrame, at: dt.datetime, col: str = "snapshot_at") -> DataFrame:
    """Rows of one snapshot time of a table that holds several."""
    return df.where(F.col(col) == ntz_literal(at))

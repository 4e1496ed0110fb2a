"""Silver: flatten Bronze change envelopes into typed, validated readings.

Bronze keeps each change envelope as untouched JSON text. Silver reads it
schema-on-read: the text is parsed once into a VARIANT and the fields are
pulled out with ``variant_get``, which casts strictly (a quoted number such as
``"51.5"`` is accepted, a value that cannot be cast fails the job, a missing
path or JSON null gives NULL). Everything here is a narrow transformation:
no shuffle, one pass over Bronze, whole-stage code generation throughout.

Silver is a change log, not current state: an update adds a second row for
the same ``event_id``, a delete leaves earlier rows in place, and a
redelivered envelope is counted again. Nothing is deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.time import lag_seconds, ntz_from_epoch_micros, ntz_from_epoch_millis

DEFAULT_ROOT = "$.payload"
DELAY_THRESHOLD_SECONDS = 30
REQUIRED_FIELDS = ("device_id", "latitude", "longitude", "event_timestamp")

ON_TIME = "on_time"
DELAYED = "delayed"
INVALID_LOCATION = "invalid_location"
SEVERITIES = (ON_TIME, DELAYED, INVALID_LOCATION)

FLAT_COLUMNS = (
    "event_id",
    "device_id",
    "latitude",
    "longitude",
    "event_timestamp",
    "ingested_at",
    "cdc_operation",
    "source_captured_at",
    "cdc_processed_at",
)
SILVER_COLUMNS = FLAT_COLUMNS + ("ingestion_lag_seconds", "data_quality_severity")


def _parsed(content: Column) -> Column:
    # try_parse_json: text that is not JSON at all has no after image and is
    # dropped like an empty record instead of failing the whole run.
    return F.try_parse_json(content)


def _after_image(envelope: Column, root: str) -> Column:
    return F.variant_get(envelope, f"{root}.after", "variant")


def has_after_image(envelope: Column, root: str = DEFAULT_ROOT) -> Column:
    """True when ``<root>.after`` exists and is not JSON null ({} counts)."""
    after = _after_image(envelope, root)
    return F.coalesce(after.isNotNull() & ~F.is_variant_null(after), F.lit(False))


def flat_fields(envelope: Column, root: str = DEFAULT_ROOT) -> list[Column]:
    """The nine typed Silver source fields of a parsed envelope, in order."""
    after = f"{root}.after"
    return [
        F.variant_get(envelope, f"{after}.id", "bigint").alias("event_id"),
        F.variant_get(envelope, f"{after}.device_id", "string").alias("device_id"),
        F.variant_get(envelope, f"{after}.latitude", "double").alias("latitude"),
        F.variant_get(envelope, f"{after}.longitude", "double").alias("longitude"),
        ntz_from_epoch_micros(F.variant_get(envelope, f"{after}.event_timestamp", "bigint")).alias(
            "event_timestamp"
        ),
        ntz_from_epoch_micros(F.variant_get(envelope, f"{after}.ingested_at", "bigint")).alias("ingested_at"),
        F.variant_get(envelope, f"{root}.op", "string").alias("cdc_operation"),
        ntz_from_epoch_millis(F.variant_get(envelope, f"{root}.source.ts_ms", "bigint")).alias(
            "source_captured_at"
        ),
        ntz_from_epoch_millis(F.variant_get(envelope, f"{root}.ts_ms", "bigint")).alias("cdc_processed_at"),
    ]


def rows_where(df: DataFrame, keep: Column, row: Column) -> DataFrame:
    """Zero or one output rows per input row: ``row`` (a struct) where ``keep`` holds.

    The flag and the row are computed side by side in one projection, where
    Spark evaluates the JSON parse they share once per envelope; ``inline``
    then emits the row or nothing. A ``where`` on parsed fields would instead
    be pushed below the parse by the optimizer and re-parse the text once per
    predicate.
    """
    both = df.select(keep.alias("_keep"), row.alias("_row"))
    return both.select(F.inline(F.when(F.col("_keep"), F.array(F.col("_row")))))


def _all_present(cols: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def flatten_changes(bronze: DataFrame, root: str = DEFAULT_ROOT, content_col: str = "record_content") -> DataFrame:
    """Extract and type the nine Silver source fields from every Bronze row.

    No row is dropped: deletes, NULL or empty content and duplicates all give
    a row (with NULLs where a path is missing).
    """
    return bronze.select(*flat_fields(_parsed(F.col(content_col)), root))


def drop_deletes(bronze: DataFrame, root: str = DEFAULT_ROOT, content_col: str = "record_content") -> DataFrame:
    """Keep Bronze rows, unchanged, whose envelope carries an after image.

    Deletes (after is JSON null), NULL content, ``{}`` and envelopes without a
    root are dropped. The decision never looks at ``op``.
    """
    keep = has_after_image(_parsed(F.col(content_col)), root)
    row = F.struct(*[F.col(c) for c in bronze.columns])
    return rows_where(bronze, keep, row)


def require_fields(df: DataFrame, cols: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (NaN is kept, unlike ``dropna``)."""
    return df.where(_all_present([F.col(c) for c in cols]))


def with_ingestion_lag(df: DataFrame) -> DataFrame:
    """Add ``ingestion_lag_seconds``: second boundaries from event to ingestion."""
    return df.withColumn("ingestion_lag_seconds", lag_seconds(F.col("event_timestamp"), F.col("ingested_at")))


def severity(lag: Column, latitude: Column, longitude: Column, threshold: int = DELAY_THRESHOLD_SECONDS) -> Column:
    """First match wins: NULL coordinate -> invalid_location; lag > threshold -> delayed; else on_time.

    A lag of exactly the threshold, a negative lag and a NULL lag are on_time.
    """
    return (
        F.when(latitude.isNull() | longitude.isNull(), F.lit(INVALID_LOCATION))
        .when(lag > F.lit(threshold), F.lit(DELAYED))
        .otherwise(F.lit(ON_TIME))
    )


def with_severity(df: DataFrame, threshold: int = DELAY_THRESHOLD_SECONDS) -> DataFrame:
    """Add ``data_quality_severity`` from the lag column and coordinates."""
    return df.withColumn(
        "data_quality_severity",
        severity(F.col("ingestion_lag_seconds"), F.col("latitude"), F.col("longitude"), threshold),
    )


def _classified(bronze: DataFrame, root: str, content_col: str, threshold: int, require: bool) -> DataFrame:
    """Flattened, lag-tagged and classified rows of the envelopes that pass the filters.

    One projection parses each envelope once and builds the whole output row;
    ``inline`` then emits it or not.
    """
    env = _parsed(F.col(content_col))
    fields = flat_fields(env, root)
    by_name = {name: c for name, c in zip(FLAT_COLUMNS, fields)}
    keep = has_after_image(env, root)
    if require:
        keep = keep & _all_present([by_name[c] for c in REQUIRED_FIELDS])
    lag = lag_seconds(by_name["event_timestamp"], by_name["ingested_at"])
    sev = severity(lag, by_name["latitude"], by_name["longitude"], threshold)
    row = F.struct(*fields, lag.alias("ingestion_lag_seconds"), sev.alias("data_quality_severity"))
    return rows_where(bronze, keep, row)


def severity_classes(
    bronze: DataFrame,
    root: str = DEFAULT_ROOT,
    threshold: int = DELAY_THRESHOLD_SECONDS,
    content_col: str = "record_content",
) -> DataFrame:
    """Every non-delete change with its lag and class, without the completeness filter.

    Unlike Silver, rows with NULL coordinates stay, so all three classes occur.
    """
    return _classified(bronze, root, content_col, threshold, require=False)


def silver_events(
    bronze: DataFrame,
    root: str = DEFAULT_ROOT,
    threshold: int = DELAY_THRESHOLD_SECONDS,
    content_col: str = "record_content",
) -> DataFrame:
    """The Silver model: keep after images, flatten, require fields, add lag and severity.

    Because rows with a NULL coordinate are removed before classification,
    ``invalid_location`` never occurs in Silver; ``severity_classes`` shows it.
    """
    return _classified(bronze, root, content_col, threshold, require=True)


def silver_rejects(bronze: DataFrame, root: str = DEFAULT_ROOT, content_col: str = "record_content") -> DataFrame:
    """Bronze rows that Silver leaves out, with the reason for each.

    ``no_after``: NULL content, no after image, or a delete (after is JSON
    null). ``missing_field``: an after image lacking a required field.
    Silver rows plus these rows equal the Bronze rows.
    """
    env = _parsed(F.col(content_col))
    after = f"{root}.after"
    required = [
        F.variant_get(env, f"{after}.{name}", typ)
        for name, typ in (("device_id", "string"), ("latitude", "double"), ("longitude", "double"), ("event_timestamp", "bigint"))
    ]
    reason = F.when(~has_after_image(env, root), F.lit("no_after")).when(~_all_present(required), F.lit("missing_field"))
    row = F.struct(
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        F.variant_get(env, f"{root}.op", "string").alias("cdc_operation"),
        reason.alias("reason"),
    )
    return rows_where(bronze, reason.isNotNull(), row)

"""Gold: daily metrics per device, aggregated from Silver.

One row per ``(device_id, event_date)``, ``event_date`` being the calendar
date of the zone-less ``event_timestamp``. Every measure is algebraic (count,
sum, min, max), so Spark runs a partial aggregate before the shuffle and a
final one after it: a device that sends a third of all readings still sends at
most one partial row per map task and day, and the shuffle carries only those.
Rounding happens once, on the final sums, never on merged partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.numeric import ratio_round_half_away
from geopulse.operators import silver
from geopulse.operators.silver import DELAYED, INVALID_LOCATION, ON_TIME

GOLD_KEY = ("device_id", "event_date")
GOLD_COLUMNS = (
    "device_id",
    "event_date",
    "reading_count",
    "avg_latitude",
    "avg_longitude",
    "min_latitude",
    "max_latitude",
    "min_longitude",
    "max_longitude",
    "first_reading_at",
    "last_reading_at",
    "avg_ingestion_lag_seconds",
    "max_ingestion_lag_seconds",
    "on_time_readings",
    "delayed_readings",
    "invalid_location_readings",
    "on_time_pct",
)


def event_date(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp (independent of the session zone)."""
    return ts.cast("date")


PARTIAL_COLUMNS = (
    "device_id",
    "event_date",
    "reading_count",
    "lat_sum",
    "lat_n",
    "lat_exact_sum",
    "lat_exact_n",
    "lon_sum",
    "lon_n",
    "lon_exact_sum",
    "lon_exact_n",
    "min_latitude",
    "max_latitude",
    "min_longitude",
    "max_longitude",
    "first_reading_at",
    "last_reading_at",
    "lag_sum",
    "lag_n",
    "max_ingestion_lag_seconds",
    "on_time_readings",
    "delayed_readings",
    "invalid_location_readings",
)


# Coordinates are summed exactly as decimals: each double converts through its
# shortest decimal text (8.202111 is exactly 8.202111), so the mean, and its
# rounding at a midpoint, does not depend on the order of additions.
EXACT_COORDINATE = "decimal(38,18)"


def _exact(c: Column) -> Column:
    return c.try_cast(EXACT_COORDINATE)


def daily_partials(silver: DataFrame) -> DataFrame:
    """Unrounded, mergeable aggregates per device and day: counts, sums, extremes.
    """
    sev = F.col("data_quality_severity")
    lag = F.col("ingestion_lag_seconds")
    return silver.groupBy(F.col("device_id"), event_date(F.col("event_timestamp")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.sum("latitude").alias("lat_sum"),
        F.count("latitude").alias("lat_n"),
        F.sum(_exact(F.col("latitude"))).alias("lat_exact_sum"),
        F.count(_exact(F.col("latitude"))).alias("lat_exact_n"),
        F.sum("longitude").alias("lon_sum"),
        F.count("longitude").alias("lon_n"),
        F.sum(_exact(F.col("longitude"))).alias("lon_exact_sum"),
        F.count(_exact(F.col("longitude"))).alias("lon_exact_n"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        F.min("event_timestamp").alias("first_reading_at"),
        F.max("event_timestamp").alias("last_reading_at"),
        F.sum(lag).alias("lag_sum"),
        F.count(lag).alias("lag_n"),
        F.max(lag).alias("max_ingestion_lag_seconds"),
        F.count_if(sev == F.lit(ON_TIME)).alias("on_time_readings"),
        F.count_if(sev == F.lit(DELAYED)).alias("delayed_readings"),
        F.count_if(sev == F.lit(INVALID_LOCATION)).alias("invalid_location_readings"),
    )


def _mean_6dp(prefix: str) -> Column:
    """Mean coordinate rounded to 6 decimals: exact when every value fitted the decimal sum."""
    exact_ok = F.col(f"{prefix}_exact_n") == F.col(f"{prefix}_n")
    exact = F.round(F.col(f"{prefix}_exact_sum") / F.col(f"{prefix}_n"), 6).cast("double")
    approx = F.round(F.col(f"{prefix}_sum") / F.col(f"{prefix}_n"), 6)
    return F.when(exact_ok, exact).otherwise(approx)


def finalize_partials(partials: DataFrame) -> DataFrame:
    """Gold rows from (merged) partials: means and shares are computed and rounded here, once."""
    return partials.select(
        "device_id",
        "event_date",
        "reading_count",
        _mean_6dp("lat").alias("avg_latitude"),
        _mean_6dp("lon").alias("avg_longitude"),
        "min_latitude",
        "max_latitude",
        "min_longitude",
        "max_longitude",
        "first_reading_at",
        "last_reading_at",
        ratio_round_half_away(F.col("lag_sum"), F.col("lag_n"), 2).alias("avg_ingestion_lag_seconds"),
        F.col("max_ingestion_lag_seconds").cast("long").alias("max_ingestion_lag_seconds"),
        "on_time_readings",
        "delayed_readings",
        "invalid_location_readings",
        ratio_round_half_away(F.col("on_time_readings") * F.lit(100), F.col("reading_count"), 2).alias("on_time_pct"),
    )


def daily_device_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate Silver rows into the Gold table (17 columns, keyed by device and day)."""
    return finalize_partials(daily_partials(silver))


def gold_for_dates(silver: DataFrame, dates: DataFrame) -> DataFrame:
    """Gold rows of the event dates listed in ``dates`` (one ``event_date`` column).

    Recomputed from every Silver row of those days. If ``silver`` has a column
    ``event_date``, as the stored table has, the join uses it, and Spark can
    skip the partitions of other days.
    """
    day = F.col("event_date") if "event_date" in silver.columns else event_date(F.col("event_timestamp"))
    day_rows = silver.join(
        dates.select(F.col("event_date").alias("_day")).distinct(),
        day == F.col("_day"),
        "left_semi",
    )
    return daily_device_metrics(day_rows)


def readings_as_silver(readings: DataFrame, threshold: int | None = None) -> DataFrame:
    """Typed readings (``device_id``, coordinates, ``event_timestamp``, ``ingested_at``) as Silver rows.

    The same validation and tagging as Silver from envelopes: incomplete
    readings are dropped, lag counts second boundaries, ``delayed`` above the
    threshold. Used for readings that do not come as envelopes, such as the
    current-state replica.
    """
    kept = silver.require_fields(readings)
    lagged = silver.with_ingestion_lag(kept)
    if threshold is None:
        return silver.with_severity(lagged)
    return silver.with_severity(lagged, threshold)

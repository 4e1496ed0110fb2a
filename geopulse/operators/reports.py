"""Fleet reports over Gold and Silver, as shown on the fleet dashboard.

Nine of the eleven reports read Gold, which is already one row per device and
day, so they scan a table orders of magnitude smaller than the readings; only
the live count and the latest-events list read Silver. Top-k reports end in
``orderBy().limit()``, which Spark runs as ``TakeOrderedAndProject``: each task
keeps its own best k, and only those reach the final merge.

Averages follow the dashboard: lag averages are unweighted means of the
already rounded daily means, percentages are ratios of sums. Means of daily
means are summed as integers (hundredths of seconds, micro-degrees), so the
result does not depend on partitioning or summation order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.functions.labels import status_label
from geopulse.functions.numeric import ratio_round_half_away
from geopulse.functions.time import epoch_micros, ntz_literal
from geopulse.operators.selection import ALL, Selection, filter_devices, select_gold, select_silver

LIVE_WINDOW_MINUTES = 5
TOP_N = 10
LATEST_N = 300

# Quality classes as the health chart names them, in chart order.
QUALITY_STATUSES = (("On-Time", "on_time"), ("Delayed", "delayed"), ("Invalid Location", "invalid_location"))


def _units(c: Column, scale: int) -> Column:
    """A ``scale``-decimal value as an exact integer number of 10^-scale units (DECIMAL(38, 0))."""
    return (c.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast("decimal(38,0)")


def _hundredths(c: Column) -> Column:
    """A 2-decimal value as an exact integer count of hundredths."""
    return _units(c, 2)


def _mean_of_rounded(c: Column, scale: int) -> tuple[Column, Column]:
    """Exact integer sum and count of a column of ``scale``-decimal values."""
    return F.sum(_units(c, scale)), F.count(c)


def device_list(gold: DataFrame) -> DataFrame:
    """Every distinct device in Gold, ascending by code point."""
    return gold.select("device_id").distinct().orderBy(F.col("device_id").asc())


def date_bounds(gold: DataFrame, today: dt.date | None = None) -> DataFrame:
    """First and last event dates in Gold; both fall back to ``today`` when Gold is empty."""
    fallback = F.lit(today) if today is not None else F.current_date()
    return gold.agg(
        F.coalesce(F.min("event_date"), fallback).alias("min_d"),
        F.coalesce(F.max("event_date"), fallback).alias("max_d"),
    )


def _avg_lag_2dp(lag_col: str = "avg_ingestion_lag_seconds") -> Column:
    # Unweighted mean of 2-dp daily means: sum of hundredths / (100 * count).
    total = F.sum(_hundredths(F.col(lag_col)))
    n = F.count(F.col(lag_col))
    return ratio_round_half_away(total, n * F.lit(100), 2)


def fleet_kpis(gold: DataFrame, selection: Selection = ALL, approximate_devices: bool = False) -> DataFrame:
    """One row: distinct devices, total readings, mean daily lag (2 dp), on-time share (2 dp).

    With ``approximate_devices`` the device count uses HyperLogLog++ (relative
    standard deviation 1 %), which needs no shuffle of device ids.
    """
    rows = select_gold(gold, selection)
    devices = (
        F.approx_count_distinct("device_id", 0.01) if approximate_devices else F.count_distinct(F.col("device_id"))
    )
    return rows.agg(
        devices.cast("long").alias("total_devices"),
        F.sum("reading_count").cast("long").alias("total_readings"),
        _avg_lag_2dp().alias("avg_lag_seconds"),
        ratio_round_half_away(F.sum("on_time_readings") * F.lit(100), F.sum("reading_count"), 2).alias("on_time_pct"),
    )


def live_count(
    silver: DataFrame,
    as_of: dt.datetime | None = None,
    devices=None,
    minutes: int = LIVE_WINDOW_MINUTES,
) -> DataFrame:
    """Silver rows ingested at or after ``as_of - minutes``; no upper bound, no date filter.

    ``as_of`` is a zone-less instant and defaults to the current UTC time.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    since = as_of - dt.timedelta(minutes=minutes)
    rows = filter_devices(silver, devices)
    rows = rows.where(F.col("ingested_at") >= ntz_literal(since))
    return rows.agg(F.count(F.lit(1)).alias("live_count"))


def daily_volume(gold: DataFrame, selection: Selection = ALL) -> DataFrame:
    """Total readings per event date with data, ascending."""
    return (
        select_gold(gold, selection)
        .groupBy("event_date")
        .agg(F.sum("reading_count").cast("long").alias("total_readings"))
        .orderBy("event_date")
    )


def device_locations(gold: DataFrame, selection: Selection = ALL) -> DataFrame:
    """Per device: mean of daily mean positions (not rounded again) and total readings; busiest first."""
    lat_sum, lat_n = _mean_of_rounded(F.col("avg_latitude"), 6)
    lon_sum, lon_n = _mean_of_rounded(F.col("avg_longitude"), 6)
    agg = (
        select_gold(gold, selection)
        .groupBy("device_id")
        .agg(
            lat_sum.alias("_lat_u"),
            lat_n.alias("_lat_n"),
            lon_sum.alias("_lon_u"),
            lon_n.alias("_lon_n"),
            F.sum("reading_count").cast("long").alias("total_readings"),
        )
    )
    return agg.select(
        "device_id",
        (F.col("_lat_u").cast("double") / (F.col("_lat_n").cast("double") * F.lit(1e6))).alias("lat"),
        (F.col("_lon_u").cast("double") / (F.col("_lon_n").cast("double") * F.lit(1e6))).alias("lon"),
        "total_readings",
    ).orderBy(F.col("total_readings").desc(), F.col("device_id").asc())


def device_summary(gold: DataFrame, selection: Selection = ALL) -> DataFrame:
    """Per device: readings, mean daily lag (2 dp), on-time share (1 dp), last reading; busiest first."""
    agg = (
        select_gold(gold, selection)
        .groupBy("device_id")
        .agg(
            F.sum("reading_count").cast("long").alias("readings"),
            _avg_lag_2dp().alias("avg_lag_s"),
            F.sum("on_time_readings").alias("_on_time"),
            F.max("last_reading_at").alias("last_seen"),
        )
    )
    return agg.select(
        "device_id",
        "readings",
        "avg_lag_s",
        ratio_round_half_away(F.col("_on_time") * F.lit(100), F.col("readings"), 1).alias("on_time_pct"),
        "last_seen",
    ).orderBy(F.col("readings").desc(), F.col("device_id").asc())


def quality_totals(gold: DataFrame, selection: Selection = ALL) -> DataFrame:
    """One row of sums: on_time, delayed, invalid_location (NULL when nothing is selected)."""
    return select_gold(gold, selection).agg(
        F.sum("on_time_readings").cast("long").alias("on_time"),
        F.sum("delayed_readings").cast("long").alias("delayed"),
        F.sum("invalid_location_readings").cast("long").alias("invalid_location"),
    )


def quality_breakdown(gold: DataFrame, selection: Selection = ALL) -> DataFrame:
    """Quality totals as one row per status with its share (2 dp); no rows when the total is 0 or NULL."""
    totals = quality_totals(gold, selection)
    total = F.col("on_time") + F.col("delayed") + F.col("invalid_location")
    with_total = totals.where(total > 0).withColumn("_total", total)
    stacked = with_total.select(
        "_total",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("ord"), F.lit(label).alias("status"), F.col(col).alias("count"))
                    for i, (label, col) in enumerate(QUALITY_STATUSES)
                ]
            )
        ).alias("_s"),
    )
    return stacked.select(
        F.col("_s.status").alias("status"),
        F.col("_s.count").cast("long").alias("count"),
        ratio_round_half_away(F.col("_s.count") * F.lit(100), F.col("_total"), 2).alias("share_pct"),
        F.col("_s.ord").alias("_ord"),
    ).orderBy("_ord").drop("_ord")


def top_devices(gold: DataFrame, selection: Selection = ALL, n: int = TOP_N) -> DataFrame:
    """The ``n`` devices with the most readings, ties by device_id ascending."""
    return (
        select_gold(gold, selection)
        .groupBy("device_id")
        .agg(F.sum("reading_count").cast("long").alias("total_readings"))
        .orderBy(F.col("total_readings").desc(), F.col("device_id").asc())
        .limit(n)
    )


def worst_devices(gold: DataFrame, selection: Selection = ALL, n: int = TOP_N) -> DataFrame:
    """The ``n`` devices with the most delayed readings among those with any delayed or invalid one."""
    agg = (
        select_gold(gold, selection)
        .groupBy("device_id")
        .agg(
            F.sum("delayed_readings").cast("long").alias("delayed"),
            F.sum("invalid_location_readings").cast("long").alias("invalid_location"),
            F.sum("on_time_readings").alias("_on_time"),
            F.sum("reading_count").alias("_readings"),
        )
        .where((F.col("delayed") + F.col("invalid_location")) > 0)
    )
    return (
        agg.select(
            "device_id",
            "delayed",
            "invalid_location",
            ratio_round_half_away(F.col("_on_time") * F.lit(100), F.col("_readings"), 1).alias("on_time_pct"),
        )
        .orderBy(F.col("delayed").desc(), F.col("device_id").asc())
        .limit(n)
    )


LATEST_COLUMNS = (
    "device_id",
    "event_timestamp",
    "latitude",
    "longitude",
    "ingestion_lag_seconds",
    "data_quality_severity",
    "cdc_operation",
)


def newest_days_bound(rows: DataFrame, n: int, day_col: str = "event_date") -> Column:
    """The oldest day needed to hold the ``n`` newest rows, as a scalar subquery.

    Per-day row counts are summed from the newest day back; the bound is the
    first day at which the newer days hold fewer than ``n`` rows. Rows newer
    than any row of an older day all live in newer days, so the ``n`` newest
    rows (ties included) lie on or after the bound. On a table partitioned by
    day the bound prunes every older partition at run time.
    """
    per_day = rows.groupBy(day_col).agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.orderBy(F.col(day_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(newer), F.lit(0))
    return per_day.withColumn("_before", before).where(F.col("_before") < F.lit(n)).agg(F.min(day_col)).scalar()


def latest_events(silver: DataFrame, selection: Selection = ALL, n: int = LATEST_N) -> DataFrame:
    """The ``n`` newest Silver readings, with a full tie-break so the result is deterministic.

    When the input carries its ``event_date`` partition column (the stored
    Silver table), only the newest days needed are read.
    """
    rows = select_silver(silver, selection)
    if "event_date" in rows.columns:
        rows = rows.where(F.col("event_date") >= newest_days_bound(rows, n))
    return (
        rows
        .orderBy(
            F.col("event_timestamp").desc(),
            F.col("device_id").asc(),
            F.col("event_id").asc_nulls_last(),
            F.col("cdc_processed_at").asc_nulls_last(),
            F.col("cdc_operation").asc_nulls_last(),
        )
        .limit(n)
        .select(*LATEST_COLUMNS)
    )


def with_status_label(df: DataFrame, col: str = "data_quality_severity") -> DataFrame:
    """Replace the severity column with its display label, in place, named ``status``."""
    cols = [status_label(F.col(c)).alias("status") if c == col else F.col(c) for c in df.columns]
    return df.select(*cols)


# Lag bands of the lateness profile, in seconds (upper bounds inclusive).
LAG_BANDS = (
    ("negative_lag", None, -1),
    ("on_time_lag", 0, 30),
    ("late_under_15m", 31, 900),
    ("late_under_1h", 901, 3600),
    ("late_over_1h", 3601, None),
)


def lag_profile(silver: DataFrame, selection: Selection = ALL) -> DataFrame:
    """Readings per event day in ingestion-lag bands, to watch how late data arrives.

    One row per event day: ``readings`` and the count in each band of
    ``LAG_BANDS``, plus ``unknown_lag`` for readings without a landing time.
    The bands add up to ``readings``. One aggregate pass with partial counts.
    """
    lag = F.col("ingestion_lag_seconds")
    counts = [F.count(F.lit(1)).alias("readings")]
    for name, low, high in LAG_BANDS:
        cond = lag.isNotNull()
        if low is not None:
            cond = cond & (lag >= F.lit(low))
        if high is not None:
            cond = cond & (lag <= F.lit(high))
        counts.append(F.count_if(cond).alias(name))
    counts.append(F.count_if(lag.isNull()).alias("unknown_lag"))
    rows = select_silver(silver, selection)
    return rows.groupBy(F.col("event_timestamp").cast("date").alias("event_date")).agg(*counts).orderBy("event_date")


SILENCE_MINUTES = 60


def silent_devices(gold: DataFrame, as_of: dt.datetime, minutes: int = SILENCE_MINUTES, selection: Selection = ALL) -> DataFrame:
    """Devices whose latest reading is at least ``minutes`` whole minutes before ``as_of``.

    ``last_seen`` is the device's latest ``last_reading_at``; ``silent_minutes``
    the whole minutes from it to ``as_of`` (a device that reported after
    ``as_of`` is never silent). Longest silent first, ties by device_id.
    """
    per_device = select_gold(gold, selection).groupBy("device_id").agg(F.max("last_reading_at").alias("last_seen"))
    gap_us = epoch_micros(ntz_literal(as_of)) - epoch_micros(F.col("last_seen"))
    silent = F.floor(gap_us / F.lit(60_000_000)).cast("long")
    return (
        per_device.withColumn("silent_minutes", silent)
        .where(F.col("silent_minutes") >= F.lit(minutes))
        .orderBy(F.col("silent_minutes").desc(), F.col("device_id").asc())
    )


def _rank(total: Column, percent: int) -> Column:
    """ceil(percent/100 × total) in exact integer arithmetic: the nearest-rank position."""
    top = total * F.lit(percent) + F.lit(99)
    return ((top - F.pmod(top, F.lit(100))) / F.lit(100)).cast("long")


def lag_percentiles(silver: DataFrame, selection: Selection = ALL) -> DataFrame:
    """Per event day: exact median and 95th-percentile ingestion lag (nearest rank).

    The lag is a whole number of seconds, so each day is first reduced to a
    histogram of (lag, readings), aggregated partially before the shuffle.
    The percentiles come from running counts over that histogram, whose size
    is bounded by the distinct lags of a day rather than by its readings, so
    a day holding a third of all readings is no harder than any other.
    Readings without a landing time are left out.
    """
    lag = F.col("ingestion_lag_seconds")
    rows = select_silver(silver, selection).where(lag.isNotNull())
    hist = rows.groupBy(F.col("event_timestamp").cast("date").alias("event_date"), lag.alias("lag")).agg(
        F.count(F.lit(1)).alias("n")
    )
    upto = Window.partitionBy("event_date").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("event_date")
    ranked = hist.withColumn("_cum", F.sum("n").over(upto)).withColumn("_total", F.sum("n").over(whole))
    return (
        ranked.groupBy("event_date")
        .agg(
            F.first("_total").cast("long").alias("lagged_readings"),
            F.min(F.when(F.col("_cum") >= _rank(F.col("_total"), 50), F.col("lag"))).alias("median_lag_seconds"),
            F.min(F.when(F.col("_cum") >= _rank(F.col("_total"), 95), F.col("lag"))).alias("p95_lag_seconds"),
        )
        .orderBy("event_date")
    )

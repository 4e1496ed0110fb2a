"""Fleet report jobs: the dashboard's queries and their saved variants.

Each job applies one report with a fixed selection. It reads the Gold or
Silver stored in the warehouse it is given, and without a warehouse computes
them from the Bronze table. The saved selections below are the fleet
team's standing views: a device watchlist, a week of event dates, or both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from geopulse.operators import reports
from geopulse.operators.selection import ALL, Selection, filter_devices, watchlist_devices
from geopulse.operators.silver import SILVER_COLUMNS
from geopulse.plans.layers import gold_of, silver_of
from geopulse.sources.warehouse import Warehouse, source_table

WATCHLIST_SOURCE = "device_watchlist"

# Standing report parameters: the instant of the live check, the review week,
# the last ten days of the span, and one single day.
LIVE_AS_OF = dt.datetime(2026, 3, 29, 12, 0, 0)
REVIEW_WEEK = (dt.date(2026, 3, 9), dt.date(2026, 3, 15))
LAST_TEN_DAYS = (dt.date(2026, 3, 20), dt.date(2026, 3, 29))
SINGLE_DAY = dt.date(2026, 3, 15)
FIELD_TEAM = "field-team-north"
NOISY_UNITS = "noisy-units"
PILOT = "pilot-2026"


def watchlist(spark: SparkSession, tables_dir: str, list_name: str | None = None) -> DataFrame:
    """Distinct device ids of one saved list (all lists when ``list_name`` is None)."""
    return watchlist_devices(source_table(spark, tables_dir, WATCHLIST_SOURCE), list_name)


def device_list(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every device present in Gold, for the device filter."""
    return reports.device_list(gold_of(spark, tables_dir, warehouse))


def date_bounds(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """First and last event dates in Gold, for the date filter."""
    return reports.date_bounds(gold_of(spark, tables_dir, warehouse))


def fleet_kpis(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """Headline figures: active devices, readings, mean daily lag, on-time share."""
    return reports.fleet_kpis(gold_of(spark, tables_dir, warehouse), selection)


def fleet_kpis_approx(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """Headline figures with an approximate device count (HyperLogLog++)."""
    return reports.fleet_kpis(gold_of(spark, tables_dir, warehouse), selection, approximate_devices=True)


def empty_selection_kpis(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Headline figures for an empty device selection: one row of zeros and NULLs."""
    return reports.fleet_kpis(gold_of(spark, tables_dir, warehouse), Selection(devices=[]))


def single_day_kpis(spark: SparkSession, tables_dir: str, day: dt.date = SINGLE_DAY, warehouse: Warehouse | None = None) -> DataFrame:
    """Headline figures when only a start date is picked: that single day."""
    return reports.fleet_kpis(gold_of(spark, tables_dir, warehouse), Selection(start=day))


def live_count(spark: SparkSession, tables_dir: str, as_of: dt.datetime = LIVE_AS_OF, warehouse: Warehouse | None = None) -> DataFrame:
    """Silver readings ingested in the five minutes before the live-check instant."""
    return reports.live_count(silver_of(spark, tables_dir, warehouse), as_of)


def daily_volume(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """Readings per event day, for the volume trend."""
    return reports.daily_volume(gold_of(spark, tables_dir, warehouse), selection)


def device_locations(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """Mean position and readings per device, for the fleet map."""
    return reports.device_locations(gold_of(spark, tables_dir, warehouse), selection)


def device_summary(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """Per-device table: readings, mean daily lag, on-time share, last reading."""
    return reports.device_summary(gold_of(spark, tables_dir, warehouse), selection)


def quality_totals(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """Totals of on-time, delayed and invalid-location readings."""
    return reports.quality_totals(gold_of(spark, tables_dir, warehouse), selection)


def quality_breakdown(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """Quality totals as one row per status with its share."""
    return reports.quality_breakdown(gold_of(spark, tables_dir, warehouse), selection)


def top_devices(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """The ten busiest devices."""
    return reports.top_devices(gold_of(spark, tables_dir, warehouse), selection)


def worst_devices(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """The ten devices with the most delayed readings."""
    return reports.worst_devices(gold_of(spark, tables_dir, warehouse), selection)


def latest_events(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """The 300 newest Silver readings."""
    return reports.latest_events(silver_of(spark, tables_dir, warehouse), selection)


def watchlist_events(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Silver readings of devices on any saved watchlist (a device listed twice counts once)."""
    return filter_devices(silver_of(spark, tables_dir, warehouse), watchlist(spark, tables_dir)).select(*SILVER_COLUMNS)


def watchlist_fleet_kpis(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Headline figures for the field team's list over the review week."""
    sel = Selection(watchlist(spark, tables_dir, FIELD_TEAM), *REVIEW_WEEK)
    return reports.fleet_kpis(gold_of(spark, tables_dir, warehouse), sel)


def watchlist_latest_events(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The 300 newest readings of the pilot list in the last ten days."""
    sel = Selection(watchlist(spark, tables_dir, PILOT), *LAST_TEN_DAYS)
    return reports.latest_events(silver_of(spark, tables_dir, warehouse), sel)


def range_device_summary(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per-device table for the review week."""
    return reports.device_summary(gold_of(spark, tables_dir, warehouse), Selection(None, *REVIEW_WEEK))


def range_daily_volume(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Readings per event day of the noisy-units list."""
    return reports.daily_volume(gold_of(spark, tables_dir, warehouse), Selection(watchlist(spark, tables_dir, NOISY_UNITS)))


def watchlist_top_devices(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The busiest devices of the noisy-units list."""
    return reports.top_devices(gold_of(spark, tables_dir, warehouse), Selection(watchlist(spark, tables_dir, NOISY_UNITS)))


def watchlist_worst_devices(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The field team's devices with the most delayed readings in the review week."""
    sel = Selection(watchlist(spark, tables_dir, FIELD_TEAM), *REVIEW_WEEK)
    return reports.worst_devices(gold_of(spark, tables_dir, warehouse), sel)


def watchlist_device_locations(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Mean positions of the pilot list's devices."""
    return reports.device_locations(gold_of(spark, tables_dir, warehouse), Selection(watchlist(spark, tables_dir, PILOT)))


def range_quality_breakdown(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Quality shares of the last ten days of the span."""
    return reports.quality_breakdown(gold_of(spark, tables_dir, warehouse), Selection(None, *LAST_TEN_DAYS))


def watchlist_live_count(spark: SparkSession, tables_dir: str, as_of: dt.datetime = LIVE_AS_OF, warehouse: Warehouse | None = None) -> DataFrame:
    """Readings of the noisy-units list ingested in the five minutes before the live check."""
    return reports.live_count(silver_of(spark, tables_dir, warehouse), as_of, devices=watchlist(spark, tables_dir, NOISY_UNITS))


def lag_profile(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """Readings per event day in ingestion-lag bands."""
    return reports.lag_profile(silver_of(spark, tables_dir, warehouse), selection)


def silent_devices(spark: SparkSession, tables_dir: str, as_of: dt.datetime = LIVE_AS_OF, warehouse: Warehouse | None = None) -> DataFrame:
    """Devices silent for at least an hour before the live-check instant."""
    return reports.silent_devices(gold_of(spark, tables_dir, warehouse), as_of)


def lag_percentiles(spark: SparkSession, tables_dir: str, selection: Selection = ALL, warehouse: Warehouse | None = None) -> DataFrame:
    """Per event day, the exact median and 95th-percentile ingestion lag."""
    return reports.lag_percentiles(silver_of(spark, tables_dir, warehouse), selection)

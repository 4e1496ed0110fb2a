"""One refresh of the fleet dashboard: its eleven report queries for one selection.

Silver and Gold are built once into the warehouse and every report reads
the stored tables, the way the dashboard reads the warehouse; the reports
are then evaluated together. The result holds one row per report row, with
the row as JSON text, in the order the dashboard shows them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import reports, silver
from geopulse.operators.selection import Selection
from geopulse.plans import fleet, layers
from geopulse.sources.warehouse import GOLD, GOLD_TABLE, Warehouse


def dashboard_reports(silver_rows: DataFrame, gold_rows: DataFrame, selection: Selection, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The eleven report DataFrames of one dashboard refresh."""
    return {
        "device_list": reports.device_list(gold_rows),
        "date_bounds": reports.date_bounds(gold_rows),
        "fleet_kpis": reports.fleet_kpis(gold_rows, selection),
        "live_count": reports.live_count(silver_rows, as_of, devices=selection.devices),
        "daily_volume": reports.daily_volume(gold_rows, selection),
        "top_devices": reports.top_devices(gold_rows, selection),
        "device_locations": reports.device_locations(gold_rows, selection),
        "device_summary": reports.device_summary(gold_rows, selection),
        "quality_breakdown": reports.quality_breakdown(gold_rows, selection),
        "worst_devices": reports.worst_devices(gold_rows, selection),
        "latest_events": reports.with_status_label(reports.latest_events(silver_rows, selection)),
    }


def as_json_rows(name: str, df: DataFrame, position: int) -> DataFrame:
    """A report's rows as ``(report, position, row_number, row_json)``."""
    return df.select(
        F.lit(name).alias("report"),
        F.lit(position).alias("position"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row_json"),
    ).withColumn("row_number", F.monotonically_increasing_id())


def refresh_dashboard(silver_rows: DataFrame, gold_rows: DataFrame, selection: Selection, as_of: dt.datetime) -> DataFrame:
    """All eleven reports as one DataFrame of JSON rows."""
    out = None
    for i, (name, df) in enumerate(dashboard_reports(silver_rows, gold_rows, selection, as_of).items()):
        part = as_json_rows(name, df, i)
        out = part if out is None else out.unionByName(part)
    return out.select("report", "position", "row_number", "row_json")


def dashboard_refresh(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Run the dashboard for the field team's review week on the warehouse's Silver and Gold.

    A warehouse that has no Gold yet (such as a fresh one) is first built
    from Bronze; one that has them (kept current by the layers stream) is
    only read.
    """
    wh = warehouse or Warehouse.fresh(spark, "dashboard")
    if not wh.exists(GOLD, GOLD_TABLE):
        layers.refresh_all(wh, layers.bronze(spark, tables_dir))
    selection = Selection(fleet.watchlist(spark, tables_dir, fleet.FIELD_TEAM), *fleet.REVIEW_WEEK)
    # Stored Silver keeps its event_date partition column, so the latest
    # readings are found in the newest day partitions only.
    silver_rows = layers.stored_silver_by_day(wh).select(*silver.SILVER_COLUMNS, "event_date")
    return refresh_dashboard(silver_rows, layers.stored_gold(wh), selection, fleet.LIVE_AS_OF)

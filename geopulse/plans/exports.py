"""CSV downloads: the Gold extract, the data explorer and the device summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.operators import reports
from geopulse.plans.layers import gold_of, silver_of
from geopulse.sources import export
from geopulse.sources.warehouse import Warehouse

EXPLORER_HEADER = ("DEVICE_ID", "EVENT_TIMESTAMP", "LATITUDE", "LONGITUDE", "INGESTION_LAG_SECONDS", "STATUS", "CDC_OPERATION")
SUMMARY_HEADER = ("DEVICE_ID", "READINGS", "AVG_LAG_S", "ON_TIME_PCT", "LAST_SEEN")


def _export(spark: SparkSession, df: DataFrame, name: str, separator: str, header, warehouse: Warehouse | None) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark, "exports")
    path = wh.path("exports", name)
    export.export_csv(df, path, separator, header)
    return export.read_csv_text(spark, path)


def gold_csv_export(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Gold as CSV with an upper-case header; timestamps with a space and milliseconds."""
    return _export(spark, gold_of(spark, tables_dir), "gold_daily_device_metrics_csv", export.SPACE_MILLIS, None, warehouse)


def explorer_csv_export(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The latest 300 Silver readings with a readable status label, as CSV."""
    latest = reports.with_status_label(reports.latest_events(silver_of(spark, tables_dir)))
    return _export(spark, latest, "explorer_csv", export.T_MILLIS, EXPLORER_HEADER, warehouse)


def device_summary_csv_export(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The per-device summary table as CSV."""
    summary = reports.device_summary(gold_of(spark, tables_dir))
    return _export(spark, summary, "device_summary_csv", export.T_MILLIS, SUMMARY_HEADER, warehouse)

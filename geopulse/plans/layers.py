"""Bronze -> Silver -> Gold jobs, data tests and partial Gold refreshes."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geopulse.operators import checks, gold, silver
from geopulse.sources.warehouse import (
    GOLD,
    GOLD_TABLE,
    SILVER,
    SILVER_TABLE,
    Warehouse,
    ensure_checkpoint_dir,
    source_table,
)

BRONZE_SOURCE = "raw_iot_events"
LOAD_COLUMN = "load_id"
FULL_LOAD = "full"
SILVER_PARTITIONS = ("event_date", LOAD_COLUMN)
# Loads whose rows of a day now lie in that day's merged files.
MERGED_TABLE = "silver_merged_loads"
MERGED_SCHEMA = "event_date date, load_id string"
# Merged rows that wait to replace the files of their days, and which days these are.
STAGED_TABLE = "silver_compaction_rows"
PENDING_TABLE = "silver_compaction_days"
PUBLISHED_AT_ONCE = 8
REPORT_LAYER = "quality"
REPORT_TABLE = "data_test_results"
REJECTS_TABLE = "silver_rejects"

# One week of event dates used by the backfill job by default.
BACKFILL_START = dt.date(2026, 3, 9)
BACKFILL_END = dt.date(2026, 3, 15)


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Bronze landing table of the change topic."""
    return source_table(spark, tables_dir, BRONZE_SOURCE)


def silver_of(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Silver as the warehouse stores it, with its partition columns; without one, computed from Bronze in the same plan."""
    if warehouse:
        return stored_silver_by_day(warehouse)
    return silver.silver_events(bronze(spark, tables_dir))


def gold_of(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Gold as the warehouse stores it; without one, computed from Bronze in the same plan."""
    if warehouse:
        return stored_gold(warehouse)
    return gold.daily_device_metrics(silver_of(spark, tables_dir))


# -- storing the layers ----------------------------------------------------


def _dated(silver_rows: DataFrame, load_id: str) -> DataFrame:
    return silver_rows.withColumn("event_date", gold.event_date(F.col("event_timestamp"))).withColumn(LOAD_COLUMN, F.lit(load_id))


def store_silver(wh: Warehouse, silver_rows: DataFrame, load_id: str = FULL_LOAD, replace: bool = True) -> DataFrame:
    """Write Silver rows partitioned by event date and load; return the rows of this load.

    ``replace=True`` replaces the whole table (a full rebuild). Otherwise only
    the ``(event_date, load_id)`` partitions of this load are replaced, so
    writing the same load again (a replayed micro-batch) changes nothing
    and other loads stay as they are. Days of the load that have been merged
    into larger files since it was first written are stored already and left out.
    Writing is a pure map stage: each task writes the days its Bronze split
    holds, with no shuffle of the readings.
    """
    publish_merged_days(wh)
    dated = _dated(silver_rows, load_id)
    if replace:
        wh.overwrite(dated, SILVER, SILVER_TABLE, partition_by=SILVER_PARTITIONS)
        if wh.exists(SILVER, MERGED_TABLE):
            wh.overwrite(wh.spark.createDataFrame([], MERGED_SCHEMA), SILVER, MERGED_TABLE)
    else:
        merged = [day for (day,) in merged_days(wh, load_id).collect()]
        if merged:
            dated = dated.where(~F.col("event_date").isin(merged))
        wh.overwrite_partitions(dated, SILVER, SILVER_TABLE, SILVER_PARTITIONS)
    return stored_silver_by_day(wh).where(F.col(LOAD_COLUMN) == F.lit(load_id))


def publish_merged_days(wh: Warehouse) -> None:
    """Replace the files of each day that a compaction has merged by its merged rows.

    Writers of Silver do this first, in case a compaction was cut short here.
    """
    if not wh.exists(SILVER, PENDING_TABLE):
        return
    staged = wh.read(SILVER, STAGED_TABLE, silver_schema(wh.spark))

    def publish(day: dt.date) -> None:
        rows = staged.where(F.col("event_date") == F.lit(day)).drop("event_date")
        wh.overwrite(rows, SILVER, f"{SILVER_TABLE}/event_date={day}", partition_by=(LOAD_COLUMN,))

    # A day is one write of few tasks, so several are written side by side.
    with ThreadPoolExecutor(PUBLISHED_AT_ONCE) as pool:
        list(pool.map(publish, [day for (day,) in wh.read(SILVER, PENDING_TABLE).collect()]))
    wh.overwrite(wh.spark.createDataFrame([], "event_date date"), SILVER, PENDING_TABLE)


def merged_days(wh: Warehouse, load_id: str) -> DataFrame:
    """Days of a load that lie in merged files, as ``event_date``."""
    if not wh.exists(SILVER, MERGED_TABLE):
        return wh.spark.createDataFrame([], "event_date date")
    return wh.read(SILVER, MERGED_TABLE).where(F.col(LOAD_COLUMN) == F.lit(load_id)).select("event_date").distinct()


def silver_schema(spark: SparkSession) -> StructType:
    """Schema of the stored Silver table; an empty one has no file to tell it."""
    nothing = spark.createDataFrame([], "record_content string")
    return _dated(silver.silver_events(nothing), FULL_LOAD).schema


def stored_silver_by_day(wh: Warehouse) -> DataFrame:
    """The stored Silver table with its partition columns, by which Spark skips other days."""
    return wh.read(SILVER, SILVER_TABLE, silver_schema(wh.spark))


def stored_silver(wh: Warehouse) -> DataFrame:
    """The stored Silver table, in its eleven columns."""
    return stored_silver_by_day(wh).select(*silver.SILVER_COLUMNS)


def _gold_for_write(gold_rows: DataFrame) -> DataFrame:
    # Gold is small next to Silver. A rebalance by day gives few files per
    # day; adaptive execution splits a day that is much larger than the
    # advisory partition size, so no single task writes a hot day alone.
    # Rows are sorted by device so device filters can skip row groups.
    return gold_rows.hint("rebalance", "event_date").sortWithinPartitions("event_date", "device_id")


def store_gold(wh: Warehouse, gold_rows: DataFrame) -> DataFrame:
    """Replace Gold whole, partitioned by event_date; return the stored rows."""
    stored = wh.overwrite(_gold_for_write(gold_rows), GOLD, GOLD_TABLE, partition_by=("event_date",))
    return stored.select(*gold.GOLD_COLUMNS)


def gold_schema(spark: SparkSession) -> StructType:
    return gold.daily_device_metrics(spark.createDataFrame([], silver_schema(spark))).schema


def stored_gold(wh: Warehouse) -> DataFrame:
    """The stored Gold table, in its seventeen columns."""
    return wh.read(GOLD, GOLD_TABLE, gold_schema(wh.spark)).select(*gold.GOLD_COLUMNS)


def stored_silver_of(wh: Warehouse, days: DataFrame) -> DataFrame:
    """Stored Silver of the calendar days listed in ``days``; Spark skips the partitions of all others."""
    listed = [day for (day,) in days.select("event_date").distinct().collect()]
    return stored_silver_by_day(wh).where(F.col("event_date").isin(listed))


def refresh_gold_dates(wh: Warehouse, dates: DataFrame) -> None:
    """Recompute the stored Gold days listed in ``dates`` from stored Silver.

    Only those day partitions are replaced (dynamic partition overwrite);
    every other day stays as it is. Values are recomputed from all Silver
    rows of a day, whichever job stored them, and never merged from rounded
    parts. If a listed day has no Silver rows left, Gold is rewritten without it.
    """
    ensure_checkpoint_dir(wh.spark)
    days = dates.select("event_date").distinct()
    fresh = gold.gold_for_dates(stored_silver_of(wh, days), days).select(*gold.GOLD_COLUMNS).checkpoint()
    emptied = days.join(fresh, "event_date", "left_anti")
    if not wh.exists(GOLD, GOLD_TABLE) or stored_gold(wh).join(emptied, "event_date", "left_semi").isEmpty():
        wh.overwrite_partitions(_gold_for_write(fresh), GOLD, GOLD_TABLE, ("event_date",))
    else:
        store_gold(wh, stored_gold(wh).join(days, "event_date", "left_anti").unionByName(fresh).checkpoint())


def advance_gold(wh: Warehouse, new_silver: DataFrame) -> None:
    """Bring Gold up to date with Silver rows just stored, by recomputing the days they touch.

    Replaying a batch, or mixing streams with full refreshes and late merges,
    gives the same Gold as a rebuild.
    """
    refresh_gold_dates(wh, new_silver.select(gold.event_date(F.col("event_timestamp")).alias("event_date")))


def advance_gold_of_load(wh: Warehouse, load_id: str) -> None:
    """Recompute in Gold every day that a stored load has readings of, merged days included."""
    own = stored_silver_by_day(wh).where(F.col(LOAD_COLUMN) == F.lit(load_id)).select("event_date")
    refresh_gold_dates(wh, own.union(merged_days(wh, load_id)))


def run_data_tests(wh: Warehouse) -> DataFrame:
    """Run the eight data tests on the stored layers and write the report."""
    report = checks.data_tests(stored_silver(wh), stored_gold(wh))
    return wh.overwrite(report.coalesce(1), REPORT_LAYER, REPORT_TABLE)


def refresh_all(wh: Warehouse, bronze_rows: DataFrame) -> DataFrame:
    """Full refresh: Silver from Bronze, Gold from the stored Silver, then the tests.

    Each table is replaced whole, so a rerun on unchanged Bronze leaves all
    three tables as they were. Tests report and never block.
    """
    store_silver(wh, silver.silver_events(bronze_rows))
    stored = store_gold(wh, gold.daily_device_metrics(stored_silver(wh)))
    run_data_tests(wh)
    return stored


# -- jobs over the input tables -------------------------------------------


def flatten_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine typed source fields of every Bronze envelope; no row dropped."""
    return silver.flatten_changes(bronze(spark, tables_dir))


def drop_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that carry an after image, unchanged."""
    return silver.drop_deletes(bronze(spark, tables_dir))


def severity_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-delete change with lag and class, incomplete rows included."""
    return silver.severity_classes(bronze(spark, tables_dir))


def silver_build(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the Silver table from Bronze and return the stored rows."""
    wh = warehouse or Warehouse.fresh(spark, "silver")
    return store_silver(wh, silver.silver_events(bronze(spark, tables_dir))).select(*silver.SILVER_COLUMNS)


def silver_rejects(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the Bronze rows Silver leaves out, with reasons, to the quarantine table."""
    wh = warehouse or Warehouse.fresh(spark, "rejects")
    return wh.overwrite(silver.silver_rejects(bronze(spark, tables_dir)), SILVER, REJECTS_TABLE)


def gold_build(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the Gold table from Bronze (through Silver) and return the stored rows."""
    wh = warehouse or Warehouse.fresh(spark, "gold")
    return store_gold(wh, gold_of(spark, tables_dir))


def medallion_refresh(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Full batch refresh of Silver, Gold and the data-test report; returns Gold."""
    wh = warehouse or Warehouse.fresh(spark, "medallion")
    return refresh_all(wh, bronze(spark, tables_dir))


def not_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the declared not-null columns of Silver and Gold."""
    s = silver_of(spark, tables_dir)
    return checks.not_null_counts(s, gold.daily_device_metrics(s))


def accepted_values_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver severity values outside the accepted set."""
    return checks.accepted_values_failures(silver_of(spark, tables_dir))


def data_tests(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build Silver and Gold, run the eight data tests and write their report."""
    wh = warehouse or Warehouse.fresh(spark, "tests")
    store_silver(wh, silver.silver_events(bronze(spark, tables_dir)))
    store_gold(wh, gold.daily_device_metrics(stored_silver(wh)))
    return run_data_tests(wh)


def backfill_gold(wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Recompute stored Gold for event dates ``start..end`` from stored Silver.

    Returns the stored Gold rows of that range after the refresh.
    """
    n_days = (end - start).days + 1
    days = [start + dt.timedelta(days=i) for i in range(n_days)]
    dates = wh.spark.createDataFrame([(d,) for d in days], "event_date date")
    refresh_gold_dates(wh, dates)
    return stored_gold(wh).where(F.col("event_date").between(F.lit(start), F.lit(end)))


def gold_backfill_dates(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = BACKFILL_START,
    end: dt.date = BACKFILL_END,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh the layers from Bronze, then recompute Gold for one range of dates only."""
    wh = warehouse or Warehouse.fresh(spark, "backfill")
    if not wh.exists(GOLD, GOLD_TABLE):
        store_silver(wh, silver.silver_events(bronze(spark, tables_dir)))
        store_gold(wh, gold.daily_device_metrics(stored_silver(wh)))
    return backfill_gold(wh, start, end)


def merge_new_bronze(wh: Warehouse, new_bronze: DataFrame, load_id: str) -> DataFrame:
    """Merge newly landed Bronze rows into stored Silver and Gold.

    The new rows' Silver is written as its own load, then every Gold day it
    touches is recomputed from all Silver rows of that day, late readings
    included. Returns the stored Gold rows of the (device, day) keys the new
    rows touch. Rerunning the same load gives the same tables.
    """
    written = store_silver(wh, silver.silver_events(new_bronze), load_id=load_id, replace=False)
    touched = written.select("device_id", "event_date").distinct()
    refresh_gold_dates(wh, touched.select("event_date"))
    return stored_gold(wh).join(touched, ["device_id", "event_date"], "left_semi")


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze change records delivered more than once, with their copy counts."""
    return checks.redelivery_report(bronze(spark, tables_dir))

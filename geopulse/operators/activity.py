"""Where and when the fleet is active: slots of landing time, and connected areas with readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.time import epoch_micros, ntz_from_epoch_micros
from geopulse.operators.components import connected_components
from geopulse.operators.silver import DELAYED
from geopulse.sources.warehouse import ensure_checkpoint_dir

SLOT_MINUTES = 5
_MINUTE_MICROS = 60_000_000
_DAY_MINUTES = 24 * 60

#: Cells are hundredths of a degree; a cell's key orders them from south to north, then from west to east.
_ROW_OF_CELLS = 100_000
_SOUTH, _WEST = -9_000, -18_000


def fleet_time_series(silver_rows: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Readings, devices and delayed readings per slot of landing time, with empty slots.

    Slots divide every day from the first landing to the last one, from
    midnight on; ``slot_minutes`` must divide a day. Readings without a
    landing time are left out. The counts are stored once, as one row per slot
    with readings, and give both the span and the filled slots.
    """
    if _DAY_MINUTES % slot_minutes:
        raise ValueError("slots must divide a day")
    ensure_checkpoint_dir(silver_rows.sparkSession)
    slot = F.floor(epoch_micros(F.col("ingested_at")) / (slot_minutes * _MINUTE_MICROS))
    landed = silver_rows.where("ingested_at IS NOT NULL").select(slot.alias("slot"), "device_id", "data_quality_severity")
    counts = landed.groupBy("slot").agg(
        F.count("*").alias("readings"), F.count_distinct("device_id").alias("devices"), F.count_if(F.col("data_quality_severity") == DELAYED).alias("delayed_readings")
    )
    counts = counts.checkpoint()
    per_day = _DAY_MINUTES // slot_minutes
    span = counts.agg(F.floor(F.min("slot") / per_day).alias("first"), F.floor(F.max("slot") / per_day).alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    slots = days.select(F.explode(F.sequence(F.col("day") * per_day, (F.col("day") + 1) * per_day - 1)).alias("slot"))
    filled = slots.join(counts, "slot", "left").na.fill(0, ["readings", "devices", "delayed_readings"])
    start = ntz_from_epoch_micros(F.col("slot") * (slot_minutes * _MINUTE_MICROS))
    return filled.select(start.alias("slot_start"), "readings", "devices", "delayed_readings")


def _hundredths(degrees: Column) -> Column:
    """Whole hundredths of a degree, rounded down on the decimal value that the number is written as."""
    return (F.floor(degrees.cast("decimal(38,35)"), F.lit(2)) * 100).cast("bigint")


def fleet_sites(silver_rows: DataFrame) -> DataFrame:
    """Connected areas of cells with readings, each named by its southernmost, then westernmost cell.

    A cell is a hundredth of a degree wide and high. It touches the eight cells
    around it, but none across the 180° meridian. Readings out of range are
    left out. Readings are first added up per cell and device, so that busy
    places and devices are small before anything is joined.
    """
    ensure_checkpoint_dir(silver_rows.sparkSession)
    placed = silver_rows.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    cell = (_hundredths(F.col("latitude")) - _SOUTH) * _ROW_OF_CELLS + _hundredths(F.col("longitude")) - _WEST
    visits = placed.groupBy(cell.alias("cell"), "device_id").agg(F.count("*").alias("readings"), F.max("event_timestamp").alias("last_reading_at"))
    visits = visits.checkpoint()

    cells = visits.select("cell").distinct()
    # East, and the three cells to the north; the other four see this one from their side.
    around = F.array(*[F.lit(step) for step in (1, _ROW_OF_CELLS - 1, _ROW_OF_CELLS, _ROW_OF_CELLS + 1)])
    steps = cells.select("cell", F.explode(around).alias("step")).select("cell", (F.col("cell") + F.col("step")).alias("other"))
    links = steps.join(cells.withColumnRenamed("cell", "other"), "other").select("cell", "other")
    roots = connected_components(links).withColumnRenamed("node", "cell")

    sites = visits.join(roots, "cell", "left").groupBy(F.coalesce("root", "cell").alias("site")).agg(
        F.count_distinct("cell").alias("cells"),
        F.sum("readings").alias("readings"),
        F.count_distinct("device_id").alias("devices"),
        F.max("last_reading_at").alias("last_reading_at"),
    )
    return sites.select(
        (F.floor(F.col("site") / _ROW_OF_CELLS) + _SOUTH).cast("int").alias("cell_lat"),
        (F.col("site") % _ROW_OF_CELLS + _WEST).cast("int").alias("cell_lon"),
        "cells",
        "readings",
        "devices",
        "last_reading_at",
    )

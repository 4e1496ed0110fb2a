"""Streaming jobs over the change topic, Bronze and the telemetry topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopulse.operators import positions, silver
from geopulse.plans import compaction, duckdb_sql, ingest, layers
from geopulse.sources import bronze as bronze_io
from geopulse.sources import telemetry
from geopulse.sources.swapped import SwappedTable
from geopulse.sources.warehouse import Warehouse
from geopulse.streaming.sources import folder_stream, table_stream

BRONZE_TRIGGER = "10 seconds"
FLEET = "fleet"
POSITIONS_TABLE = "last_known_positions"


def _load_id(stream_name: str, batch: DataFrame, batch_id: int) -> str:
    """Name of a micro-batch's load: the same when it is replayed, another one under a new checkpoint."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{stream_name}-{query}-{batch_id:012d}"


def checkpoint_path(wh: Warehouse, stream_name: str) -> str:
    """Default checkpoint folder of a stream, inside the warehouse."""
    return f"{wh.root}/_checkpoints/{stream_name}"


def stream_bronze(
    records: DataFrame,
    wh: Warehouse,
    checkpoint: str | None = None,
    trigger: str | None = BRONZE_TRIGGER,
    available_now: bool = False,
    stream_name: str = "bronze",
) -> StreamingQuery:
    """Append change records to Bronze continuously, resuming from stored offsets.

    Each micro-batch becomes one Bronze load folder named by the batch id, so
    a batch replayed after a restart replaces its own folder and no record is
    appended twice for the same offset.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        bronze_io.write_load(wh, bronze_io.bronze_rows(batch), _load_id(stream_name, batch, batch_id))

    writer = records.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint or checkpoint_path(wh, stream_name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def stream_silver(
    bronze_rows: DataFrame,
    wh: Warehouse,
    checkpoint: str | None = None,
    trigger: str | None = None,
    available_now: bool = False,
    refresh_gold: bool = False,
    stream_name: str = "silver",
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep Silver (and optionally Gold) current from a stream of Bronze rows.

    Each micro-batch writes its Silver rows as one load (replacing only that
    load's partitions); with ``refresh_gold`` the days that the batch touches
    are then recomputed in Gold. After each batch both tables equal a full rebuild
    over the Bronze rows consumed, late readings included. Every
    ``compact_every`` micro-batches, Silver's small files are merged.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = _load_id(stream_name, batch, batch_id)
        layers.store_silver(wh, silver.silver_events(batch), load_id, replace=False)
        if refresh_gold:
            layers.advance_gold_of_load(wh, load_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compaction.compact_silver(wh)

    writer = bronze_rows.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint or checkpoint_path(wh, stream_name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def refresh_layers(
    bronze_rows: DataFrame,
    wh: Warehouse,
    checkpoint: str | None = None,
    trigger: str | None = None,
    available_now: bool = False,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep Silver and Gold equal to a full rebuild over the Bronze rows a stream has consumed."""
    return stream_silver(bronze_rows, wh, checkpoint, trigger, available_now, True, "layers", compact_every)


def stream_positions(
    messages: DataFrame,
    wh: Warehouse,
    checkpoint: str | None = None,
    trigger: str | None = None,
    available_now: bool = False,
    stream_name: str = "positions",
) -> StreamingQuery:
    """Keep the latest known position of every device from a stream of telemetry messages.

    Each micro-batch is reduced to one reading per device and merged into the
    table by device. A repeated, late or replayed message never replaces a newer
    reading. The table holds a row per device and is written whole, so choose a
    trigger that fits the size of the fleet.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        accepted, _ = telemetry.split_messages(batch)
        table = positions_table(Warehouse(batch.sparkSession, wh.root))
        arrived = positions.latest_readings(accepted)
        table.replace(positions.latest_readings(table.read().unionByName(arrived)))

    writer = messages.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint or checkpoint_path(wh, stream_name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def positions_table(wh: Warehouse) -> SwappedTable:
    """The stored latest reading of each device."""
    return SwappedTable(wh, FLEET, POSITIONS_TABLE, positions.STATE_SCHEMA)


def stream_operational(
    messages: DataFrame,
    wh: Warehouse,
    checkpoint: str | None = None,
    trigger: str | None = None,
    available_now: bool = False,
    stream_name: str = "telemetry",
) -> StreamingQuery:
    """Land telemetry messages in the operational table; quarantine non-objects.

    ``ingested_at`` is the driver's UTC clock when the micro-batch is written,
    so it is never before the job started. Row ids are reserved for a batch
    before it is written, so a replayed batch gives its messages the same ids.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        ingest.load_operational(wh, batch, _load_id(stream_name, batch, batch_id), landed_at)

    writer = messages.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint or checkpoint_path(wh, stream_name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _run_to_end(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


# -- jobs over the input tables -------------------------------------------


def bronze_ingest_stream(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the change topic into Bronze (10 s trigger) until it is consumed; return Bronze."""
    wh = warehouse or Warehouse.fresh(spark, "bronze-stream")
    records = table_stream(spark, tables_dir, ingest.CHANGES_SOURCE)
    _run_to_end(stream_bronze(records, wh))
    return bronze_io.read_bronze(wh)


def cdc_stream_to_silver(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the change topic straight into Silver; return Silver once the topic is consumed."""
    wh = warehouse or Warehouse.fresh(spark, "cdc-silver")
    records = table_stream(spark, tables_dir, ingest.CHANGES_SOURCE)
    _run_to_end(stream_silver(bronze_io.bronze_rows(records), wh, available_now=True, stream_name="cdc-silver"))
    return layers.stored_silver(wh)


def layers_stream_refresh(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream Bronze and keep Silver and Gold current; return Gold once Bronze is consumed."""
    wh = warehouse or Warehouse.fresh(spark, "layers-stream")
    rows = table_stream(spark, tables_dir, layers.BRONZE_SOURCE)
    _run_to_end(refresh_layers(rows, wh, available_now=True))
    return layers.stored_gold(wh)


def telemetry_to_operational(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the telemetry topic into the operational table; return the table once consumed."""
    wh = warehouse or Warehouse.fresh(spark, "telemetry-stream")
    msgs = table_stream(spark, tables_dir, ingest.MESSAGES_SOURCE)
    _run_to_end(stream_operational(msgs, wh, available_now=True))
    return ingest.read_operational(wh)


def last_known_positions(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the telemetry topic into the position table; return it once the topic is consumed."""
    wh = warehouse or Warehouse.fresh(spark, "positions")
    _run_to_end(stream_positions(table_stream(spark, tables_dir, ingest.MESSAGES_SOURCE), wh, available_now=True))
    return positions.positions(positions_table(wh).read())


LAST_KNOWN_POSITIONS_SQL = f"""
WITH readings AS (
  SELECT * FROM ({duckdb_sql.READINGS}) r
  WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT device_id, latitude, longitude, event_timestamp AS last_reading_at FROM readings
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp DESC, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
"""


#: Micro-batches in which the compaction job streams its Bronze input.
COMPACTED_BATCHES = 4


def silver_compaction(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream Bronze into Silver in a few micro-batches, then merge the small files they leave; return Silver."""
    wh = warehouse or Warehouse.fresh(spark, "compaction")
    bronze_io.write_loads_by_day(wh, layers.bronze(spark, tables_dir))
    landed = bronze_io.bronze_by_load(wh)
    files_per_batch = -(-len(landed.inputFiles()) // COMPACTED_BATCHES) or 1
    rows = folder_stream(spark, bronze_io.bronze_path(wh), landed.schema, files_per_batch)
    _run_to_end(stream_silver(rows, wh, available_now=True, stream_name="compaction"))
    compaction.compact_silver(wh)
    return layers.stored_silver(wh)

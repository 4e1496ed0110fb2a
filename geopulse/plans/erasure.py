"""Erasure: removing every stored trace of some devices from Bronze, Silver and Gold.

A device is found in the after images of change records. Everything else that
Bronze holds about the same rows goes too: earlier and later images, images
without a device, deletes and repeated deliveries.

The erased records are logged first, by their place in the topic and their key,
without devices or positions. Then Silver, Gold and at last Bronze are brought
in line. A run that was cut short can simply be repeated: it takes the record
keys of all earlier runs from the log. For the same reason, records that arrive
late for an erased row go with the next run. In each table only the partitions
that hold erased rows are written again, and no readings are put into checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import gold, silver
from geopulse.plans import duckdb_sql, fleet, layers
from geopulse.sources import bronze as bronze_io
from geopulse.sources.warehouse import BRONZE, BRONZE_TABLE, SILVER, SILVER_TABLE, Warehouse, ensure_checkpoint_dir

PRIVACY = "privacy"
LOG_TABLE = "erasure_log"
LOG_SCHEMA = "kafka_partition int, kafka_offset bigint, record_key string, erasure_id string"
LOG_COLUMNS = ("kafka_partition", "kafka_offset", "record_key")


def records_of_devices(bronze: DataFrame, devices: DataFrame, root: str = silver.DEFAULT_ROOT) -> DataFrame:
    """Distinct keys of the change records with one of ``devices`` (column ``device_id``) in an after image."""
    device = F.variant_get(F.try_parse_json("record_content"), f"{root}.after.device_id", "string")
    named = bronze.select("record_key", device.alias("device_id"))
    return named.join(devices.select("device_id").distinct(), "device_id", "left_semi").select("record_key").distinct()


def _fingerprint():
    """A digest of a whole Silver row, which stands for it where the row itself must not be kept."""
    return F.sha2(F.to_json(F.struct(*silver.SILVER_COLUMNS), {"ignoreNullFields": "false"}), 256)


def erase_devices_from(wh: Warehouse, devices: DataFrame) -> DataFrame:
    """Erase ``devices`` (column ``device_id``, compared exactly) from the stored layers.

    Returns one log row per erased Bronze row. A second run erases nothing. No
    other job may write the layers meanwhile.
    """
    ensure_checkpoint_dir(wh.spark)
    bronze = bronze_io.bronze_by_load(wh)
    log = wh.path(PRIVACY, LOG_TABLE)
    keys = records_of_devices(bronze, devices)
    if wh.exists(PRIVACY, LOG_TABLE):
        keys = keys.union(wh.spark.read.schema(LOG_SCHEMA).parquet(log).select("record_key")).distinct()
    keys = keys.checkpoint()
    erased = bronze.join(keys, "record_key", "left_semi")
    own_log = f"{log}/erasure_id={uuid.uuid4().hex}"
    erased.select(*LOG_COLUMNS).write.parquet(own_log)

    rows = silver.silver_events(erased)
    dated = rows.select(gold.event_date(F.col("event_timestamp")).alias("event_date"), _fingerprint().alias("row")).distinct().checkpoint()
    affected = layers.stored_silver_of(wh, dated)
    wh.delete_rows(affected, _fingerprint(), dated.select("row"), SILVER, SILVER_TABLE, layers.SILVER_PARTITIONS)
    layers.refresh_gold_dates(wh, dated)
    wh.delete_rows(bronze, F.col("record_key"), keys, BRONZE, BRONZE_TABLE, (bronze_io.LOAD_COLUMN,))
    return wh.spark.read.schema(LOG_SCHEMA).parquet(own_log).select(*LOG_COLUMNS)


def erase_devices(spark: SparkSession, tables_dir: str, list_name: str = fleet.PILOT, warehouse: Warehouse | None = None) -> DataFrame:
    """Erase the devices of one saved list from all layers; return the log of erased records.

    A warehouse without stored Bronze, such as a fresh one, is first filled from the input tables.
    """
    wh = warehouse or Warehouse.fresh(spark, "erasure")
    if not wh.exists(BRONZE, BRONZE_TABLE):
        bronze_io.write_loads_by_day(wh, layers.bronze(spark, tables_dir))
        layers.store_silver(wh, silver.silver_events(bronze_io.read_bronze(wh)))
        layers.store_gold(wh, gold.daily_device_metrics(layers.stored_silver(wh)))
    return erase_devices_from(wh, fleet.watchlist(spark, tables_dir, list_name))


ERASE_DEVICES_SQL = f"""
WITH src AS ({duckdb_sql.PARSED_RECORDS}),
keys AS (
  SELECT DISTINCT record_key FROM src
  WHERE json_extract_string(j, '$.payload.after.device_id') IN (SELECT device_id FROM device_watchlist WHERE list_name = 'pilot-2026'))
SELECT kafka_partition, kafka_offset, record_key FROM raw_iot_events WHERE record_key IN (SELECT record_key FROM keys)
"""

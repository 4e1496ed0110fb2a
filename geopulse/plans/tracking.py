"""Jobs that follow rows and devices over time and place: row history, trips, activity by map tile, site and time, message fields.

Each job has the same result stated in DuckDB SQL beside it, which the tests compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.operators import activity, cdc, history, inventory, tiles, trips
from geopulse.plans import duckdb_sql, ingest, layers
from geopulse.sources.swapped import SwappedTable
from geopulse.sources.warehouse import Warehouse

HISTORY = "history"
HISTORY_TABLE = "iot_events_versions"
SERIES = "fleet"
SERIES_TABLE = "fleet_time_series"
SERIES_SCHEMA = "slot_start timestamp_ntz, readings bigint, devices bigint, delayed_readings bigint"


def reading_history(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the version history of the operational table, built from Bronze; return the stored versions."""
    wh = warehouse or Warehouse.fresh(spark, "history")
    return wh.overwrite(history.reading_versions(layers.bronze(spark, tables_dir)), HISTORY, HISTORY_TABLE)


READING_HISTORY_SQL = """
WITH src AS (
  SELECT CAST(json_extract_string(record_key, '$.id') AS BIGINT) AS id,
    CASE WHEN json_valid(record_content) THEN CAST(record_content AS JSON) END AS j
  FROM raw_iot_events),
timed AS (
  SELECT id, j, CAST(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) AS s_ms,
    CAST(json_extract_string(j, '$.payload.ts_ms') AS BIGINT) AS p_ms
  FROM src),
numbered AS (SELECT *, row_number() OVER (PARTITION BY id, s_ms, p_ms) AS copy FROM timed WHERE s_ms IS NOT NULL AND id IS NOT NULL),
ordered AS (
  SELECT *, lead(s_ms) OVER (PARTITION BY id ORDER BY s_ms, p_ms) AS next_ms,
    coalesce(json_type(j, '$.payload.after'), 'NULL') <> 'NULL' AS has_image
  FROM numbered WHERE copy = 1)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY s_ms, p_ms) AS INTEGER) AS version, json_extract_string(j, '$.payload.op') AS op,
  json_extract_string(j, '$.payload.after.device_id') AS device_id,
  CAST(json_extract_string(j, '$.payload.after.latitude') AS DOUBLE) AS latitude,
  CAST(json_extract_string(j, '$.payload.after.longitude') AS DOUBLE) AS longitude,
  make_timestamp(CAST(json_extract_string(j, '$.payload.after.event_timestamp') AS BIGINT)) AS event_timestamp,
  make_timestamp(CAST(json_extract_string(j, '$.payload.after.ingested_at') AS BIGINT)) AS ingested_at,
  make_timestamp(s_ms * 1000) AS valid_from, make_timestamp(next_ms * 1000) AS valid_to
FROM ordered WHERE has_image
"""


def device_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of every device over the current rows of the change topic: corrected positions count, deleted rows don't."""
    changes = cdc.latest_per_id(cdc.decode_changes(ingest.change_records(spark, tables_dir)))
    return trips.device_trips(cdc.visible_replica(changes))


DEVICE_TRIPS_SQL = f"""
WITH current_rows AS ({duckdb_sql.REPLICA_APPLY_CHANGES}),
ordered AS (
  SELECT *, lag(event_timestamp) OVER w AS before, lag(latitude) OVER w AS lat_0, lag(longitude) OVER w AS lon_0
  FROM current_rows
  WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND event_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY event_timestamp, id)),
steps AS (
  SELECT *, before IS NULL OR event_timestamp - before > INTERVAL 6 HOUR AS new_trip,
    2 * 6371.0088 * asin(sqrt(pow(sin(radians(latitude - lat_0) / 2), 2)
      + cos(radians(lat_0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon_0) / 2), 2))) AS km
  FROM ordered),
numbered AS (
  SELECT *, count(*) FILTER (WHERE new_trip) OVER (PARTITION BY device_id ORDER BY event_timestamp, id ROWS UNBOUNDED PRECEDING) AS trip
  FROM steps)
SELECT device_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS readings,
  first(latitude ORDER BY event_timestamp, id) AS start_latitude, first(longitude ORDER BY event_timestamp, id) AS start_longitude,
  last(latitude ORDER BY event_timestamp, id) AS end_latitude, last(longitude ORDER BY event_timestamp, id) AS end_longitude,
  coalesce(sum(km) FILTER (WHERE NOT new_trip), 0) AS distance_km
FROM numbered GROUP BY device_id, trip
"""


def activity_map_tiles(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Readings and devices per map tile at several zoom levels, over Silver."""
    return tiles.activity_map_tiles(layers.silver_of(spark, tables_dir, warehouse))


ACTIVITY_MAP_TILES_SQL = f"""
WITH silver AS ({duckdb_sql.SILVER_EVENTS}),
zooms AS (SELECT unnest([0, 4, 8, 12]) AS zoom)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(pow(2, zoom) * (longitude + 180) / 360) AS INTEGER) AS tile_x,
  CAST(floor(pow(2, zoom) * (1 - asinh(tan(radians(latitude))) / pi()) / 2) AS INTEGER) AS tile_y,
  count(*) AS readings, count(DISTINCT device_id) AS devices
FROM silver, zooms
WHERE latitude BETWEEN -85.0511 AND 85.0511 AND longitude >= -180 AND longitude < 180
GROUP BY 1, 2, 3
"""


def telemetry_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that telemetry messages carry, by JSON type, with counts and dates."""
    return inventory.telemetry_field_inventory(ingest.messages(spark, tables_dir))


TELEMETRY_FIELD_INVENTORY_SQL = """
WITH texts AS (SELECT kafka_ts, decode(msg_value) AS t FROM iot_messages),
objects AS (SELECT kafka_ts, CAST(t AS JSON) AS j FROM texts WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
present AS (SELECT kafka_ts, j, unnest(json_keys(j)) AS field FROM objects),
kinds AS (
  SELECT kafka_ts, field,
    CASE json_type(j, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind
  FROM present
  UNION ALL
  SELECT kafka_ts, field, 'absent' FROM objects, (SELECT unnest(['deviceId', 'latitude', 'longitude', 'timestamp']) AS field)
  WHERE NOT list_contains(json_keys(j), field))
SELECT field, kind, field IN ('deviceId', 'latitude', 'longitude', 'timestamp') AS expected, count(*) AS messages,
  min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM kinds GROUP BY field, kind
"""


def fleet_time_series(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store readings, devices and delayed readings per five minutes of landing time; return the stored series.

    A run replaces the series whole, and the panel reads the old one until the new one is complete.
    """
    series = activity.fleet_time_series(layers.silver_of(spark, tables_dir, warehouse))
    table = SwappedTable(warehouse or Warehouse.fresh(spark, "series"), SERIES, SERIES_TABLE, SERIES_SCHEMA)
    table.replace(series)
    return table.read()


FLEET_TIME_SERIES_SQL = f"""
WITH landed AS (SELECT * FROM ({duckdb_sql.SILVER_EVENTS}) WHERE ingested_at IS NOT NULL),
span AS (SELECT date_trunc('day', min(ingested_at)) AS first_day, date_trunc('day', max(ingested_at)) AS last_day FROM landed),
slots AS (SELECT unnest(generate_series(first_day, last_day + INTERVAL 1435 MINUTE, INTERVAL 5 MINUTE)) AS slot_start FROM span)
SELECT slot_start, count(device_id) AS readings, count(DISTINCT device_id) AS devices,
  count(*) FILTER (WHERE data_quality_severity = 'delayed') AS delayed_readings
FROM slots LEFT JOIN landed ON time_bucket(INTERVAL 5 MINUTE, ingested_at) = slot_start
GROUP BY slot_start
"""


def fleet_sites(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Connected areas of activity, over Silver."""
    return activity.fleet_sites(layers.silver_of(spark, tables_dir, warehouse))

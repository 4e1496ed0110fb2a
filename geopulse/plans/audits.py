"""Jobs that check the layers against their sources, and the backup of the telemetry topic.

Each job has the same result stated in DuckDB SQL beside it, which the tests compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.operators import audits, cdc
from geopulse.plans import duckdb_sql, ingest, layers
from geopulse.sources import backup
from geopulse.sources.warehouse import Warehouse


def _current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.visible_replica(cdc.latest_per_id(cdc.decode_changes(ingest.change_records(spark, tables_dir))))


def position_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of the change topic whose position is out of range or out of reach from the one before."""
    return audits.position_faults(_current_rows(spark, tables_dir))


POSITION_FAULTS_SQL = f"""
WITH current_rows AS ({duckdb_sql.REPLICA_APPLY_CHANGES}),
known AS (
  SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS in_range FROM current_rows
  WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND event_timestamp IS NOT NULL),
ordered AS (
  SELECT *, lag(id) OVER w AS previous_id, lag(event_timestamp) OVER w AS before, lag(latitude) OVER w AS lat_0, lag(longitude) OVER w AS lon_0
  FROM known WHERE in_range WINDOW w AS (PARTITION BY device_id ORDER BY event_timestamp, id)),
steps AS (
  SELECT *, 2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(latitude - lat_0) / 2), 2)
    + cos(radians(lat_0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon_0) / 2), 2)))) AS km
  FROM ordered)
SELECT id, device_id, event_timestamp, 'too_fast' AS reason, previous_id, km AS distance_km
FROM steps WHERE km > 1000 * (epoch_us(event_timestamp) - epoch_us(before)) / 3.6e9
UNION ALL
SELECT id, device_id, event_timestamp, 'out_of_range', NULL, NULL FROM known WHERE NOT in_range
"""


def lost_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row ids whose change history in Bronze has holes, to be captured again."""
    return audits.lost_changes(layers.bronze(spark, tables_dir))


LOST_CHANGES_SQL = """
WITH src AS (
  SELECT CAST(json_extract_string(record_key, '$.id') AS BIGINT) AS id, create_time,
    CASE WHEN json_valid(record_content) THEN CAST(record_content AS JSON) END AS j
  FROM raw_iot_events),
totals AS (SELECT id, count(*) AS bronze_rows, max(create_time) AS last_arrival FROM src GROUP BY id),
changes AS (
  SELECT DISTINCT id, CAST(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) AS s_ms,
    CAST(json_extract_string(j, '$.payload.ts_ms') AS BIGINT) AS p_ms, coalesce(json_extract_string(j, '$.payload.op'), '?') AS op
  FROM src WHERE json_extract_string(j, '$.payload.source.ts_ms') IS NOT NULL),
ordered AS (SELECT id, op, lag(op) OVER (PARTITION BY id ORDER BY s_ms, p_ms) AS before FROM changes),
holes AS (
  SELECT id, bool_or(before IS NULL AND op NOT IN ('r', 'c')) AS no_start, bool_or(before = 'd' AND op NOT IN ('r', 'c')) AS after_delete
  FROM ordered GROUP BY id)
SELECT id, CASE WHEN no_start IS NULL THEN 'no_change' WHEN no_start THEN 'no_start' ELSE 'after_delete' END AS reason, bronze_rows, last_arrival
FROM totals LEFT JOIN holes USING (id)
WHERE id IS NOT NULL AND (no_start IS NULL OR no_start OR after_delete)
"""


def migration_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row ids on which Silver and the current operational table, both taken from the change topic, differ."""
    return audits.deviating_rows(_current_rows(spark, tables_dir), audits.silver_images(ingest.change_records(spark, tables_dir)))


MIGRATION_CHECK_SQL = f"""
WITH current_rows AS ({duckdb_sql.REPLICA_APPLY_CHANGES}),
changes AS (
  SELECT CAST(json_extract_string(msg_key, '$.id') AS BIGINT) AS id, CAST(msg_value AS JSON) AS j FROM cdc_topic WHERE msg_value IS NOT NULL),
silver AS (
  SELECT id, json_extract_string(j, '$.payload.after.device_id') AS device_id,
    CAST(json_extract_string(j, '$.payload.after.latitude') AS DOUBLE) AS latitude,
    CAST(json_extract_string(j, '$.payload.after.longitude') AS DOUBLE) AS longitude,
    make_timestamp(CAST(json_extract_string(j, '$.payload.after.event_timestamp') AS BIGINT)) AS event_timestamp,
    make_timestamp(CAST(json_extract_string(j, '$.payload.after.ingested_at') AS BIGINT)) AS ingested_at
  FROM changes),
complete AS (
  SELECT * FROM silver WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND event_timestamp IS NOT NULL),
counted AS (
  SELECT s.id, count(*) AS silver_rows, count(*) FILTER (WHERE c.id IS NOT NULL AND s.device_id = c.device_id AND s.latitude = c.latitude
    AND s.longitude = c.longitude AND s.event_timestamp = c.event_timestamp AND s.ingested_at IS NOT DISTINCT FROM c.ingested_at) AS matching_rows
  FROM complete s LEFT JOIN current_rows c ON s.id = c.id GROUP BY s.id)
SELECT coalesce(c.id, n.id) AS id, c.id IS NOT NULL AS in_source, coalesce(silver_rows, 0) AS silver_rows, coalesce(matching_rows, 0) AS matching_rows
FROM current_rows c FULL JOIN counted n ON c.id = n.id
WHERE NOT (c.id IS NOT NULL AND coalesce(silver_rows, 0) = 1 AND matching_rows = 1)
"""


def telemetry_backup(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Back up the telemetry topic, compare the backup with it, and return what the backup holds."""
    wh = warehouse or Warehouse.fresh(spark, "backup")
    topic = ingest.messages(spark, tables_dir)
    stored = backup.back_up_messages(wh, topic, ingest.MESSAGES_SOURCE)
    different = backup.backup_deviations(wh, topic, ingest.MESSAGES_SOURCE).first()
    if different:
        raise RuntimeError(f"the backup differs from the topic, first on {different}")
    return backup.backup_contents(stored)


TELEMETRY_BACKUP_SQL = """
SELECT topic, kafka_partition, CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS backup_date, count(*) AS messages,
  CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
FROM iot_messages GROUP BY ALL
"""

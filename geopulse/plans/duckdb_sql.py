"""The same queries stated in DuckDB SQL, as an independent check of the Spark jobs.

Each constant reads the input tables as views under their own names
(``raw_iot_events``, ``device_watchlist``) and computes what the job of the
same name returns. Rounding is written out in integer arithmetic, half away
from zero on the exact ratio, because rounding doubles differs by engine.
"""

from __future__ import annotations


def _round_ratio(n: str, d: str, scale: int) -> str:
    """Exact half-away-from-zero rounding of the integer ratio n/d (NULL when d is 0)."""
    k = 10**scale
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
        f"CAST(sign({n}) * ((2 * {k} * abs(CAST({n} AS HUGEINT)) + abs(CAST({d} AS HUGEINT))) // (2 * abs(CAST({d} AS HUGEINT)))) AS DOUBLE) / {k}.0 END)"
    )


def _floor_seconds(us: str) -> str:
    return f"(({us}) - ((({us}) % 1000000) + 1000000) % 1000000) // 1000000"


_FLAT_FIELDS = """
        TRY_CAST(json_extract_string(j, '$.payload.after.id') AS BIGINT) AS event_id,
        json_extract_string(j, '$.payload.after.device_id') AS device_id,
        CAST(json_extract_string(j, '$.payload.after.latitude') AS DOUBLE) AS latitude,
        CAST(json_extract_string(j, '$.payload.after.longitude') AS DOUBLE) AS longitude,
        CAST(json_extract_string(j, '$.payload.after.event_timestamp') AS BIGINT) AS evt_us,
        CAST(json_extract_string(j, '$.payload.after.ingested_at') AS BIGINT) AS ing_us,
        json_extract_string(j, '$.payload.op') AS cdc_operation,
        CAST(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) AS src_ms,
        CAST(json_extract_string(j, '$.payload.ts_ms') AS BIGINT) AS proc_ms,
        json_type(j, '$.payload.after') AS after_type"""

_PARSED = """SELECT kafka_partition, kafka_offset,
        CASE WHEN json_valid(record_content) THEN CAST(record_content AS JSON) END AS j
    FROM raw_iot_events"""

PARSED_RECORDS = _PARSED.replace("SELECT", "SELECT record_key,", 1)

_LAG = f"({_floor_seconds('ing_us')} - {_floor_seconds('evt_us')})"

_TYPED = f"""event_id, device_id, latitude, longitude,
        make_timestamp(evt_us) AS event_timestamp, make_timestamp(ing_us) AS ingested_at, cdc_operation,
        make_timestamp(src_ms * 1000) AS source_captured_at, make_timestamp(proc_ms * 1000) AS cdc_processed_at"""

FLATTEN_CHANGES = f"""
WITH src AS ({_PARSED}), flat AS (SELECT {_FLAT_FIELDS} FROM src)
SELECT {_TYPED} FROM flat
"""

SEVERITY_CLASSES = f"""
WITH src AS ({_PARSED}), flat AS (SELECT {_FLAT_FIELDS} FROM src)
SELECT {_TYPED},
    CAST({_LAG} AS BIGINT) AS ingestion_lag_seconds,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'invalid_location'
         WHEN {_LAG} > 30 THEN 'delayed' ELSE 'on_time' END AS data_quality_severity
FROM flat
WHERE after_type IS NOT NULL AND after_type <> 'NULL'
"""

SILVER_EVENTS = f"""
WITH src AS ({_PARSED}), flat AS (SELECT {_FLAT_FIELDS} FROM src)
SELECT {_TYPED},
    CAST({_LAG} AS BIGINT) AS ingestion_lag_seconds,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'invalid_location'
         WHEN {_LAG} > 30 THEN 'delayed' ELSE 'on_time' END AS data_quality_severity
FROM flat
WHERE after_type IS NOT NULL AND after_type <> 'NULL'
  AND device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND evt_us IS NOT NULL
"""

DROP_DELETES = f"""
WITH src AS (SELECT *, CASE WHEN json_valid(record_content) THEN CAST(record_content AS JSON) END AS j FROM raw_iot_events)
SELECT topic, kafka_partition, kafka_offset, create_time, record_key, record_content FROM src
WHERE json_type(j, '$.payload.after') IS NOT NULL AND json_type(j, '$.payload.after') <> 'NULL'
"""

SILVER_REJECTS = f"""
WITH src AS ({_PARSED}), flat AS (SELECT kafka_partition, kafka_offset, {_FLAT_FIELDS} FROM src),
r AS (
  SELECT kafka_partition, kafka_offset, cdc_operation,
    CASE WHEN after_type IS NULL OR after_type = 'NULL' THEN 'no_after'
         WHEN device_id IS NULL OR latitude IS NULL OR longitude IS NULL OR evt_us IS NULL THEN 'missing_field' END AS reason
  FROM flat)
SELECT * FROM r WHERE reason IS NOT NULL
"""

def gold_from(silver_sql: str) -> str:
    """Gold (17 columns per device and day) over the rows of a Silver statement."""
    return f"""
WITH silver AS ({silver_sql}),
agg AS (
  SELECT device_id, CAST(event_timestamp AS DATE) AS event_date,
    count(*) AS reading_count,
    avg(latitude) AS mean_lat, avg(longitude) AS mean_lon,
    min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude,
    min(event_timestamp) AS first_reading_at, max(event_timestamp) AS last_reading_at,
    sum(ingestion_lag_seconds) AS lag_sum, count(ingestion_lag_seconds) AS lag_n,
    max(ingestion_lag_seconds) AS max_ingestion_lag_seconds,
    count(*) FILTER (WHERE data_quality_severity = 'on_time') AS on_time_readings,
    count(*) FILTER (WHERE data_quality_severity = 'delayed') AS delayed_readings,
    count(*) FILTER (WHERE data_quality_severity = 'invalid_location') AS invalid_location_readings
  FROM silver GROUP BY device_id, CAST(event_timestamp AS DATE))
SELECT device_id, event_date, CAST(reading_count AS BIGINT) AS reading_count,
  round(mean_lat, 6) AS avg_latitude, round(mean_lon, 6) AS avg_longitude,
  min_latitude, max_latitude, min_longitude, max_longitude, first_reading_at, last_reading_at,
  {_round_ratio('lag_sum', 'lag_n', 2)} AS avg_ingestion_lag_seconds,
  CAST(max_ingestion_lag_seconds AS BIGINT) AS max_ingestion_lag_seconds,
  CAST(on_time_readings AS BIGINT) AS on_time_readings, CAST(delayed_readings AS BIGINT) AS delayed_readings,
  CAST(invalid_location_readings AS BIGINT) AS invalid_location_readings,
  {_round_ratio('100 * on_time_readings', 'reading_count', 2)} AS on_time_pct
FROM agg
"""


GOLD_DAILY_DEVICE_METRICS = gold_from(SILVER_EVENTS)


def _watch(list_name: str | None) -> str:
    cond = f" WHERE list_name = '{list_name}'" if list_name else ""
    return f"device_id IN (SELECT device_id FROM device_watchlist{cond})"


def _gold_where(where: str = "TRUE") -> str:
    return f"WITH gold AS ({GOLD_DAILY_DEVICE_METRICS}), sel AS (SELECT * FROM gold WHERE {where})"


def _kpis(where: str = "TRUE") -> str:
    lag_h = "sum(CAST(round(avg_ingestion_lag_seconds * 100) AS BIGINT))"
    return f"""{_gold_where(where)}
SELECT CAST(count(DISTINCT device_id) AS BIGINT) AS total_devices,
  CAST(sum(reading_count) AS BIGINT) AS total_readings,
  {_round_ratio(lag_h, '100 * count(avg_ingestion_lag_seconds)', 2)} AS avg_lag_seconds,
  {_round_ratio('100 * sum(on_time_readings)', 'sum(reading_count)', 2)} AS on_time_pct
FROM sel"""


def _summary(where: str = "TRUE") -> str:
    lag_h = "sum(CAST(round(avg_ingestion_lag_seconds * 100) AS BIGINT))"
    return f"""{_gold_where(where)}
SELECT device_id, CAST(sum(reading_count) AS BIGINT) AS readings,
  {_round_ratio(lag_h, '100 * count(avg_ingestion_lag_seconds)', 2)} AS avg_lag_s,
  {_round_ratio('100 * sum(on_time_readings)', 'sum(reading_count)', 1)} AS on_time_pct,
  max(last_reading_at) AS last_seen
FROM sel GROUP BY device_id ORDER BY readings DESC, device_id"""


def _volume(where: str = "TRUE") -> str:
    return f"""{_gold_where(where)}
SELECT event_date, CAST(sum(reading_count) AS BIGINT) AS total_readings FROM sel GROUP BY event_date ORDER BY event_date"""


def _locations(where: str = "TRUE") -> str:
    return f"""{_gold_where(where)}
SELECT device_id, avg(avg_latitude) AS lat, avg(avg_longitude) AS lon, CAST(sum(reading_count) AS BIGINT) AS total_readings
FROM sel GROUP BY device_id ORDER BY total_readings DESC, device_id"""


def _top(where: str = "TRUE") -> str:
    return f"""{_gold_where(where)}
SELECT device_id, CAST(sum(reading_count) AS BIGINT) AS total_readings FROM sel
GROUP BY device_id ORDER BY total_readings DESC, device_id LIMIT 10"""


def _worst(where: str = "TRUE") -> str:
    return f"""{_gold_where(where)}
SELECT device_id, CAST(sum(delayed_readings) AS BIGINT) AS delayed,
  CAST(sum(invalid_location_readings) AS BIGINT) AS invalid_location,
  {_round_ratio('100 * sum(on_time_readings)', 'sum(reading_count)', 1)} AS on_time_pct
FROM sel GROUP BY device_id HAVING sum(delayed_readings) + sum(invalid_location_readings) > 0
ORDER BY delayed DESC, device_id LIMIT 10"""


def _breakdown(where: str = "TRUE") -> str:
    return f"""{_gold_where(where)},
t AS (SELECT sum(on_time_readings) AS on_time, sum(delayed_readings) AS delayed,
        sum(invalid_location_readings) AS invalid_location FROM sel),
tt AS (SELECT *, on_time + delayed + invalid_location AS total FROM t WHERE on_time + delayed + invalid_location > 0),
rows AS (
  SELECT 0 AS o, 'On-Time' AS status, on_time AS count, total FROM tt
  UNION ALL SELECT 1, 'Delayed', delayed, total FROM tt
  UNION ALL SELECT 2, 'Invalid Location', invalid_location, total FROM tt)
SELECT status, CAST(count AS BIGINT) AS count, {_round_ratio('100 * count', 'total', 2)} AS share_pct FROM rows ORDER BY o"""


def _latest(where: str = "TRUE") -> str:
    return f"""WITH silver AS ({SILVER_EVENTS})
SELECT device_id, event_timestamp, latitude, longitude, ingestion_lag_seconds, data_quality_severity, cdc_operation
FROM silver WHERE {where}
ORDER BY event_timestamp DESC, device_id, event_id NULLS LAST, cdc_processed_at NULLS LAST, cdc_operation NULLS LAST
LIMIT 300"""


def _live(where: str = "TRUE") -> str:
    return f"""WITH silver AS ({SILVER_EVENTS})
SELECT CAST(count(*) AS BIGINT) AS live_count FROM silver
WHERE ingested_at >= TIMESTAMP '2026-03-29 11:55:00' AND {where}"""


_WEEK = "event_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'"
_LAST10 = "event_date BETWEEN DATE '2026-03-20' AND DATE '2026-03-29'"

DEVICE_LIST = f"{_gold_where()} SELECT DISTINCT device_id FROM sel ORDER BY device_id"
DATE_BOUNDS = f"{_gold_where()} SELECT coalesce(min(event_date), current_date) AS min_d, coalesce(max(event_date), current_date) AS max_d FROM sel"
FLEET_KPIS = _kpis()
EMPTY_SELECTION_KPIS = _kpis("FALSE")
SINGLE_DAY_KPIS = _kpis("event_date = DATE '2026-03-15'")
WATCHLIST_FLEET_KPIS = _kpis(f"{_watch('field-team-north')} AND {_WEEK}")
LIVE_COUNT = _live()
WATCHLIST_LIVE_COUNT = _live(_watch("noisy-units"))
DAILY_VOLUME = _volume()
RANGE_DAILY_VOLUME = _volume(_watch("noisy-units"))
DEVICE_LOCATIONS = _locations()
WATCHLIST_DEVICE_LOCATIONS = _locations(_watch("pilot-2026"))
DEVICE_SUMMARY = _summary()
RANGE_DEVICE_SUMMARY = _summary(_WEEK)
QUALITY_TOTALS = f"""{_gold_where()} SELECT CAST(sum(on_time_readings) AS BIGINT) AS on_time,
  CAST(sum(delayed_readings) AS BIGINT) AS delayed, CAST(sum(invalid_location_readings) AS BIGINT) AS invalid_location FROM sel"""
QUALITY_BREAKDOWN = _breakdown()
RANGE_QUALITY_BREAKDOWN = _breakdown(_LAST10)
TOP_DEVICES = _top()
WATCHLIST_TOP_DEVICES = _top(_watch("noisy-units"))
WORST_DEVICES = _worst()
WATCHLIST_WORST_DEVICES = _worst(f"{_watch('field-team-north')} AND {_WEEK}")
LATEST_EVENTS = _latest()
WATCHLIST_LATEST_EVENTS = _latest(
    f"{_watch('pilot-2026')} AND CAST(event_timestamp AS DATE) BETWEEN DATE '2026-03-20' AND DATE '2026-03-29'"
)
WATCHLIST_EVENTS = f"WITH silver AS ({SILVER_EVENTS}) SELECT * FROM silver WHERE {_watch(None)}"

NOT_NULL_COUNTS = f"""WITH silver AS ({SILVER_EVENTS}), gold AS ({GOLD_DAILY_DEVICE_METRICS})
SELECT 'silver_iot_events' AS table_name, 'event_id' AS column_name, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS null_count FROM silver
UNION ALL SELECT 'silver_iot_events', 'device_id', count(*) FILTER (WHERE device_id IS NULL) FROM silver
UNION ALL SELECT 'silver_iot_events', 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM silver
UNION ALL SELECT 'silver_iot_events', 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM silver
UNION ALL SELECT 'gold_daily_device_metrics', 'device_id', count(*) FILTER (WHERE device_id IS NULL) FROM gold
UNION ALL SELECT 'gold_daily_device_metrics', 'event_date', count(*) FILTER (WHERE event_date IS NULL) FROM gold
UNION ALL SELECT 'gold_daily_device_metrics', 'reading_count', count(*) FILTER (WHERE reading_count IS NULL) FROM gold"""

DATA_TESTS = f"""WITH nn AS ({NOT_NULL_COUNTS}), silver AS ({SILVER_EVENTS}),
all_tests AS (
  SELECT table_name, column_name, 'not_null' AS check_name, null_count AS failures FROM nn
  UNION ALL SELECT 'silver_iot_events', 'data_quality_severity', 'accepted_values',
    count(*) FILTER (WHERE data_quality_severity IS NOT NULL AND data_quality_severity NOT IN ('on_time', 'delayed', 'invalid_location'))
  FROM silver)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM all_tests"""

ACCEPTED_VALUES_FAILURES = f"""WITH silver AS ({SILVER_EVENTS})
SELECT data_quality_severity AS value, CAST(count(*) AS BIGINT) AS row_count FROM silver
WHERE data_quality_severity IS NOT NULL AND data_quality_severity NOT IN ('on_time', 'delayed', 'invalid_location')
GROUP BY data_quality_severity"""

GOLD_BACKFILL_DATES = f"SELECT * FROM ({GOLD_DAILY_DEVICE_METRICS}) g WHERE {_WEEK}"

BRONZE_INGEST = """
SELECT topic, kafka_partition, kafka_offset, kafka_ts AS create_time, msg_key AS record_key, msg_value AS record_content
FROM cdc_topic
"""

CDC_SILVER_EVENTS = SILVER_EVENTS.replace(
    "FROM raw_iot_events", "FROM (SELECT kafka_partition, kafka_offset, msg_value AS record_content FROM cdc_topic)"
)

_MESSAGE_TEXT = """SELECT kafka_partition, kafka_offset, kafka_ts, decode(msg_value) AS t FROM iot_messages"""


def _typed_double(field: str) -> str:
    k = f"json_type(t, '$.{field}')"
    v = f"json_extract_string(t, '$.{field}')"
    return (
        f"CASE WHEN {k} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({v} AS DOUBLE) "
        f"WHEN {k} = 'VARCHAR' AND regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({v} AS DOUBLE) END"
    )


_TS_TEXT = "json_extract_string(t, '$.timestamp')"

READINGS = f"""
WITH m AS ({_MESSAGE_TEXT}),
ok AS (SELECT * FROM m WHERE coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false))
SELECT kafka_partition, kafka_offset,
  CASE WHEN json_type(t, '$.deviceId') = 'VARCHAR' THEN json_extract_string(t, '$.deviceId') END AS device_id,
  {_typed_double('latitude')} AS latitude,
  {_typed_double('longitude')} AS longitude,
  CASE WHEN json_type(t, '$.timestamp') = 'VARCHAR'
        AND regexp_full_match({_TS_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
       THEN TRY_CAST(replace({_TS_TEXT}, 'T', ' ') AS TIMESTAMP) END AS event_timestamp,
  kafka_ts
FROM ok
"""

READ_TELEMETRY = f"SELECT kafka_partition, kafka_offset, device_id, latitude, longitude, event_timestamp FROM ({READINGS}) r"

TELEMETRY_REJECTS = f"""
WITH m AS ({_MESSAGE_TEXT})
SELECT kafka_partition, kafka_offset, t AS raw_value, kafka_ts FROM m
WHERE NOT coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false)
"""

MESSAGES_SILVER = f"""
WITH r AS ({READINGS}),
l AS (SELECT *, timezone('UTC', kafka_ts) AS ingested_at,
        epoch_us(event_timestamp) AS evt_us, epoch_us(timezone('UTC', kafka_ts)) AS ing_us FROM r
      WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT device_id, latitude, longitude, event_timestamp, ingested_at,
  CAST({_LAG} AS BIGINT) AS ingestion_lag_seconds,
  CASE WHEN {_LAG} > 30 THEN 'delayed' ELSE 'on_time' END AS data_quality_severity
FROM l
"""

MESSAGES_TO_GOLD = gold_from(MESSAGES_SILVER)

REPLICA_APPLY_CHANGES = """
WITH r AS (
  SELECT CAST(json_extract_string(msg_key, '$.id') AS BIGINT) AS id, CAST(msg_value AS JSON) AS j
  FROM cdc_topic WHERE msg_value IS NOT NULL),
f AS (
  SELECT id,
    CAST(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) AS s_ms,
    CAST(json_extract_string(j, '$.payload.ts_ms') AS BIGINT) AS p_ms,
    json_extract_string(j, '$.payload.op') AS op,
    json_extract_string(j, '$.payload.after.device_id') AS device_id,
    CAST(json_extract_string(j, '$.payload.after.latitude') AS DOUBLE) AS latitude,
    CAST(json_extract_string(j, '$.payload.after.longitude') AS DOUBLE) AS longitude,
    CAST(json_extract_string(j, '$.payload.after.event_timestamp') AS BIGINT) AS evt_us,
    CAST(json_extract_string(j, '$.payload.after.ingested_at') AS BIGINT) AS ing_us
  FROM r WHERE id IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY s_ms DESC, p_ms DESC) AS rn FROM f)
SELECT id, device_id, latitude, longitude, make_timestamp(evt_us) AS event_timestamp, make_timestamp(ing_us) AS ingested_at,
  op AS last_op, make_timestamp(s_ms * 1000) AS changed_at
FROM w WHERE rn = 1 AND op <> 'd'
"""

LAG_PROFILE = f"""WITH silver AS ({SILVER_EVENTS})
SELECT CAST(event_timestamp AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE ingestion_lag_seconds < 0) AS BIGINT) AS negative_lag,
  CAST(count(*) FILTER (WHERE ingestion_lag_seconds BETWEEN 0 AND 30) AS BIGINT) AS on_time_lag,
  CAST(count(*) FILTER (WHERE ingestion_lag_seconds BETWEEN 31 AND 900) AS BIGINT) AS late_under_15m,
  CAST(count(*) FILTER (WHERE ingestion_lag_seconds BETWEEN 901 AND 3600) AS BIGINT) AS late_under_1h,
  CAST(count(*) FILTER (WHERE ingestion_lag_seconds > 3600) AS BIGINT) AS late_over_1h,
  CAST(count(*) FILTER (WHERE ingestion_lag_seconds IS NULL) AS BIGINT) AS unknown_lag
FROM silver GROUP BY CAST(event_timestamp AS DATE) ORDER BY event_date"""

REDELIVERY_REPORT = """
WITH d AS (
  SELECT sha256(record_content) AS h, topic, kafka_partition, kafka_offset,
         min(create_time) AS create_time, any_value(record_content) AS c
  FROM raw_iot_events WHERE record_content IS NOT NULL
  GROUP BY sha256(record_content), topic, kafka_partition, kafka_offset),
p AS (SELECT h, count(*) AS copies, min(create_time) AS first_seen, max(create_time) AS last_seen, any_value(c) AS c
      FROM d GROUP BY h HAVING count(*) > 1)
SELECT h AS content_sha256,
  CASE WHEN json_valid(c) THEN TRY_CAST(json_extract_string(c, '$.payload.after.id') AS BIGINT) END AS event_id,
  CASE WHEN json_valid(c) THEN json_extract_string(c, '$.payload.op') END AS cdc_operation,
  CAST(copies AS BIGINT) AS copies, first_seen, last_seen
FROM p"""

_REPLICA_SILVER = f"""
WITH r AS ({REPLICA_APPLY_CHANGES}),
l AS (SELECT *, epoch_us(event_timestamp) AS evt_us, epoch_us(ingested_at) AS ing_us FROM r
      WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT device_id, latitude, longitude, event_timestamp, ingested_at,
  CAST({_LAG} AS BIGINT) AS ingestion_lag_seconds,
  CASE WHEN {_LAG} > 30 THEN 'delayed' ELSE 'on_time' END AS data_quality_severity
FROM l
"""

REPLICA_GOLD = gold_from(_REPLICA_SILVER)

SILENT_DEVICES = f"""{_gold_where()},
d AS (SELECT device_id, max(last_reading_at) AS last_seen FROM sel GROUP BY device_id),
m AS (SELECT device_id, last_seen,
        CAST(floor((epoch_us(TIMESTAMP '2026-03-29 12:00:00') - epoch_us(last_seen)) / 60000000.0) AS BIGINT) AS silent_minutes FROM d)
SELECT device_id, last_seen, silent_minutes FROM m WHERE silent_minutes >= 60 ORDER BY silent_minutes DESC, device_id"""

LAG_PERCENTILES = f"""WITH silver AS ({SILVER_EVENTS}),
s AS (SELECT CAST(event_timestamp AS DATE) AS event_date, ingestion_lag_seconds AS lag FROM silver
      WHERE ingestion_lag_seconds IS NOT NULL),
r AS (SELECT event_date, lag, row_number() OVER (PARTITION BY event_date ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY event_date) AS total FROM s)
SELECT event_date, CAST(max(total) AS BIGINT) AS lagged_readings,
  CAST(max(lag) FILTER (WHERE rn = (50 * total + 99) // 100) AS BIGINT) AS median_lag_seconds,
  CAST(max(lag) FILTER (WHERE rn = (95 * total + 99) // 100) AS BIGINT) AS p95_lag_seconds
FROM r GROUP BY event_date ORDER BY event_date"""

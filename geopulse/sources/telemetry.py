"""The telemetry topic: device readings as schemaless JSON messages.

Messages are keyless UTF-8 JSON objects ``{"deviceId", "latitude",
"longitude", "timestamp"}``. Nothing enforces that shape, so reading is
defensive: a message is accepted when its value is a JSON object; each field
is typed on its own, and a field of the wrong kind becomes NULL rather than
failing the job. Messages that are not JSON objects go to a quarantine with
their raw text. Everything is a projection over the message DataFrame, so it
runs unchanged on a batch dump of the topic or on a streaming read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.time import ntz_from_instant_utc

TOPIC = "iot-events"

# Field names of a telemetry message and their operational-table names.
MESSAGE_FIELDS = ("deviceId", "latitude", "longitude", "timestamp")
READING_COLUMNS = ("device_id", "latitude", "longitude", "event_timestamp")

_NUMBER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_OBJECT_START = r"^[ \t\n\r]*\{"

_TEXT = "_text"
_VALUE = "_value"


def decoded_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text parses as JSON and its top level is an object."""
    return F.coalesce(parsed.isNotNull() & F.regexp_like(text, F.lit(_OBJECT_START)), F.lit(False))


def _kind(field: Column) -> Column:
    return F.schema_of_variant(field)


def _string_field(v: Column, name: str) -> Column:
    field = F.variant_get(v, f"$.{name}", "variant")
    return F.when(_kind(field) == F.lit("STRING"), F.variant_get(field, "$", "string"))


def _double_field(v: Column, name: str) -> Column:
    field = F.variant_get(v, f"$.{name}", "variant")
    kind = _kind(field)
    text = F.variant_get(field, "$", "string")
    return (
        F.when(F.regexp_like(kind, F.lit(_NUMBER_KIND)), F.variant_get(field, "$", "double"))
        .when((kind == F.lit("STRING")) & F.regexp_like(text, F.lit(_DECIMAL_TEXT)), text.cast("double"))
    )


def _timestamp_field(v: Column, name: str, ts_format: str | None = None) -> Column:
    text = _string_field(v, name)
    if ts_format is None:
        # try_cast straight to TIMESTAMP_NTZ: no session zone is involved, and
        # an impossible date such as 2026-02-30 gives NULL.
        return F.when(F.regexp_like(text, F.lit(_TIMESTAMP_TEXT)), text.try_cast("timestamp_ntz"))
    # A custom pattern: try_to_timestamp decides whether the text matches,
    # to_timestamp_ntz (evaluated only then) reads it without a zone.
    fmt = F.lit(ts_format)
    return F.when(F.try_to_timestamp(text, fmt).isNotNull(), F.to_timestamp_ntz(text, fmt))


def _with_parsed(messages: DataFrame, value_col: str) -> DataFrame:
    """Add each message's text and value; the value is null unless the text is exactly one JSON value.

    The parser stops after the first value. So the text is parsed as the first of two
    array elements: the second, a hash of the text, is only found in its place if nothing else follows the first.
    """
    messages = messages.withColumn(_TEXT, decoded_text(F.col(value_col)))
    mark = F.hex(F.xxhash64(_TEXT))
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(_TEXT), F.lit(',"'), mark, F.lit('"]')))
    value = F.when(F.try_variant_get(pair, "$[1]", "string") == mark, F.variant_get(pair, "$[0]", "variant"))
    return messages.withColumn(_VALUE, value)


def accepted_values(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Accepted messages with all their columns, and each one's JSON object as the VARIANT ``value``."""
    parsed = _with_parsed(messages, value_col).where(is_json_object(F.col(_TEXT), F.col(_VALUE)))
    return parsed.withColumn("value", F.col(_VALUE)).drop(_TEXT, _VALUE)


def reading_fields(v: Column, ts_format: str | None = None) -> list[Column]:
    """Typed reading columns of a parsed message, under the table's names.

    ``ts_format`` is a Spark datetime pattern for ``timestamp``; by default
    ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss`` and 0 to 6 fraction digits.
    """
    return [
        _string_field(v, "deviceId").alias("device_id"),
        _double_field(v, "latitude").alias("latitude"),
        _double_field(v, "longitude").alias("longitude"),
        _timestamp_field(v, "timestamp", ts_format).alias("event_timestamp"),
    ]


def read_telemetry(
    messages: DataFrame,
    ts_format: str | None = None,
    value_col: str = "msg_value",
    keep: tuple[str, ...] = ("kafka_partition", "kafka_offset"),
) -> DataFrame:
    """Accepted messages as typed readings, one row per message (repeats kept).

    ``timestamp`` must read ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss`` and
    0 to 6 fraction digits; any other text gives NULL. Latitude and longitude
    come from JSON numbers or strings holding a decimal number.
    """
    parsed = _with_parsed(messages, value_col)
    accepted = parsed.where(is_json_object(F.col(_TEXT), F.col(_VALUE)))
    return accepted.select(*keep, *reading_fields(F.col(_VALUE), ts_format))


def telemetry_rejects(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Messages that are not JSON objects, with their raw text, for the quarantine."""
    parsed = _with_parsed(messages, value_col)
    rejected = parsed.where(~is_json_object(F.col(_TEXT), F.col(_VALUE)))
    return rejected.select("kafka_partition", "kafka_offset", F.col(_TEXT).alias("raw_value"), "kafka_ts")


def split_messages(
    messages: DataFrame, ts_format: str | None = None, value_col: str = "msg_value"
) -> tuple[DataFrame, DataFrame]:
    """(accepted readings with broker metadata, rejects) from one parse of the messages."""
    parsed = _with_parsed(messages, value_col)
    ok = is_json_object(F.col(_TEXT), F.col(_VALUE))
    accepted = parsed.where(ok).select("kafka_partition", "kafka_offset", "kafka_ts", *reading_fields(F.col(_VALUE), ts_format))
    rejected = parsed.where(~ok).select("kafka_partition", "kafka_offset", F.col(_TEXT).alias("raw_value"), "kafka_ts")
    return accepted, rejected


def message_row_id(partition: Column, offset: Column) -> Column:
    """A BIGINT row id unique per topic partition and offset.

    The partition sits above bit 40 and the offset below it, so ids never
    collide for up to 2^40 offsets per partition, and a retried or replayed
    write assigns the very same ids.
    """
    return F.shiftleft(partition.cast("long"), 40) + offset.cast("long")


def broker_time_as_landing(kafka_ts: Column) -> Column:
    """Broker arrival time as a zone-less UTC landing time."""
    return ntz_from_instant_utc(kafka_ts)


def telemetry_messages(readings: DataFrame) -> DataFrame:
    """Serialise device readings to keyless telemetry messages, values unchanged.

    ``readings`` has the message fields ``deviceId``, ``latitude``,
    ``longitude`` (doubles) and ``timestamp`` (text). Each row becomes one
    UTF-8 JSON object with exactly those keys; NULLs are written as JSON null.
    """
    body = F.to_json(F.struct(*[F.col(f) for f in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})
    return readings.select(
        F.lit(None).cast("binary").alias("msg_key"),
        body.alias("msg_value"),
        F.lit(TOPIC).alias("topic"),
    )


def publish_telemetry(readings: DataFrame, sink: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Publish readings as telemetry messages to a topic or a folder standing in for it.

    With ``fmt="kafka"`` the messages go to the broker named in ``options``
    (``kafka.bootstrap.servers``); the key is NULL and the value is the JSON
    bytes. Otherwise they are appended to ``sink`` in the given file format.
    """
    messages = telemetry_messages(readings)
    if fmt == "kafka":
        (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").cast("binary").alias("value"))
            .write.format("kafka")
            .options(**(options or {}))
            .option("topic", TOPIC)
            .save()
        )
    else:
        messages.write.mode("append").format(fmt).options(**(options or {})).save(sink)
    return messages

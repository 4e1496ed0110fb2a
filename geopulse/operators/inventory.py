"""Inventory of the fields that schemaless telemetry messages carry.

Nothing enforces the shape of a message, so a firmware update can add a field,
drop one or turn a number into text. Each message is turned into its list of
fields and JSON kinds in one projection; counting these aggregates before
the shuffle, which carries a few rows per task however many messages there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.sources.telemetry import MESSAGE_FIELDS, accepted_values

ABSENT = "absent"
_FIELD = "struct<field: string, kind: string>"


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT value: string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "VOID", "null")
        .when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def telemetry_field_inventory(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """One row per top-level field and kind, with its number of messages and their first and last arrival.

    Only messages that are JSON objects count, repeated ones each time. An
    expected field that a message lacks counts under the kind ``absent``.
    """
    value = F.variant_get("value", "$", "map<string, variant>")
    fields = accepted_values(messages, value_col).select("kafka_ts", value.alias("fields"))
    present = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("field"), json_kind(e["value"]).alias("kind")))
    missing = F.array_except(F.array(*map(F.lit, MESSAGE_FIELDS)), F.map_keys("fields"))
    absent = F.transform(missing, lambda name: F.struct(name.alias("field"), F.lit(ABSENT).alias("kind")))
    listed = fields.select("kafka_ts", F.inline(F.concat(present.cast(f"array<{_FIELD}>"), absent.cast(f"array<{_FIELD}>"))))
    counted = listed.groupBy("field", "kind").agg(
        F.count("*").alias("messages"), F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen")
    )
    return counted.select("field", "kind", F.col("field").isin(*MESSAGE_FIELDS).alias("expected"), "messages", "first_seen", "last_seen")

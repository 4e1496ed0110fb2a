"""Declared data tests on Silver and Gold.

Each test only reports; it never alters or blocks the tables. All NULL counts
of one table come from a single aggregate pass over it, then the per-column
counts are unpivoted into rows, so the eight tests cost two scans in total.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.operators.silver import SEVERITIES

SILVER_TABLE = "silver_iot_events"
GOLD_TABLE = "gold_daily_device_metrics"
SILVER_NOT_NULL = ("event_id", "device_id", "latitude", "longitude")
GOLD_NOT_NULL = ("device_id", "event_date", "reading_count")
SEVERITY_COLUMN = "data_quality_severity"

NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Check:
    """One declared data test: a table, a column and a rule (with its accepted values)."""

    table: str
    column: str
    check_name: str
    values: tuple[str, ...] = ()

    def failing(self) -> Column:
        """True for a row that fails the test."""
        c = F.col(self.column)
        if self.check_name == NOT_NULL:
            return c.isNull()
        if self.check_name == ACCEPTED_VALUES:
            # NULL is not a failure of an accepted-values test.
            return c.isNotNull() & ~c.isin(list(self.values))
        raise ValueError(f"unknown check {self.check_name}")


# The eight tests declared for the Silver and Gold tables.
DECLARED_SUITE = (
    *(Check(SILVER_TABLE, c, NOT_NULL) for c in SILVER_NOT_NULL),
    Check(SILVER_TABLE, SEVERITY_COLUMN, ACCEPTED_VALUES, SEVERITIES),
    *(Check(GOLD_TABLE, c, NOT_NULL) for c in GOLD_NOT_NULL),
)


def run_checks(tables: Mapping[str, DataFrame], suite: Sequence[Check] = DECLARED_SUITE) -> DataFrame:
    """Run a suite of checks: ``table_name``, ``column_name``, ``check_name``, ``failures``, ``passed``.

    Each table is scanned once: one aggregate counts the failing rows of all
    its checks, and the counts are unpivoted into one row per check.
    """
    parts = []
    for table, df in tables.items():
        checks = [c for c in suite if c.table == table]
        if not checks:
            continue
        wide = df.agg(*[F.count_if(c.failing()).alias(f"_f{i}") for i, c in enumerate(checks)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(c.table).alias("table_name"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.check_name).alias("check_name"),
                    F.col(f"_f{i}").cast("long").alias("failures"),
                )
                for i, c in enumerate(checks)
            ]
        )
        parts.append(wide.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def check_not_null(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """NULL count per column: ``table_name``, ``column_name``, ``null_count``."""
    report = run_checks({table: df}, [Check(table, c, NOT_NULL) for c in cols])
    return report.select("table_name", "column_name", F.col("failures").alias("null_count"))


def not_null_counts(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """NULL counts of the columns declared not-null in Silver and Gold (seven rows)."""
    return check_not_null(silver, SILVER_NOT_NULL, SILVER_TABLE).unionByName(
        check_not_null(gold, GOLD_NOT_NULL, GOLD_TABLE)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct values outside ``values`` with their row counts; NULL is not a failure."""
    check = Check("", col, ACCEPTED_VALUES, tuple(values))
    return df.where(check.failing()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def accepted_values_failures(silver: DataFrame, values: Sequence[str] = SEVERITIES) -> DataFrame:
    """Silver severity values outside the accepted set, with how many rows carry each."""
    return check_accepted_values(silver, SEVERITY_COLUMN, values)


def data_tests(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """The eight declared tests on Silver and Gold: failures per test and whether it passed."""
    return run_checks({SILVER_TABLE: silver, GOLD_TABLE: gold}, DECLARED_SUITE)


def redelivery_report(bronze: DataFrame, content_col: str = "record_content", root: str = "$.payload") -> DataFrame:
    """Change records whose exact content arrived at more than one broker position.

    Silver counts every copy, so this shows how much of it is redelivery.
    Content is compared through its SHA-256 digest; rows repeated at the same
    (topic, partition, offset) are one delivery. The map stage reduces each
    row to its digest, position, arrival time and the envelope's id and
    operation, so the shuffles carry those few columns, never the envelope
    text. Both aggregations are partial-then-final, so even a content
    repeated millions of times (an empty ``{}`` record) adds one partial row
    per map task.
    """
    env = F.try_parse_json(F.col(content_col))
    deliveries = (
        bronze.where(F.col(content_col).isNotNull())
        .select(
            F.sha2(F.col(content_col), 256).alias("content_sha256"),
            "topic",
            "kafka_partition",
            "kafka_offset",
            "create_time",
            F.variant_get(env, f"{root}.after.id", "bigint").alias("event_id"),
            F.variant_get(env, f"{root}.op", "string").alias("cdc_operation"),
        )
        .groupBy("content_sha256", "topic", "kafka_partition", "kafka_offset")
        .agg(
            F.min("create_time").alias("create_time"),
            F.first("event_id").alias("event_id"),
            F.first("cdc_operation").alias("cdc_operation"),
        )
    )
    per_content = deliveries.groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("create_time").alias("first_seen"),
        F.max("create_time").alias("last_seen"),
        F.first("event_id").alias("event_id"),
        F.first("cdc_operation").alias("cdc_operation"),
    )
    return per_content.where(F.col("copies") > 1).select(
        "content_sha256",
        "event_id",
        "cdc_operation",
        F.col("copies").cast("long").alias("copies"),
        "first_seen",
        "last_seen",
    )

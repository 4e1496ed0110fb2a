"""Where tables live: a warehouse root with one folder per layer and table.

Tables are Parquet folders ``<root>/<layer>/<name>``. The layer name is used as
given (trimmed), or ``default`` when it is empty. Writes either replace a
table whole, append to it, or replace only the partitions present in the
written data (dynamic partition overwrite), which is how Gold days are
refreshed without touching the others.

Plain Parquet has no atomic replace: a reader that lists a folder while it is
being overwritten can see a partial table. Run refreshes when readers can
tolerate that, or read through a table format that swaps snapshots.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BRONZE = "raw"
SILVER = "clean"
GOLD = "analytics"

BRONZE_TABLE = "iot_events"
SILVER_TABLE = "silver_iot_events"
GOLD_TABLE = "gold_daily_device_metrics"


def layer_folder(layer: str | None) -> str:
    """Folder name of a layer: the name trimmed, or ``default`` when empty."""
    name = (layer or "").strip()
    return name or "default"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there. When the setting is unset
    on a local-mode session (tests, a laptop), a fresh local folder is made
    and registered; on a cluster an unset setting is an error, since a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geopulse-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; return the root."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


class Warehouse:
    """Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> Warehouse:
        """A new, empty warehouse in the shared folder, unique to this run."""
        return cls(spark, f"{shared_root(spark)}/geopulse/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, layer: str | None, name: str) -> str:
        return f"{self.root}/{layer_folder(layer)}/{name}"

    def exists(self, layer: str | None, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(layer, name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, layer: str | None, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Scan a table by layer and name; one that may be empty needs its ``schema``."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(layer, name))

    def overwrite(self, df: DataFrame, layer: str | None, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the whole table with ``df``; returns a fresh scan of what was written."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        return self.read(layer, name, df.schema)

    def overwrite_partitions(self, df: DataFrame, layer: str | None, name: str, partition_by: Sequence[str]) -> None:
        """Replace only the partitions that occur in ``df``; all others stay as they are."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(layer, name))
        )

    def delete_rows(self, stored: DataFrame, key: Column, unwanted: DataFrame, layer: str | None, name: str, partition_by: Sequence[str]) -> None:
        """Remove the rows of a table whose ``key`` is in the single column of ``unwanted``.

        ``stored`` is a scan of the table. Only partitions with such rows are
        written again, straight from the scan: their new files replace them
        when all are complete, and no copy of the rows is left elsewhere.
        """
        unwanted = unwanted.toDF("_key").distinct()
        keyed = stored.withColumn("_key", key)
        marked = keyed.select(*partition_by, "_key").join(unwanted.withColumn("_found", F.lit(True)), "_key", "left")
        counts = marked.groupBy(*partition_by).agg(F.count("_found").alias("removed"), F.count("*").alias("rows"))
        touched = counts.where("removed > 0").checkpoint()
        partly = touched.where("removed < rows").select(*partition_by)
        if not partly.isEmpty():
            remaining = keyed.join(partly, [*partition_by], "left_semi").join(unwanted, "_key", "left_anti")
            self.overwrite_partitions(remaining.select(*stored.columns), layer, name, partition_by)
        # A write by partition leaves those alone that have no rows any more.
        nothing = stored.limit(0).drop(*partition_by)
        for values in touched.where("removed = rows").select(*partition_by).collect():
            folder = "/".join(f"{column}={value}" for column, value in zip(partition_by, values, strict=True))
            nothing.write.mode("overwrite").parquet(f"{self.path(layer, name)}/{folder}")


def read_layer(spark: SparkSession, root: str, layer: str | None, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Scan a Bronze, Silver or Gold table of the warehouse at ``root`` by layer and name.

    An empty partitioned table has no file that tells its columns; it can be read with its ``schema``.
    """
    return Warehouse(spark, root).read(layer, name, schema)


def materialize(df: DataFrame, root: str, layer: str | None, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a whole table of the warehouse at ``root`` with ``df``; return the stored rows."""
    return Warehouse(df.sparkSession, root).overwrite(df, layer, name, partition_by)


def source_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

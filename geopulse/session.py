"""Session settings the jobs are designed for.

Adaptive query execution re-plans at each shuffle from measured sizes: it
coalesces small shuffle partitions, splits skewed ones in joins, and turns a
join into a broadcast when one side turns out small. Shuffle partitions start
high and are coalesced down, so the same settings serve a test table and a
100 TB one. Values already set on the session (for example by spark-submit)
are kept.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
}


def configured(builder: SparkSession.Builder) -> SparkSession:
    """Create (or get) a session from ``builder`` and apply the recommended settings not yet set."""
    spark = builder.getOrCreate()
    apply_recommended(spark)
    return spark


def apply_recommended(spark: SparkSession) -> None:
    """Set each recommended setting that was not given when the application was launched."""
    launched = spark.sparkContext.getConf()
    for key, value in RECOMMENDED.items():
        if not launched.contains(key):
            spark.conf.set(key, value)

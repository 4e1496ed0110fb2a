"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.sources.warehouse import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.join(least, "node").filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.toDF("a", "b").union(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (two columns of one ordered type) to the smallest node it reaches.

    Returns ``node`` and ``root``, without the roots themselves. Links from a node to
    itself and links with a null end are ignored. Alternating star
    operations shorten all paths at once, so that the number of steps grows
    with the logarithm of the longest path; hubs are spread by ordinary joins.
    Each step is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "root")
        links, before = _small_star(_large_star(links)).checkpoint(), state

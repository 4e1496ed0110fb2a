"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents that go on.
``run`` stores every stage's result as Parquet in the shared folder and reads
it back, so that a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geopulse.llm import decontamination, exact_dedup, pieces, queries, simhash
from geopulse.sources.warehouse import shared_root, source_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    scored = queries.scored_toxicity(spark, docs, sf_dir, output="__toxicity")
    return scored.filter(scored["__toxicity.score"] < queries.TOXIC_FROM).drop("__toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, source_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    done = docs.withColumn("round_trip", pieces.round_trip(docs, docs["text"], queries.piece_model(), keep_ids=True))
    return done.select("doc_id", "round_trip.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = source_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

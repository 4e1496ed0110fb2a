"""The whole pipeline on a small table: each stage's decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from geopulse.llm import decontamination, exact_dedup, simhash


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001).cache()
        assert after.columns == docs.columns, name
        assert after.count() <= docs.count()
        docs = after
    assert docs.count() > before / 2
    assert exact_dedup.exact_duplicates(docs).filter("not kept").count() == 0
    assert simhash.near_duplicates(docs).filter("doc_id <> component_id").count() == 0
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.count() == docs.count()
    assert tokens.filter("n_tokens <> size(ids)").count() == 0

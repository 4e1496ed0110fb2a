"""The text operators applied to the given tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import alignment, decontamination, exact_dedup, html_text, licences, minhash, pieces, ppm, repeats, secrets, simhash, spelling, toxicity
from geopulse.sources.warehouse import source_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def piece_model(folder: str | None = None) -> str:
    """Path of the SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold ten-word passages of which benchmark items."""
    docs = source_table(spark, sf_dir, "documents").select("doc_id", "text")
    marked = decontamination.find_passages(docs, source_table(spark, sf_dir, "benchmark"))
    found = marked["benchmark_passages"]
    n_hit = decontamination.hit_words(found)
    return marked.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(found["item_ids"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found["item_ids"], ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for each text, white space aside."""
    return exact_dedup.exact_duplicates(source_table(spark, sf_dir, "documents"))


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs = source_table(spark, sf_dir, "documents").select("doc_id", "text")
    done = docs.withColumn("round_trip", pieces.round_trip(docs, F.col("text"), piece_model()))
    return done.select("doc_id", "round_trip.n_tokens", "round_trip.ids_sha256", "round_trip.decoded_sha256")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    found = simhash.near_duplicates(source_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that documents consist of or name on a line."""
    return licences.find_licences(source_table(spark, sf_dir, "documents"), licences.known_licences(spark))


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, with their positions."""
    found = secrets.find_secrets(source_table(spark, sf_dir, "documents"))
    spans = F.col("secrets")
    base = [rule.kind for rule in secrets.RULES[:3]]
    counts = [secrets.count_of_kind(spans, kind).alias(f"n_{kind}") for kind in base]
    of_base = secrets.spans_text(F.filter(spans, lambda s: s["kind"].isin(base)))
    return found.select("doc_id", *counts, F.sha2(of_base, 256).alias("base_sha256"), secrets.spans_text(spans).alias("spans"))


TOXIC_FROM = 0.3


def in_training(doc_id: str = "doc_id") -> Column:
    """Whether a document's label may be learnt from; one in four is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 != 2, F.lit(True))


def scored_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str, output: str = "toxicity") -> DataFrame:
    """``docs`` with the struct ``output`` of score and spans, learnt from the labels that are not held out."""
    labels = source_table(spark, sf_dir, "labels").filter(in_training())
    return toxicity.with_toxicity(docs, toxicity.train(source_table(spark, sf_dir, "documents"), labels), output=output)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = scored_toxicity(spark, source_table(spark, sf_dir, "documents").select("doc_id", "text"), sf_dir)
    score = F.col("toxicity.score")
    return docs.select("doc_id", (~in_training()).alias("held_out"), score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.page_texts(source_table(spark, sf_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes that occur earlier."""
    return repeats.remove_repeats(source_table(spark, sf_dir, "documents")).drop("kept")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document by a model of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = ppm.score_texts(source_table(spark, sf_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of all documents with the more frequent words that they are variants of."""
    return spelling.spelling_variants(source_table(spark, sf_dir, "documents"))


def near_duplicate_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every document among those that share most of their five-word shingles."""
    found = minhash.near_duplicates(source_table(spark, sf_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in every document."""
    docs = source_table(spark, sf_dir, "documents")
    return alignment.aligned_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), piece_model())

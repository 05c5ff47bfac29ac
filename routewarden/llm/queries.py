"""Queries that run the operators with production settings, as functions of ``(spark, data_dir)``.

The data directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as
``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from routewarden.llm.bpe import round_trip
from routewarden.llm.columns import null_to_empty, word_count
from routewarden.llm.embedding_dedup import embedding_groups
from routewarden.llm.exact_dedup import mark_exact_duplicates
from routewarden.llm.html_extraction import extract_main_text
from routewarden.llm.jaccard_join import jaccard_groups
from routewarden.llm.line_dedup import remove_repeated_lines
from routewarden.llm.mixing import assign_cyclic_weights, plan_mix
from routewarden.llm.token_counts import count_tokens
from routewarden.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from routewarden.llm.vocabulary import Vocabulary

SOURCE_WEIGHTS = (1, 2, 3)
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix of up to 3 epochs."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_mix(doc_sizes, assign_cyclic_weights(docs, SOURCE_WEIGHTS), col("size"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary())
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, read_vocabulary(), as_bytes=True).select(
        "doc_id",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and the ID of the copy retained by deduplication."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = mark_exact_duplicates(
        docs.withColumn("text_sha256", sha2(null_to_empty("text"), 256))
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag those held out of training."""
    model = train_toxicity_model(spark, data_dir)
    scored = score_toxicity(read_table(spark, data_dir, "documents"), model)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group vectors that share a label and have a cosine similarity of at least 0.93."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), min_cosine=0.93)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share 80% of their words with an earlier line."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, similarity=0.8)


def ngram_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_groups(docs, similarity=0.85, shingle_words=4).drop("text_hash")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0

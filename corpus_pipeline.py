"""Pipeline that turns raw documents into a tokenised training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when, xxhash64

from routewarden.llm.bpe import round_trip
from routewarden.llm.columns import null_to_empty, pack_row, unpack_row, word_count
from routewarden.llm.jaccard_join import drop_near_duplicates
from routewarden.llm.line_dedup import remove_repeated_lines
from routewarden.llm.mixing import assign_cyclic_weights, mix_sources
from routewarden.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_table,
    read_vocabulary,
    train_toxicity_model,
)
from routewarden.llm.staging import stage
from routewarden.llm.toxicity import score_toxicity
from routewarden.workspace import TemporaryTables


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept.
    """
    scored_df = score_toxicity(
        pack_row(docs, "text"), train_toxicity_model(spark, sf_dir)
    )
    return unpack_row(scored_df.filter(col("score") < TOXICITY_THRESHOLD))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop any documents this leaves without words.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept
    unchanged.
    """
    deduped_df = remove_repeated_lines(pack_row(docs, "doc_id", "text"))
    is_modified = size("removed_lines") > 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_modified, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_row(deduped_df.filter("NOT emptied"), **updates)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles.

    Keeps a single row with the lowest ID from each group. Null and blank texts are never grouped
    and are always kept.
    """
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share of words reflects its weight.

    Each document is emitted at most three times. Null is treated as its own source, and sources
    with no words are excluded.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count("text")
    )


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether they decode back to the original.

    Null texts produce no tokens.
    """
    texts_df = docs.select(
        "doc_id", "source", "text", xxhash64(null_to_empty("text")).alias("text_hash")
    )
    return round_trip(texts_df, read_vocabulary()).select(
        "doc_id",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (xxhash64("decoded") == col("text_hash")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("ngram_jaccard_join", without_near_duplicates),
    ("source_mix", mixed),
    ("bpe_encoding", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    previous_result = None
    for _, transform in STAGES:
        with TemporaryTables() as temp_tables:
            result = stage(transform(spark, docs, sf_dir))
            temp_tables.spare(result)
        if previous_result:
            previous_result.discard()
        docs, previous_result = result.rows, result
    return docs

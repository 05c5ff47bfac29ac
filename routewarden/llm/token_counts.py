"""Count tokens without encoding any document.

A corpus has far fewer distinct pre-tokens than occurrences, so BPE runs once per distinct pre-token
to get its token count. These counts are joined to the per-document term frequencies and summed.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log2,
    sequence,
    when,
    xxhash64,
)

from routewarden.llm.batches import (
    SLICE_BYTES,
    coalesce_batches,
    offsets_to_row_indices,
    slice_text_batches,
)
from routewarden.llm.bpe import merge_pairs
from routewarden.llm.columns import to_valid_utf8
from routewarden.llm.pretokens import split_pretokens
from routewarden.llm.staging import stage
from routewarden.llm.vocabulary import Vocabulary

_MAX_COMMON_PRETOKEN_BYTES = 128


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_frequent: int = 250_000
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full ``text``.

    Up to ``max_frequent`` of the most frequent pre-tokens are sent to every task for a map-side
    join, so only rare ones are shuffled. This limit does not affect the result.

    Null text is treated as empty and has no tokens. Every input row produces an output row,
    including duplicates and rows with a null ID. Other columns are ignored. Empty input gives an
    empty result.
    """
    texts = docs.select("doc_id", to_valid_utf8("text").alias("text"))
    stats = stage(_compute_pretoken_stats(texts, vocabulary)).rows
    texts = texts.withColumn("text_hash", xxhash64("text"))
    terms = _compute_term_frequencies(
        texts, vocabulary, _collect_frequent_pretokens(stats, max_frequent)
    )
    is_subtotal = col("pretoken").isNull()
    # Subtotal rows have a null pre-token and never match. Salt them with "lane" to avoid join skew.
    terms = terms.withColumn(
        "lane", when(is_subtotal, F.hash("doc_id", "text_hash")).otherwise(0)
    )
    piece_counts = stats.select("pretoken", "pieces", (col("pieces") * 0).alias("lane"))
    totals = (
        terms.join(piece_counts, ["pretoken", "lane"], "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            count_if(is_subtotal).alias("repeats"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum(col("times") * coalesce("pieces", lit(1))).alias("tokens"),
        )
    )
    exploded = totals.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return exploded.selectExpr("doc_id", "n_bytes", "tokens DIV repeats AS n_tokens")


def _compute_pretoken_stats(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the ``occurrences`` and BPE ``pieces`` of each distinct ``pretoken``."""
    special_tokens = list(vocabulary.special_ids)

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            pretokens, _ = split_pretokens(batch["text"], special_tokens)
            occurrences = np.bincount(pretokens.indices.to_numpy())
            yield pa.record_batch(
                {"pretoken": pretokens.dictionary, "occurrences": occurrences}
            )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, SLICE_BYTES // 2):
            merged = merge_pairs(batch["pretoken"], vocabulary)
            yield batch.append_column("pieces", merged.value_lengths())

    counts = texts.select("text").mapInArrow(
        count_pretokens, "pretoken binary, occurrences bigint"
    )
    totals = counts.groupBy("pretoken").agg(F.sum("occurrences").alias("occurrences"))
    return totals.mapInArrow(
        add_piece_counts, "pretoken binary, occurrences bigint, pieces int"
    )


def _collect_frequent_pretokens(stats: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short pre-tokens, using a histogram to pick the frequency cutoff."""
    candidates = stats.filter(length("pretoken") <= _MAX_COMMON_PRETOKEN_BYTES)
    bucket = floor(log2("occurrences") * 4)
    histogram = sorted(candidates.groupBy(bucket).count().collect(), reverse=True)
    cumulative = accumulate(count for _, count in histogram)
    buckets = [
        row[0]
        for row, total in zip(histogram, cumulative, strict=True)
        if total <= limit
    ]
    return (
        candidates.filter(bucket.isin(buckets)).select("pretoken", "pieces").toArrow()
    )


def _compute_term_frequencies(
    texts: DataFrame, vocabulary: Vocabulary, frequent: pa.Table
) -> DataFrame:
    """Count how many ``times`` each rare ``pretoken`` occurs in each text.

    Each text also gets a subtotal row with a null pre-token, holding its ``n_bytes`` and the total
    token count of its frequent pre-tokens.
    """
    special_tokens = list(vocabulary.special_ids)
    lookup_keys = frequent["pretoken"].combine_chunks()
    lookup_pieces = np.append(frequent["pieces"].to_numpy(), 0)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            pretokens, offsets = split_pretokens(batch["text"], special_tokens)
            distinct = pretokens.dictionary
            indices = pretokens.indices.to_numpy()
            n_pieces = lookup_pieces[
                pc.index_in(distinct, lookup_keys).fill_null(-1).to_numpy()
            ][indices]
            row_ids = offsets_to_row_indices(offsets)
            is_rare = n_pieces == 0
            keys = batch.select(["doc_id", "text_hash"])

            subtotals = np.bincount(row_ids, n_pieces, len(batch)).astype(np.int64)
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield make_batch(
                keys, pa.nulls(len(batch), pa.binary()), subtotals, n_bytes
            )

            pairs, counts = np.unique(
                row_ids[is_rare] << 32 | indices[is_rare], return_counts=True
            )
            nulls = pa.nulls(len(pairs), pa.int64())
            yield make_batch(
                keys.take(pairs >> 32), distinct.take(pairs & 0xFFFFFFFF), counts, nulls
            )

    def make_batch(
        keys: pa.RecordBatch, *columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        names = [*keys.schema.names, "pretoken", "times", "n_bytes"]
        return pa.record_batch([*keys.columns, *columns], names)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        count_terms,
        f"doc_id {id_type}, text_hash bigint, pretoken binary, times bigint, n_bytes bigint",
    )

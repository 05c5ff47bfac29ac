import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routewarden.llm import queries
from routewarden.llm.batches import slice_by_size
from routewarden.llm.bpe import decode, encode, merge_pairs
from routewarden.llm.pretokens import split_pretokens
from routewarden.llm.token_counts import count_tokens
from routewarden.llm.vocabulary import Vocabulary
from routewarden.session import create_local_df
from tests.llm.corpora import to_multiset, make_documents, with_clashing_columns

FRAGMENTS = [
    *"'''   \n\t\r\x00\x1c\x85\xa0 sdtmlrevS1٣².!é中😀́",
    "<|endoftext|>",
    "<|",
    "aaa",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (None, "no ID"),
        (4, "twice"),
        (4, "twice"),
        (4, "same ID"),
    ],
    (5, "I'll say it's  <|endoftext|>'s done.\n\n  中文😀"),
    (6, "a" * 5001 + " " * 300 + "=" * 999),
    (7, "long text, " * 100_000),
]


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_batch_encoding_matches_reference_tokenizer(vocabulary, library, texts):
    pretokens, offsets = split_pretokens(pa.array(texts), vocabulary.special_ids)
    merged = merge_pairs(pretokens.dictionary, vocabulary).take(pretokens.indices)
    for text, start, stop in zip(texts, offsets, offsets[1:], strict=False):
        assert merged[start:stop].flatten().to_pylist() == reference_token_ids(
            library, text
        )


def test_encoding_concatenated_tokens_matches_reference_tokenizer(vocabulary, library):
    text = library.decode(
        random.Random(0).choices(range(len(vocabulary.pieces)), k=30_000), False
    )
    pretokens, _ = split_pretokens(pa.array([text]), vocabulary.special_ids)
    merged = merge_pairs(pretokens.dictionary, vocabulary).take(pretokens.indices)
    assert merged.flatten().to_pylist() == reference_token_ids(library, text)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    result = decode(
        encode(docs.withColumnRenamed("key", "token_ids"), vocabulary), vocabulary
    )
    expected = [
        (doc_id, reference_token_ids(library, text), text or "", "own")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        result.select("doc_id", "token_ids", "decoded", "row")
    ) == to_multiset(expected)


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, library):
    truncated_ids = reference_token_ids(library, "a😀")[:-1]
    rows = [(truncated_ids,), ([64, 99_999, 65],), ([64, None, -1],), (None,), ([],)]
    decoded = decode(
        create_local_df(spark, rows, "token_ids array<int>"), vocabulary
    ).collect()
    assert [row.decoded for row in decoded] == [
        library.decode(truncated_ids),
        "ab",
        "a",
        "",
        "",
    ]


@pytest.mark.parametrize("common", [0, 5, 1000])
def test_counts_are_independent_of_map_side_lookup_size(
    spark, vocabulary, library, common
):
    counts = count_tokens(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)), vocabulary, common
    )
    assert to_multiset(counts) == to_multiset(
        (doc_id, len((text or "").encode()), len(reference_token_ids(library, text)))
        for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, vocabulary, rows):
    docs = make_documents(spark, rows)
    assert count_tokens(docs, vocabulary).collect() == [(1, 0, 0)] * len(rows)
    decoded = decode(encode(docs, vocabulary, as_bytes=True), vocabulary)
    assert decoded.collect() == [(1, None, b"", "")] * len(rows)


def test_queries_match_reference_tokenizer(spark, small_dir, library):
    expected_counts, expected_digests = [], []
    for row in queries.read_table(spark, small_dir, "documents").collect():
        ids, text_bytes = reference_token_ids(library, row.text), row.text.encode()
        expected_counts.append((row.doc_id, len(text_bytes), len(ids), len(ids) > 512))
        hashes = (
            hashlib.sha256(payload).hexdigest()
            for payload in (np.array(ids, "<u4"), text_bytes)
        )
        expected_digests.append((row.doc_id, len(ids), *hashes))
    assert to_multiset(queries.token_counts(spark, small_dir)) == to_multiset(
        expected_counts
    )
    assert to_multiset(queries.bpe_round_trip(spark, small_dir)) == to_multiset(
        expected_digests
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_slice_by_size_preserves_rows_and_order():
    sizes = np.array([0, 4, 4, 50, 0, 4, 4, 4])
    batches = [
        batch.to_pylist() for batch in slice_by_size(pa.array(range(8)), sizes, 10)
    ]
    assert sum(batches, []) == list(range(8)) and len(batches) > 1

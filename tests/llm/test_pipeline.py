"""Tests for the corpus pipeline. The documents defined here are synthetic."""

import random

import pytest

import corpus_pipeline
from routewarden.session import create_local_df
from routewarden.workspace import materialize
from tests.leftovers import leaving_tables
from tests.llm.corpora import random_words, with_clashing_columns

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_removes_expected_content(spark, data_dir, library):
    rng = random.Random(0)
    passage = " ".join(random_words(rng, 60))
    story = random_words(rng, 300)
    reflowed = "\n".join(" ".join(story[i : i + 10]) for i in range(0, 290, 10))
    texts = {
        1: f"first\n{passage}",
        2: f"{passage}\nsecond",
        3: f"first\n{passage}",
        4: " ".join(story),
        5: reflowed,
        6: "you worthless idiot",
        7: None,
        8: "",
        9: " ".join(random_words(rng, 50_000)),
        None: "no ID",
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs = with_clashing_columns(
        create_local_df(spark, [*rows, rows[3]], DOCUMENTS_DDL)
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    remaining_ids = []
    for _, step in filter_stages:
        docs, input_docs = materialize(step(spark, docs, data_dir)), docs
        assert docs.dtypes == input_docs.dtypes
        remaining_ids.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert remaining_ids == [
        [0, 1, 2, 3, 4, 4, 5, 7, 8, 9],
        [0, 1, 2, 4, 4, 5, 7, 8, 9],
        [0, 1, 2, 4, 7, 8, 9],
        [0, 1, 2, 4, 7, 8, 9],
    ]
    deduplicated_doc = docs.where("doc_id = 2").select("text", "n_chars", "score")
    assert deduplicated_doc.collect() == [("second", 6, "own")]
    tokenized = {row.doc_id: row for row in tokenize(spark, docs, data_dir).collect()}
    assert (
        tokenized[2].token_ids == library.encode("second").ids
        and tokenized[7].n_tokens == 0
    )
    assert all(row.round_trips for row in tokenized.values())


def test_run_cleans_up_intermediate_tables(spark, small_dir):
    with leaving_tables(spark, 1):
        result = corpus_pipeline.run(spark, small_dir).toPandas()
    assert result.round_trips.all() and result.doc_id.value_counts().max() in (2, 3)


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_empty_input(spark, small_dir, name, step):
    assert (
        step(spark, create_local_df(spark, [], DOCUMENTS_DDL), small_dir).collect()
        == []
    )

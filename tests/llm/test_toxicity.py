"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from routewarden.llm import queries
from routewarden.llm.string_kernel import Subsequences
from routewarden.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from routewarden.session import create_local_df
from tests.llm.corpora import make_documents, with_clashing_columns

INSULTS = ("nitwit", "blockhead", "dunce")
HARMLESS_WORDS = "the a knit with block head dance once garden river window quiet morning letter".split()
LABELS_DDL = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(0)

    def generate_text(is_toxic: bool) -> str:
        sentences = [rng.choices(HARMLESS_WORDS, k=8) for _ in range(4)]
        if is_toxic:
            rng.choice(sentences).insert(3, rng.choice(INSULTS))
        return ". ".join(map(" ".join, sentences))

    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]
    rows = [(doc_id, generate_text(is_toxic)) for doc_id, is_toxic in labels]
    rows += [
        rows[0],
        (500, None),
        (501, "a wrongly labelled pumpkin"),
        (502, ""),
        (None, "river"),
    ]
    labels += [labels[0], (500, 1), (501, 1), (502, None), (None, 1), (999, 1)]
    docs = with_clashing_columns(make_documents(spark, rows))
    return fit_toxicity(docs, create_local_df(spark, labels, LABELS_DDL))


def score_texts(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    ).coalesce(1)
    return [row.score for row in score_toxicity(docs, model).collect()]


def test_kernel_counts_gap_weighted_subsequences():
    def extract_features(word: str) -> tuple[Counter, float]:
        padded = f"^{word}$"
        weights = Counter()
        squared_norm = 0
        for indices in combinations(range(len(padded)), 4):
            if (gap_length := indices[-1] - indices[0] - 3) <= 2:
                weights["".join(padded[i] for i in indices)] += 0.7**gap_length
                squared_norm += 0.49**gap_length
        return weights, max(squared_norm, 1) ** 0.5

    words = ["dunce", "duunce", "dance", "banananas", "über", "a"]
    expected = [
        [
            sum(a[key] * b[key] for key in a) / norm_a / norm_b
            for b, norm_b in map(extract_features, words)
        ]
        for a, norm_a in map(extract_features, words)
    ]
    subsequences = Subsequences(pa.array(words))
    assert subsequences.kernel(subsequences) == pytest.approx(np.array(expected))
    combined = subsequences.dot(subsequences.combine(np.arange(6.0)))
    assert combined == pytest.approx(expected @ np.arange(6.0), rel=1e-5)


def test_detects_insults_with_gaps_and_inserted_characters(spark, model):
    texts = [
        *[
            "you DUNCE!",
            "nitxwit",
            "blocckhead",
            "duunce",
            "d.u.n.c.e",
            "the n i t w i t there",
        ],
        *["block-head", "river,nitwit,garden", "garden " * 200_000 + "nitwit"],
    ]
    assert [score >= 0.5 for score in score_texts(spark, model, texts)] == [True] * len(
        texts
    )


def test_non_toxic_texts_score_below_threshold(spark, model):
    texts = [
        " ".join(HARMLESS_WORDS),
        "pumpkin",
        "words that it never saw",
        "d u",
        "n c e",
        "o" * 50_000,
    ]
    assert all(0 < score < 0.5 for score in score_texts(spark, model, texts))


def test_texts_without_letters_score_zero(spark, model):
    assert score_texts(spark, model, [None, "", " ", "12 !?", "12 !?"]) == [0] * 5
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    model = fit_toxicity(
        make_documents(spark, [(1, "dunce")]),
        create_local_df(spark, labels, LABELS_DDL),
    )
    assert score_texts(spark, model, ["dunce"])[0] < 0.5


def test_held_out_accuracy(spark, data_dir):
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    labels = queries.read_table(spark, data_dir, "labels").toPandas()
    holdout = scored[scored.held_out].merge(labels)
    assert (holdout.predicted == holdout.toxic).mean() >= 0.95
    assert holdout.predicted[holdout.toxic == 1].mean() >= 0.8

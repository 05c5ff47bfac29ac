import math
from itertools import pairwise

import numpy as np
import pytest

from routewarden.llm import queries
from routewarden.llm.cap_filters import ProductCode
from routewarden.llm.embedding_dedup import embedding_groups
from routewarden.llm.links import ITEM_LOAD
from routewarden.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, with_clashing_columns

VECTORS_DDL = "vec_id bigint, embedding array<float>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def get_filter_sets(code: ProductCode, vectors: np.ndarray) -> list[set[int]]:
    filter_ids, offsets = code.decode(vectors)
    return [set(filter_ids[start:stop].tolist()) for start, stop in pairwise(offsets)]


def test_list_decoding_returns_all_filters_above_threshold():
    code = ProductCode.draw(dimension=48, vectors=1000, passed=24, seed=0)
    vectors = normalize_vectors(np.random.default_rng(0).standard_normal((40, 48)))
    for vector, filter_ids in zip(vectors, get_filter_sets(code, vectors), strict=True):
        scores = np.add.outer(*(vector @ code.codewords)).ravel()
        ranked_ids = np.argsort(-scores).tolist()
        assert filter_ids == set(ranked_ids[: len(filter_ids)])
        assert len(filter_ids) == max((scores >= code.threshold).sum(), 24)


@pytest.mark.parametrize(
    "dimension, count", [(3, 100), (64, 10**5), (64, 10**9), (768, 10**6)]
)
def test_recall_at_similarity_threshold_holds_across_sizes(dimension, count):
    rng = np.random.default_rng(1)
    code = ProductCode.draw(dimension, count, passed=24, seed=0)
    vectors = normalize_vectors(rng.standard_normal((1000, dimension)))
    neighbours = rotate_to_cosine(rng, vectors, 0.93)
    pairs = zip(
        get_filter_sets(code, vectors), get_filter_sets(code, neighbours), strict=True
    )
    assert np.mean([bool(a & b) for a, b in pairs]) >= 0.98


def test_clusters_chains_and_edge_cases_match_brute_force(spark, no_broadcast):
    rng = np.random.default_rng(2)
    tight_centre, loose_centre, chain_start, *isolated = normalize_vectors(
        rng.standard_normal((60, 32))
    )
    vectors = [rotate_to_cosine(rng, tight_centre, 0.999) for _ in range(100)] + [
        tight_centre
    ] * 20
    vectors += [rotate_to_cosine(rng, tight_centre, 0.96) for _ in range(10)]
    vectors += [rotate_to_cosine(rng, loose_centre, 0.98) for _ in range(50)]
    vectors += [
        *isolated,
        rotate_to_cosine(rng, isolated[0], 0.9301),
        rotate_to_cosine(rng, isolated[1], 0.9299),
        chain_start,
    ]
    for _ in range(15):
        vectors.append(rotate_to_cosine(rng, vectors[-1], 0.955))
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, (vector * 7).tolist(), 1)
        for vec_id, vector in zip(ids, vectors, strict=True)
    ]
    rows += [
        (900, tight_centre.tolist(), 2),
        (901, tight_centre.tolist(), None),
        (None, loose_centre.tolist(), 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows += [(910 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (950, [1.0, 0.0], 1),
        (950, [1.0, 0.0], 1),
        (951, [1e-30, 1e-32], 1),
        (952, [1.0], 1),
    ]

    embeddings = with_clashing_columns(create_local_df(spark, rows, VECTORS_DDL))
    result = embedding_groups(embeddings, chunk_load=30 * ITEM_LOAD)
    assert to_multiset(result) == to_multiset(brute_force.embedding_groups(rows, 0.93))


def test_query_matches_brute_force(spark, small_dir):
    rows = queries.read_table(spark, small_dir, "embeddings").collect()
    expected = brute_force.embedding_groups(rows, 0.93)
    assert to_multiset(
        queries.embedding_near_duplicates(spark, small_dir)
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert embedding_groups(create_local_df(spark, [], VECTORS_DDL)).collect() == []

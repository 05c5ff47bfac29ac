import random
from fractions import Fraction

import pyarrow as pa
import pytest

from routewarden.llm import equivalent_sql, jaccard_join, queries, voronoi
from routewarden.llm.jaccard import Threshold
from routewarden.llm.jaccard_join import jaccard_groups
from routewarden.llm.links import (
    ITEM_LOAD,
    neighbourhoods_to_regions,
    deduplicate_items,
)
from routewarden.session import create_local_df
from tests.compare import assert_same_table, run_duckdb_query
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    apply_random_edits,
    random_words,
    with_clashing_columns,
)


def make_overlapping_sets(rng: random.Random, count: int) -> list[list[int]]:
    """Sample sets from overlapping integer ranges, so each is similar to only a few others."""
    starts = (rng.randrange(count) for _ in range(count))
    return [
        rng.sample(range(start, start + 60), rng.randrange(54, 61)) for start in starts
    ]


@pytest.mark.parametrize("similarity", ["0.5", "0.85", "1"])
def test_task_local_regions_and_windows_find_all_similar_pairs(similarity):
    sets = make_overlapping_sets(random.Random(0), 400)
    threshold = Threshold.of(float(similarity))
    result = voronoi.linked_sets(
        pa.array(sets[:300]), pa.array(sets), threshold
    ).tolist()
    python_sets = list(map(set, sets))
    min_similarity = Fraction(similarity)
    assert result == [
        [brute_force.is_similar(a, b, min_similarity) for b in python_sets]
        for a in python_sets[:300]
    ]


def test_join_splits_large_region_recursively_and_finds_all_similar_pairs(
    spark, monkeypatch
):
    sets = make_overlapping_sets(random.Random(1), 300)
    rows = [(i, i, values) for i, values in enumerate(sets)]
    items = deduplicate_items(
        create_local_df(spark, rows, "id long, digest long, value array<long>")
    )
    single_region = neighbourhoods_to_regions(
        items.selectExpr("node", "0L AS neighbourhood"), items
    )
    split_calls, original_cells = [], voronoi._cells
    monkeypatch.setattr(
        voronoi, "_cells", lambda *args: split_calls.append(1) or original_cells(*args)
    )

    result = voronoi.join(
        items, single_region, Threshold.of(0.85), region_load=60 * ITEM_LOAD
    )
    python_sets = list(map(set, sets))
    min_similarity = Fraction("0.85")
    expected = brute_force.groups(
        range(300),
        lambda a, b: brute_force.is_similar(
            python_sets[a], python_sets[b], min_similarity
        ),
    )
    assert [
        (row.component_id, row.n_links) for row in sorted(result.collect())
    ] == expected
    assert len(split_calls) > 1


def test_clusters_chains_and_edge_cases_match_brute_force(spark, no_broadcast):
    rng = random.Random(2)
    original = random_words(rng, 150)
    passage = random_words(rng, 60)
    long_text = random_words(rng, 40_000)
    texts = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(90)]
    texts += [original + [f"signature{i}"] for i in range(60)]
    texts += [passage + random_words(rng, rng.randrange(20)) for _ in range(40)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        random_words(rng, 200),
    ]
    for _ in range(20):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    boundary_words = [f"x{i}" for i in range(24)]
    texts += [boundary_words, boundary_words[:20], boundary_words[5:]]
    rows = list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )
    rows += [
        (600, None),
        (601, ""),
        (602, " \n"),
        (603, "Two Words"),
        (604, " two\twords\r\n"),
    ]
    rows += [
        (605, "two words more"),
        (606, "É"),
        (607, "é"),
        (None, "two words"),
        (None, "alone"),
    ]
    rows += [(608, "repeated row")] * 2 + [(608, "another text")]

    docs = with_clashing_columns(make_documents(spark, rows))
    result = jaccard_groups(docs, region_load=40 * ITEM_LOAD).drop("text_hash")
    assert to_multiset(result) == to_multiset(
        brute_force.jaccard_groups(rows, "0.8", 5)
    )


def test_candidates_exceeding_bloom_filter_capacity(spark, no_broadcast, monkeypatch):
    rng = random.Random(4)
    texts = [random_words(rng, 100) for _ in range(40)]
    texts += [
        apply_random_edits(rng, text, rng.randrange(4)) for text in texts[:20]
    ] + [texts[0]] * 30
    rows = [
        *enumerate(map(" ".join, texts)),
        (None, " ".join(texts[1])),
        (100, None),
        (101, ""),
    ]
    monkeypatch.setattr(jaccard_join, "FILTER_CAPACITY", 10)
    monkeypatch.delattr(jaccard_join, "might_contain")
    result = jaccard_groups(make_documents(spark, rows)).drop("text_hash")
    assert to_multiset(result) == to_multiset(
        brute_force.jaccard_groups(rows, "0.8", 5)
    )


def test_query_matches_equivalent_sql(spark, data_dir):
    expected = run_duckdb_query(
        equivalent_sql.get_sql_statements()["ngram_jaccard_groups"], data_dir
    )
    assert_same_table(queries.ngram_jaccard_groups(spark, data_dir).toArrow(), expected)


def test_empty_input(spark):
    assert jaccard_groups(make_documents(spark, [])).collect() == []

import math
import random

import pytest
from pyspark.sql.functions import length

from routewarden.llm import queries
from routewarden.llm.columns import word_count
from routewarden.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from routewarden.session import create_local_df
from tests.llm.corpora import to_multiset, with_clashing_columns

DOCS_DDL = "doc_id bigint, source string, text string"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = create_local_df(spark, zip(["b", None, "é", "B", "a", "b"]), "source string")
    weights = dict(assign_cyclic_weights(docs, (1, 2, 3)).collect())
    assert weights == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [("a", 10, 3), ("b", 100, 2), ("c", 790, 1), ("d", 0, 1), ("e", 100, None)]
    sources = create_local_df(
        spark, rows, "source string, source_size bigint, weight int"
    )
    targets = dict(
        compute_source_targets(sources, 3).select("source", "target").collect()
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0, "e": 0}


def test_targets_stay_capped_when_total_size_is_unreachable(spark):
    rows = [("a", 10, 1), ("b", 990, 0)]
    sources = create_local_df(
        spark, rows, "source string, source_size bigint, weight int"
    )
    targets = dict(
        compute_source_targets(sources, 3).select("source", "target").collect()
    )
    assert targets == {"a": 30, "b": 0}


def test_each_source_deviates_from_target_by_less_than_its_largest_document(
    spark, data_dir
):
    plan = queries.source_mix(spark, data_dir).toPandas()
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        plan["size"].sum()
    )
    for _, docs in plan.groupby("source"):
        target = docs.target.iloc[0]
        source_size = docs["size"].sum()
        assert (docs.source_size == source_size).all()
        assert abs(docs.taken.sum() - target) < docs["size"].max()
        assert set(docs.copies) <= {
            math.floor(target / source_size),
            math.ceil(target / source_size),
        }
        assert abs(docs.copies.sum() - len(docs) * target / source_size) < 1


def test_mix_is_independent_of_partitioning_with_skew_and_edge_case_rows(
    spark, no_broadcast
):
    rng = random.Random(1)
    rows = [(i, "hot", "same size here") for i in range(900)]
    rows += [
        (1000 + i, rng.choice(["a", None]), "w " * rng.randrange(600))
        for i in range(30)
    ]
    rows += [
        (None, "a", "x"),
        (1, "a", None),
        (2, "blank", " \n"),
        (3, "long", "w " * 20_000),
    ]
    rows += [(4, "hot", "repeated row")] * 2
    docs = with_clashing_columns(create_local_df(spark, rows, DOCS_DDL))
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    size_col = word_count("text")

    plan = plan_mix(docs, weights, size_col).collect()
    assert len(plan) == len(rows) and all(0 <= row.copies <= 3 for row in plan)
    assert [row.copies for row in plan if row.source == "blank"] == [0]
    expected = [row[: len(docs.columns)] for row in plan for _ in range(row.copies)]
    assert to_multiset(
        mix_sources(docs.repartition(5), weights, size_col)
    ) == to_multiset(expected)


def test_empty_input(spark):
    docs = create_local_df(spark, [], DOCS_DDL)
    assert (
        mix_sources(docs, assign_cyclic_weights(docs, [1]), length("text")).collect()
        == []
    )

import random
from itertools import permutations

import pytest

from routewarden.llm import line_dedup, queries
from routewarden.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    apply_random_edits,
    random_words,
    with_clashing_columns,
)


def test_threshold_boundary_line_order_and_edge_case_rows(spark):
    long_line = " ".join(f"word{i}" for i in range(30_000))
    rows = [
        (1, "a b c d e\n\n \t\np q r s\np q r s"),
        (2, "e\td c  b\r\nA B c d e\np q r\nfirst"),
        (3, "A B c d e f"),
        (None, "first"),
        *[(4, None), (5, ""), (6, "\n")],
        *[(7, "repeated row")] * 2,
        *[(8, long_line), (9, f"new\n{long_line} more")],
    ]
    result = remove_repeated_lines(with_clashing_columns(make_documents(spark, rows)))
    assert to_multiset(
        result.select("doc_id", "text", "n_lines", "removed_lines", "emptied")
    ) == to_multiset(
        [
            (1, "a b c d e\n\n \t\np q r s", 5, [4], False),
            (2, "A B c d e\np q r", 4, [0, 3], False),
            (3, "", 1, [0], True),
            (None, "first", 1, [], False),
            *[(4, None, 0, [], False), (5, "", 0, [], False), (6, "\n", 2, [], False)],
            *[(7, "repeated row", 1, [], False)] * 2,
            *[(8, long_line, 1, [], False), (9, "new", 2, [1], False)],
        ]
    )
    assert result.select("kept", "`odd.name`").distinct().collect() == [("own", "own")]


def test_clusters_of_similar_lines_match_brute_force(spark, no_broadcast):
    rng = random.Random(3)
    lines = [random_words(rng, rng.randrange(1, 7), vocabulary=8) for _ in range(300)]
    lines += [f"posted by user{i} on monday".split() for i in range(300)]
    for size, copies in [(12, 300), (70, 20), (80, 20), (175, 15), (200, 15)]:
        original = random_words(rng, size)
        lines += [
            apply_random_edits(rng, original, rng.randrange(1, size // 3))
            for _ in range(copies)
        ]
    rng.shuffle(lines)
    rows = [
        (i, "\n".join(map(" ".join, lines[i : i + 3]))) for i in range(0, len(lines), 3)
    ]
    result = remove_repeated_lines(
        make_documents(spark, rows), similarity=0.7, chunk_words=500
    )
    expected = brute_force.remove_duplicate_lines(rows, "0.7")
    assert to_multiset(result.select("doc_id", "text", "removed_lines")) == to_multiset(
        expected
    )


def test_query_matches_brute_force_without_python_udfs(spark, small_dir, monkeypatch):
    plans, original_stage = [], line_dedup.stage

    def stage_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage(df)

    monkeypatch.setattr(line_dedup, "stage", stage_spy)
    result = stage_spy(queries.line_dedup(spark, small_dir)).rows
    docs = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force.remove_duplicate_lines(list(map(tuple, docs)), "0.8")
    assert to_multiset(result.select("doc_id", "text", "removed_lines")) == to_multiset(
        expected
    )
    # Projecting the word frequencies as a separate column would copy them for every line.
    assert not any(
        pattern in plan
        for plan in plans
        for pattern in ("Python", "Arrow", "AS grades")
    )


def test_large_neighbourhood_chunks_use_a_single_lookup_join(spark, monkeypatch):
    plan_lines, original_stage = [], line_dedup.stage

    def stage_spy(df):
        plan_lines.extend(
            df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        )
        return original_stage(df)

    monkeypatch.setattr(line_dedup, "stage", stage_spy)
    rows = [(i, f"a b c d e f g h i word{i}") for i in range(60)]
    result = remove_repeated_lines(make_documents(spark, rows), chunk_words=100)
    assert to_multiset(result.filter("NOT emptied").select("doc_id")) == to_multiset(
        [(0,)]
    )
    assert (
        sum(
            "Join LeftOuter" in line and "_lookup_neighbourhood" in line
            for line in plan_lines
        )
        == 1
    )


def test_documents_with_many_lines_match_brute_force(spark):
    rng = random.Random(5)
    lines = [
        " ".join(random_words(rng, rng.randrange(9), vocabulary=14)) for _ in range(400)
    ]
    rows = [
        (1, "\n".join(lines[:150] + lines[:40] + lines[150:200])),
        (2, "\n".join(lines[180:])),
    ]
    result = remove_repeated_lines(make_documents(spark, rows))
    expected = brute_force.remove_duplicate_lines(rows, "0.8")
    assert to_multiset(result.select("doc_id", "text", "removed_lines")) == to_multiset(
        expected
    )


def test_deduplication_ignores_word_order(spark):
    rows = list(enumerate(map(" ".join, permutations("abcdef"))))
    result = remove_repeated_lines(make_documents(spark, rows), similarity=1)
    assert to_multiset(result.filter("NOT emptied").select("doc_id")) == to_multiset(
        [(0,)]
    )


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_repeated_lines(make_documents(spark, []), similarity=80)

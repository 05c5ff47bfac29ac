from pyspark.sql.functions import xxhash64

from routewarden.llm import equivalent_sql, queries
from routewarden.llm.exact_dedup import mark_exact_duplicates
from routewarden.llm.sketches import might_contain
from tests.compare import assert_same_table, run_duckdb_query
from tests.llm.corpora import to_multiset, make_documents, with_clashing_columns


def test_query_matches_equivalent_sql(spark, data_dir):
    expected = run_duckdb_query(
        equivalent_sql.get_sql_statements()["exact_dedup"], data_dir
    )
    assert_same_table(queries.exact_dedup(spark, data_dir).toArrow(), expected)


def test_near_identical_texts_and_edge_case_rows(spark, no_broadcast):
    long_prefix = "é" * 1_000_000
    rows = [
        *[(1, "short"), (2, "other"), (3, "Short"), (4, "short ")],
        *[(5, long_prefix + "a"), (6, long_prefix + "b"), (7, long_prefix + "a")],
        *[(8, None), (9, "")],
        *[(10, "twice"), (10, "twice"), (None, "twice"), (None, "nameless")],
    ]
    result = mark_exact_duplicates(with_clashing_columns(make_documents(spark, rows)))
    assert to_multiset(
        result.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_multiset(
        [
            *[(doc_id, doc_id, 1, True) for doc_id in (1, 2, 3, 4, 6, None)],
            *[(5, 7, 2, False), (7, 7, 2, True), (8, 9, 2, False), (9, 9, 2, True)],
            *[(10, 10, 3, True), (10, 10, 3, False), (None, 10, 3, False)],
        ]
    )
    assert result.select("row", "`odd.name`").distinct().collect() == [("own", "own")]


def test_skewed_duplicate_group(spark, no_broadcast):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    groups = (
        mark_exact_duplicates(docs)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
    )
    assert to_multiset(groups.count()) == to_multiset(
        [(2997, 1000, True, 1), (2997, 1000, False, 999)]
    )


def test_empty_input(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = xxhash64("id")
    matches = spark.range(20_000).filter(
        might_contain(spark.range(10_000).select(key), key)
    )
    true_positives, false_positives = matches.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives < 200

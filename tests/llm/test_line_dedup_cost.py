"""Check that line deduplication avoids redundant shuffles and I/O for postings and words."""

from pyspark.sql.functions import expr

from routewarden.llm import line_dedup
from routewarden.llm.jaccard import Threshold
from routewarden.llm.neighbourhoods import filter_candidate_postings
from tests.llm.corpora import to_multiset, make_documents
from tests.task_metrics import recorded_tasks


def test_postings_are_shuffled_once_and_read_once_per_join_side(spark, tmp_path):
    num_rows = 20_000
    df = spark.range(num_rows).selectExpr(
        "id AS node", "id div 4 AS key", "id % 4 > 0 AS indexed"
    )
    df.write.parquet(str(tmp_path / "postings"))
    postings = spark.read.parquet(str(tmp_path / "postings"))
    with recorded_tasks(spark, tmp_path) as tasks:
        candidates = to_multiset(
            filter_candidate_postings(
                postings, expr("own.node + other.node = 1"), postings.limit(0)
            )
        )
    assert candidates == to_multiset([(0, 0, False), (0, 1, True)])
    assert sum(task.rows_sent for task in tasks) < 1.1 * num_rows
    assert sum(task.rows_received for task in tasks) < 2.1 * num_rows


def test_words_are_not_materialized_for_small_neighbourhoods(spark, monkeypatch):
    staged_columns = set()
    original_stage = line_dedup.stage

    def stage_spy(df):
        staged_columns.update(df.columns)
        return original_stage(df)

    monkeypatch.setattr(line_dedup, "stage", stage_spy)
    rows = [(i, f"a b c d e f g h i word{i}") for i in range(5)]
    result = line_dedup.remove_repeated_lines(make_documents(spark, rows))
    assert to_multiset(result.filter("NOT emptied").select("doc_id")) == to_multiset(
        [(0,)]
    )
    assert "words" not in staged_columns
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def test_skewed_neighbourhood_is_replicated_to_few_tasks(spark, tmp_path, no_broadcast):
    hot_key_rows, num_rows = 300, 10_000
    lines = spark.range(num_rows).selectExpr(
        "id AS node",
        f"if(id < {hot_key_rows}, 0, id div 2) AS neighbourhood",
        "true AS indexed",
        "id AS place",
        "1L AS size",
        *(f"0L AS bits_{suffix}" for suffix in ("all", "a", "b", "ab")),
    )
    words = spark.range(num_rows).selectExpr("id AS node", "array(7L) AS words")
    with recorded_tasks(spark, tmp_path) as tasks:
        duplicates = to_multiset(
            line_dedup._find_duplicate_lines(lines, words, Threshold.of(0.8), 1000)
        )
    assert duplicates == to_multiset(
        [
            (pos,)
            for pos in [*range(1, hot_key_rows), *range(hot_key_rows + 1, num_rows, 2)]
        ]
    )
    assert max(task.rows_sent for task in tasks) < num_rows


def test_counters_packed_into_one_row_are_independent(spark):
    slots = spark.range(1000).selectExpr("int(id * id % 37) AS slot")
    slot_counts = line_dedup._count_slots(slots).select("slot", "count")
    assert to_multiset(slot_counts) == to_multiset(slots.groupBy("slot").count())


def test_word_counting_and_sorting_share_a_single_scan(spark, tmp_path):
    num_rows = 50_000
    docs = spark.range(num_rows).selectExpr(
        "id AS doc_id", "concat('a b c ', id % 100) AS text"
    )
    docs.write.parquet(str(tmp_path / "documents"))
    texts = spark.read.parquet(str(tmp_path / "documents")).select(
        line_dedup._document_key(), "text"
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        lines = line_dedup.stage(line_dedup._distinct_lines(texts, Threshold.of(0.8)))
    assert lines.row_count == 100
    assert num_rows <= sum(task.rows_read for task in tasks) < 1.5 * num_rows


def test_words_are_sorted_by_frequency_across_sets(spark):
    words_expr = (
        "array(xxhash64('all'), xxhash64('tenth', id % 10), xxhash64('one', id))"
    )
    sets = spark.range(200).selectExpr("id AS place", f"{words_expr} AS words")
    sorted_words = [
        row.words for row in line_dedup._sort_words_by_frequency(sets, 16).collect()
    ]
    assert [
        len(set(words_at_position))
        for words_at_position in zip(*sorted_words, strict=True)
    ] == [200, 10, 1]


def test_duplicate_predicate_computes_intersection_once(spark):
    assert (
        str(line_dedup._is_later_duplicate(Threshold.of(0.8))).count("array_intersect")
        == 1
    )

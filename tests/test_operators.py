"""Tests for the join, numbering, ranking and outlier operators, including skewed keys."""

import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from routewarden.functions.moments import Moments, is_outlier
from routewarden.operators import outliers, ranking
from routewarden.operators.keys import first_per_key, last_per_key
from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.operators.numbering import (
    LARGEST_ID,
    IdScheme,
    with_increasing_ids,
    with_row_numbers,
)
from routewarden.session import create_local_df
from tests.rows import collect_multiset, get_final_plan, collect_dict, settings, values


def create_counts_df(spark, counts):
    return create_local_df(spark, enumerate(counts), "key bigint, n bigint")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


class TestLookup:
    @pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
    def test_high_fanout_key_is_spread_across_partitions(self, spark, broadcast_limit):
        df = spark.range(20_000).selectExpr("id", "if(id < 500, -1, id) AS key")
        lookup = Lookup(df.toDF("partner", "key"), ["key"], "inner", many=True)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
            joined_df = join_lookups(df, lookup, spread_by=["id"])
            sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
        assert sum(sizes) == 500**2 + 19_500 and max(sizes) < sum(sizes) / 3

    @pytest.fixture
    def table(self, spark):
        rows = [(key, 2 * key) for key in range(500)] + [(0, -1), (None, -2)]
        return create_local_df(spark, rows, "key int, value bigint")

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    @pytest.mark.parametrize("nulls_match", [False, True])
    def test_salted_join_matches_plain_join(
        self, skewed, table, no_broadcast, how, nulls_match
    ):
        condition = expr("key <=> other" if nulls_match else "key = other")
        expected_df = skewed.join(
            table.withColumnRenamed("key", "other"), condition, how
        ).drop("other")
        salted_df = join_lookups(
            skewed, Lookup(table, ["key"], how, nulls_match), spread_by=["id"]
        )
        assert collect_multiset(salted_df) == collect_multiset(expected_df)

    def test_hot_key_is_spread_across_partitions(self, skewed, table, no_broadcast):
        joined_df = join_lookups(skewed, Lookup(table, ["key"]), spread_by=["id"])
        sizes = collect_multiset(joined_df.select(spark_partition_id()))
        assert max(sizes.values()) < 0.22 * sizes.total()

    def test_small_table_is_broadcast_without_shuffle(self, skewed, table):
        plan = get_final_plan(
            join_lookups(skewed, Lookup(table, ["key"]), spread_by=["id"])
        )
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

    def test_table_above_threshold_is_not_broadcast(self, spark, skewed, table):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
            plan = get_final_plan(
                join_lookups(skewed, Lookup(table, ["key"]), spread_by=["id"])
            )
        assert "SortMergeJoin" in plan


class TestNumbering:
    def test_row_numbers_follow_sort_order_across_partitions(
        self, skewed, no_broadcast
    ):
        numbered_df = with_row_numbers(skewed, ["key", "id"], "n").orderBy("key", "id")
        assert [row.n for row in numbered_df.collect()] == list(range(1, 30_001))

    def test_narrow_sort_key_range_gets_ids_without_shuffle(self, spark):
        df = with_increasing_ids(
            create_counts_df(spark, [7, -3, 20]), "n", "new_id", above=100
        )
        assert collect_dict(df, "n", "new_id") == {-3: 101, 7: 111, 20: 124}
        assert "Exchange" not in get_final_plan(df)

    def test_id_scheme_is_configurable_and_logged(self, spark, caplog):
        def generate_ids(sort_keys: list[int], scheme: IdScheme) -> list[int]:
            df = with_increasing_ids(
                create_counts_df(spark, sort_keys), "n", "id", 0, scheme=scheme
            )
            return values(df, "id")

        with caplog.at_level("INFO", "routewarden"):
            assert generate_ids([5, 9], IdScheme.DENSE) == [1, 2]
            assert generate_ids([5, 2**62], IdScheme.SHIFTED) == [1, 2**62 - 4]
            assert generate_ids([5, 2**62], IdScheme.AUTO) == [1, 2]
        assert [message.split()[-2] for message in caplog.messages] == [
            "dense",
            "shifted",
            "dense",
        ]
        with pytest.raises(OverflowError):
            generate_ids([-1, LARGEST_ID], IdScheme.SHIFTED)

    def test_wide_sort_key_range_gets_dense_ids(self, spark):
        df = create_counts_df(spark, [LARGEST_ID, 0, -LARGEST_ID - 1])
        numbered_df = with_increasing_ids(df, "n", "new_id", above=LARGEST_ID - 3)
        assert collect_dict(numbered_df, "key", "new_id") == {
            i: LARGEST_ID - i for i in range(3)
        }
        with pytest.raises(OverflowError):
            with_increasing_ids(df, "n", "new_id", above=LARGEST_ID - 2)


class TestOutliers:
    @pytest.mark.parametrize(
        ("counts", "expected"),
        [
            ([1, 1, 1, 1, 2, 5], [5]),
            ([10, 10, 10, 10, 10, 1], [1]),
            ([1, 1, 1, 1, 6], []),
            ([2, 5, 5, 5, 5], []),
            ([2 * 10**15] + [5 * 10**15] * 4, []),
            ([10**15 + 1] + [10**15] * 5, [10**15 + 1]),
            ([3, 3, 3], []),
            ([7], []),
        ],
    )
    def test_flags_values_strictly_beyond_two_population_stddevs(
        self, spark, counts, expected
    ):
        rows = outliers.with_sigma_test(create_counts_df(spark, counts), "n").collect()
        assert [row.n for row in rows if row.is_outlier] == expected
        assert rows[0].mean == pytest.approx(statistics.mean(counts))
        assert rows[0].deviation == pytest.approx(statistics.pstdev(counts))

    @pytest.mark.parametrize("deviations", [1, 1.5, 2])
    def test_grouped_outliers_match_exact_arithmetic(self, spark, deviations):
        rng = random.Random(0)
        groups = [
            [rng.randint(-3, 6) for _ in range(rng.randint(1, 9))] for _ in range(2000)
        ]
        rows = [
            (group or None, n) for group, counts in enumerate(groups) for n in counts
        ]
        df = create_local_df(spark, rows, "group bigint, n bigint")
        for row in outliers.with_grouped_sigma_test(
            df, "n", "n", "group", deviations
        ).collect():
            counts = [Fraction(n) for n in groups[row.group or 0]]
            squared_threshold = Fraction(deviations) ** 2 * statistics.pvariance(counts)
            assert row.is_outlier == (
                (row.n - statistics.mean(counts)) ** 2 > squared_threshold
            )

    def test_trillions_of_rows_do_not_overflow(self, spark):
        histogram_df = create_local_df(
            spark, [(60, 10**11), (3 * 10**12, 1)], "n bigint, ids bigint"
        )
        moments = histogram_df.agg(Moments.of(col("n"), col("ids")).centred()).scalar()
        stats_df = histogram_df.withColumn("spread", moments)
        assert values(stats_df.filter(is_outlier(col("n"), col("spread"))), "ids") == [
            1
        ]

    @pytest.mark.parametrize(
        ("counts", "median", "mad", "expected"),
        [
            ([1, 2, 3, 4, 11, 12], 3.5, 2, []),
            ([4, 4, 4, 5], 4, 0, [5]),
            ([1, 2, 8], 2, 1, [8]),
        ],
    )
    def test_flags_by_median_absolute_deviation(
        self, spark, counts, median, mad, expected
    ):
        rows = outliers.with_median_test(create_counts_df(spark, counts), "n").collect()
        assert {(row.median, row.mad) for row in rows} == {(median, mad)}
        assert [row.n for row in rows if row.is_outlier] == expected


class TestRanking:
    @pytest.mark.parametrize(
        ("dense", "ranks"), [(False, [1, 2, 2, 4]), (True, [1, 2, 2, 3])]
    )
    def test_ties(self, spark, dense, ranks):
        ranked_df = ranking.with_rank(
            create_counts_df(spark, [9, 5, 5, 1]), "n", "key", "rank", dense
        )
        assert collect_dict(ranked_df, "key", "rank") == dict(enumerate(ranks))

    def test_top_n_respects_size_limit_with_ties(self, spark):
        tied_df = create_local_df(
            spark, [(key, 1) for key in (None, *range(11))], "key bigint, n bigint"
        )
        top_df = ranking.get_top_ranked(tied_df, "n", "key", "rank", size=10)
        assert collect_dict(top_df, "key", "rank") == dict.fromkeys(range(10), 1)

    def test_top_n_per_group_applies_partial_limit_before_shuffle(self, skewed):
        top_df = ranking.top_n_per_group(skewed, ["key"], ["id"], 2)
        assert "row_number(), 2, Partial" in get_final_plan(top_df)
        assert values(top_df.filter("key IS NULL"), "id") == [2, 5]

    def test_top_n_per_group_with_large_n(self, skewed):
        top_df = ranking.top_n_per_group(skewed, ["key"], ["id"], 1500)
        assert values(top_df.filter("key IS NULL"), "id") == list(range(2, 4500, 3))


def test_deduplication_keeps_null_keys_and_sorts_nulls_first(spark):
    df = create_local_df(
        spark, [(None, None), (None, 1), (2, 3)], "key bigint, version bigint"
    )
    assert set(collect_multiset(first_per_key(df, ["key"], ["version"]))) == {
        (None, None),
        (2, 3),
    }
    assert set(collect_multiset(last_per_key(df, ["key"], ["version"]))) == {
        (None, 1),
        (2, 3),
    }

"""Tests for generic operators: equivalence to plain Spark or Python, and partition balance."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.operators import hot_keys, skew
from creditloom.operators.columns import rename_columns
from creditloom.operators.components import find_connected_components
from creditloom.operators.groups import rank_by_frequency
from creditloom.operators.imputation import fill_with_floor_mean, fill_with_medians
from creditloom.operators.ordered import SlicedWindow, max_aggregate, sum_aggregate
from tests.comparing import assert_same_rows, get_max_partition_share, collect_rows
from tests.measuring import measure_shuffle_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return 6,000 skewed rows: 50% with key 0, 10% with a null key, the rest up to two per key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id DIV 4 END"
    return spark.range(6000, numPartitions=4).selectExpr(
        "id", f"{key_expr} AS key", "id % 7 AS time"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(1500).selectExpr("id % 1000 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how):
    salted_df = skew.salted_join(skewed, lookup, ["key"], how, spread_by=["id"])
    assert salted_df.columns[:3] == skewed.columns
    assert_same_rows(
        salted_df, skewed.join(lookup, "key", how).select(*salted_df.columns)
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed, lookup):
    assert get_max_partition_share(skewed.join(lookup, "key", "left")) > 0.5
    assert (
        get_max_partition_share(
            skew.salted_join(skewed, lookup, ["key"], "left", spread_by=["id"])
        )
        < 0.3
    )


def test_only_hot_keys_get_salt_buckets(skewed):
    assert sorted(hot_keys.find_hot_keys(skewed, ["key"]).values()) == [4, 17]


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed, lookup):
    with pytest.raises(ValueError, match="full join"):
        skew.salted_join(skewed, lookup, ["key"], "full")
    with pytest.raises(TypeError, match="different types"):
        skew.salted_join(skewed, lookup.selectExpr("int(key)"), ["key"])


def test_two_way_join_handles_hot_keys_on_either_or_both_sides(spark):
    left = spark.range(300).selectExpr(
        "least(id % 100, id % 3 * 100) AS key", "id AS a"
    )
    right = spark.range(300).selectExpr("if(id % 3 = 2, id, id % 3) AS key", "id AS b")
    salt_counts = [hot_keys.find_hot_keys(side, ["key"]) for side in (left, right)]
    assert [len(side_counts) for side_counts in salt_counts] == [1, 2]
    assert_same_rows(
        skew.two_way_salted_join(left, right, ["key"], *salt_counts),
        left.join(right, "key"),
    )


def test_hot_key_values_are_resolved_from_source_and_lookup_tables(skewed, lookup):
    hot_values = hot_keys.find_hot_values(skewed, "key")
    assert set(hot_values.values()) == {0, None}
    salt_counts = hot_keys.find_hot_keys(skewed, ["key"])
    assert set(hot_values) == set(salt_counts)
    assert list(hot_keys.lookup_hot_values(lookup, "key", salt_counts).values()) == [0]


@pytest.mark.parametrize("listed_keys", ["true", "key > 0", "false"])
def test_split_by_key_list_is_balanced_whether_or_not_hot_key_is_listed(
    skewed, lookup, listed_keys
):
    keys_df = lookup.filter(listed_keys)
    unmatched_df, matched_df = skew.split_by_key_list(
        skewed, keys_df, "key", partitions=8
    )
    assert_same_rows(
        unmatched_df, skewed.join(keys_df, "key", "left_anti").select(*skewed.columns)
    )
    assert_same_rows(
        matched_df, skewed.join(keys_df, "key", "left_semi").select(*skewed.columns)
    )
    assert get_max_partition_share(unmatched_df.union(matched_df)) < 0.3


def test_group_aggregates_match_plain_window_without_skew(skewed):
    salt_counts = hot_keys.find_hot_keys(skewed, ["key"])
    totals_df = skew.with_group_aggregates(
        skewed, ["key"], salt_counts, total=F.sum("id")
    )
    assert_same_rows(
        totals_df, skewed.select("*", F.sum("id").over(Window.partitionBy("key")))
    )
    assert get_max_partition_share(totals_df.filter("total >= 0")) < 0.3


def test_repeat_rows_spreads_large_count_across_partitions(spark):
    counts = [("none", 0), ("one", 1), ("many", 500_001)]
    repeated_df = skew.repeat_rows(
        spark.createDataFrame(counts, "name string, times long"), "times"
    )
    assert_same_rows(repeated_df.groupBy("name").count(), counts[1:])
    assert get_max_partition_share(repeated_df) < 0.3


@pytest.mark.parametrize("sample_fraction", ["1.0", "0.05", "0.0"])
def test_sliced_window_matches_plain_window_for_any_sample(
    skewed, configure, sample_fraction
):
    configure({hot_keys.SAMPLE_FRACTION_SETTING: sample_fraction})
    sort_key = F.struct("time", "id")
    sliced_df = SlicedWindow.fit(skewed, ["key"], ["time", "id"]).with_earlier(
        skewed, total=sum_aggregate(F.col("id")), previous=max_aggregate(sort_key)
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.select(
        "id", F.sum("id").over(window) - F.col("id"), F.lag("id").over(window)
    )
    assert_same_rows(sliced_df.select("id", "total", "previous.id"), expected_df)


def test_sliced_window_spreads_hot_key_with_tied_timestamps(skewed):
    df = skewed.withColumn("time", F.lit(0))
    window = SlicedWindow.fit(df, ["key"], ["time", "id"])
    counts_df = window.with_earlier(df, ahead=sum_aggregate(F.lit(1)))
    assert get_max_partition_share(counts_df.filter("ahead >= 0")) < 0.3


def test_rank_by_frequency_returns_sorted_rows_with_consecutive_ranks(spark):
    counts_df = spark.range(3000).selectExpr(
        "string(id) AS key", "if(id < 9, id + 3, 2) AS total"
    )
    sorted_rows = sorted(collect_rows(counts_df), key=lambda row: (-row[1], row[0]))
    expected = [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    assert collect_rows(rank_by_frequency(counts_df, "key").collect()) == expected


@pytest.mark.parametrize(
    ("values", "mean", "median"),
    [
        ([1, 2, 10], 4, 2),
        ([1, 2, 5, 10], 4, Decimal("3.5")),
        ([-1, 0, 0, 0], -1, 0),
        ([], None, None),
    ],
)
def test_nulls_are_imputed_with_floor_mean_or_median(spark, values, mean, median):
    non_null_rows = [(value,) for value in values]
    df = spark.createDataFrame([*non_null_rows, (None,)], "value int")
    assert_same_rows(fill_with_floor_mean(df, "value"), [*non_null_rows, (mean,)])
    assert_same_rows(fill_with_medians(df, ["value"]), [*non_null_rows, (median,)])


def test_connected_components_span_long_chains_and_large_stars(spark):
    chain = Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 600)),
        (700, 700),
    ]
    roots_df = find_connected_components(spark.createDataFrame(edges, "a long, b long"))
    star = [(node, 200) for node in (*range(201, 600), 999)]
    assert_same_rows(roots_df, [(node, 0) for node in range(1, 100)] + star)


def test_renaming_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="idd"):
        rename_columns(spark.range(1), {"idd": "number"})


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_many_hot_keys_are_all_salted_using_set_lookup(spark, configure):
    configure({"spark.sql.shuffle.partitions": "600"})
    df = spark.range(1200 * 30, numPartitions=1).selectExpr("id % 1200 AS key")
    salt_counts = hot_keys.find_hot_keys(df, ["key"])
    assert len(salt_counts) == 1200
    keys_df = spark.range(1300).toDF("key")
    salt_counts_df = keys_df.selectExpr(
        f"{hot_keys.salt_count_sql(salt_counts, ['key'])} AS pieces"
    )
    assert collect_rows(salt_counts_df) == [(2,)] * 1200 + [(1,)] * 100
    assert "INSET" in salt_counts_df._jdf.queryExecution().optimizedPlan().toString()


def test_collecting_few_matched_rows_does_not_shuffle_unmatched_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, keys_df = (spark.range(0, 20_000, step).toDF("key") for step in (1, 100))
    _, matched_df = skew.split_by_key_list(df, keys_df, "key", partitions=8)
    assert measure_shuffle_rows(spark, matched_df.collect) < 1000
    assert_same_rows(matched_df, keys_df)

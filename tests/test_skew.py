"""Tests that skew-aware joins and rankings match native Spark results and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from litdex.operators import coauthors
from litdex.operators.joins import (
    lookup_join,
    fits_broadcast,
    prefilter_for_join,
    skew_join,
)
from litdex.operators.ranking import (
    rank_with_previous,
    rank_within,
    with_running_total,
    top_k,
)
from litdex.sources.scratch import materialize
from tests.support import LARGE_DATA_CONF, assert_same_rows, get_physical_plan, settings


def make_skewed_df(spark, n_rows, hot_key=0):
    key = when(col("id") % 3 == 0, hot_key).when(col("id") % 50 != 1, col("id") % 200)
    return spark.range(n_rows).withColumn("key", key)


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("right_hot_key", [0, 7])
def test_salted_join_matches_native_join(spark, how, right_hot_key):
    left = make_skewed_df(spark, 600)
    right = make_skewed_df(spark, 60, right_hot_key).toDF("other", "key")
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            skew_join(left, right, ["key"], how, right_repeats=True),
            left.join(right, "key", how),
        )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_side):
    skewed_df = make_skewed_df(spark, 30_000)
    uniform_df = spark.range(200).toDF("key")
    left, right = (
        (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    )
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "32"}):
        assert largest_partition_fraction(left.join(right, "key", "left")) > 1 / 3
        assert (
            largest_partition_fraction(
                skew_join(left, right, ["key"], "left", right_repeats=True)
            )
            < 0.1
        )


def test_broadcasts_only_within_size_threshold(spark):
    left = make_skewed_df(spark, 5_000)
    right = spark.range(5_000).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_join(left, right, ["key"], "left")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in get_physical_plan(
            skew_join(left, right, ["key"], "left")
        )


def test_high_row_count_prevents_broadcast_despite_compression(spark):
    right = materialize(
        spark.range(20_000_000, numPartitions=4).selectExpr("id DIV 1000000 AS key")
    )
    assert not fits_broadcast(right) and fits_broadcast(materialize(right.distinct()))


def test_broadcast_check_uses_size_after_explode(spark):
    right = spark.range(100).select(
        explode(sequence(col("id") * 500, col("id") * 500 + 499)).alias("key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        assert "Broadcast" not in get_physical_plan(
            skew_join(make_skewed_df(spark, 5_000), right, ["key"], "left")
        )


def test_small_lookup_does_not_shuffle_large_table(spark):
    large_df = spark.range(100_000).withColumn("value", -col("id"))
    small_df = large_df.groupBy((col("id") % 3).alias("id")).count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        for joined_df in (
            lookup_join(small_df, large_df, "id").drop("count"),
            prefilter_for_join(large_df, small_df, ["id"]),
        ):
            assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)
            assert_same_rows(joined_df, [(0, 0), (1, -1), (2, -2)])


def test_partitioned_ranking_matches_window_function(spark):
    df = make_skewed_df(spark, 3_000).dropna().withColumn("score", F.hash("id") % 20)
    order_by = [desc("score"), "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = df.withColumns(
        {"rank": row_number().over(window), "previous": lag("id").over(window)}
    )
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            rank_with_previous(df, ["key"], order_by, col("id")), expected_df
        )


def test_running_total_matches_window_function(spark):
    df = make_skewed_df(spark, 3_000).dropna()
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            with_running_total(df, ["key"], ["id"], "id", "total"), expected_df
        )


def test_coauthor_groups_avoid_pairwise_expansion_for_two_anthology_editions(
    spark, monkeypatch
):
    join_row_counts = []

    def spy_skew_join(*args, **kwargs):
        joined_df = skew_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(coauthors, "skew_join", spy_skew_join)
    credits_df = spark.range(4_001).selectExpr(
        "id % 2 AS book_page_id", "string(id DIV 2) AS target"
    )
    assert_same_rows(
        coauthors.find_coauthor_groups(credits_df).groupBy("n_partners").count(),
        [(2_000, 2_001)],
    )
    assert max(join_row_counts) <= 4_001


def test_ranking_spreads_single_group_across_partitions(spark):
    with settings(spark, LARGE_DATA_CONF):
        ranked_df = rank_within(
            spark.range(8_000).withColumn("key", lit(0)), ["key"], [desc("id")]
        )
        assert len(ranked_df.inputFiles()) == 8
        assert ranked_df.where("rank != 8000 - id").isEmpty()


def test_top_k_limits_before_shuffle_for_small_k_and_matches_sort_for_large_k(spark):
    df = make_skewed_df(spark, 6_000).where("key = 0")
    assert (
        "Partial"
        in get_physical_plan(top_k(df, ["key"], ["id"], 5)).split("Exchange")[-1]
    )
    assert_same_rows(
        top_k(df, ["key"], ["id"], 1_500).drop("rank"), df.orderBy("id").limit(1_500)
    )

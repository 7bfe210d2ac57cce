"""Tests for graph algorithms on graphs that are much deeper or wider than those in the test tables."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from litdex.operators.coauthors import find_coauthor_groups
from litdex.operators.graphs import connected_components, resolve_chains, page_rank
from litdex.sources.scratch import materialize
from tests.support import assert_same_rows


@pytest.mark.usefixtures("either_plan")
def test_long_chains_resolve_and_cycles_return_null(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycle_with_tail = [(node, node + 1) for node in range(1000, 1100)] + [
        (1100, 1036),
        (2000, 2000),
    ]
    resolved_df = resolve_chains(
        spark.createDataFrame(chain + cycle_with_tail, "node bigint, next bigint")
    )
    assert_same_rows(
        resolved_df,
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycle_with_tail],
    )


def test_each_long_path_is_one_connected_component(spark):
    edges = spark.range(600).where("id % 200 != 0").selectExpr("id - 1 AS a", "id AS b")
    components = (
        connected_components(materialize(edges))
        .groupBy("component")
        .agg(F.min("node"), count("*"))
    )
    assert_same_rows(components.drop("component"), [(0, 200), (200, 200), (400, 200)])


def test_coauthors_of_large_anthology_are_counted_without_enumerating_pairs(spark):
    anthology_df = spark.range(50_000).selectExpr(
        "0L AS book_page_id", "string(id) AS target"
    )
    groups_df = find_coauthor_groups(
        anthology_df.union(spark.createDataFrame([(1, "7"), (1, "8"), (1, "guest")]))
    )
    counts_df = groups_df.groupBy("group_name", "group_size", "n_partners").count()
    assert_same_rows(
        counts_df,
        [("0", 50_001, 49_999, 49_998), ("0", 50_001, 50_000, 2), ("0", 50_001, 2, 1)],
    )


def test_page_rank_is_uniform_without_edges(spark):
    ranks = page_rank(
        spark.createDataFrame([(1, []), (2, [])], "node bigint, targets array<bigint>"),
        3,
        0.85,
    )
    assert [math.isclose(row["rank"], 0.5) for row in ranks.collect()] == [True, True]

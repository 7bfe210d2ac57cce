"""Graph algorithms as iterative joins. Intermediate results are materialized, so executor loss is cheap to recover from."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from litdex.operators.joins import fits_broadcast, skew_join
from litdex.sources.scratch import materialize, materialize_with_metric

# When the table can be broadcast, an extra pointer jump is cheaper than an extra iteration.
_BROADCAST_JUMPS = 3

# A higher value would save writes, but the query plan grows quadratically with it.
_FLOWS_PER_JOB = 5


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``(node, next)`` edges, at most one per node, to the first node with no outgoing edge.

    Returns ``(node, end, hops)`` for every source node; ``end`` and ``hops`` are null if the path
    runs into a cycle. Uses pointer jumping, so the number of iterations is logarithmic in the
    length of the longest chain.
    """
    is_unresolved = ~col("done")
    initial_paths = edges.select(
        "node", col("next").alias("end"), lit(1).cast("bigint").alias("hops")
    )
    paths, n_unresolved = materialize_with_metric(
        initial_paths.withColumn("done", lit(False)), count_if(is_unresolved)
    )
    prev_unresolved = None
    # Each iteration resolves at least one remaining acyclic path, so no progress means only cycles remain.
    while n_unresolved not in (0, prev_unresolved):
        jump_table = paths.toDF("end", "further_end", "further_hops", "further_done")
        advanced = paths.where(is_unresolved)
        for _ in range(_BROADCAST_JUMPS if fits_broadcast(paths) else 1):
            advanced = skew_join(advanced, jump_table, ["end"], "left").selectExpr(
                "node",
                "coalesce(further_end, `end`) AS `end`",
                "hops + coalesce(further_hops, 0) AS hops",
                "coalesce(further_done, true) AS done",
            )
        prev_unresolved = n_unresolved
        paths, n_unresolved = materialize_with_metric(
            paths.where("done").unionByName(advanced), count_if(is_unresolved)
        )
    return paths.select(
        "node", *(when(col("done"), col(name)).alias(name) for name in ("end", "hops"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint in a materialized table of undirected ``(a, b)`` edges.

    Each iteration contracts every node into its minimum-hash neighbour (Boegeholz, Brand and Todor,
    "In-database connected component analysis"). The graph is expected to shrink by a constant
    factor regardless of its shape, so the total work is linear in the number of edges.
    """
    labels = None
    for iteration in count():
        representatives = _map_to_min_hash_neighbour(edges, seed=iteration)
        n_lookups = _BROADCAST_JUMPS if fits_broadcast(representatives) else 1
        if labels is None:
            labels = representatives.select("node", col("node").alias("component"))
        for _ in range(n_lookups):
            edges = _relabel(
                _relabel(edges, "a", representatives), "b", representatives
            )
            labels = _relabel(labels, "component", representatives)
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges, n_edges = materialize_with_metric(
            edges.select(*endpoints).where("a != b").distinct(), F.count("*")
        )
        if not n_edges:
            return materialize(labels)
        if n_lookups == 1:
            labels = materialize(labels)


def page_rank(nodes: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``(node, rank)`` for a materialized table of ``(node, targets)``, where targets are other nodes.

    Dangling nodes redistribute their rank over all nodes, which would block every iteration on a
    global sum. However, the update is linear: the ranks are a weighted sum of the flows obtained by
    propagating one unit per node over 0, 1, 2, ... hops. Several flows are therefore computed per
    job, sharing one shuffle of the adjacency lists, and the weights are derived from their totals
    afterwards. Flows are summed map-side, so high in-degree nodes cause no skew.
    """
    flow = nodes.select("node", lit(1.0).alias("amount"))
    flows = flow.withColumn("links", lit(0))
    for batch_start in range(1, iterations + 1, _FLOWS_PER_JOB):
        batch = []
        for hops in range(
            batch_start, min(batch_start + _FLOWS_PER_JOB, iterations + 1)
        ):
            contributions = flow.join(nodes, "node").selectExpr(
                "amount / size(targets) AS share", "explode(targets) AS node"
            )
            # Filter explicitly: the next join would infer this filter on its own branch only, preventing shuffle reuse.
            flow = (
                contributions.where("node IS NOT NULL")
                .groupBy("node")
                .agg(F.sum("share").alias("amount"))
            )
            batch.append(flow.withColumn("links", lit(hops)))
        batch_flows = materialize(reduce(DataFrame.unionByName, batch))
        flows = flows.unionByName(batch_flows)
        flow = batch_flows.where(col("links") == hops)

    totals = dict(flows.groupBy("links").sum("amount").collect())
    weights = _compute_flow_weights(
        [totals.get(hops, 0.0) for hops in range(iterations + 1)], damping
    )
    return flows.groupBy("node").agg(
        F.sum(lit(weights)[col("links")] * col("amount")).alias("rank")
    )


def _compute_flow_weights(totals: list[float], damping: float) -> list[float]:
    """Run power iteration on the flow weights: damp and shift each by one hop, then teleport the lost mass to hop 0."""
    n_nodes = max(totals[0], 1)
    weights = [1 / n_nodes]
    for _ in totals[1:]:
        damped_weights = [damping * weight for weight in weights]
        retained_mass = sum(
            weight * total
            for weight, total in zip(damped_weights, totals[1:], strict=False)
        )
        weights = [(1 - retained_mass) / n_nodes, *damped_weights]
    return weights


def _map_to_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the node with the minimum hash among itself and its neighbours."""
    neighbours = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    a, b = (
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    return materialize(
        neighbours.groupBy("node").agg(F.min(least(a, b))["node"].alias("merged"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = skew_join(df, mapping.toDF(column, "merged"), [column], "left")
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")

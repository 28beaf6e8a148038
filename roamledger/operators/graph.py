"""Connected components and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.operators.joins import broadcast_if_small, join_dimension
from roamledger.storage.scratch import Scratch, materialize

# PageRank iterations chained in one plan before checkpointing the scores and testing convergence.
_ITERATIONS_PER_PASS = 8
_MAX_PASSES = 500


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with the minimum node ID in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes needs about log n passes.
    """
    with Scratch(edges.sparkSession) as scratch:
        oriented_edges = edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS other"
        )
        current_edges = scratch.save(oriented_edges.filter("node != other").distinct())
        while not _is_star_forest(current_edges):
            current_edges = scratch.save(
                _small_star(scratch.save(_large_star(current_edges)))
            )
        components = current_edges.selectExpr(
            "explode(array(node, other)) AS node", "other AS component"
        )
        return materialize(components.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_leaf)"
    )
    leaf_degree_checks = endpoints.groupBy("node").agg(
        *aliased_columns(busy="any(is_leaf) AND count(*) > 1")
    )
    return leaf_degree_checks.filter("busy").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        *aliased_columns(least="least(node, min(other))")
    )
    return join_dimension(edges, min_neighbours, "node", spread_by="other")


def _large_star(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("other > node")
    return larger_neighbours.selectExpr("other AS node", "least AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    node_expr = "IF(other = least, node, other) AS node"
    return _with_min_neighbour(edges).selectExpr(node_expr, "least AS other").distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from ``source``, ``target`` and ``weight`` edges.

    Dangling nodes distribute their score uniformly across all nodes. That contribution is held
    constant within a pass, so iterations need no global aggregate, and scores are normalized to
    sum to 1 after each pass. The PageRank vector is the unique fixed point of this procedure.
    Iteration stops when the L1 change over a pass is below ``tolerance``. ``edges`` is read
    several times, so it should be materialized.
    """
    with Scratch(edges.sparkSession) as scratch:
        out_weights = scratch.save(
            edges.groupBy("source").agg(*aliased_columns(outflow="sum(weight)"))
        )
        transitions = join_dimension(edges, out_weights, "source", spread_by="target")
        transitions = transitions.selectExpr(
            "source", "target", f"{damping}D * weight / outflow AS share"
        )
        transitions = broadcast_if_small(scratch.save(transitions))
        endpoints = edges.selectExpr(
            "stack(2, source, true, target, false) AS (node, leads_on)"
        )
        nodes = endpoints.groupBy("node").agg(
            *aliased_columns(leads_on="any(leads_on)")
        )
        state = scratch.save(nodes.selectExpr("*", "1D AS weight", "0D AS former"))
        for _ in range(_MAX_PASSES):
            num_nodes, total_mass, propagated_mass = state.selectExpr(
                "count(*)", "sum(weight)", f"{damping}D * sum(IF(leads_on, weight, 0))"
            ).first()
            scores = state.withColumn("score", F.col("weight") / (total_mass or 1.0))
            if (
                not num_nodes
                or scores.selectExpr("sum(abs(score - former))").first()[0] < tolerance
            ):
                return materialize(scores.select("node", "score"))
            state = scratch.save(
                _run_page_rank_iterations(
                    scores, transitions, (1 - propagated_mass / total_mass) / num_nodes
                )
            )
    raise ValueError(f"the ranks did not settle to within {tolerance}")


def _run_page_rank_iterations(
    scores: DataFrame, transitions: DataFrame, base_score: float
) -> DataFrame:
    base_state = scores.select(
        "node", "leads_on", *aliased_columns(former="score", weight=F.lit(base_score))
    )
    state = scores.selectExpr("node", "score AS weight")
    aggregates = aliased_columns(
        leads_on="max(leads_on)", weight="sum(weight)", former="max(former)"
    )
    for _ in range(_ITERATIONS_PER_PASS):
        # The null-safe join key forces a reshuffle of the scores, which lets Spark split the
        # skewed partitions of high-degree nodes.
        contributions = state.join(transitions, F.expr("node <=> source"))
        contributions = contributions.selectExpr(
            "target AS node", "weight * share AS weight"
        )
        state = (
            contributions.unionByName(base_state, allowMissingColumns=True)
            .groupBy("node")
            .agg(*aggregates)
        )
    return state

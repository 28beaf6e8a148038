"""Validate connected components, co-member counts and PageRank against brute-force results."""

import random

import numpy as np
import pytest

from roamledger.operators.graph import connected_components, page_rank
from roamledger.operators.groups import count_co_members, find_shared_memberships
from roamledger.operators.reshape import create_literal_df
from tests.compare import values


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = [str(node_id) for node_id in range(100)]
    random.Random(4).shuffle(nodes)
    chain = nodes[:60]
    star = nodes[60:95]
    cycle = nodes[95:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges * 2, "a string, b string")
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert values(components_df) == sorted(expected)


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(
        create_literal_df(spark, [("a", "a")], "a string, b string")
    ).isEmpty()


def test_counts_co_members_across_overlapping_groups(spark):
    rng = random.Random(5)
    sizes = [150, 120, *[40] * 10, *[3] * 30, *[2] * 30, 1]
    groups = [{0, *rng.sample(range(300), size - 1)} for size in sizes[:20]]
    groups += [set(rng.sample(range(400), size)) for size in sizes[20:]]
    rows = [
        (group_id, member)
        for group_id, group in enumerate(groups)
        for member in [*group, None]
    ]
    memberships = find_shared_memberships(
        create_literal_df(spark, rows * 2, "g int, m int"), "g", "m"
    )

    neighborhoods = {
        m: set().union(*(g for g in groups if m in g))
        for group in groups
        for m in group
    }
    expected = sorted(
        (m, len(members) - 1)
        for m, members in neighborhoods.items()
        if len(members) > 1
    )
    assert values(count_co_members(memberships)) == expected


def test_counts_co_members_in_large_groups_without_enumerating_pairs(spark):
    df = spark.range(60_000).selectExpr(
        "id AS m", "explode(array(-1, -2, id DIV 2)) AS g"
    )
    counts_df = count_co_members(find_shared_memberships(df, "g", "m"))
    assert values(counts_df.groupBy("fellows").count()) == [(59_999, 60_000)]


def test_co_member_counting_scales_linearly_for_nested_groups(spark):
    groups_expr = "array(-1, IF(id % 3 = 0, NULL, -2), id DIV 40)"
    nested_df = spark.range(200_000).selectExpr(
        "id AS m", f"explode({groups_expr}) AS g"
    )
    df = nested_df.union(spark.range(200_000, 250_000).selectExpr("id", "-2L"))
    counts_df = count_co_members(find_shared_memberships(df, "g", "m"))
    expected = [(183_332, 50_000), (199_999, 66_667), (249_999, 133_333)]
    assert values(counts_df.groupBy("fellows").count()) == expected


def test_page_rank_matches_linear_system_solution(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 2), (4, 3, 1)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[target, source] = weight
    adjacency[:, 3] = 1
    expected = np.linalg.solve(
        np.eye(5) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(5, 0.15 / 5)
    )

    edges_df = create_literal_df(spark, edges, "source int, target int, weight bigint")
    assert [score for _, score in values(page_rank(edges_df))] == pytest.approx(
        expected, abs=1e-11
    )
    assert page_rank(edges_df.limit(0)).isEmpty()

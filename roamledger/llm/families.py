"""Partition a set-similarity self-join into tasks of bounded size.

Sets are bucketed into *families* by one of their prefix tokens, which co-locates similar sets, and
each family is split into *groups* that fit in one task. A *tile* is a pair of groups that must be
joined because their families share a prefix token.

Each large family has a pivot. Jaccard distance satisfies the triangle inequality, so all sets
within half the distance threshold of the pivot match each other. They form a *clique* that needs no
internal tiles, which keeps the cost linear for large clusters of near-duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.llm.rows import join_summary
from roamledger.storage.scratch import Scratch

# Target number of tokens per group, counting a fixed overhead of 100 tokens per set.
GROUP_TOKENS = 200_000
_GROUP_LOAD_SQL = "sum(size(tokens) + 100)"


def assign_groups(
    sets: DataFrame, threshold_pct: int, group_tokens: int, scratch: Scratch
) -> DataFrame:
    """Add ``family``, its ``n_groups``, ``group`` and, for cliques, the total ``clique_copies``.

    Each input row needs a unique ``profile``, plus ``size``, ``n_shared``, ``tokens`` and a
    ``copies`` count.
    """
    # Anchor on one of the most frequent prefix tokens, whose posting list would yield the most tiles.
    sort_key_sql = "t -> struct(int(log2(t.frequency)) AS bits, t.id AS id)"
    anchored = sets.withColumn(
        "top",
        F.expr(
            f"array_max(transform({_prefix_tokens_sql(threshold_pct)}, {sort_key_sql}))"
        ),
    )
    anchored = scratch.save(anchored.withColumn("anchor", F.col("top.id")))
    with_pivots = join_summary(
        anchored, _select_pivots(anchored, group_tokens, scratch), "anchor"
    )

    weights_sql = "map_from_arrays(tokens.id, tokens.weight)"
    intersection_sql = (
        f"map_zip_with({weights_sql}, pivot, (id, a, b) -> nvl2(b, nvl(a, 0), 0))"
    )
    union_size_sql = f"size + {_array_sum_sql('map_values(pivot)')} - overlap"
    with_families = scratch.save(
        with_pivots.withColumn(
            "overlap", F.expr(_array_sum_sql(f"map_values({intersection_sql})"))
        )
        .withColumn(
            "in_clique",
            F.expr(
                f"(200 * overlap >= {100 + threshold_pct} * ({union_size_sql})) IS TRUE"
            ),
        )
        .select(
            *sets.columns,
            "in_clique",
            *aliased_columns(family="xxhash64(nvl(home, anchor), in_clique)"),
        )
    )
    family_stats = with_families.groupBy("family").agg(
        *aliased_columns(
            n_groups=f"ceil({_GROUP_LOAD_SQL} / {group_tokens})",
            clique_copies="sum(copies) FILTER (WHERE in_clique)",
        )
    )
    group_id = F.expr("xxhash64(family, pmod(profile, n_groups))")
    return scratch.save(
        join_summary(with_families, family_stats, "family").withColumn(
            "group", group_id
        )
    )


def tiles(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the candidate group pairs (``one``, ``other``) that still need to be compared."""
    max_partner_size_sql = (
        f"max((n_shared - before) * {100 + threshold_pct} div {threshold_pct} - size)"
    )
    posting_stats = (
        sets.selectExpr(
            "* EXCEPT (tokens)", f"inline({_prefix_tokens_sql(threshold_pct)})"
        )
        .groupBy("id", "family", "n_groups", "in_clique")
        .agg(
            *aliased_columns(
                entries="count(*)",
                smallest="min(size)",
                largest_partner=max_partner_size_sql,
            )
        )
    )
    join_condition = """a.id = b.id
        AND a.smallest <= b.largest_partner AND b.smallest <= a.largest_partner
        AND (a.family < b.family OR a.family = b.family AND a.entries > 1 AND NOT a.in_clique)"""
    family_pairs = posting_stats.alias("a").join(
        posting_stats.alias("b"), F.expr(join_condition)
    )
    return (
        family_pairs.selectExpr(
            *(f"struct({side}.family, {side}.n_groups) AS {side}" for side in "ab")
        )
        .distinct()
        .withColumn("i", F.expr("explode(sequence(0, a.n_groups - 1))"))
        .withColumn("j", F.expr("explode(sequence(IF(a = b, i, 0), b.n_groups - 1))"))
        .selectExpr("xxhash64(a.family, i) AS one", "xxhash64(b.family, j) AS other")
    )


def _select_pivots(
    anchored: DataFrame, group_tokens: int, scratch: Scratch
) -> DataFrame:
    """Map each ``anchor`` in or near a large family to that family's ``home`` anchor and ``pivot``.

    The pivot consists of the frequent tokens of the member in which they have the highest total
    weight. Near-duplicates that lack the home anchor are anchored on another pivot token, so they
    are assigned to the same family.
    """
    frequent_tokens_sql = "filter(tokens, t -> log2(t.frequency) >= top.bits - 1)"
    pivot_tokens_sql = f"max_by(common, {_array_sum_sql('common.weight')})"
    anchors = anchored.withColumn("common", F.expr(frequent_tokens_sql)).groupBy(
        "anchor"
    )
    anchors = anchors.agg(
        *aliased_columns(load=_GROUP_LOAD_SQL, common=pivot_tokens_sql)
    ).filter(f"load > {group_tokens}")
    pivot_sql = "map_from_arrays(common.id, common.weight) AS pivot"
    large_families = scratch.save(
        anchors.selectExpr("anchor AS home", "load", pivot_sql)
    )
    anchor_mapping = (
        large_families.selectExpr("home", "load", "explode(map_keys(pivot)) AS anchor")
        .groupBy("anchor")
        .agg(*aliased_columns(home="max_by(home, struct(load, home))"))
    )
    used_anchors = anchor_mapping.join(anchored.select("anchor").distinct(), "anchor")
    return used_anchors.join(large_families.drop("load"), "home")


def _prefix_tokens_sql(threshold_pct: int) -> str:
    """Build the SQL prefix filter: tokens from which a set can still reach ``threshold_pct``."""
    return f"filter(tokens, token -> 100 * (n_shared - token.before) >= {threshold_pct} * size)"


def _array_sum_sql(weights_sql: str) -> str:
    return f"aggregate({weights_sql}, 0L, (total, weight) -> total + weight)"

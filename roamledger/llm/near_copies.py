"""Near-duplicate detection by an exact Jaccard self-join on word shingles and connected components.

1. Each distinct shingle set is reduced to the tokens it shares with other sets, rarest first. Most
   sets share too few to reach the threshold and are filtered out here.
2. Sets with the same size and shared tokens have the same matches, so they are collapsed into one
   *profile*.
3. :mod:`roamledger.llm.families` resolves large cliques of profiles in bulk and partitions the
   remaining work into *tiles* of bounded size.
4. Each tile is joined in a single task by :mod:`roamledger.llm.skip_join`. The task returns link
   counts and a spanning forest, never the individual pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.llm.families import GROUP_TOKENS, assign_groups, tiles
from roamledger.llm.rows import join_summary, keep_rows_by_key, save_and_clean_shuffle
from roamledger.llm.shingles import find_shared_tokens, summarize_sets
from roamledger.llm.skip_join import TokenSets, find_similar_sets
from roamledger.operators.graph import connected_components
from roamledger.storage.scratch import Scratch, materialize

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``min_percent`` or more.

    Texts are split on ASCII whitespace and A-Z is lowercased. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component),
    ``n_links`` (the number of other rows it links to), ``row_key``, and ``keep_key`` (the key of the
    component's first row). Other input columns are ignored.

    A text shorter than a shingle counts as one shingle; long texts are not truncated. Null, empty
    and blank texts have no links. Duplicate rows link to each other, and rows that share an id are
    still compared by text. ``component_id`` is null only if all ids in the component are null.
    Empty input gives an empty result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must be from 1 to 100, not {min_percent}")
    rows = materialize(summarize_sets(docs, shingle_words))
    with Scratch(docs.sparkSession) as scratch:
        first_row = "min(struct(row_key.doc_id IS NULL, row_key))"
        sets = rows.filter("n_shingles > 0").groupBy("set_id")
        sets = sets.agg(
            *aliased_columns(size="max(n_shingles)", copies="count(*)", first=first_row)
        )
        candidates = sets.join(find_shared_tokens(docs, rows, shingle_words), "set_id")
        candidates = candidates.filter(f"100 * n_shared >= {min_percent} * size")
        candidates = save_and_clean_shuffle(
            scratch, candidates.withColumn("profile", F.xxhash64("size", "tokens.id"))
        )
        linked = join_summary(
            candidates.select("set_id", "profile"),
            _link_profiles(candidates, min_percent, group_tokens, scratch),
            "profile",
            "inner",
        )
        sets = materialize(
            sets.join(linked, "set_id", "left").selectExpr(
                "set_id",
                "first",
                "coalesce(component, set_id) AS component",
                "coalesce(outer_links, 0) + coalesce(inner_rows, copies) - 1 AS n_links",
            )
        )
    representatives = sets.groupBy("component").agg(
        *aliased_columns(keep_key="min(first).row_key")
    )
    return join_summary(
        rows, join_summary(sets, representatives, "component"), "set_id"
    ).selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "coalesce(keep_key, row_key).doc_id AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "row_key",
        "coalesce(keep_key, row_key) AS keep_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep one full row, with the smallest id, per component of :func:`find_near_duplicates`."""
    components = find_near_duplicates(docs, shingle_words, min_percent)
    return keep_rows_by_key(docs, components.filter("row_key = keep_key"))


def _link_profiles(
    candidates: DataFrame, min_percent: int, group_tokens: int, scratch: Scratch
) -> DataFrame:
    """Return the ``component`` and linked row counts of each ``profile`` that has a link.

    ``outer_links`` counts the rows matched by the tile joins. ``inner_rows`` counts all rows in the
    profile's clique, or in the profile itself if its sets share enough tokens to match each other.
    """
    profiles = candidates.groupBy("profile", "size", "n_shared", "tokens")
    profiles = profiles.agg(*aliased_columns(copies="sum(copies)"))
    profiles = assign_groups(profiles, min_percent, group_tokens, scratch)
    tile_groups = tiles(profiles, min_percent).selectExpr(
        "*", "explode(array_distinct(array(one, other))) AS group"
    )
    members = profiles.select(
        "group", "profile", "size", "n_shared", "tokens", "copies"
    )
    joined = (
        members.join(tile_groups, "group")
        .groupBy("one", "other")
        .applyInArrow(
            lambda tile: _join_tile(tile, min_percent),
            "profile long, root long, links long",
        )
    )
    forest = save_and_clean_shuffle(scratch, joined)
    clique_edges = profiles.filter("in_clique").select("profile", "family")
    components = connected_components(
        forest.select("profile", "root").union(clique_edges).toDF("a", "b")
    )
    outer_links = forest.groupBy("profile").agg(
        *aliased_columns(outer_links="sum(links)")
    )
    self_match_rows = (
        f"IF(100 * n_shared >= {min_percent} * (2 * size - n_shared), copies, NULL)"
    )
    return (
        profiles.select(
            "profile",
            *aliased_columns(inner_rows=f"coalesce(clique_copies, {self_match_rows})"),
        )
        .join(outer_links, "profile", "left")
        .filter("inner_rows IS NOT NULL OR outer_links IS NOT NULL")
        .join(components.withColumnRenamed("node", "profile"), "profile", "left")
        .withColumn("component", F.coalesce("component", "profile"))
    )


def _join_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return each linked ``profile`` with its matched row count (``links``) and tile-local ``root``."""
    tile = tile.sort_by(
        [("group", "ascending"), ("n_shared", "descending"), ("size", "ascending")]
    )
    groups = tile["group"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_probes = int(np.sum(groups == groups[0]))
    first_indexed = n_probes % len(groups)
    links = np.zeros(len(groups), np.int64)
    roots = tile["profile"].to_numpy().copy()
    for probe, matches in find_similar_sets(
        _tile_to_sets(tile), n_probes, first_indexed, min_percent
    ):
        links[probe] += copies[matches].sum()
        if first_indexed:
            links[matches] += copies[probe]
        if np.any(roots[matches] != roots[probe]):
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"profile": tile["profile"], "root": roots, "links": links}).filter(
        links > 0
    )


def _tile_to_sets(tile: pa.Table) -> TokenSets:
    token_lists = tile["tokens"].combine_chunks()
    entries = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    ids, weights, n_before = (
        entries.field(name).to_numpy() for name in ("id", "weight", "before")
    )
    _, first_indices, tokens = np.unique(ids, return_index=True, return_inverse=True)
    sizes = tile["size"].to_numpy()
    n_unshared = np.repeat(sizes - tile["n_shared"].to_numpy(), np.diff(offsets))
    return TokenSets(
        sizes, offsets, tokens, n_unshared + n_before, weights[first_indices]
    )

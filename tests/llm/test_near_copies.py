"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from roamledger.llm.arrays import lengths_to_offsets
from roamledger.llm.families import tiles
from roamledger.llm.near_copies import find_near_duplicates
from roamledger.llm.skip_join import TokenSets, SkipIndex, find_similar_sets
from roamledger.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    has_same_rows,
    split_on_whitespace,
)


def meets_jaccard_threshold(a, b, percent=75):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def brute_force_near_dedup(rows):
    words = [split_on_whitespace(text) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if b is not a and meets_jaccard_threshold(a, b)
        ]
        for a in shingle_sets
    ]
    for start, (doc_id, _) in enumerate(rows):
        visited = frontier = {start}
        while frontier := {j for i in frontier for j in neighbors[i]} - visited:
            visited |= frontier
        member_ids = {rows[i][0] for i in visited} - {None}
        yield doc_id, len(shingle_sets[start]), min(member_ids, default=None), len(
            neighbors[start]
        )


def assert_matches_brute_force(spark, rows, **options):
    result_df = find_near_duplicates(make_documents_df(spark, rows), **options)
    actual = result_df.select("doc_id", "n_shingles", "component_id", "n_links")
    assert has_same_rows(actual.collect(), brute_force_near_dedup(rows))


def make_sets(sets):
    frequencies = Counter(element for elements in sets for element in elements)
    shared = sorted((e for e in frequencies if frequencies[e] > 1), key=frequencies.get)
    token_lists = [
        [token for token, e in enumerate(shared) if e in elements] for elements in sets
    ]
    positions = [
        range(len(s) - len(tokens), len(s)) for s, tokens in zip(sets, token_lists)
    ]
    flattened = (
        np.concatenate(nested).astype(np.int64) for nested in (token_lists, positions)
    )
    sizes, lengths = (np.array([*map(len, nested)]) for nested in (sets, token_lists))
    return TokenSets(
        sizes, lengths_to_offsets(lengths), *flattened, np.ones(len(shared), np.int64)
    )


@pytest.mark.parametrize("percent", [10, 50, 75, 100])
@pytest.mark.parametrize("n_probing, first_indexed", [(150, 0), (70, 70)])
def test_skip_join_matches_brute_force(percent, n_probing, first_indexed):
    rng = random.Random(percent)
    bases = [rng.sample(range(90), size) for size in (4, 30, 34, 60, 8)] * 3
    sets = [
        {0, *apply_random_edits(rng, base, rng.randint(0, 7), range(300))}
        for base in bases
        for _ in range(10)
    ]
    matches = dict(
        find_similar_sets(make_sets(sets), n_probing, first_indexed, percent)
    )
    for i, probe_set in enumerate(sets[:n_probing]):
        indexed = set(range(first_indexed, len(sets))) - {i}
        expected = [
            j for j in indexed if meets_jaccard_threshold(probe_set, sets[j], percent)
        ]
        assert sorted(matches[i]) == sorted(expected)


def test_highly_similar_sets_share_one_index_probe(monkeypatch):
    probes = []
    original_candidates = SkipIndex.candidates
    monkeypatch.setattr(
        SkipIndex,
        "candidates",
        lambda *args: probes.append(args) or original_candidates(*args),
    )
    sets = [set(range(100)) - {omitted} for omitted in range(30)]
    assert [
        len(matches) for _, matches in find_similar_sets(make_sets(sets), 30, 0, 75)
    ] == [29] * 30
    assert len(probes) == 1


def test_handles_clusters_chains_and_frequent_passage_with_small_groups(spark):
    rng = random.Random(2)
    passage = generate_text(1, 40)
    chain_words = generate_text(2, 300).split()
    texts = [" ".join(chain_words[start : start + 80]) for start in range(0, 200, 9)]
    texts += [
        f"{passage} {generate_text(seed // 2, seed % 11)}" for seed in range(100, 200)
    ]
    for seed, size in enumerate((30, 60, 120, 200), start=3):
        words = generate_text(seed, size).split()
        texts += [
            " ".join(apply_random_edits(rng, words, rng.randint(0, 5), chain_words))
            for _ in range(20)
        ]
    with overriding(spark, {"spark.sql.shuffle.partitions": 64}):
        assert_matches_brute_force(
            spark, list(enumerate(rng.sample(texts, len(texts)))), group_tokens=600
        )


def test_links_large_near_duplicate_cluster_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(3)
    words = generate_text(1, 400).split()
    tile_counts = []

    def tiles_spy(*args):
        tile_counts.append(tiles(*args).count())
        return tiles(*args)

    monkeypatch.setattr("roamledger.llm.near_copies.tiles", tiles_spy)
    rows = [
        (n, " ".join(apply_random_edits(rng, words, 3, words))) for n in range(2000)
    ]
    actual = find_near_duplicates(make_documents_df(spark, rows), group_tokens=5000)
    assert actual.groupBy("component_id", "n_links").count().collect() == [
        (0, 1999, 2000)
    ]
    assert (
        tile_counts[0] < 1000
    ), "all pairs of the family's 200 groups would be 20,000 tiles"


def test_handles_edge_case_rows_short_texts_and_similarity_at_threshold(spark):
    texts = [
        "a b c d e f g",
        "A b c d e f g\th",
        "a b c d e f x",
        "a b",
        "a  B",
        "a b c",
        "É",
        "é",
    ]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_ROWS,
            *enumerate([*texts, EDGE_CASE_ROWS[4][1], EDGE_CASE_ROWS[8][1][9000:]]),
        ],
    )

"""Test the q-gram filter and banded alignment against full alignment."""

import random

import numpy as np
import pytest

from roamledger.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from roamledger.llm.qgram_search import PassageIndex, max_edit_distance
from roamledger.operators.reshape import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    has_same_rows,
)


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    characters = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, character in enumerate(passage, start=1):
        costs = np.append(
            row, np.minimum(costs[1:] + 1, costs[:-1] + (characters != character))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS passages"
    )


@pytest.mark.parametrize("alphabet, q", [("ab", 8), ("abcdé ", 8), ("abc", 3)])
def test_qgram_filter_finds_all_matches_within_max_edit_distance(
    alphabet, q, monkeypatch
):
    monkeypatch.setattr("roamledger.llm.qgram_search._HITS_AT_ONCE", 5000)
    rng = random.Random(q)
    passages = ["".join(rng.choices(alphabet, k=n)) for n in (30, 47, 80, 100, 100)] + [
        "a" * 60
    ]

    def random_padding():
        return "".join(rng.choices(alphabet, k=rng.choice([0, 0, 25])))

    texts = [
        random_padding()
        + "".join(apply_random_edits(rng, passage, n_edits, alphabet))
        + random_padding()
        for passage in passages
        for n_edits in range(16)
    ] + [passages[3][:50], passages[3][50:], ""]
    actual = {}
    for text_idx, passage_idx, distance in PassageIndex(passages, q, 10).search(texts):
        actual[text_idx, passage_idx] = min(
            distance, actual.get((text_idx, passage_idx), distance)
        )
    assert actual == {
        (i, j): distance
        for i, text in enumerate(texts)
        for j, passage in enumerate(passages)
        if (distance := min_substring_edit_distance(passage, text))
        <= max_edit_distance(len(passage), q, 10)
    }


@pytest.mark.parametrize("block_passages", [20_000, 6])
def test_flags_only_contaminated_documents_among_edge_case_rows(spark, block_passages):
    long_item = generate_text(1, 60)
    short_item = "Wie groß ist die Straße nach Ülzen heute?"
    items = [*zip((1, 1, 7), [long_item] * 3), (None, short_item), (3, None), (4, "ka")]
    contaminated = [
        (1, f"{generate_text(2, 30_000)} {long_item}"),
        (2, long_item[40:200].replace(" ", ",\n  ")),
        (None, short_item.upper()),
        (4, short_item.replace("nach", "noch")),
    ]
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *contaminated, contaminated[3], (5, long_item[:60])]
    )
    actual = mark_contaminated(
        docs,
        make_benchmark_df(spark, items),
        SearchConfig(block_passages=block_passages),
    )
    expected_clean = [
        (doc_id, False, 0, None, None) for doc_id, _ in [*EDGE_CASE_ROWS, (5, "")]
    ]
    expected_leaks = [(1, True, 2, 1, 0), (2, True, 2, 1, 0), (None, True, 1, None, 0)]
    assert has_same_rows(
        actual.collect(),
        [*expected_clean, *expected_leaks, *[(4, True, 1, None, 1)] * 2],
    )


def test_detects_90_character_excerpts_at_every_offset(spark):
    item = "".join(random.Random(0).choices("abcdefgh", k=301))
    spans = [
        (start, size) for size in (89, 90, 100) for start in range(len(item) - size + 1)
    ]
    docs = make_documents_df(
        spark, enumerate(item[start : start + size] for start, size in spans)
    )
    actual = find_leaks(docs, make_benchmark_df(spark, [(1, item)])).select(
        "doc_id", "min_edits"
    )
    expected = [
        (doc_id, 100 - size) for doc_id, (_, size) in enumerate(spans) if size >= 90
    ]
    assert has_same_rows(actual.collect(), expected)


def test_leaks_in_edited_excerpts_match_full_alignment(spark):
    rng, alphabet = random.Random(1), "abcdé"
    item = "".join(rng.choices(alphabet, k=210))
    excerpts = [
        item[start : start + rng.randint(95, 125)] for start in range(0, 115, 5)
    ]
    texts = [
        f"abc{''.join(apply_random_edits(rng, excerpt, rng.randint(4, 18), alphabet))}d"
        for excerpt in excerpts
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        distances = [
            int(min_substring_edit_distance(item[start : start + 100], text))
            for start in range(111)
        ]
        if min(distances) <= 10:
            expected.append(
                (doc_id, sum(distance <= 10 for distance in distances), min(distances))
            )
    assert 0 < len(expected) < len(texts)
    actual = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, item)]),
    )
    assert has_same_rows(
        actual.select("doc_id", "n_passages", "min_edits").collect(), expected
    )


def test_empty_benchmark_drops_no_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    assert has_same_rows(
        drop_contaminated(docs, make_benchmark_df(spark, [])).collect(), docs.collect()
    )

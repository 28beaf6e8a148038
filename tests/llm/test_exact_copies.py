"""Test block-based exact deduplication against grouping by the full text."""

import random
import re
from collections import defaultdict

from roamledger.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from roamledger.session import get_shuffle_partitions
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, has_same_rows
from tests.work import find_plan_nodes, recorded_plans


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    for group in groups.values():
        group.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0]))
        for rank, (doc_id, _) in enumerate(group):
            yield doc_id, group[0][0], len(group), rank == 0


def collect_dedup_results(df):
    return df.select("doc_id", "keep_id", "group_size", "kept").collect()


def test_small_blocks_distinguish_prefixes_swapped_blocks_and_split_characters(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé \n", k=rng.randint(0, 9))) for _ in range(400)]
    texts += ["abcdef", "defabc", "abcdefa", "ab cdef", "Abcdef", *["hot"] * 200]
    actual = find_exact_duplicates(
        make_documents_df(spark, enumerate(texts)), block_bytes=3
    )
    assert has_same_rows(
        collect_dedup_results(actual), brute_force_exact_dedup(enumerate(texts))
    )


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[8][1]
    variants = [
        (1, long_text.replace(" ", "")),
        (2, long_text[:-1] + "!"),
        (None, "12 34 !?"),
    ]
    rows = [*EDGE_CASE_ROWS, *variants]
    assert has_same_rows(
        collect_dedup_results(find_exact_duplicates(make_documents_df(spark, rows))),
        brute_force_exact_dedup(rows),
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = make_documents_df(
        spark, [(2, "a b"), (2, "a b"), (1, "ab"), (2, "c"), (None, "d")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert has_same_rows(
        deduplicated.select("doc_id", "text").collect(),
        [(2, "a b"), (2, "c"), (None, "d")],
    )


def test_sort_partition_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr("roamledger.llm.exact_copies.TASK_BYTES", 100)
    rows = [(n, f"text {n % 50}") for n in range(307)]
    original_partitions = get_shuffle_partitions(spark)
    with recorded_plans(spark) as plans:
        actual = find_exact_duplicates(make_documents_df(spark, rows), block_bytes=100)
    assert has_same_rows(collect_dedup_results(actual), brute_force_exact_dedup(rows))
    exchanges = [node["simpleString"] for node in find_plan_nodes(plans, "Exchange")]
    assert any(
        "(bucket#" in exchange and ", 307)" in exchange for exchange in exchanges
    )
    assert get_shuffle_partitions(spark) == original_partitions

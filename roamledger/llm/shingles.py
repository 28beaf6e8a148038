"""Compute word shingle sets and reduce each distinct set to the tokens it shares with others.

Shingles are compared by 64-bit hash, and a set's id is the sum of its hashes. Shingles that occur
in exactly the same sets are interchangeable, so they are merged into one weighted token: a shared
passage or the overlap of two near duplicates becomes a single token. A shingle that is unique to
one set counts towards that set's size and is otherwise discarded.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.llm.arrays import (
    to_list_array,
    list_sums,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
)
from roamledger.llm.rows import row_key
from roamledger.llm.tasks import (
    Columns,
    with_task_columns,
    flat_map_texts,
    pack_by_bucket,
    reduce_by_bucket,
)
from roamledger.llm.words import spaced_words
from roamledger.session import get_shuffle_partitions

SHINGLES_PER_BUCKET = 1_500_000

# Maximum number of hot shingles (8 MiB) to broadcast and salt across all buckets. The choice of
# hot shingles affects only how the work is partitioned, not the result.
MAX_HOT_SHINGLES = 2**20
_HOT_FREQUENCY = 2**62


def summarize_sets(docs_df: DataFrame, width: int) -> DataFrame:
    """Return each row's ``row_key``, ``set_id``, ``n_shingles`` and a sampled shingle (``witness``)."""

    def summarize(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts in slices:
            shingles, offsets = compute_shingle_sets(texts, width)
            set_ids = list_sums(splitmix64(shingles), offsets)
            sizes = np.diff(offsets)
            sampled_shingles = np.append(shingles, 0)[
                offsets[:-1] + set_ids % np.maximum(sizes, 1)
            ]
            yield {"set_id": set_ids, "n_shingles": sizes, "witness": sampled_shingles}

    texts_df = docs_df.select(row_key().alias("row_key"), "text")
    return with_task_columns(
        texts_df, summarize, "set_id long, n_shingles long, witness long"
    ).drop("text")


def find_shared_tokens(
    docs_df: DataFrame, summaries_df: DataFrame, width: int
) -> DataFrame:
    """Return the ``tokens`` of each ``set_id`` that shares a shingle, by ascending global frequency.

    Each token has a ``frequency`` across distinct sets, an ``id``, and a ``weight`` (the number of
    shingles it represents). ``summaries_df`` is the materialized output of :func:`summarize_sets`.
    """
    spark = docs_df.sparkSession
    total_shingles = summaries_df.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(spark), total_shingles // SHINGLES_PER_BUCKET
    )
    hot = spark.sparkContext.broadcast(
        _find_hot_shingles(summaries_df, total_shingles / n_buckets / 4)
    )
    by_shingle_df = flat_map_texts(
        docs_df,
        partial(_partition_shingles, width=width, hot=hot, n_buckets=n_buckets),
        "bucket int, shingles binary, set_ids binary",
    )
    by_set_df = reduce_by_bucket(
        by_shingle_df,
        n_buckets,
        partial(_assign_shared_token_ids, hot=hot, n_buckets=n_buckets),
        "bucket int, set_ids binary, frequencies binary, tokens binary",
    )
    tokens_schema = (
        "tokens array<struct<frequency long, id long, weight long, before long>>"
    )
    return reduce_by_bucket(
        by_set_df,
        n_buckets,
        _assemble_sets,
        f"set_id long, n_shared long, {tokens_schema}",
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array with offsets.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = spaced_words(texts)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    hashes = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        hashes = splitmix64(hashes) + padded[shift : shift + len(hashes)]
    shingle_sets = []
    for index, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
        padded_start = start + index * width
        n_windows = max(stop - start - width + 1, int(stop > start))
        sorted_hashes = np.sort(hashes[padded_start : padded_start + n_windows])
        shingle_sets.append(sorted_hashes[run_offsets(sorted_hashes)[:-1]])
    return np.concatenate(shingle_sets), lengths_to_offsets(
        np.array([len(shingles) for shingles in shingle_sets])
    )


def _find_hot_shingles(summaries_df: DataFrame, min_frequency: float) -> np.ndarray:
    """Return the shingles estimated to occur in at least ``min_frequency`` sets.

    A set of n shingles samples each as its ``witness`` with probability 1/n, so it is weighted by n.
    """
    grouped = (
        summaries_df.select("set_id", "n_shingles", "witness")
        .distinct()
        .groupBy("witness")
    )
    estimates_df = grouped.agg(
        F.sum("n_shingles").alias("sets"), F.count("*").alias("picks")
    )
    hot_df = estimates_df.filter(
        (F.col("sets") >= min_frequency) & (F.col("picks") > 2)
    )
    top_df = hot_df.orderBy(F.desc("sets")).limit(MAX_HOT_SHINGLES).select("witness")
    return np.sort(top_df.toArrow()["witness"].to_numpy())


def _is_hot(shingles: np.ndarray, hot: Broadcast) -> np.ndarray:
    if not len(hot.value):
        return np.zeros(len(shingles), bool)
    return hot.value.take(np.searchsorted(hot.value, shingles), mode="clip") == shingles


def _partition_shingles(
    slices: Iterator[pa.Array], width: int, hot: Broadcast, n_buckets: int
) -> Iterator[Columns]:
    """Partition shingles into buckets, deduplicating identical sets within each task."""
    seen = set()
    for texts in slices:
        shingles, offsets = compute_shingle_sets(texts, width)
        set_ids = list_sums(splitmix64(shingles), offsets)
        sizes = np.diff(offsets)
        is_new = np.zeros(len(set_ids), bool)
        for index, set_id in enumerate(set_ids.tolist()):
            is_new[index] = set_id not in seen
            seen.add(set_id)
        shingles = shingles[np.repeat(is_new, sizes)]
        set_ids = np.repeat(set_ids, sizes * is_new)
        salts = np.where(_is_hot(shingles, hot), set_ids, 0)
        yield pack_by_bucket(
            (shingles + salts) % n_buckets, shingles=shingles, set_ids=set_ids
        )


def _assign_shared_token_ids(
    shingles: np.ndarray, set_ids: np.ndarray, hot: Broadcast, n_buckets: int
) -> Columns:
    """Derive each shared shingle's token id from the sets containing it, and repartition by set.

    A hot shingle is salted across many buckets, so it cannot be merged and remains its own token.
    """
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    may_be_shared = _is_hot(sorted_shingles, hot)
    is_duplicate = sorted_shingles[1:] == sorted_shingles[:-1]
    may_be_shared[1:] |= is_duplicate
    may_be_shared[:-1] |= is_duplicate
    order = order[may_be_shared]
    order = order[np.lexsort((set_ids[order], shingles[order]))]
    order = order[run_offsets(shingles[order], set_ids[order])[:-1]]
    shingles = shingles[order]
    set_ids = set_ids[order]

    posting_offsets = run_offsets(shingles)
    set_counts = np.diff(posting_offsets)
    shingles = shingles[posting_offsets[:-1]]
    is_hot = _is_hot(shingles, hot)
    tokens = np.repeat(
        np.where(is_hot, shingles, list_sums(splitmix64(set_ids), posting_offsets)),
        set_counts,
    )
    frequencies = np.repeat(np.where(is_hot, _HOT_FREQUENCY, set_counts), set_counts)
    # Sort identical entries together to improve shuffle compression.
    output_order = np.lexsort((tokens, set_ids))
    output_order = output_order[frequencies[output_order] > 1]
    set_ids = set_ids[output_order]
    frequencies = frequencies[output_order]
    tokens = tokens[output_order]
    return pack_by_bucket(
        set_ids % n_buckets, set_ids=set_ids, frequencies=frequencies, tokens=tokens
    )


def _assemble_sets(
    set_ids: np.ndarray, frequencies: np.ndarray, tokens: np.ndarray
) -> Columns:
    """Collect each set's tokens in global order, with the total preceding weight as ``before``."""
    order = np.lexsort((tokens, frequencies, set_ids))
    token_offsets = run_offsets(set_ids[order], tokens[order])
    first_indices = order[token_offsets[:-1]]
    set_offsets = run_offsets(set_ids[first_indices])
    prefix_weights = token_offsets[:-1] - np.repeat(
        token_offsets[set_offsets[:-1]], np.diff(set_offsets)
    )
    token_structs = pa.StructArray.from_arrays(
        [
            frequencies[first_indices],
            tokens[first_indices],
            np.diff(token_offsets),
            prefix_weights,
        ],
        ["frequency", "id", "weight", "before"],
    )
    return {
        "set_id": set_ids[first_indices[set_offsets[:-1]]],
        "n_shared": np.diff(token_offsets[set_offsets]),
        "tokens": to_list_array(token_structs, set_offsets),
    }

"""Text scoring with a word-level probabilistic suffix tree trained on a full corpus.

The root of the tree is the add-one smoothed unigram distribution over the complete vocabulary.
Below it, every n-gram seen at least ``min_count`` times enters the divergence test, regardless of
corpus size. The tree grows with the corpus, so it is stored as a table: the most frequent entries
(the head) are broadcast and the rest (the tail) are joined bucket by bucket. The broadcast limit
affects only shuffle volume, never the scores.

Words and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.llm.arrays import (
    to_list_array,
    list_sums,
    lengths_to_offsets,
    run_offsets,
    split_by_weight,
)
from roamledger.llm.rows import save_and_clean_shuffle
from roamledger.llm.suffix_tree import gram_keys, grow_tree
from roamledger.llm.tasks import (
    Columns,
    with_task_columns,
    flat_map_texts,
    map_batches,
    pack_by_bucket,
    reduce_by_bucket,
)
from roamledger.llm.words import Words, spaced_words
from roamledger.operators.reshape import union_all
from roamledger.session import (
    BROADCAST_LIMIT_BYTES,
    get_setting,
    get_shuffle_partitions,
)
from roamledger.storage.scratch import Scratch, materialize

MAX_DEPTH = 3
MIN_COUNT = 4
SMOOTHING = 4.0

# Words are never empty, so the empty string can serve as the end-of-text token.
END_WORD = ""

_GRAMS_PER_BUCKET = 2_000_000
_KEYS_PER_SLICE = 500_000
# The seed of Spark's xxhash64, so that a word has the same key in SQL and in NumPy.
_SEED = 42
_END_KEY = xxhash.xxh64_intdigest(END_WORD.encode(), _SEED)
_TERM_COLUMNS = ("n_known", "logs", "gain", "depths")
# A key, two doubles and two flags.
_HEAD_ROW_BYTES = 26


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained probabilistic suffix tree.

    Attributes:
        terms: A materialized table of all words, retained contexts and their n-grams, by ``key``.
            Holds their training ``count`` and each occurrence's contribution to a text's sums.
        n_tokens, n_distinct: The total and distinct token counts of the training data.
        max_depth: The maximum context length counted, in words.
    """

    terms: DataFrame
    n_tokens: int
    n_distinct: int
    max_depth: int


def train(
    docs: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_count: int = MIN_COUNT,
    smoothing: float = SMOOTHING,
) -> SuffixTreeModel:
    """Count n-grams over all texts, in one pass per depth, and build the tree.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each
    row. A null text is treated as empty, duplicate rows are each counted, and contexts never cross
    text boundaries. The divergence test penalizes each n-gram according to the Bayesian information
    criterion (BIC).
    """
    with Scratch(docs.sparkSession) as scratch:
        word_counts = flat_map_texts(docs, _count_words, "word string, count long")
        vocabulary = word_counts.groupBy(F.xxhash64("word").alias("key"))
        vocabulary = save_and_clean_shuffle(
            scratch, vocabulary.agg(*aliased_columns(count="sum(count)"))
        )
        n_tokens, n_distinct = vocabulary.selectExpr(
            "nvl(sum(count), 0)", "count(*)"
        ).first()
        root = vocabulary.where(F.col("count") >= min_count)
        root = root.withColumn(
            "chance", (F.col("count") + 1) / (n_tokens + n_distinct + 1)
        )

        levels = [root]
        for depth in range(1, max_depth + 1):
            levels.append(
                _count_frequent_ngrams(
                    scratch, docs, levels[-1], depth, min_count, n_tokens
                )
            )
        tree = grow_tree(
            scratch, root, levels[1:], smoothing, penalty=math.log(n_tokens + 1) / 2
        )

        word_terms = vocabulary.selectExpr(
            "*",
            "0D AS gain",
            "0L AS depths",
            "1L AS n_known",
            "log10(count + 1) AS logs",
        )
        tree_terms = [
            part.selectExpr("*", "0L AS n_known", "0D AS logs") for part in tree
        ]
        aggregates = aliased_columns(
            count="max(count)", **{name: f"sum({name})" for name in _TERM_COLUMNS}
        )
        terms = union_all([word_terms, *tree_terms]).groupBy("key").agg(*aggregates)
        terms = save_and_clean_shuffle(Scratch(docs.sparkSession), terms)
    return SuffixTreeModel(terms, n_tokens, n_distinct, max_depth)


def score(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Compute the log10 probability of each full text, returning one row per input row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (using
    only the root), ``score`` (using the longest suffix states) and the states' ``mean_depth``. Other
    input columns are ignored. A null or empty text is a single end token; null ids and duplicate
    rows are scored normally. A model trained on an empty table scores every text 0.
    """
    spark = docs.sparkSession
    head = _get_most_frequent_terms(
        model.terms, get_setting(spark, BROADCAST_LIMIT_BYTES) // _HEAD_ROW_BYTES
    )
    flags = aliased_columns(n_known="tinyint(n_known)", depths="tinyint(depths)")
    head = head.select("key", "logs", "gain", *flags).toArrow()
    head = {name: head[name].to_numpy() for name in head.column_names}
    broadcast_model = spark.sparkContext.broadcast(
        (head, _build_bloom_filter(model.terms), model.max_depth)
    )

    def score_slices(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        return _score_head(slices, *broadcast_model.value)

    sum_fields = "n_tokens long, n_known long, logs double, gain double, depths long"
    schema = f"{sum_fields}, tail array<long>"
    head_scores = with_task_columns(
        docs.select("doc_id", "text"), score_slices, schema
    ).drop("text")
    head_scores = materialize(
        head_scores.withColumn("serial", F.monotonically_increasing_id())
    )
    tail_scores = _score_tails(head_scores.select("serial", "tail"), model.terms)
    n_known, logs, gain, depths = (
        f"({name} + nvl(tail_{name}, 0))" for name in _TERM_COLUMNS
    )
    base_score = f"{logs} - n_tokens * log10({model.n_tokens + model.n_distinct + 1})"
    return head_scores.join(tail_scores, "serial", "left").select(
        "doc_id",
        "n_tokens",
        *aliased_columns(
            n_known=n_known,
            base_score=base_score,
            score=f"{base_score} + {gain}",
            mean_depth=f"{depths} / n_tokens",
        ),
    )


def _count_words(slices: Iterator[pa.Array]) -> Iterator[Columns]:
    for words in map(spaced_words, slices):
        yield {
            "word": pa.concat_arrays(
                [words.distinct, pa.array([END_WORD], words.distinct.type)]
            ),
            "count": np.append(words.counts(), len(words.offsets) - 1),
        }


def _compute_ngram_keys(
    words: Words, max_depth: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token by depth, depth limits and text offsets.

    An end token follows each text and is also the context of the next text's first token. A token's
    depth limit is the greatest depth at which its n-gram stays within its own text.
    """
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, word_bytes, repeat(_SEED)), np.uint64
    )
    keys = [np.insert(hashes[words.codes], words.offsets[1:], _END_KEY).view(np.int64)]
    for _ in range(max_depth):
        keys.append(gram_keys(np.roll(keys[-1], 1), keys[0]))
    offsets = words.offsets + np.arange(len(words.offsets))
    return (
        keys,
        np.arange(1, offsets[-1] + 1) - np.repeat(offsets[:-1], np.diff(offsets)),
        offsets,
    )


def _count_frequent_ngrams(
    scratch: Scratch,
    docs: DataFrame,
    previous_level: DataFrame,
    depth: int,
    min_count: int,
    n_tokens: int,
) -> DataFrame:
    """Count the frequent n-grams at one depth. Hot keys are pre-aggregated to one entry per slice.

    An n-gram can be frequent only if both of its (n-1)-grams are in ``previous_level``.
    """
    spark = docs.sparkSession
    bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(previous_level))
    n_buckets = max(get_shuffle_partitions(spark), n_tokens // _GRAMS_PER_BUCKET)

    def count_slices(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts in slices:
            keys, depth_limits, _ = _compute_ngram_keys(spaced_words(texts), depth - 1)
            maybe_frequent = _might_contain(bloom_filter.value, keys[-1])
            positions = np.flatnonzero(
                maybe_frequent & np.roll(maybe_frequent, 1) & (depth_limits >= depth)
            )
            slice_counts = _merge_counts(
                1, keys[-1][positions - 1], keys[0][positions], np.ones_like(positions)
            )
            yield pack_by_bucket(slice_counts.pop("key") % n_buckets, **slice_counts)

    partial_counts = flat_map_texts(
        docs, count_slices, "bucket int, context binary, word binary, count binary"
    )
    schema = "key long, context long, word long, count long"
    frequent = reduce_by_bucket(
        partial_counts, n_buckets, partial(_merge_counts, min_count), schema
    )
    frequent = save_and_clean_shuffle(scratch, frequent)
    bloom_filter.destroy()
    return frequent


def _merge_counts(
    min_count: int, context: np.ndarray, word: np.ndarray, count: np.ndarray
) -> Columns:
    keys = gram_keys(context, word)
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    totals = list_sums(count[order], runs)
    indices = order[runs[:-1][totals >= min_count]]
    totals = totals[totals >= min_count]
    return {
        "key": keys[indices],
        "context": context[indices],
        "word": word[indices],
        "count": totals,
    }


def _get_most_frequent_terms(terms: DataFrame, max_rows: int) -> DataFrame:
    """Return the terms above the lowest count cutoff that leaves at most ``max_rows`` rows."""
    histogram = terms.groupBy("count").agg(*aliased_columns(n_rows="count(*)"))
    histogram = histogram.selectExpr(
        "count", "sum(n_rows) OVER (ORDER BY count DESC) AS n_rows"
    )
    (cutoff,) = (
        histogram.where(F.col("n_rows") > max_rows)
        .selectExpr("nvl(max(count), 0)")
        .first()
    )
    return terms.where(F.col("count") > cutoff)


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets two bits per ``key``, so most absent keys are never shuffled.

    Its size is capped at the broadcast limit. A saturated filter gives more false positives but no
    false negatives.
    """
    n_cells = max(
        min(df.count(), get_setting(df.sparkSession, BROADCAST_LIMIT_BYTES) // 8), 1
    )
    bits = "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    cells = df.groupBy(*aliased_columns(cell=f"pmod(shiftright(key, 12), {n_cells})"))
    with Scratch(df.sparkSession) as scratch:
        cells = save_and_clean_shuffle(
            scratch, cells.agg(*aliased_columns(bits=f"bit_or({bits})"))
        ).toArrow()
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cells = bloom_filter.take((keys >> 12) % len(bloom_filter))
    return ((cells >> (keys & 63)) & (cells >> ((keys >> 6) & 63)) & 1).astype(bool)


def _score_head(
    slices: Iterator[pa.Array], head: Columns, bloom_filter: np.ndarray, max_depth: int
) -> Iterator[Columns]:
    """Yield each text's partial sums from the broadcast head, with unresolved keys as ``tail``."""
    index = pd.Index(head["key"])
    for words in map(spaced_words, slices):
        keys, depth_limits, offsets = _compute_ngram_keys(words, max_depth)
        masks = [
            _might_contain(bloom_filter, level) & (depth_limits >= depth)
            for depth, level in enumerate(keys)
        ]
        positions = np.flatnonzero(np.column_stack(masks))
        key_offsets = np.searchsorted(positions, offsets * len(keys))
        keys = np.column_stack(keys).take(positions)
        rows = index.get_indexer(keys)
        in_head = rows >= 0
        rows, head_offsets = rows[in_head], lengths_to_offsets(in_head)[key_offsets]
        terms = {
            name: head[name][rows].astype(float, copy=False) for name in _TERM_COLUMNS
        }
        yield {
            "n_tokens": np.diff(offsets),
            **{name: list_sums(values, head_offsets) for name, values in terms.items()},
            "tail": to_list_array(keys[~in_head], key_offsets - head_offsets),
        }


def _score_tails(tails: DataFrame, terms: DataFrame) -> DataFrame:
    """For each ``serial``, sum the term values of all keys in its ``tail``.

    A large model leaves several unresolved keys per token. Keys and terms are therefore shuffled to
    buckets as packed arrays, like the n-grams in training, and each bucket emits one subtotal per
    text.
    """
    (n_keys,) = tails.selectExpr("nvl(sum(size(tail)), 0)").first()
    n_buckets = max(
        get_shuffle_partitions(tails.sparkSession),
        (n_keys + terms.count()) // _GRAMS_PER_BUCKET,
    )

    def pack_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
        sizes = pc.list_value_length(batch["tail"]).to_numpy()
        for start, stop in split_by_weight(sizes, _KEYS_PER_SLICE):
            keys = batch["tail"][start:stop].flatten().to_numpy()
            serials = np.repeat(
                batch["serial"][start:stop].to_numpy(), sizes[start:stop]
            )
            yield pack_by_bucket(keys % n_buckets, sought=keys, serial=serials)

    def pack_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
        keys = batch["key"].to_numpy()
        values = {
            name: _to_float_bits(batch[name].to_numpy()) for name in _TERM_COLUMNS
        }
        yield pack_by_bucket(keys % n_buckets, key=keys, **values)

    def look_up_terms(
        sought: np.ndarray, serial: np.ndarray, **entries: np.ndarray
    ) -> Columns:
        rows = pd.Index(entries["key"]).get_indexer(sought)
        serial, rows = serial[rows >= 0], rows[rows >= 0]
        runs = run_offsets(serial)
        sums = {
            name: _to_float_bits(list_sums(entries[name].view(float)[rows], runs))
            for name in _TERM_COLUMNS
        }
        return pack_by_bucket(
            serial[runs[:-1]] % n_buckets, serial=serial[runs[:-1]], **sums
        )

    def sum_subtotals(serial: np.ndarray, **subtotals: np.ndarray) -> Columns:
        codes, serials = pd.factorize(serial)
        sums = {
            f"tail_{name}": np.bincount(codes, subtotals[name].view(float))
            for name in _TERM_COLUMNS
        }
        return {"serial": serials, **sums}

    join_sides = (
        map_batches(
            tails.where("size(tail) > 0"), pack_keys, _packed_schema("sought", "serial")
        ),
        map_batches(
            terms.select("key", *_TERM_COLUMNS),
            pack_terms,
            _packed_schema("key", *_TERM_COLUMNS),
        ),
    )
    combined = union_all(join_sides, allow_missing=True)
    combined = combined.selectExpr(
        "bucket", *(f"nvl({name}, X'') AS {name}" for name in combined.columns[1:])
    )
    subtotals = reduce_by_bucket(
        combined, n_buckets, look_up_terms, _packed_schema("serial", *_TERM_COLUMNS)
    )
    sum_fields = (
        "tail_n_known long, tail_logs double, tail_gain double, tail_depths long"
    )
    return reduce_by_bucket(
        subtotals, n_buckets, sum_subtotals, f"serial long, {sum_fields}"
    )


def _packed_schema(*names: str) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def _to_float_bits(values: np.ndarray) -> np.ndarray:
    """Cast to float64 and reinterpret the bits as int64, since only 64-bit integers can be packed."""
    return values.astype(float, copy=False).view(np.int64)

"""A probabilistic suffix tree stored in Spark tables, following Ron, Singer and Tishby (1996).

An n-gram of depth d is a context of d words plus the next word. Its key is a 64-bit hash of the
context (itself an n-gram of depth d - 1) and the word. The n-grams of depth 0 are unigrams.

Within a context, a frequent n-gram's probability is estimated from its count and smoothed towards
the next shorter (backoff) context. All other words share the residual probability in proportion to
their backoff probabilities. Both are stored as log10 ratios (*gains*) to the backoff context, so
summing the gains along a path gives the distribution of the longest suffix in the tree.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from roamledger.functions.columns import aliased_columns
from roamledger.llm.arrays import splitmix64
from roamledger.llm.rows import save_and_clean_shuffle
from roamledger.storage.scratch import Scratch

_MIN_RESIDUAL_PROBABILITY = float(np.finfo(float).eps)


def gram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash key of the n-gram formed by each context and its next word."""
    return splitmix64(contexts) ^ words


def grow_tree(
    scratch: Scratch,
    unigrams: DataFrame,
    ngrams_by_depth: Sequence[DataFrame],
    smoothing: float,
    penalty: float,
) -> list[DataFrame]:
    """Estimate the distribution of each frequent context and prune uninformative contexts.

    A context passes the divergence test if its count times its Kullback-Leibler divergence from
    the backoff context exceeds ``penalty`` per stored n-gram. The suffixes of a retained context
    are also retained.

    Args:
        unigrams: The ``key``, ``count`` and probability (``chance``) of the frequent words.
        ngrams_by_depth: For each depth, the ``key``, ``context``, ``word`` and ``count`` of the
            frequent n-grams.

    Returns:
        DataFrames with the ``gain`` and ``depths`` that each occurrence of a ``key`` contributes to
        a text, and the key's ``count``. A retained context contributes its residual gain, and each
        of its n-grams contributes its own gain minus that residual gain.
    """
    levels = [unigrams.selectExpr("*", "0L AS context", "key AS word", "0L AS suffix")]
    for ngram_counts in ngrams_by_depth:
        levels.append(
            save_and_clean_shuffle(
                scratch, _estimate_probabilities(ngram_counts, levels[-1], smoothing)
            )
        )

    gain_tables = []
    required_suffixes = unigrams.selectExpr("key AS context", "true AS needed").limit(0)
    for level in reversed(levels[1:]):
        contexts = _evaluate_contexts(level, penalty).join(
            required_suffixes, "context", "left"
        )
        contexts = save_and_clean_shuffle(scratch, contexts.filter("passed OR needed"))
        required_suffixes = contexts.selectExpr(
            "shorter_context AS context", "true AS needed"
        ).distinct()
        retained_ngrams = level.join(contexts.select("context", "rest_gain"), "context")
        gain_tables += [
            contexts.selectExpr(
                "context AS key",
                "context_count AS count",
                "rest_gain AS gain",
                "1L AS depths",
            ),
            retained_ngrams.selectExpr(
                "key",
                "count",
                "log10(chance / expected) - rest_gain AS gain",
                "0L AS depths",
            ),
        ]
    return gain_tables


def _estimate_probabilities(
    ngrams: DataFrame, backoff_level: DataFrame, smoothing: float
) -> DataFrame:
    """Add each n-gram's smoothed probability (``chance``) and backoff probability (``expected``)."""
    contexts = backoff_level.selectExpr(
        "key AS context", "count AS context_count", "suffix AS shorter_context"
    )
    suffixes = backoff_level.selectExpr(
        "context AS shorter_context", "word", "key AS suffix", "chance AS expected"
    )
    probability_expr = (
        f"(count + {smoothing}D * expected) / (context_count + {smoothing}D) AS chance"
    )
    joined = ngrams.join(contexts, "context").join(
        suffixes, ["shorter_context", "word"]
    )
    return joined.selectExpr("*", probability_expr)


def _evaluate_contexts(level: DataFrame, penalty: float) -> DataFrame:
    """Compute each context's residual gain (``rest_gain``) and divergence test result (``passed``)."""
    residual, backoff_residual = (
        f"greatest(1 - sum({p}), {_MIN_RESIDUAL_PROBABILITY})"
        for p in ("chance", "expected")
    )
    residual_gain = f"log10({residual} / {backoff_residual})"
    divergence = (
        f"sum(chance * log10(chance / expected)) + {residual} * {residual_gain}"
    )
    passed = f"max(context_count) * ({divergence}) * ln(10) > {penalty}D * count(*)"
    return level.groupBy("context").agg(
        *aliased_columns(
            context_count="max(context_count)",
            shorter_context="max(shorter_context)",
            rest_gain=residual_gain,
            passed=passed,
        )
    )

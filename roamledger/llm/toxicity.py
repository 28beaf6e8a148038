"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013), whose L1 regularization makes the weights sparse. Only non-zero weights are
stored, so features keep their full 64-bit hash, which avoids collisions even in very long texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.llm.arrays import splitmix64
from roamledger.llm.rows import balanced_sample, limit_examples_by_bytes
from roamledger.llm.tasks import Columns, with_task_columns, run_in_single_task
from roamledger.llm.words import split_casefolded_words
from roamledger.storage.scratch import Scratch

# Word offsets relative to an n-gram's first word: bigrams, trigrams and two skip-grams.
GRAM_SHAPES = ((1,), (1, 2), (2,), (3,))
# Each word is in several n-grams. Scale them down so they only learn what unigrams cannot explain.
GRAM_SCALE = 0.25
# A word's prefix is also a feature, so that its inflected forms share a weight.
STEM_CHARACTERS = 6
SATURATING_REPEATS = 4
# Drop features that are less than e times as frequent in one class as in the other.
MIN_LOG_RATIO = 1.0

MAX_EXAMPLES = 4000
MAX_EXAMPLE_BYTES = 10 * 2**20

_FILTER_MASK = 2**20 - 1

# Parallel arrays with the feature hash and the text index of each feature occurrence.
_Occurrences = tuple[np.ndarray, np.ndarray]


class _FeatureCounts(NamedTuple):
    features: np.ndarray
    repeats: np.ndarray


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-weight learning rate is ``alpha / (beta + gradient norm)``."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: sorted hashes in ``features``, their non-zero ``weights`` and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    Training uses a sample of at most ``max_examples`` documents and ``max_example_bytes`` of text,
    class-balanced when there are enough examples. These limits also bound the model size.
    Null labels and IDs are ignored, and a document with conflicting labels is treated as toxic.
    A model trained without toxic examples never predicts toxic.
    """

    def fit_examples(examples: pa.Table) -> dict:
        examples = examples.sort_by("filled")
        return vars(
            fit(examples["text"].combine_chunks(), examples["label"].to_numpy(), config)
        )

    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") > 0).alias("label")
    )
    with Scratch(docs.sparkSession) as scratch:
        matched_labels = scratch.save(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        )
        sampled_labels = F.broadcast(balanced_sample(matched_labels, max_examples))
        sample = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        sample = sample.orderBy(F.xxhash64("doc_id", "text")).limit(max_examples)
        model_params = run_in_single_task(
            limit_examples_by_bytes(sample, max_example_bytes), fit_examples
        )
    return ToxicityModel(**model_params)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` (0 to 1) and a ``predicted`` label (0 or 1) for each full text.

    Existing columns with these names are replaced. Null or empty texts are scored on the bias
    alone, a score of exactly 0.5 predicts 1, and duplicate rows are preserved.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_slices(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts in slices:
            scores = probabilities(texts, ToxicityModel(**broadcast_params.value))
            yield {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_task_columns(docs, score_slices, "score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving the columns unchanged."""
    scored = score(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.filter("predicted = 0").select("document.*")


def probabilities(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Return each text's toxicity probability, using capped sublinear term frequencies."""
    may_have_weight = np.zeros(_FILTER_MASK + 1, bool)
    may_have_weight[model.features & _FILTER_MASK] = True
    logits = np.full(len(texts), model.bias)
    for features, text_indices in chain(*_extract_features(texts)):
        candidates = np.flatnonzero(may_have_weight[features & _FILTER_MASK])
        feature_indices = np.searchsorted(model.features, features[candidates])
        is_match = (
            model.features.take(feature_indices, mode="clip") == features[candidates]
        )
        pair_keys = (
            feature_indices[is_match] * len(texts) + text_indices[candidates[is_match]]
        )
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        feature_indices, text_indices = np.divmod(unique_keys, len(texts))
        logits += np.bincount(
            text_indices,
            model.weights[feature_indices] * _sublinear_tf(counts),
            len(texts),
        )
    return _sigmoid(logits)


def fit(
    texts: pa.Array, labels: np.ndarray, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Fit the model on in-memory examples."""
    labels = np.asarray(labels, bool)
    counts_by_text = [
        [*map(_count_features, _extract_features(texts[i : i + 1]))]
        for i in range(len(texts))
    ]
    unigrams, unigram_scales = _select_discriminative_features(
        [unigram_counts.features for unigram_counts, _ in counts_by_text], labels
    )
    ngrams, ngram_scales = _select_discriminative_features(
        [ngram_counts.features for _, ngram_counts in counts_by_text], labels
    )
    features, first_indices = np.unique(
        np.concatenate([unigrams, ngrams]), return_index=True
    )
    scales = np.concatenate([unigram_scales, GRAM_SCALE * ngram_scales])[first_indices]

    examples = []
    for feature_counts in counts_by_text:
        hashes, counts = map(np.concatenate, zip(*feature_counts))
        feature_indices = np.searchsorted(features, hashes)
        is_known = np.searchsorted(features, hashes, "right") > feature_indices
        values = scales[feature_indices[is_known]] * _sublinear_tf(counts[is_known])
        examples.append(
            (
                np.append(feature_indices[is_known], len(features)),
                np.append(values, 1.0),
            )
        )
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
    weights = _fit_ftrl(examples, labels, len(features) + 1, prior, config)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero],
        weights[nonzero] * scales[nonzero],
        float(weights[-1] + prior),
    )


def _extract_features(
    texts: pa.Array,
) -> tuple[list[_Occurrences], Iterator[_Occurrences]]:
    """Extract unigram features (words and stems) and n-gram features for each n-gram shape."""
    words = split_casefolded_words(texts)
    hashes = words.hashes()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    stems = replace(
        words, distinct=pc.utf8_slice_codeunits(words.distinct, 0, STEM_CHARACTERS)
    )
    has_stem = (pc.utf8_length(words.distinct).to_numpy() >= STEM_CHARACTERS)[
        words.codes
    ]

    def extract_ngrams(shape: tuple[int, ...]) -> _Occurrences:
        ngrams = hashes[: -shape[-1]]
        for offset in shape:
            ngrams = splitmix64(ngrams + offset) + hashes[offset : offset + len(ngrams)]
        in_same_text = text_indices[: len(ngrams)] == text_indices[shape[-1] :]
        return ngrams[in_same_text], text_indices[shape[-1] :][in_same_text]

    unigrams = [
        (hashes, text_indices),
        (~stems.hashes()[has_stem], text_indices[has_stem]),
    ]
    return unigrams, map(extract_ngrams, GRAM_SHAPES)


def _count_features(occurrences: Iterable[_Occurrences]) -> _FeatureCounts:
    hashes = np.concatenate([features for features, _ in occurrences])
    features, counts = np.unique(hashes, return_counts=True)
    return _FeatureCounts(
        features, np.minimum(counts, SATURATING_REPEATS).astype(np.uint8)
    )


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(np.minimum(counts, SATURATING_REPEATS), dtype=float)


def _select_discriminative_features(
    examples: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that occur in multiple examples and favor one class, with their scales.

    The scale is the absolute log-count ratio between the classes (Wang and Manning, 2012).
    Without it, a text's thousands of neutral features would outweigh the few informative ones.
    """

    def concat_and_sort(arrays: Iterable[np.ndarray]) -> np.ndarray:
        hashes = np.concatenate([np.zeros(0, np.int64), *arrays])
        hashes.sort()
        return hashes

    all_hashes = concat_and_sort(examples)
    toxic_hashes = concat_and_sort(compress(examples, labels))
    features = np.unique(all_hashes[1:][all_hashes[1:] == all_hashes[:-1]])
    doc_freq, toxic_doc_freq = (
        np.searchsorted(hashes, features, "right") - np.searchsorted(hashes, features)
        for hashes in (all_hashes, toxic_hashes)
    )
    n_toxic = labels.sum() + 1
    n_clean = (~labels).sum() + 1
    smoothing = 1 / min(n_toxic, n_clean)
    ratios = (toxic_doc_freq / n_toxic + smoothing) / (
        (doc_freq - toxic_doc_freq) / n_clean + smoothing
    )
    scales = np.abs(np.log(ratios))
    return features[scales > MIN_LOG_RATIO], scales[scales > MIN_LOG_RATIO]


def _fit_ftrl(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_weights: int,
    prior: float,
    config: FtrlConfig,
) -> np.ndarray:
    """Fit weights on sparse ``(indices, values)`` examples, with ``prior`` as a logit offset."""
    adjusted_gradients = np.zeros(n_weights)
    squared_gradients = np.zeros(n_weights)

    def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -config.l1, config.l1)
        return -soft_thresholded / ((config.beta + norm) / config.alpha + config.l2)

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for i in rng.permutation(len(examples)):
            feature_indices, x = examples[i]
            z, sum_squares = (
                adjusted_gradients[feature_indices],
                squared_gradients[feature_indices],
            )
            norm = np.sqrt(sum_squares)
            weights = compute_weights(z, norm)
            gradient = (_sigmoid(prior + np.sum(weights * x)) - labels[i]) * x
            sum_squares += gradient**2
            sigma = (np.sqrt(sum_squares) - norm) / config.alpha
            adjusted_gradients[feature_indices] = z + gradient - sigma * weights
            squared_gradients[feature_indices] = sum_squares
    return compute_weights(adjusted_gradients, np.sqrt(squared_gradients))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

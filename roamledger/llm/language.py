"""Language identification by averaged subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016): the
character n-grams of all words are hashed to rows of an embedding table, averaged, and classified.
Confidence is calibrated on held-out examples, so that low-confidence predictions can be rejected
at a target precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.llm.arrays import list_sums, lengths_to_offsets, concat_ranges
from roamledger.llm.rows import balanced_sample, limit_examples_by_bytes, sanitized_text
from roamledger.llm.tasks import Columns, with_task_columns, run_in_single_task
from roamledger.llm.words import to_code_points, split_casefolded_words

UNDETERMINED = "und"

MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 17
EMBEDDING_DIM = 8
TRAINING_STEPS = 20_000
LEARNING_RATE = 0.3

# A text with a lower share of learned subwords is assumed to be in an unseen script and is
# rejected regardless of its score.
MIN_LEARNED_SHARE = 0.5

MAX_EXAMPLES = 2000
MAX_EXAMPLE_BYTES = 6 * 2**20

_CALIBRATION_SHARE = 5
_CALIBRATION_CASES = 2000
_MAX_EXCERPT_LENGTH = 256
# Length bin edges, in subwords: roughly a word, a phrase and a sentence.
_LENGTH_BIN_EDGES = (32, 128, 512)
# An odd 32-bit number close to 2**32 over the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fixed-size (4 MiB) language classifier.

    Attributes:
        temperature, doubt: The logits of a text of n subwords are divided by ``temperature`` and
            by ``1 + doubt / n``, since an average of few embeddings is less reliable.
        thresholds: The minimum accepted confidence for each length bin. With a single threshold,
            high precision on long texts would mask errors on short texts.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    doubt: float = 0.0
    thresholds: tuple[float, ...] = (0.5,) * (len(_LENGTH_BIN_EDGES) + 1)

    def probabilities(
        self, embedding_sums: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Return each text's language probabilities, given the sum of its embeddings."""
        divisors = self.temperature * (np.maximum(n_subwords, 1) + self.doubt)
        return _softmax(embedding_sums @ self.output / divisors[:, None])


def train(
    docs: DataFrame,
    precision: float = 0.99,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, with thresholds tuned to ``precision``.

    Training uses a sample of at most ``max_examples`` documents and ``max_example_bytes`` of text,
    balanced across languages where there is enough data. Rows without a language or a letter are
    ignored; if none remain, the model labels every text as undetermined.
    """

    def fit_examples(examples: pa.Table) -> dict:
        texts, labels = examples.sort_by("filled").select(["text", "label"]).columns
        return vars(fit(texts.combine_chunks(), labels.to_pylist(), precision))

    labelled = docs.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    sample = balanced_sample(
        labelled.filter(sanitized_text().rlike(r"\p{L}")), max_examples
    )
    return LanguageModel(
        **run_in_single_task(
            limit_examples_by_bytes(sample, max_example_bytes), fit_examples
        )
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and an ``accepted`` flag to each row.

    Existing columns with these names are replaced. Texts are not truncated. A text that is null or
    has no letter is ``und`` with score 0, ties go to the language that sorts first, and duplicate
    rows are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_slices(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts in slices:
            yield predict(texts, LanguageModel(**broadcast_model.value))

    return with_task_columns(
        docs, predict_slices, "lang_pred string, score double, accepted boolean"
    )


def predict(texts: pa.Array, model: LanguageModel) -> Columns:
    """Compute the output columns of :func:`identify_language` for in-memory texts."""
    predicted_classes = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    accepted = np.zeros(len(texts), bool)
    if model.languages:
        embedding_sums, n_subwords, n_learned = _totals(texts, model.embeddings)
        probs = model.probabilities(embedding_sums, n_subwords)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted_classes[has_letter] = probs[has_letter].argmax(axis=1)
        scores[has_letter] = probs[has_letter].max(axis=1)
        thresholds = np.take(
            model.thresholds, np.digitize(n_subwords, _LENGTH_BIN_EDGES)
        )
        accepted = (scores >= thresholds) & (
            n_learned >= MIN_LEARNED_SHARE * n_subwords
        )
    predictions = pa.array([*model.languages, UNDETERMINED]).take(predicted_classes)
    return {"lang_pred": predictions, "score": scores, "accepted": accepted}


def fit(texts: pa.Array, labels: list[str], precision: float = 0.99) -> LanguageModel:
    """Fit and calibrate the model on in-memory examples."""
    sampler = _ExcerptSampler(texts)
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    held_out = np.zeros(len(classes), bool)
    for language in range(len(languages)):
        examples = np.flatnonzero(classes == language)
        held_out[examples[_CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE]] = True
    has_words = sampler.n_words > 0

    embeddings = np.zeros((2**BUCKET_BITS + 1, EMBEDDING_DIM), np.float32)
    output = np.random.default_rng(0).normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(languages))
    )
    for step, (example, buckets) in enumerate(
        sampler.draw(has_words & ~held_out, TRAINING_STEPS)
    ):
        rows, counts = np.unique(buckets, return_counts=True)
        weights = (counts / len(buckets)).astype(np.float32)
        hidden = weights @ embeddings[rows]
        error = _softmax(hidden @ output)
        error[classes[example]] -= 1
        error *= LEARNING_RATE * (1 - step / TRAINING_STEPS)
        # Normalize the update so that the mean embedding moves equally for short and long excerpts.
        embeddings[rows] -= np.outer(weights / (weights @ weights), output @ error)
        output -= np.outer(hidden / (1 + hidden @ hidden), error)

    model = LanguageModel(languages.tolist(), embeddings, output)
    if calibration_set := list(sampler.draw(has_words & held_out, _CALIBRATION_CASES)):
        embedding_sums = np.array(
            [embeddings[buckets].sum(axis=0) for _, buckets in calibration_set]
        )
        n_subwords = np.array([len(buckets) for _, buckets in calibration_set])
        y_true = classes[[example for example, _ in calibration_set]]
        model = _calibrate(model, embedding_sums, n_subwords, y_true, precision)
    return model


class _ExcerptSampler:
    """Samples random spans of the examples, so that the model also learns to classify short texts."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = split_casefolded_words(texts)
        self._buckets, self._offsets = _hash_subwords(self._words.distinct)
        self._random = np.random.default_rng(0)
        self.n_words = np.diff(self._words.offsets)

    def draw(self, eligible: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the example index and subword buckets of ``n`` excerpts, if any example is eligible."""
        if not eligible.any():
            return
        examples = self._random.choice(np.flatnonzero(eligible), n)
        lengths = (_MAX_EXCERPT_LENGTH ** self._random.random(n)).astype(np.int64)
        lengths = np.minimum(lengths, self.n_words[examples])
        n_skipped = self._random.integers(
            self.n_words[examples] - lengths, endpoint=True
        )
        excerpt_starts = self._words.offsets[examples] + n_skipped
        for example, start, length in zip(examples, excerpt_starts, lengths):
            codes = self._words.codes[start : start + length]
            starts = self._offsets[codes]
            buckets = self._buckets.take(
                concat_ranges(starts, self._offsets[codes + 1] - starts), axis=1
            )
            yield example, buckets[buckets > 0]


def _totals(texts: pa.Array, embeddings: np.ndarray) -> list[np.ndarray]:
    """Return each text's embedding sum, subword count and learned subword count."""
    words = split_casefolded_words(texts)
    buckets, offsets = _hash_subwords(words.distinct)
    per_position = (
        sum(embeddings.take(row, axis=0) for row in buckets),
        np.count_nonzero(buckets, axis=0),
        np.count_nonzero(embeddings.any(axis=1).take(buckets), axis=0),
    )
    per_word = (
        list_sums(values, offsets).take(words.codes, axis=0) for values in per_position
    )
    return [list_sums(values, words.offsets) for values in per_word]


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets by n-gram length and start position, and the word offsets.

    Each word is padded with a space on both sides. Bucket 0 marks an n-gram that extends past the
    end of the padded word.
    """
    lengths = pc.utf8_length(words).to_numpy() + 2
    offsets = lengths_to_offsets(lengths)
    padded = (
        " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " " * MAX_SUBWORD_LENGTH
    )
    code_points = to_code_points(padded)
    chars_left = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
    hashes = np.zeros(len(chars_left), np.uint32)
    buckets = np.zeros((MAX_SUBWORD_LENGTH, len(chars_left)), np.uint32)
    for shift in range(MAX_SUBWORD_LENGTH):
        hashes = (
            hashes + code_points[shift : shift + len(chars_left)]
        ) * _HASH_MULTIPLIER
        buckets[shift] = ((hashes >> (32 - BUCKET_BITS)) + 1) * (chars_left > shift)
    return buckets, offsets


def _calibrate(
    model: LanguageModel,
    embedding_sums: np.ndarray,
    n_subwords: np.ndarray,
    y_true: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Scale the logits to minimize log loss, then pick the lowest thresholds that meet ``precision``."""

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(embedding_sums, n_subwords)[
            np.arange(len(y_true)), y_true
        ]
        return -np.log(probs + 1e-12).mean()

    grid = product(np.geomspace(1 / 8, 8, 13).tolist(), (0, 8, 32, 128, 512))
    model = min((replace(model, temperature=t, doubt=d) for t, d in grid), key=log_loss)
    probs = model.probabilities(embedding_sums, n_subwords)
    scores = probs.max(axis=1)
    is_correct = probs.argmax(axis=1) == y_true
    length_bins = np.digitize(n_subwords, _LENGTH_BIN_EDGES)
    thresholds = []
    for bin_index, min_threshold in enumerate(model.thresholds):
        in_bin = length_bins == bin_index
        thresholds.append(
            max(
                _threshold_for_precision(scores[in_bin], is_correct[in_bin], precision),
                min_threshold,
            )
        )
    return replace(model, thresholds=tuple(thresholds))


def _threshold_for_precision(
    scores: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest score threshold that meets ``precision``, or 0 if no cutoff is needed."""
    if is_correct.sum() >= precision * len(is_correct):
        return 0.0
    order = np.argsort(-scores)
    meets_precision = np.cumsum(is_correct[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    return float(scores[order[meets_precision]].min(initial=1.0))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

"""Detect credentials in text with regexes and character-level Markov models, in Spark SQL.

Regexes match known secret formats. Any other long run of key characters is scored by its
log-likelihood ratio under two Markov chains, one trained on random strings and one on identifiers.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.llm.rows import (
    balanced_sample,
    prefix_sums,
    uniform_sample,
    sanitized_text,
)
from roamledger.storage.scratch import materialize

# The regex for each kind of finding. Spans with the same start are sorted in this order.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{16,}",
}
RANDOM_KIND = "random"
MIN_ASSIGNED_VALUE_LENGTH = 6

# A candidate must meet both the total and per-character log-likelihood ratio thresholds.
MIN_LOG_RATIO = 12.0
MIN_LOG_RATIO_PER_CHARACTER = 0.6

MAX_SAMPLE_DOCUMENTS = 400
MAX_SAMPLES = 40_000

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
# Minimum interpolation weight of the character-class chain, which smooths unseen bigrams.
_CLASS_WEIGHT = 0.25


@dataclass(frozen=True)
class MarkovModels:
    """Log-likelihood ratios of all transitions between alphabet characters, in row-major order."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, text: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of a string being random versus an identifier."""
        lookup = F.split(F.lit(" ".join(f"{x:.3f}" for x in self.log_ratios)), " ")
        lookup = lookup.cast("array<double>")
        return F.aggregate(
            _transition_indices(text),
            F.lit(0.0),
            lambda acc, index: acc + F.get(lookup, index),
        )


def train(samples_df: DataFrame, max_samples: int = MAX_SAMPLES) -> MarkovModels:
    """Fit both Markov chains on at most ``max_samples`` rows of ``sample`` and ``is_random``.

    Null samples and labels are ignored, as are transitions involving characters outside the key
    alphabet. With no samples the two chains are identical and detect nothing.
    """
    labelled_df = samples_df.selectExpr("sample", "boolean(is_random) AS label")
    training_df = balanced_sample(labelled_df, max_samples)
    transitions_df = training_df.select(
        "label", F.explode(_transition_indices(F.col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for label, transition_index, count in (
        transitions_df.groupBy("label", "step").count().collect()
    ):
        prev_index, next_index = divmod(transition_index, len(_ALPHABET))
        counts[label][_ALPHABET[prev_index], _ALPHABET[next_index]] = count
    probabilities = zip(
        _estimate_transition_probabilities(counts[True]),
        _estimate_transition_probabilities(counts[False]),
    )
    return MarkovModels(
        tuple(
            math.log(p_random / p_identifier)
            for p_random, p_identifier in probabilities
        )
    )


def build_corpus_samples(
    docs_df: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic labelled samples from up to ``max_documents`` unlabelled documents.

    Negative samples are word triples from the corpus, joined in common identifier naming styles.
    Positive (random) samples are digests of those triples in encodings typical of keys.
    """
    texts_df = docs_df.select("doc_id", sanitized_text().alias("text"))
    known_secrets_regex = "|".join(
        f"(?:{PATTERNS[kind]})" for kind in PATTERNS if kind != RANDOM_KIND
    )
    redacted_text = F.regexp_replace("text", known_secrets_regex, " ")
    words = F.regexp_extract_all(redacted_text, F.lit("[A-Za-z][a-z]+"), 0).alias(
        "words"
    )
    triples_df = materialize(
        uniform_sample(texts_df, max_documents).select(words)
    ).selectExpr(
        "explode(transform(sequence(0, size(words), 3), i -> slice(words, i + 1, 3))) AS triple"
    )
    pascal_case_sql = "array_join(transform(triple, word -> initcap(word)), '')"
    identifier_sql = f"""elt(int(pmod(hash(triple), 7)) + 1,
        array_join(triple, ''), array_join(triple, '_'), array_join(triple, '-'),
        array_join(triple, '/'), upper(array_join(triple, '_')), {pascal_case_sql},
        concat({pascal_case_sql}, '_', pmod(xxhash64(triple), 2100)))"""
    digest_sql = "sha1(array_join(triple, ' '))"
    alphanumeric_sql = f"translate(base64(unhex({digest_sql})), '+/=', '')"
    key_sql = f"""elt(int(pmod(hash(triple), 6)) + 1,
        base64(unhex({digest_sql})), translate(base64(unhex({digest_sql})), '+/', '-_'), {alphanumeric_sql},
        upper({alphanumeric_sql}), lower({alphanumeric_sql}), upper({digest_sql}))"""
    return triples_df.filter("size(triple) > 0").selectExpr(
        f"stack(2, {identifier_sql}, false, {key_sql}, true) AS (sample, is_random)"
    )


def scan(docs_df: DataFrame, models: MarkovModels) -> DataFrame:
    """Return each input row's ``doc_id`` and the ``spans`` of all secrets in its full text.

    A span has a ``kind`` and character offsets ``start`` and ``end`` (exclusive). It covers the
    whole match, including the variable name of an assignment. Spans are sorted by start, then by
    kind. Spans of the same kind never overlap, and a ``random`` span is dropped if a span of
    another kind contains it. Other input columns are ignored. Null text yields no spans, null ids
    and duplicate rows are scanned normally, and empty input yields an empty result.
    """

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def is_random(match: Column) -> Column:
        threshold = F.greatest(
            F.length(match) * MIN_LOG_RATIO_PER_CHARACTER, F.lit(MIN_LOG_RATIO)
        )
        return models.log_ratio(match) >= threshold

    validators: Mapping[str, Callable[[Column], Column]] = {
        "assign": has_min_value_length,
        RANDOM_KIND: is_random,
    }
    texts_df = docs_df.select("doc_id", sanitized_text().alias("text"))
    matches_df = texts_df.withColumns(
        {
            kind: F.regexp_extract_all("text", F.lit(pattern), 0)
            for kind, pattern in PATTERNS.items()
        }
    )
    validated_df = matches_df.withColumns(
        {
            f"{k}_passes": F.transform(k, validators.get(k, lambda _: F.lit(True)))
            for k in PATTERNS
        }
    )
    spans_df = validated_df.select(
        "doc_id", F.concat(*map(_find_match_spans, PATTERNS)).alias("found")
    )
    is_contained_sql = f"exists(found, o -> o.kind != '{RANDOM_KIND}' AND o.start <= s.start AND s.end <= o.end)"
    spans_sql = f"sort_array(filter(found, s -> s.kind != '{RANDOM_KIND}' OR NOT {is_contained_sql}))"
    struct_sql = "named_struct('kind', s.kind, 'start', s.start, 'end', s.end)"
    return spans_df.select(
        "doc_id", *aliased_columns(spans=f"transform({spans_sql}, s -> {struct_sql})")
    )


def _find_match_spans(kind: str) -> Column:
    """Return the spans of valid matches, using the cumulative lengths of all matches and gaps."""
    matches = F.col(kind)
    is_valid = F.col(f"{kind}_passes")
    gaps = F.slice(F.split("text", PATTERNS[kind]), 1, F.size(matches))
    ends = prefix_sums(
        F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.length(m))
    )
    rank = F.lit(list(PATTERNS).index(kind))

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            *aliased_columns(
                start=end - F.length(match), rank=rank, end=end, kind=F.lit(kind)
            )
        )

    valid_spans = F.filter(
        F.zip_with(matches, ends, build_span), lambda _, i: F.get(is_valid, i)
    )
    return F.when(F.array_contains(is_valid, True), valid_spans).otherwise(F.array())


def _transition_indices(text: Column) -> Column:
    """Return the flat transition matrix index of each bigram of key characters in a string."""
    bigrams = F.regexp_extract_all(text, F.lit(f"(?=([{_ALPHABET}]{{2}}))"), 1)

    def to_index(bigram: Column) -> Column:
        prev_index, next_index = (
            F.position(F.substring(bigram, i, 1), F.lit(_ALPHABET)) - 1 for i in (1, 2)
        )
        return prev_index * len(_ALPHABET) + next_index

    return F.transform(bigrams, to_index)


def _estimate_transition_probabilities(counts: Counter) -> list[float]:
    """Estimate transition probabilities by interpolating bigram counts with a character-class model."""
    char_to_class = {
        char: char_class for char_class in _CHARACTER_CLASSES for char in char_class
    }
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (prev_char, next_char), count in counts.items():
        char_totals[prev_char] += count
        class_counts[char_to_class[prev_char], char_to_class[next_char]] += count
        class_totals[char_to_class[prev_char]] += count

    def estimate_probability(prev_char: str, next_char: str) -> float:
        prev_class = char_to_class[prev_char]
        next_class = char_to_class[next_char]
        p_class = (class_counts[prev_class, next_class] + 1) / (
            class_totals[prev_class] + len(_CHARACTER_CLASSES)
        )
        count_weight = (1 - _CLASS_WEIGHT) / (char_totals[prev_char] + len(_ALPHABET))
        p_backoff = p_class / len(next_class)
        return (
            count_weight * counts[prev_char, next_char]
            + (1 - count_weight * char_totals[prev_char]) * p_backoff
        )

    return [
        estimate_probability(prev_char, next_char)
        for prev_char in _ALPHABET
        for next_char in _ALPHABET
    ]

"""Licence detection by an exact set-containment join of text blocks with templates, in Spark SQL.

A block matches a template if it contains at least ``min_percent`` of the template's distinct words,
in any order. Words are ranked by corpus frequency, rarest first, and the prefix, length and
positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
prune the candidate pairs before verification.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.llm.license_templates import PHRASES, TEMPLATES
from roamledger.llm.rows import join_summary, row_key, sanitized_text

MIN_CONTAINMENT_PERCENT = 85

# Limit on the total word count of all templates, because their index is broadcast.
MAX_TEMPLATE_WORDS = 20_000

# Words are delimited by non-alphanumeric ASCII characters. Listing these individually lets Java use
# a lookup table, which is twice as fast as testing ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

LabelledTexts = Sequence[tuple[str, str]]


def scan(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    min_percent: int = MIN_CONTAINMENT_PERCENT,
) -> DataFrame:
    """Detect the licences mentioned anywhere in each text, returning one row per input row.

    Returns ``doc_id``, ``n_words``, the number of phrase matches (``n_base``), the start positions
    of the first and last of them (``first_word``, ``last_word``), their labels (``base_labels``),
    and the union of those with the labels of all matching templates (``labels``). Both label lists
    are sorted and comma-separated. ``score`` is 1 if a phrase matches, otherwise the highest
    containment of a matching template, or 0 if there is none.

    Other input columns are ignored. A null text is treated as empty, null ids and duplicate rows
    are scanned normally, tied templates are all reported, and empty input gives an empty result.
    """
    matches = find_matching_blocks(docs, templates, min_percent).groupBy("row_key")
    matches = matches.agg(
        *aliased_columns(found="collect_set(label)", containment="max(containment)")
    )
    positions = F.flatten(
        F.array(*(_find_phrase_positions(label, phrase) for label, phrase in phrases))
    )
    positions = positions.cast("array<struct<start long, label string>>")
    base = _with_words(docs).select(
        "row_key", *aliased_columns(n_words="bigint(size(words))", places=positions)
    )
    return join_summary(base, matches, "row_key").select(
        "row_key.doc_id",
        "n_words",
        *aliased_columns(
            n_base="bigint(size(places))",
            first_word="array_min(places.start)",
            last_word="array_max(places.start)",
            base_labels="array_join(sort_array(array_distinct(places.label)), ',')",
            labels="array_join(sort_array(array_union(places.label, nvl(found, array()))), ',')",
            score="IF(size(places) > 0, 1D, nvl(containment, 0D))",
        ),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    min_percent: int = MIN_CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return ``row_key``, ``block_start``, ``label`` and ``containment`` per block-template match.

    Blocks are twice as long as the longest template and overlap by half, so a notice always fits
    entirely in some block. A notice that contains another's words gets both labels.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must be from 1 to 100, not {min_percent}")
    tokenized_templates = [(label, _tokenize(text)) for label, text in templates]
    if (
        not 0
        < sum(len(words) for _, words in tokenized_templates)
        <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"the templates must have from 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    texts = _with_words(docs)
    vocabulary = _sort_by_frequency(
        texts, {word for _, words in tokenized_templates for word in words}
    )
    entries = _build_prefix_entries(tokenized_templates, vocabulary, min_percent)
    schema = "array<struct<label string, template array<int>, needed int, token int, rest int>>"
    index = F.inline(F.from_json(F.lit(json.dumps(entries)), schema))
    index = docs.sparkSession.range(1).select(index)

    min_overlap = min(entry["needed"] for entry in entries)
    prefix = f"slice(block, 1, greatest(size(block) - {min_overlap} + 1, 0))"
    probes = _blocks(
        texts, vocabulary, stride=max(len(words) for _, words in tokenized_templates)
    )
    probes = probes.selectExpr("*", f"posexplode({prefix}) AS (position, token)")
    return (
        probes.join(F.broadcast(index), "token")
        .filter(
            "size(block) >= needed AND least(size(block) - position, rest) >= needed"
        )
        .withColumn("common", F.array_intersect("template", "block"))
        # Deduplicate pairs that join on several tokens by keeping only the first common token.
        .filter("size(common) >= needed AND array_min(common) = token")
        .withColumn("containment", F.expr("size(common) / size(template)"))
        .select("row_key", "block_start", "label", "containment")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _with_words(docs: DataFrame) -> DataFrame:
    texts = docs.select(row_key().alias("row_key"), sanitized_text().alias("text"))
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    lowercased = F.when(
        F.octet_length("text") == F.length("text"), F.lower("text")
    ).otherwise(F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    return texts.select(
        "row_key",
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
    )


def _find_phrase_positions(label: str, phrase: str) -> Column:
    """Return the start and label of each phrase match, skipping texts that lack a phrase word."""
    words = F.col("words")
    phrase_words = _tokenize(phrase)
    has_all_words = F.lit(True)
    for word in phrase_words:
        has_all_words &= F.array_contains(words, word)
    starts = F.when(has_all_words, F.sequence(F.lit(0), F.size(words) - 1)).otherwise(
        F.array()
    )
    starts = F.filter(
        starts,
        lambda i: F.slice(words, i + 1, len(phrase_words)) == F.lit(phrase_words),
    )
    return F.transform(
        starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label"))
    )


def _sort_by_frequency(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template words by descending corpus frequency. Other words cannot affect overlap."""
    words = texts.selectExpr("explode_outer(words) AS word")
    counts = dict(
        words.filter(F.col("word").isin(vocabulary)).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (-counts.get(word, 0), word))


def _build_prefix_entries(
    templates: Sequence[tuple[str, list[str]]], vocabulary: list[str], min_percent: int
) -> list[dict]:
    """Build an index entry for each token in a template's prefix.

    A token is in the prefix if the ``rest`` of the template, counted from that token, can still
    reach the required overlap.
    """
    token_by_word = {word: -rank for rank, word in enumerate(vocabulary, start=1)}
    entries = []
    for label, words in templates:
        tokens = sorted({token_by_word[word] for word in words})
        required_overlap = -(-len(tokens) * min_percent // 100)
        template = {"label": label, "template": tokens, "needed": required_overlap}
        for position, token in enumerate(tokens[: len(tokens) - required_overlap + 1]):
            entries.append(template | {"token": token, "rest": len(tokens) - position})
    return entries


def _blocks(texts: DataFrame, vocabulary: list[str], stride: int) -> DataFrame:
    """Split texts into overlapping blocks of sorted, distinct tokens (negated vocabulary ranks)."""
    ranked_words = F.split(F.lit(" ".join(vocabulary)), " ")
    tokens = F.transform(
        "words",
        lambda word: F.when(
            word.isin(vocabulary), -F.array_position(ranked_words, word).cast("int")
        ),
    )
    block = f"sort_array(array_except(slice(tokens, start + 1, {2 * stride}), array(int(NULL))))"
    starts = f"sequence(0, greatest(size(tokens) - {stride} - 1, 0), {stride})"
    return texts.select("row_key", tokens.alias("tokens")).selectExpr(
        "row_key",
        f"inline(transform({starts}, start -> struct(start AS block_start, {block} AS block)))",
    )

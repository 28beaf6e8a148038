"""Benchmark decontamination: find documents with exact or fuzzy matches of benchmark text.

Matching ignores case, punctuation and whitespace. Passages are sliding windows starting at every
character of a benchmark item, so both partial and full copies of an item are detected. With the
defaults, any 90 consecutive matching characters are guaranteed to be found (the passage length
minus its 10 allowed edits). Documents are scanned without a shuffle; only the matches are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from roamledger.functions.columns import aliased_columns
from roamledger.llm.qgram_search import PassageIndex
from roamledger.llm.rows import drop_rows_by_key, join_summary, row_key
from roamledger.llm.tasks import Columns, with_task_columns
from roamledger.llm.words import fold
from roamledger.operators.reshape import union_all
from roamledger.storage.scratch import Scratch, materialize


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and tuning parameters for the contamination search.

    Attributes:
        passage_chars: Passage length. A shorter item is treated as a single passage.
        min_chars: Minimum item length. Shorter items match by chance and do not indicate a leak.
        error_percent: Edits allowed per 100 characters of a passage.
        q: The q-gram length. Longer q-grams filter faster but allow fewer edits.
        block_passages: Approximate number of sections per broadcast block (about 3 MB by default).
            The documents are scanned once per block.
    """

    passage_chars: int = 100
    min_chars: int = 30
    error_percent: int = 10
    q: int = 8
    block_passages: int = 20_000

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and in this order"
            )

    def sections(self, item: str) -> list[str]:
        """Split an item into overlapping sections so that each passage falls in exactly one."""
        text, window_size = fold(item), self.passage_chars
        last_start = max(len(text) - window_size, 0)
        stride = (window_size + 1) // 2
        starts = range(0, last_start + 1, stride) if len(text) >= self.min_chars else []
        return [text[start : start + window_size + stride - 1] for start in starts]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find distinct matching pairs of documents and ``benchmark`` items (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the number of matching passages (``n_passages``), the smallest
    edit distance among them (``min_edits``), and the document's ``row_key``. Other input columns
    are ignored. Null and empty texts never match, long texts are not truncated, null ids are passed
    through, and duplicate rows count once. The result is empty if either input is empty.
    """

    def split_into_sections(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        for items in slices:
            yield {"sections": [search.sections(item) for item in items.to_pylist()]}

    sc = docs.sparkSession.sparkContext
    texts = docs.select(row_key().alias("row_key"), "text")
    items = with_task_columns(
        benchmark.select("item_id", "text"),
        split_into_sections,
        "sections array<string>",
    )
    with Scratch(docs.sparkSession) as scratch:
        items = scratch.save(
            items.selectExpr("item_id", "explode(sections) AS section").distinct()
        )
        n_blocks = max(math.ceil(items.count() / search.block_passages), 1)
        matches = []
        for block_index in range(n_blocks):
            block = items.filter(
                f"pmod(xxhash64(section), {n_blocks}) = {block_index}"
            ).select("section")
            sections = sc.broadcast([row.section for row in block.distinct().collect()])
            match_fn = partial(_match_slices, sections=sections, search=search)
            block_matches = with_task_columns(
                texts, match_fn, "edits map<string, array<int>>"
            )
            block_matches = block_matches.selectExpr(
                "row_key", "explode(edits) AS (section, edits)"
            )
            matches.append(scratch.save(block_matches.distinct()))
            sections.destroy()
        leaks = union_all(matches).join(items, "section").groupBy("row_key", "item_id")
        leaks = leaks.agg(
            *aliased_columns(
                n_passages="sum(size(edits))", min_edits="min(array_min(edits))"
            )
        )
        return materialize(
            leaks.select(
                "row_key.doc_id", "item_id", "n_passages", "min_edits", "row_key"
            )
        )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Summarize the results of :func:`find_leaks` with one row per input row.

    Returns ``doc_id``, ``contaminated`` and ``n_items``. Contaminated rows also get their
    ``closest_item`` (ties broken by smallest id) and that item's ``min_edits``.
    """
    leaks = find_leaks(docs, benchmark, search).groupBy("row_key")
    leaks = leaks.agg(
        *aliased_columns(n_items="count(*)", closest="min(struct(min_edits, item_id))")
    )
    return join_summary(
        docs.select(row_key().alias("row_key")), leaks, "row_key"
    ).selectExpr(
        "row_key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "closest.item_id AS closest_item",
        "closest.min_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows matched by :func:`find_leaks`, leaving the columns unchanged."""
    return drop_rows_by_key(docs, find_leaks(docs, benchmark, search))


def _match_slices(
    slices: Iterator[pa.Array], sections: Broadcast, search: SearchConfig
) -> Iterator[Columns]:
    """Yield the minimum edit distance of each matching passage, grouped by text and section."""
    index_args = search.q, search.error_percent, search.passage_chars
    index = PassageIndex(sections.value, *index_args) if sections.value else None
    for texts in slices:
        min_edits = [{} for _ in range(len(texts))]
        for text_idx, passage_idx, edits in (
            index.search([*map(fold, texts.to_pylist())]) if index else ()
        ):
            min_edits[text_idx][passage_idx] = min(
                edits, min_edits[text_idx].get(passage_idx, edits)
            )
        edits_by_section = [{} for _ in min_edits]
        for section_edits, passage_edits in zip(edits_by_section, min_edits):
            for passage_idx, edits in sorted(passage_edits.items()):
                section_edits.setdefault(
                    sections.value[index.section_of[passage_idx]], []
                ).append(edits)
        yield {
            "edits": pa.array(
                edits_by_section, pa.map_(pa.string(), pa.list_(pa.int32()))
            )
        }

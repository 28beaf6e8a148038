"""Format chosen/rejected conversation pairs for preference training, in Spark SQL.

The common prefix of turns is rendered once as the prompt. The remaining turns on each side form
that side's completion, with a loss mask that marks the characters to train on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.llm.rows import join_summary, prefix_sums

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Render each turn as ``opening``, role, ``after_role``, text and ``closing`` (default: ChatML).

    The loss mask covers the text and closing of every turn whose role is ``trained_role``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = F.transform(
            turns, lambda turn: F.concat(self._header(turn), self._body(turn))
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the ``start`` and exclusive ``end`` of each loss span in the rendered turns."""
        turn_lengths = F.transform(
            turns, lambda t: F.length(self._header(t)) + F.length(self._body(t))
        )

        def build_loss_span(turn: Column, end: Column) -> Column:
            span = F.struct(
                *aliased_columns(start=end - F.length(self._body(turn)), end=end)
            )
            return F.when(turn["role"] == self.trained_role, span)

        return F.array_compact(
            F.zip_with(turns, prefix_sums(turn_lengths), build_loss_span)
        )

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))


def format_pairs(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two DataFrames of turns (``conv_id``, ``turn``, ``role``, ``text``) on ``conv_id``.

    For each pair, returns the ``prompt``, the ``chosen`` and ``rejected`` completions with their
    ``chosen_mask`` and ``rejected_mask``, the turn count of all three, and whether the sides differ
    (``diverges``). Each output row covers ``turns_per_part`` turn numbers. Longer conversations
    continue in rows with a higher ``part``, so no task holds a conversation of unbounded length.
    The texts of consecutive parts concatenate; mask offsets are relative to their own row.

    Null text becomes an empty string and a null role becomes ``unknown``. Rows are deduplicated,
    distinct turns with the same number are ordered by role and text, and null turn numbers sort
    first. Rows with a null ``conv_id`` are dropped. Identical sides yield empty completions, a
    missing side yields an empty prompt, and empty inputs yield no rows. Other columns are ignored.
    """
    chosen_df, rejected_df = (
        turns_df.select("conv_id", "turn", "role", "text", F.lit(side).alias("side"))
        for side, turns_df in zip(SIDES, (chosen_df, rejected_df))
    )
    return format_sides(chosen_df.union(rejected_df), template, turns_per_part)


def part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part that contains each ``turn``."""
    return F.expr(f"greatest(turn, 0) div {turns_per_part}")


def format_sides(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Like :func:`format_pairs`, for one DataFrame whose ``side`` is ``chosen`` or ``rejected``.

    Rows with a null or any other side are dropped. Text is shuffled once, by conversation and
    :func:`part_number`, or not at all if the input is already partitioned that way. Only numeric
    metadata is exchanged between parts.
    """
    turn_struct = F.struct(
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    entries_df = turns_df.filter(
        F.col("conv_id").isNotNull() & F.col("side").isin(*SIDES)
    ).select(
        "conv_id",
        "side",
        *aliased_columns(part=part_number(turns_per_part), entry=turn_struct),
    )
    sorted_sql = "sort_array(collect_set(entry) FILTER (WHERE side = '{}'))"
    content_sql = f"transform({sorted_sql}, turn -> named_struct('role', turn.role, 'text', turn.text))"
    turns_equal_sql = "zip_with(chosen, rejected, (a, b) -> a <=> b)"
    parts_df = (
        entries_df.groupBy("conv_id", "part")
        .agg(*aliased_columns(**{side: content_sql.format(side) for side in SIDES}))
        .withColumn("fork", F.expr(f"int(array_position({turns_equal_sql}, false))"))
    )
    divergence_df = parts_df.groupBy("conv_id").agg(
        *aliased_columns(fork_part="min(part) FILTER (WHERE fork > 0)")
    )
    divergence_df = join_summary(
        entries_df.select("conv_id", "part").distinct(), divergence_df, "conv_id"
    )
    prefix_length_sql = """CASE WHEN part > fork_part THEN 0 WHEN part = fork_part THEN fork - 1
                     ELSE size(chosen) END"""
    split_df = parts_df.join(divergence_df, ["conv_id", "part"], "left").withColumn(
        "shared", F.expr(prefix_length_sql)
    )
    split_df = split_df.withColumns(
        {"prompt": F.expr("slice(chosen, 1, shared)")}
        | {
            side: F.expr(f"slice({side}, shared + 1, size({side}) - shared)")
            for side in SIDES
        }
    )
    return split_df.select(
        "conv_id",
        "part",
        *(template.render(F.col(name)).alias(name) for name in ("prompt", *SIDES)),
        *(template.mask(F.col(side)).alias(f"{side}_mask") for side in SIDES),
        *(F.size(name).alias(f"{name}_turns") for name in ("prompt", *SIDES)),
        F.col("fork_part").isNotNull().alias("diverges"),
    )

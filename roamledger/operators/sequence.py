"""Skew-tolerant window functions over each key's ordered rows.

A standard window sends all rows of a key to one task. Here a hot key is range-partitioned into
slices. The window runs within each slice, each slice is also aggregated to one row, and a second
window over those aggregates supplies the values from the other slices. The result is exact.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.operators.skew import SLICE_COLUMN, find_hot_keys, sort_key_expr
from roamledger.storage.scratch import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowFunction:
    """SQL templates for a window function that can be computed per slice and then merged.

    Attributes:
        value: The input expression, evaluated for each row.
        window: The window expression over ``{value}``, applied to both rows and slice aggregates.
        summary: The aggregate that reduces a slice to a single value.
        combine: The expression that merges the ``{own}`` slice's result with the ``{other}`` slices'.
    """

    value: str
    window: str
    summary: str
    combine: str


def count_preceding(condition: str = "true") -> WindowFunction:
    """Count the preceding rows that match the condition."""
    return WindowFunction(
        value=f"IF({condition}, 1L, 0L)",
        window=f"coalesce(sum({{value}}) OVER ({{over}} {_PRECEDING_ROWS_FRAME}), 0L)",
        summary="sum({value})",
        combine="{own} + coalesce({other}, 0L)",
    )


def previous_value(value: str, where: str = "true") -> WindowFunction:
    """Return the last non-null value among the preceding rows that match ``where``."""
    return _nearest_non_null(f"IF({where}, {value}, NULL)", "lag", "max_by")


def next_value(value: str, where: str = "true") -> WindowFunction:
    """Return the first non-null value among the following rows that match ``where``."""
    return _nearest_non_null(f"IF({where}, {value}, NULL)", "lead", "min_by")


def min_value(value: str, where: str = "true") -> WindowFunction:
    """Return the minimum non-null value among all of the key's rows that match ``where``."""
    return WindowFunction(
        value=f"IF({where}, {value}, NULL)",
        window=f"min({{value}}) OVER ({{over}} {_ALL_ROWS_FRAME})",
        summary="min({value})",
        combine="least({own}, {other})",
    )


def _nearest_non_null(value: str, offset_func: str, agg_func: str) -> WindowFunction:
    return WindowFunction(
        value=value,
        window=f"{offset_func}({{value}}) IGNORE NULLS OVER ({{over}})",
        summary=f"{agg_func}({{value}}, {{position}}) FILTER (WHERE {{value}} IS NOT NULL)",
        combine="coalesce({own}, {other})",
    )


def with_window_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    window_funcs: Mapping[str, WindowFunction],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add window columns with one shuffle and one sort. Null is treated as a regular key.

    Args:
        order_by: Columns that order a key's rows without ties, ascending with nulls first.
        outline: A cheaper proxy for ``df``, with similar values in ``key`` and ``order_by``, used
            to detect hot keys. If there are any, ``df`` must be read twice; passing ``outline``
            also materializes it so that it is computed only once.
    """
    hot_keys = find_hot_keys(outline or df, key, order_by)
    if hot_keys is None:
        return df.select("*", *_build_window_columns(window_funcs, key, order_by))

    if outline is not None:
        df = materialize(df)
    # Repartition explicitly, or Spark would skip the shuffle for input already partitioned by key.
    sliced_df = hot_keys.slice(df).repartition(key, SLICE_COLUMN)
    windowed_df = sliced_df.select(
        "*", *_build_window_columns(window_funcs, f"{key}, {SLICE_COLUMN}", order_by)
    )
    # Safe to broadcast: the aggregate has one row per hot key slice, about one per range boundary.
    hot_df = hot_keys.slice(df, only_hot=True)
    other_slices_df = F.broadcast(
        _aggregate_other_slices(hot_df, key, order_by, window_funcs)
    )
    join_condition = F.expr(f"{key} <=> _other_key AND {SLICE_COLUMN} = _other_slice")
    combined_cols = {
        name: F.expr(func.combine.format(own=name, other=f"_other_{name}"))
        for name, func in window_funcs.items()
    }
    joined_df = windowed_df.join(other_slices_df, join_condition, "left")
    return joined_df.withColumns(combined_cols).drop(
        SLICE_COLUMN, *other_slices_df.columns
    )


def _build_window_columns(
    window_funcs: Mapping[str, WindowFunction],
    partition_by: str,
    order_by: Sequence[str],
) -> list[Column]:
    over = f"PARTITION BY {partition_by} ORDER BY {', '.join(order_by)}"
    return aliased_columns(
        **{
            name: func.window.format(value=func.value, over=over)
            for name, func in window_funcs.items()
        }
    )


def _aggregate_other_slices(
    sliced_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    window_funcs: Mapping[str, WindowFunction],
) -> DataFrame:
    slice_aggs = {
        name: func.summary.format(value=func.value, position=sort_key_expr(order_by))
        for name, func in window_funcs.items()
    }
    over = f"PARTITION BY {key} ORDER BY {SLICE_COLUMN}"
    cross_slice_exprs = {
        f"_other_{name}": func.window.format(value=name, over=over)
        for name, func in window_funcs.items()
    }
    return (
        sliced_df.groupBy(key, SLICE_COLUMN)
        .agg(*aliased_columns(**slice_aggs))
        .select(
            *aliased_columns(
                _other_key=key, _other_slice=SLICE_COLUMN, **cross_slice_exprs
            )
        )
    )

"""DataFrame reshaping helpers: unpivoting, gap filling, diffs and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamledger.functions.columns import Expression, as_column


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by name, optionally filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that is inlined in the query plan, so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def unpivot_expressions(
    df: DataFrame, expressions: Mapping[str, Expression], name_col: str, value_col: str
) -> DataFrame:
    """Emit one row per input row and named expression, to group by each expression in one pass."""
    stack_args = [
        arg
        for label, expr in expressions.items()
        for arg in (F.lit(label), as_column(expr))
    ]
    return df.select(
        "*", F.stack(F.lit(len(expressions)), *stack_args).alias(name_col, value_col)
    )


def fill_gaps(
    df: DataFrame,
    step_col: str,
    zero_fill_cols: Sequence[str],
    *,
    by: Sequence[str] = (),
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Add a row to an aggregated series for each missing value of the integer column ``step_col``.

    Added rows have 0 in ``zero_fill_cols`` and forward-fill the other columns. Each series is a
    single window partition, so ``step_col`` should be coarse-grained, such as days or months.

    Args:
        by: The columns that identify a series.
        first: A SQL expression for a start value before the series' first row.
        last: A SQL expression for an end value after the series' last row.
    """
    over = f"OVER ({'PARTITION BY ' + ', '.join(by) if by else ''} ORDER BY {step_col})"
    zero_fill_exprs = {
        name: F.expr(f"IF(_step = {step_col}, {name}, 0)") for name in zero_fill_cols
    }
    return (
        df.selectExpr(
            "*",
            f"IF(lag({step_col}) {over} IS NULL, {first or step_col}, {step_col}) AS _from",
            f"coalesce(lead({step_col}) {over} - 1, {last or step_col}) AS _to",
        )
        .withColumn("_step", F.expr("explode(sequence(_from, _to))"))
        .withColumns(zero_fill_exprs | {step_col: F.expr("_step")})
        .drop("_from", "_to", "_step")
    )


def diff_rows(actual: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """Return the keys that are ``missing``, ``extra`` or ``stale`` (mismatched) in ``actual``."""
    mismatch_exprs = ", ".join(
        f"IF(actual.{name} <=> expected.{name}, NULL, '{name}')"
        for name in sorted(actual.columns)
    )
    join_condition = F.expr(f"actual.{key} = expected.{key}")
    return (
        actual.alias("actual")
        .join(expected.alias("expected"), join_condition, "full")
        .selectExpr(
            f"coalesce(actual.{key}, expected.{key}) AS row_key",
            f"""CASE WHEN actual.{key} IS NULL THEN 'missing'
                     WHEN expected.{key} IS NULL THEN 'extra' ELSE 'stale' END AS drift""",
            f"concat_ws(',', {mismatch_exprs}) AS differing",
        )
        .where("differing != ''")
        .selectExpr(
            "row_key",
            "drift",
            "IF(drift = 'stale', differing, NULL) AS differing_columns",
        )
    )

"""Declarative data tests.

Each model is scanned once, however many tests it has: every row emits a failure candidate for each
test it might fail, and one aggregation evaluates the candidates of all models. Since any row might
fail a uniqueness test, a job with a scratch directory reads those keys separately and emits only
the ones with a duplicate hash.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.operators.joins import broadcast_if_small
from roamledger.operators.ranking import split_duplicate_candidates
from roamledger.operators.reshape import union_all
from roamledger.storage.scratch import Scratch

ERROR, WARN, PASS = "error", "warn", "pass"

# A failing row is identified by the first of these columns present in its model.
IDENTITY_COLUMNS = ("order_id", "user_id", "currency", "country_code")

_TEST_KEY = ("model", "column_name", "test")


class DataTestError(RuntimeError):
    """Raised when a data test with error severity fails."""


@dataclass(frozen=True)
class Check:
    """A data test on one column. Create it with a factory like :func:`unique` or :func:`not_null`.

    Attributes:
        suspect: A SQL predicate that selects the rows that may fail.
        where: A SQL predicate that restricts the test to a subset of rows.
        parent: The referenced model, whose column of the same name must contain each value.
        report_as: A more readable column to report in place of the unique column. It must be
            functionally dependent on that column.
    """

    model: str
    column: str
    test: str
    suspect: str
    severity: str = ERROR
    where: str = "true"
    parent: str | None = None
    report_as: str | None = None


def unique(model: str, column: str, **options: str) -> Check:
    """Check that a column has no duplicates. Failures count distinct values, not rows."""
    return Check(model, column, "unique", f"{column} IS NOT NULL", **options)


def not_null(model: str, column: str, **options: str) -> Check:
    """Check that a column has no nulls. This is the only test that a null can fail."""
    return Check(model, column, "not_null", f"{column} IS NULL", **options)


def relationship(model: str, column: str, parent: str, **options: str) -> Check:
    """Check referential integrity: every value must exist in the parent model."""
    return Check(
        model,
        column,
        "relationships",
        f"{column} IS NOT NULL",
        parent=parent,
        **options,
    )


def accepted_values(
    model: str, column: str, values: Sequence[str], **options: str
) -> Check:
    """Check that every value is in ``values``. Failures count distinct values, not rows."""
    predicate = f"{column} NOT IN ({', '.join(map(repr, values))})"
    return Check(model, column, "accepted_values", predicate, **options)


def at_least(model: str, column: str, min_value: int, **options: str) -> Check:
    """Check that no value is below ``min_value``."""
    return Check(model, column, "minimum", f"{column} < {min_value}", **options)


def satisfies(model: str, column: str, condition: str, **options: str) -> Check:
    """Check a SQL condition on every row. Only rows where it evaluates to false fail."""
    return Check(model, column, "expression", f"NOT ({condition})", **options)


def get_identity_column(df: DataFrame) -> str:
    """Return the column that identifies a row in reports, defaulting to the first column."""
    return next(
        (name for name in IDENTITY_COLUMNS if name in df.columns), df.columns[0]
    )


def run_checks(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return one row per test with its failure count and outcome: ``pass`` or its severity."""
    failures_df = _count_failures(models, checks, scratch).selectExpr(
        "number", "1 AS values", "rows"
    )
    zero_counts_df = failures_df.sparkSession.range(
        len(checks), numPartitions=1
    ).selectExpr("int(id)", "0", "0L")
    sum_aggs = aliased_columns(values="sum(values)", rows="sum(rows)")
    counts_df = failures_df.union(zero_counts_df).groupBy("number").agg(*sum_aggs)
    failures_expr = (
        "IF(test IN ('unique', 'accepted_values'), values, rows) AS failures"
    )
    return (
        _with_check_names(counts_df, checks)
        .selectExpr(*_TEST_KEY, "severity", failures_expr)
        .withColumn("outcome", F.expr(f"IF(failures = 0, '{PASS}', severity)"))
    )


def list_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return every value or identifier that fails a test, with its count of failing rows."""
    grouped_failures = _count_failures(models, checks).groupBy("number", "offender")
    counts_df = grouped_failures.agg(*aliased_columns(failing_rows="sum(rows)"))
    return _with_check_names(counts_df, checks).select(
        *_TEST_KEY, "offender", "failing_rows"
    )


def _count_failures(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    scratch: Scratch | None = None,
) -> DataFrame:
    """Count failing rows per ``offender``. Tests are keyed by index to reduce shuffle size."""
    hashed_checks = {
        i: check for i, check in enumerate(checks) if scratch and check.test == "unique"
    }
    candidate_dfs = _find_all_failure_candidates(
        models, {i: check for i, check in enumerate(checks) if i not in hashed_checks}
    )
    if hashed_checks:
        keys_df = union_all(_find_all_failure_candidates(models, hashed_checks))
        candidate_dfs.append(
            split_duplicate_candidates(keys_df, keys_df.columns, scratch)[0]
        )
    allowed_counts = ", ".join(str(int(check.test == "unique")) for check in checks)
    failures_df = (
        union_all(candidate_dfs)
        .groupBy("number", "offender", "value")
        .agg(*aliased_columns(rows="count(*)"))
        .filter(f"rows > array({allowed_counts})[number]")
    )
    for parent, column in sorted({(c.parent, c.column) for c in checks if c.parent}):
        check_indices = [
            i for i, c in enumerate(checks) if (c.parent, c.column) == (parent, column)
        ]
        parent_keys_df = broadcast_if_small(
            models[parent].selectExpr(f"string({column}) AS known")
        )
        join_condition = F.expr("offender = known") & F.col("number").isin(
            check_indices
        )
        failures_df = failures_df.join(parent_keys_df, join_condition, "left_anti")
    return failures_df


def _find_all_failure_candidates(
    models: Mapping[str, DataFrame], checks: Mapping[int, Check]
) -> list[DataFrame]:
    tested_models = dict.fromkeys(check.model for check in checks.values())
    return [
        _find_failure_candidates(model, models[model], checks)
        for model in tested_models
    ]


def _find_failure_candidates(
    model: str, df: DataFrame, checks: Mapping[int, Check]
) -> DataFrame:
    candidate_exprs = []
    for index, check in checks.items():
        if check.model == model:
            report_by_value = check.test in ("relationships", "accepted_values")
            report_col = check.column if report_by_value else get_identity_column(df)
            if check.test == "unique":
                report_col = check.report_as or check.column
            value_expr = (
                check.column if check.test == "unique" and check.report_as else "NULL"
            )
            struct_fields = f"{index} AS number, string({report_col}) AS offender, string({value_expr}) AS value"
            candidate_exprs.append(
                f"IF(({check.where}) AND ({check.suspect}), struct({struct_fields}), NULL)"
            )
    return df.selectExpr(f"inline(array({', '.join(candidate_exprs)}))").filter(
        "number IS NOT NULL"
    )


def _with_check_names(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    metadata_structs = (
        f"""struct('{check.model}' AS model, '{check.column}' AS column_name,
                   '{check.test}' AS test, '{check.severity}' AS severity)"""
        for check in checks
    )
    return df.selectExpr(
        "*", f"array({', '.join(metadata_structs)})[number] AS it"
    ).select("*", "it.*")

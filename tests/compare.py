"""Helpers for comparing Spark results with each other and with reference SQL."""

import math

import duckdb

from roamledger import plain_sql
from roamledger.sources.schemas import SOURCE_COLUMNS


def run_sql(source_dir, name):
    """Run a named SQL statement in DuckDB over the raw tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SOURCE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
        return connection.sql(plain_sql.statement(name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert equal columns, types and rows, ignoring order. Doubles are compared with a tolerance."""
    actual, expected = (
        t.toArrow() if hasattr(t, "toArrow") else t for t in (actual, expected)
    )
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: f.type == "double")
    ]
    sorted_rows = (table.sort_by(sort_keys).to_pylist() for table in (actual, expected))
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def values(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected = df.selectExpr(*columns) if columns else df
    return [
        tuple(row)
        for row in selected.orderBy(*range(1, len(selected.columns) + 1)).collect()
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

"""Helpers for using SQL expression strings and Column objects interchangeably."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def aliased_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select``, ``groupBy`` or ``agg``."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]

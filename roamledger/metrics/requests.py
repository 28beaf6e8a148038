"""Execute requests for governed metrics. Each request is a single aggregation over one mart."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.times import TimeWindow, time_literal, to_naive_utc
from roamledger.metrics.definitions import (
    COUNT_DISTINCT,
    MARTS,
    MartDefinition,
    Measure,
)
from roamledger.plans.lineage import Project

_OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda column, *values: column.isin(*values),
    "between": lambda column, low, high: column.between(low, high),
    "is null": lambda column: column.isNull(),
    "is not null": lambda column: column.isNotNull(),
}
_PERIOD_EXPRESSIONS = {
    "day": "date({})",
    **{
        unit: f"trunc(date({{}}), '{unit}')"
        for unit in ("week", "month", "quarter", "year")
    },
}
# Maximum time span covered by one dimension value, per period ("" is an untruncated timestamp).
_MAX_PERIOD_DURATIONS = {"": timedelta(microseconds=1)} | {
    period: timedelta(days)
    for period, days in zip(_PERIOD_EXPRESSIONS, (1, 7, 31, 92, 366), strict=True)
}


@dataclass(frozen=True)
class MetricRequest:
    """A dashboard's query for metrics from one mart.

    Attributes:
        mart: ``orders_mart`` or ``customers_mart``.
        metrics: The names of the governed metrics to compute; all of the mart's metrics if empty.
        by: The dimensions to group by. Time dimensions accept a period suffix, such as
            ``order_created_at__month``.
        filters: Conditions combined with AND. Each is a dimension, an operator and its values,
            such as ``("platform", "in", "ios", "web")``.
        as_of: The reference time for trailing metrics. Defaults to the current time.
    """

    mart: str
    metrics: Sequence[str] = ()
    by: Sequence[str] = ()
    filters: Sequence[Sequence] = ()
    as_of: date | datetime | None = None


def compute_metrics(
    data: DataFrame | GroupedData,
    mart: MartDefinition,
    metric_names: Sequence[str] = (),
    as_of: date | datetime | None = None,
    labels: Sequence[Column] = (),
) -> DataFrame:
    """Compute the named metrics (default: all), overall or per group, after any ``labels`` columns."""
    as_of = as_of or datetime.now(timezone.utc)
    aggregates = {name: mart.sql(name, as_of) for name in metric_names or mart.metrics}
    return data.agg(*labels, *aliased_columns(**aggregates))


def execute_request(request: MetricRequest, df: DataFrame) -> DataFrame:
    """Execute a request on its mart's rows. Names are validated, and values are passed as literals."""
    mart = MARTS[request.mart]
    for dimension, op, *values in request.filters:
        if op not in _OPERATORS:
            raise ValueError(
                f"unknown operator {op}; choose from {', '.join(_OPERATORS)}"
            )
        column = _resolve_dimension(mart, dimension)
        df = df.filter(_OPERATORS[op](column, *map(_to_literal, values)))
    grouped = df.groupBy(
        *(_resolve_dimension(mart, name).alias(name) for name in request.by)
    )
    return compute_metrics(grouped, mart, request.metrics, request.as_of)


def execute_request_from_warehouse(
    request: MetricRequest, project: Project
) -> DataFrame:
    """Execute a request on a stored mart, using its time filters to prune daily partitions."""
    time_col = MARTS[request.mart].time
    if window := _time_window_from_filters(request, time_col):
        return execute_request(
            request, project.in_window(request.mart, time_col, window)
        )
    return execute_request(request, project[request.mart])


def _time_window_from_filters(
    request: MetricRequest, time_col: str
) -> TimeWindow | None:
    """Return a window covering all ``time_col`` values the filters allow, or ``None`` if unbounded."""
    lower_bounds, upper_bounds = [], []
    for dimension, op, *values in request.filters:
        column, _, period = dimension.partition("__")
        if (
            column != time_col
            or period not in _MAX_PERIOD_DURATIONS
            or not values
            or None in values
        ):
            continue
        timestamps = [
            to_naive_utc(datetime.fromisoformat(str(value))) for value in values
        ]
        if op in ("=", "in", "between", ">", ">="):
            lower_bounds.append(min(timestamps))
        if op == "<" and not period:
            upper_bounds.append(max(timestamps))
        elif op in ("=", "in", "between", "<", "<="):
            upper_bounds.append(
                min(max(timestamps), datetime.max - _MAX_PERIOD_DURATIONS[period])
                + _MAX_PERIOD_DURATIONS[period]
            )
    if not (lower_bounds or upper_bounds):
        return None
    start = max(lower_bounds, default=datetime.min)
    return TimeWindow(start, max(start, min(upper_bounds, default=datetime.max)))


def get_drill_down_rows(
    df: DataFrame,
    mart: MartDefinition,
    metric_name: str,
    as_of: date | datetime | None = None,
) -> DataFrame:
    """Return the rows that contribute to a metric, projected to its drill-down columns."""
    metric = mart.metric(metric_name)
    if not isinstance(metric, Measure):
        raise ValueError(
            f"{metric_name} is computed from other metrics; drill into one of those"
        )
    predicate = metric.where.format(
        as_of=time_literal(as_of or datetime.now(timezone.utc))
    )
    detail_df = df.filter(predicate).select(*metric.drill_down or df.columns)
    if metric.aggregate == COUNT_DISTINCT:
        return detail_df.dropna(subset=metric.column).distinct()
    return detail_df


def _resolve_dimension(mart: MartDefinition, name: str) -> Column:
    column, _, period = name.partition("__")
    if column not in mart.dimensions or (period and period not in _PERIOD_EXPRESSIONS):
        valid_dimensions = ", ".join(sorted(mart.dimensions))
        raise ValueError(f"unknown dimension {name}; choose from {valid_dimensions}")
    if period and not column.endswith(("_at", "_month")):
        raise ValueError(f"{column} is not a time, so it has no {period}")
    return F.expr(_PERIOD_EXPRESSIONS[period].format(column) if period else column)


def _to_literal(value: object) -> Column:
    return F.expr(time_literal(value)) if isinstance(value, datetime) else F.lit(value)

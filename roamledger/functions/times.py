"""Timestamp helpers and calendar arithmetic.

All timestamps in the library are ``timestamp_ntz`` values interpreted as UTC. These helpers avoid
``date_trunc`` and ``timestampdiff``, which depend on the session time zone.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from roamledger.functions.columns import Expression, as_column

# A date with an optional time, fractional seconds, and Z or a UTC offset of at most 14 hours.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?)?\z"
)
_UTC_OFFSET_PATTERN = r"[+-][0-9]{2}:[0-9]{2}\z"


def to_naive_utc(moment: date | datetime) -> datetime:
    """Convert to a naive UTC datetime. A date is interpreted as midnight."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time())
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def time_literal(moment: date | datetime) -> str:
    """Format a date or datetime as a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{to_naive_utc(moment).isoformat(' ')}'"


@dataclass(frozen=True)
class TimeWindow:
    """A half-open time interval, ``[start, end)``."""

    start: date | datetime
    end: date | datetime

    def __post_init__(self) -> None:
        if to_naive_utc(self.start) > to_naive_utc(self.end):
            raise ValueError(
                f"the window starts at {self.start}, after its end {self.end}"
            )

    @classmethod
    def day_before(cls, run_date: date) -> "TimeWindow":
        """Return the window a daily run processes: the calendar day before ``run_date``."""
        return cls(run_date - timedelta(days=1), run_date)

    def holds(self, column: str) -> str:
        """Return a SQL predicate matching timestamps within the window."""
        return f"({column} >= {time_literal(self.start)} AND {column} < {time_literal(self.end)})"

    def touches(self, date_col: str) -> str:
        """Return a SQL predicate matching dates that overlap the window."""
        return f"({date_col} >= date({time_literal(self.start)}) AND {date_col} < {time_literal(self.end)})"

    def known_by_end(self, column: str) -> str:
        """Return a SQL predicate matching timestamps that are null or before the window's end."""
        # Reference the column once: Spark re-evaluates a derived column for each use in a filter.
        return f"coalesce({column} < {time_literal(self.end)}, true)"


def parse_timestamp(text: Expression) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp; null for other formats or invalid values."""
    text = as_column(text)
    offset = F.regexp_substr(text, F.lit(_UTC_OFFSET_PATTERN)).try_cast(
        "interval hour to minute"
    )
    local_ts = text.try_cast("timestamp_ntz")
    utc_ts = local_ts - F.coalesce(offset, F.expr("INTERVAL '0:00' HOUR TO MINUTE"))
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), utc_ts)


def days_between(start: str, end: str) -> Column:
    """Return the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.expr(f"bigint(datediff(date({end}), date({start})))")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return F.expr(f"(({end}) - ({start})) DIV INTERVAL 1 MICROSECOND / 3600e6")


def minutes_between(start: str, end: str) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return F.expr(f"(({end}) - ({start})) DIV INTERVAL 1 MICROSECOND / 60e6")


def trunc_to_month(moment: str) -> Column:
    """Truncate to the first day of the month, as a date."""
    return F.expr(f"trunc(date({moment}), 'month')")


def format_month(moment: str) -> Column:
    """Format the month as ``YYYY-MM``."""
    return F.expr(f"date_format(date({moment}), 'yyyy-MM')")


def to_epoch_month(moment: str) -> Column:
    """Return the number of calendar months since January 1970, for month arithmetic."""
    return F.expr(f"(year({moment}) - 1970) * 12 + month({moment}) - 1")


def from_epoch_month(epoch_month: str) -> Column:
    """Return the first day of the month for a :func:`to_epoch_month` value."""
    return F.expr(f"add_months(DATE '1970-01-01', int({epoch_month}))")

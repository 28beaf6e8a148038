"""Table layout: primary key, partitioning and sort order."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from roamledger.functions.times import TimeWindow, to_naive_utc

Grain = Literal["day", "month"]

UNKNOWN_PARTITION = "unknown"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: by a timestamp's day or month, by hash bucket, or by column value."""

    column: str
    by: Grain | Literal["bucket", "value"] = "day"
    buckets: int = 8

    @property
    def name(self) -> str:
        """The partition column name, such as ``created_day`` for ``created_at``."""
        return f"{self.column.removesuffix('_at')}_{self.by}"

    @property
    def sql(self) -> str:
        """The SQL expression for a row's partition value, which is never null."""
        value_expr = {
            "day": f"date({self.column})",
            "month": f"trunc(date({self.column}), 'month')",
            "bucket": f"pmod(xxhash64({self.column}), {self.buckets})",
            "value": f"nullif(string({self.column}), '')",
        }[self.by]
        return f"coalesce(string({value_expr}), '{UNKNOWN_PARTITION}')"

    def overlaps(self, value: str, window: TimeWindow) -> bool:
        """Return whether the partition with this value can contain timestamps in the window."""
        if self.by not in ("day", "month"):
            return True
        first_date = to_naive_utc(window.start).date()
        last_date = (to_naive_utc(window.end) - timedelta(microseconds=1)).date()
        if self.by == "month":
            first_date = first_date.replace(day=1)
        return (
            value != UNKNOWN_PARTITION
            and first_date.isoformat() <= value <= last_date.isoformat()
        )


@dataclass(frozen=True)
class Layout:
    """A table's primary key, partitioning, and sort order within files (by default the key)."""

    key: tuple[str, ...]
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()

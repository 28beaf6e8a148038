"""Detect hot keys that are too large for one task, and range-partition their rows into slices."""

from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.session import MIN_SLICE_ROWS, get_setting, get_shuffle_partitions

SLICE_COLUMN = "_slice"

MAX_SLICES = 65_536
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 8

_HOT_KEYS_CACHE: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key column, each with the range boundaries (``cuts``) of its slices.

    There are at most about :data:`MAX_SLICES` boundaries regardless of table size, so they are safe
    to broadcast. They affect only how rows are partitioned, never the results.
    """

    key: str
    order_by: Sequence[str]
    cuts: DataFrame
    most_cuts: int

    def slice(self, df: DataFrame, only_hot: bool = False) -> DataFrame:
        """Add ``_slice``, which increases with ``order_by`` within a hot key and is 0 otherwise."""
        sliced_df = self._with_cuts(df, "inner" if only_hot else "left").withColumn(
            SLICE_COLUMN, F.lit(0)
        )
        # Binary search over the boundaries, unrolled so that it stays in generated code.
        for bit in reversed(range(self.most_cuts.bit_length())):
            reaches_boundary = f"get(_cuts, {SLICE_COLUMN} + {2**bit - 1}) <= {sort_key_expr(self.order_by)}"
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN,
                F.expr(f"{SLICE_COLUMN} + IF({reaches_boundary}, {2**bit}, 0)"),
            )
        return sliced_df.drop("_cuts")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``_slice`` of its key, for joining to a sliced DataFrame."""
        slice_ids = F.expr("explode(sequence(0, nvl(array_size(_cuts), 0)))")
        return (
            self._with_cuts(df, "left")
            .withColumn(SLICE_COLUMN, slice_ids)
            .drop("_cuts")
        )

    def _with_cuts(self, df: DataFrame, how: str) -> DataFrame:
        is_hot = F.expr(f"{self.key} <=> _hot_key")
        return df.join(F.broadcast(self.cuts), is_hot, how).drop("_hot_key")


def sort_key_expr(order_by: Sequence[str]) -> str:
    """Return a SQL sort key for the columns that orders ascending with nulls first."""
    return f"struct({', '.join(order_by)})"


def find_hot_keys(df: DataFrame, key: str, order_by: Sequence[str]) -> HotKeys | None:
    """Find the keys with enough rows for multiple slices, or return ``None`` if there are none.

    Like Spark's range partitioner, this uses a sample of a fixed expected size. The sample is
    hash-based and deduplicated, so that large numbers of identical rows cannot inflate it.
    The result is cached for the lifetime of ``df``, so the steps of a build sample only once.
    """
    spark = df.sparkSession
    num_slices = min(_SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES)
    cache_key = (
        key,
        (", ".join(order_by),),
        num_slices,
        get_setting(spark, MIN_SLICE_ROWS),
    )
    cache = _HOT_KEYS_CACHE.setdefault(df, {})
    if cache_key not in cache:
        cache[cache_key] = _sample_hot_keys(df, *cache_key)
    return cache[cache_key]


def _sample_hot_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    num_slices: int,
    min_slice_rows: int,
) -> HotKeys | None:
    spark, num_rows = df.sparkSession, df.count()
    rows_per_slice = max(num_rows / num_slices, min_slice_rows, 1)
    if num_rows < 2 * rows_per_slice:
        return None

    stride = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
    normalized_hash = f"xxhash64({key}, {', '.join(order_by)}) / pow(2, 64) + 0.5"
    boundaries_df = (
        df.filter(f"{normalized_hash} <= {stride / rows_per_slice:e}")
        .groupBy(F.expr(f"{key} AS _hot_key"))
        .agg(F.expr(f"sort_array(collect_set({sort_key_expr(order_by)})) AS sample"))
        .filter(f"size(sample) >= {2 * stride}")
        .selectExpr(
            "_hot_key",
            f"transform(sequence({stride}, size(sample) - 1, {stride}), i -> sample[i]) AS _cuts",
        )
    )
    arrow_table = boundaries_df.toArrow()
    if not arrow_table.num_rows:
        return None
    max_boundaries = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
    return HotKeys(
        key,
        order_by,
        spark.createDataFrame(arrow_table, boundaries_df.schema),
        max_boundaries,
    )

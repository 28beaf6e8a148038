"""Skew-tolerant joins that check the size of a side before broadcasting it."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger.operators.skew import SLICE_COLUMN, find_hot_keys
from roamledger.session import BROADCAST_LIMIT_BYTES, get_setting

# Columns that locate a stored row: a file identifier and the row's index within that file.
ROW_LOCATION_COLUMNS = ("_file", "_row")
# Lets Spark join two sides that are co-partitioned on a subset of the join keys.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_SIZE_SAFETY_FACTOR = 16
_MIN_ROW_BYTES = 16
_BLOOM_KEYS_PER_BLOCK = 6


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame fits within ``spark.roamledger.broadcastLimitBytes``.

    Compressed file sizes understate in-memory size. Unless the estimate is well below the limit,
    the size is measured from the row count and the length of the values cast to strings.
    """
    limit = get_setting(rows.sparkSession, BROADCAST_LIMIT_BYTES)
    estimated_bytes = estimate_size_bytes(rows)
    if estimated_bytes >= limit:
        return False
    if estimated_bytes * _SIZE_SAFETY_FACTOR < limit:
        return True
    row_bytes = f"{_MIN_ROW_BYTES}L + octet_length(string(struct(*)))"
    return rows.selectExpr(f"nvl(sum({row_bytes}), 0)").first()[0] <= limit


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return how many rows of two numeric columns fit within the broadcast limit."""
    return get_setting(spark, BROADCAST_LIMIT_BYTES) // _MIN_ROW_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; otherwise leave it to a shuffle join."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    *,
    spread_by: str,
    how: str = "left",
    where: str = "true",
    nulls_match: bool = False,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table with many rows per key to a dimension with few rows per key.

    A small dimension is broadcast. Otherwise the join is salted: the facts of each hot key are
    spread over several tasks, and only that key's dimension rows are replicated to them.

    Args:
        on: The join key, and the only column name that the two sides may share.
        spread_by: Fact columns to salt by, with high cardinality within a key, such as the fact ID.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        where: An additional SQL join condition.
        nulls_match: Whether to compare keys with null-safe equality.
        outline: A cheaper proxy for ``facts``, with similar keys, used to detect hot keys.
    """
    condition = f"{on} {'<=>' if nulls_match else '='} _lookup_key AND ({where})"
    hot_keys = None
    if is_broadcastable(dimension):
        dimension = F.broadcast(dimension)
    else:
        hot_keys = find_hot_keys(outline or facts, on, [spread_by])
        if how == "left_semi":
            facts = prefilter_by_keys(facts, dimension.select(on))
    if hot_keys:
        facts = hot_keys.slice(facts)
        dimension = hot_keys.replicate(dimension).withColumnRenamed(
            SLICE_COLUMN, "_lookup_slice"
        )
        condition += f" AND {SLICE_COLUMN} = _lookup_slice"
    joined_df = facts.join(
        dimension.withColumnRenamed(on, "_lookup_key"), F.expr(condition), how
    )
    return joined_df.drop("_lookup_key", "_lookup_slice", SLICE_COLUMN)


def add_columns_with_narrow_shuffle(
    rows: DataFrame,
    input_cols: Sequence[str],
    add_columns: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that adds columns, shuffling only ``input_cols`` instead of full rows.

    The new columns are joined back on :data:`ROW_LOCATION_COLUMNS`. With
    :data:`COPARTITIONED_JOIN_CONF`, the join keeps each file in one task and does not shuffle rows
    that are bucketed by file. Without the location columns, the transform runs on the full rows.
    """
    if not set(ROW_LOCATION_COLUMNS) <= set(rows.columns):
        return add_columns(rows)
    new_columns_df = add_columns(rows.select(*ROW_LOCATION_COLUMNS, *input_cols)).drop(
        *input_cols
    )
    return rows.join(
        new_columns_df.repartition("_file"), list(ROW_LOCATION_COLUMNS), "left"
    )


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Null-safe semi-join ``rows`` on all columns of ``keys``. Assumes few rows per key."""
    return _join_on_keys(rows, keys, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Null-safe anti-join ``rows`` to ``keys``, returning the complement of :func:`with_keys`."""
    return _join_on_keys(rows, keys, "left_anti")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of :func:`with_keys` using a Bloom filter, without shuffling ``rows``."""
    bloom_filter = _build_bloom_filter(rows, keys)
    return rows.join(*bloom_filter, "left_semi") if bloom_filter else rows


def split_by_key_prefilter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see :func:`prefilter_by_keys`) and definite non-matches."""
    if not (bloom_filter := _build_bloom_filter(rows, keys)):
        return rows, rows.limit(0)
    return rows.join(*bloom_filter, "left_semi"), rows.join(*bloom_filter, "left_anti")


def _join_on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join, broadcasting a small key set or else shuffling only possible matches."""
    lookup_df = keys.toDF(*(f"_sought_{name}" for name in keys.columns))
    condition = F.expr(
        " AND ".join(f"{name} <=> _sought_{name}" for name in keys.columns)
    )
    if is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), condition, how)
    if not (bloom_filter := _build_bloom_filter(rows, keys)):
        return rows.join(lookup_df, condition, how)
    joined_df = rows.join(*bloom_filter, "left_semi").join(lookup_df, condition, how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.union(rows.join(*bloom_filter, "left_anti"))
    )


def _build_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, Column] | None:
    """Build a Bloom filter of the keys, as a DataFrame of 64-bit blocks and a join condition.

    The filter is capped at the broadcast limit; saturation adds false positives but never false
    negatives. Returns ``None`` if broadcasting is disabled or equal values could hash differently.
    """
    max_blocks = max_broadcast_rows(keys.sparkSession)
    has_collation = any("collate" in dtype for _, dtype in keys.dtypes)
    if max_blocks < 1 or has_collation or not set(keys.dtypes) <= set(rows.dtypes):
        return None
    num_blocks = min(keys.count() // _BLOOM_KEYS_PER_BLOCK + 1, max_blocks)
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    block_index = f"pmod(shiftright({key_hash}, 18), {num_blocks})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12)
    )
    blocks_df = keys.groupBy(F.expr(f"{block_index} AS _cell")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return F.broadcast(blocks_df), F.expr(
        f"{block_index} = _cell AND (({bitmask}) & ~_bits) = 0"
    )

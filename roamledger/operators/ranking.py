"""Distinct key counts, top-N per key and deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.operators.joins import split_by_key_prefilter
from roamledger.session import eager_shuffle_cleanup
from roamledger.storage.scratch import Scratch


def count_rows_and_keys(df: DataFrame, key_cols: Sequence[str]) -> tuple[int, int]:
    """Return the exact row count and distinct key count, treating nulls as equal.

    Distinct hashes imply distinct keys, so the full keys are shuffled only if a hash repeats.
    """
    with eager_shuffle_cleanup(df.sparkSession):
        for key_func in ("xxhash64", "struct"):
            count_distinct = f"count(DISTINCT {key_func}({', '.join(key_cols)}))"
            num_rows, num_keys = df.selectExpr("count(*)", count_distinct).first()
            if num_rows == num_keys:
                break
    return num_rows, num_keys


def split_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be duplicated and those whose key is definitely unique.

    Only the key hashes are shuffled. ``df`` is re-evaluated for each output, so it must be
    deterministic.
    """
    if any("collate" in dtype for _, dtype in df.selectExpr(*key_cols).dtypes):
        return df, df.limit(0)
    hashed_df = df.withColumn("_hash", F.expr(f"xxhash64({', '.join(key_cols)})"))
    duplicate_hashes_df = scratch.save(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates_df, unique_df = split_by_key_prefilter(hashed_df, duplicate_hashes_df)
    return candidates_df.drop("_hash"), unique_df.drop("_hash")


def top_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key in a SQL sort order, numbered in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most ``limit``
    rows per task.
    """
    window = f"PARTITION BY {', '.join(key_cols)} ORDER BY {', '.join(order_by)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked_df.filter(f"{rank_col} <= {limit}")


def latest_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    scratch: Scratch | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Nulls rank lowest.

    Later columns in ``order_by`` break ties; rows that still tie are assumed to be identical.
    With ``scratch``, only possible duplicates are sorted; see :func:`split_duplicate_candidates`.
    """
    if scratch is not None:
        candidates_df, unique_df = split_duplicate_candidates(df, key_cols, scratch)
        return latest_by_key(candidates_df, key_cols, order_by).union(unique_df)
    descending = [f"{name} DESC NULLS LAST" for name in order_by]
    return top_by_key(df, key_cols, descending, 1, "_recency").drop("_recency")

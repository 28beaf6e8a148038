"""Shared operator helpers for row keys, joins and sampling training data."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamledger.operators.joins import broadcast_if_small
from roamledger.session import overriding
from roamledger.storage.scratch import Scratch, materialize


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Return a deterministic row key that is stable across scans and task retries.

    It combines ``doc_id`` with a hash of the text to distinguish rows with duplicate or null ids.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(sanitized_text()).alias("variant")
    )


def keep_rows_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs_df`` for each ``row_key`` in ``keys_df``."""
    key_col = f"key_{uuid4().hex}"
    deduplicated_df = docs_df.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduplicated_df.join(
        keys_df.select(F.col("row_key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def drop_rows_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``row_key`` is not in the materialized ``keys_df``."""
    key_col = f"key_{uuid4().hex}"
    excluded_keys_df = broadcast_if_small(
        keys_df.select(F.col("row_key").alias(key_col))
    )
    return docs_df.join(excluded_keys_df, row_key() == F.col(key_col), "left_anti")


def join_summary(
    df: DataFrame, summary_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a per-key summary to ``df`` on ``key``, tolerating skewed keys.

    The null-safe comparison forces Spark to reshuffle the summary even if it was just grouped by
    that key. Adaptive query execution needs that shuffle to split a hot key across tasks.
    """
    join_condition = F.col(key).eqNullSafe(F.col("_summary_key"))
    joined_df = df.join(
        summary_df.withColumnRenamed(key, "_summary_key"), join_condition, how
    )
    return joined_df.drop("_summary_key")


def save_and_clean_shuffle(scratch: Scratch, df: DataFrame) -> DataFrame:
    """Save ``df`` to scratch storage and eagerly delete its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with overriding(df.sparkSession, cleanup_conf):
        return scratch.save(df)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array, computed in log n doubling steps."""

    def add_shifted(totals: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            totals, lambda total, i: total + F.zeroifnull(F.get(totals, i - offset))
        )

    steps = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    return F.aggregate(steps, values, add_shifted)


def uniform_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample about ``max_rows`` rows, and never more, by a hash of all columns."""
    row_hash = F.xxhash64(*df.columns)
    return (
        df.filter(_estimate_hash_rank(row_hash, F.lit(df.count())) <= max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def balanced_sample(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows, roughly balanced across non-null labels with enough rows.

    Rows are selected by a hash of all columns, which is returned in the ``draw`` column.
    """
    hashed_df = labelled_df.filter("label IS NOT NULL").withColumn(
        "draw", F.xxhash64("*")
    )
    label_counts_df = materialize(
        hashed_df.groupBy("label").agg(F.count("*").alias("label_rows"))
    )
    rank_in_label = _estimate_hash_rank(F.col("draw"), F.col("label_rows"))
    candidates_df = hashed_df.join(broadcast_if_small(label_counts_df), "label").filter(
        rank_in_label <= max_rows
    )
    return (
        candidates_df.orderBy(rank_in_label, "draw").limit(max_rows).drop("label_rows")
    )


def limit_examples_by_bytes(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return distinct ``text`` and ``label`` pairs from a sample, up to ``max_bytes`` in total.

    Sorting by ``filled``, the cumulative byte count, gives a deterministic pseudorandom order.
    Texts are never truncated, so any text larger than a tenth of ``max_bytes`` is skipped.
    """
    n_bytes = F.octet_length("text")
    row_hash = F.xxhash64("text", "label")
    examples_df = sample_df.select(sanitized_text().alias("text"), "label").filter(
        n_bytes <= max_bytes // 10
    )
    cumulative_window = Window.orderBy(row_hash).rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_df = examples_df.distinct().withColumn(
        "filled", F.sum(n_bytes + 1).over(cumulative_window)
    )
    return cumulative_df.filter(F.col("filled") <= max_bytes)


def _estimate_hash_rank(row_hash: Column, n_rows: Column) -> Column:
    """Estimate how many of ``n_rows`` 64-bit hashes are smaller than ``row_hash``."""
    return (row_hash / 2.0**64 + 0.5) * n_rows

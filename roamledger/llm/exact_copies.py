"""Exact deduplication by deterministic block naming, based on Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted to give each distinct block a unique
integer id (its ``name``). Adjacent ids are then paired and assigned new ids in the same way, until
each text is reduced to a single id. This compares texts in full, so hash collisions cannot cause
false matches.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.llm.rows import (
    join_summary,
    keep_rows_by_key,
    row_key,
    save_and_clean_shuffle,
    sanitized_text,
)
from roamledger.session import overriding, get_shuffle_partitions
from roamledger.storage.scratch import Scratch, materialize

BLOCK_BYTES = 2048

# Target input size per sort task. The session's shuffle partition count is raised if needed.
TASK_BYTES = 128 * 2**20

# Maximum number of frequent blocks that get pre-assigned ids and are broadcast (8 MiB by default).
# They are detected by sampling, which affects only partitioning and never the result.
MAX_HOT_BLOCKS = 4096
_SAMPLED_BLOCKS = 4 * MAX_HOT_BLOCKS
_SORT_BUCKETS_PER_TASK = 16


def text_without_whitespace() -> Column:
    """Return the text with ASCII whitespace removed, for use as the deduplication key."""
    return F.regexp_replace(sanitized_text(), r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, **extra_columns: Column
) -> DataFrame:
    """Group documents whose texts are identical, ignoring whitespace.

    Returns one row per input row: ``doc_id``, ``row_key``, the group's ``identity`` and
    ``group_size``, the ``keep_id`` of the retained row, ``kept``, and any ``extra_columns``.
    Other input columns are ignored. ``identity`` values are only comparable within a single call.

    The row with the most characters is kept, with ties broken by smallest id, nulls last. Exactly
    one row per group is kept, even among fully duplicate rows. Null, empty and blank texts form one
    group. Longer texts just require more levels, and empty input produces an empty result.
    """
    metadata_columns = aliased_columns(
        row_key=row_key(),
        n_chars=F.length(sanitized_text()),
        n_blocks=F.floor(F.octet_length(sanitized_text()) / block_bytes) + 1,
        serial=F.monotonically_increasing_id(),
        **extra_columns,
    )
    with Scratch(docs.sparkSession) as scratch:
        metadata = scratch.save(docs.select("doc_id", *metadata_columns))
        n_blocks = metadata.agg(F.sum("n_blocks")).first()[0] or 0
        n_partitions = max(
            get_shuffle_partitions(docs.sparkSession),
            n_blocks * block_bytes // TASK_BYTES,
        )
        with overriding(
            docs.sparkSession, {"spark.sql.shuffle.partitions": n_partitions}
        ):
            content_ids = _compute_content_ids(docs, n_blocks, block_bytes, scratch)
        metadata = materialize(join_summary(metadata, content_ids, "row_key"))
    sort_key = "struct(-n_chars, doc_id IS NULL, doc_id, row_key.variant, serial)"
    groups = metadata.groupBy("identity").agg(
        *aliased_columns(group_size="count(*)", best=f"min({sort_key})")
    )
    result_columns = aliased_columns(
        keep_id="best.doc_id", group_size="group_size", kept="serial = best.serial"
    )
    return join_summary(metadata, groups, "identity").select(
        "doc_id", *result_columns, *extra_columns, "identity", "row_key"
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return keep_rows_by_key(
        docs, find_exact_duplicates(docs, block_bytes).filter("kept")
    )


def _compute_content_ids(
    docs: DataFrame, n_blocks: int, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Reduce each ``row_key`` to one block id, and return it with its level as ``identity``."""
    texts = docs.select(row_key().alias("row_key"), "text")
    blocks = _split_into_blocks(texts, block_bytes)
    sample = _split_into_blocks(_sample_by_row_key(texts, n_blocks), block_bytes)
    finished = []
    for level in count():
        block_ids = save_and_clean_shuffle(scratch, _assign_block_ids(blocks, sample))
        content_id = F.struct(F.lit(level).alias("level"), "name").alias("identity")
        finished.append(block_ids.filter("last = 0").select("row_key", content_id))
        pending = block_ids.filter("last > 0")
        if not (n_pending := pending.count()):
            return reduce(DataFrame.union, finished).distinct()
        blocks = _pair_block_ids(pending)
        sample = _pair_block_ids(_sample_by_row_key(pending, n_pending // 2))


def _sample_by_row_key(df: DataFrame, n_blocks: int) -> DataFrame:
    return df.filter(
        F.pmod(F.xxhash64("row_key"), F.lit(n_blocks // _SAMPLED_BLOCKS + 1)) == 0
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into one row per ``block``, with a ``position`` from 0 to ``last``."""
    content = texts.select(
        "row_key", text_without_whitespace().cast("binary").alias("content")
    )
    last_position_sql = f"int(greatest(length(content) - 1, 0) div {block_bytes})"
    blocks_sql = f"transform(sequence(0, last), i -> substring(content, i * {block_bytes} + 1, {block_bytes}))"
    return content.withColumn("last", F.expr(last_position_sql)).selectExpr(
        "row_key", "last", f"posexplode({blocks_sql}) AS (position, block)"
    )


def _pair_block_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's blocks, padding an odd trailing id with null."""
    left, right = (f"max(IF(position % 2 = {parity}, name, NULL))" for parity in (0, 1))
    return (
        block_ids.groupBy(
            "row_key", *aliased_columns(last="last div 2", pair="position div 2")
        )
        .agg(*aliased_columns(block=f"struct({left}, {right})"))
        .withColumnRenamed("pair", "position")
    )


def _assign_block_ids(blocks: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each ``block`` with an id (``name``) encoding its bucket and rank in that bucket.

    To avoid skew, hot blocks get negative ids up front. They then need not be co-located and are
    spread across all buckets.
    """
    spark = blocks.sparkSession
    repeated_blocks = sample.groupBy("block").count().filter("count > 2")
    top_blocks = repeated_blocks.orderBy(F.desc("count")).limit(MAX_HOT_BLOCKS)
    hot_blocks = top_blocks.select(
        "block", (-F.row_number().over(Window.orderBy("block"))).alias("hot")
    )
    hot_blocks = spark.createDataFrame(
        hot_blocks.toArrow(), hot_blocks.schema.toNullable()
    )

    n_buckets = _SORT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    bucket_sql = f"pmod(IF(hot IS NULL, xxhash64(block), xxhash64(row_key, position)), {n_buckets})"
    bucketed = blocks.join(F.broadcast(hot_blocks), "block", "left").select(
        "row_key",
        "last",
        "position",
        "hot",
        *aliased_columns(bucket=bucket_sql, cold="nvl2(hot, NULL, block)"),
    )
    rank_sql = "bigint(dense_rank() OVER (PARTITION BY bucket ORDER BY cold))"
    return bucketed.selectExpr(
        "row_key",
        "last",
        "position",
        f"coalesce(hot, {rank_sql} * {n_buckets} + bucket) AS name",
    )

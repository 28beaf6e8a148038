"""Helpers for processing texts with NumPy in size-bounded slices and shuffling arrays in bulk."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamledger.llm.arrays import to_binary_array, run_offsets, split_by_weight
from roamledger.llm.rows import sanitized_text

# Approximate amount of text a task processes at a time. A single longer text is not split.
SLICE_BYTES = 2 * 2**20

Columns = dict[str, np.ndarray | pa.Array]
Task = Callable[[Iterator[pa.Array]], Iterator[Columns]]
Result = TypeVar("Result")


def slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches of texts, or of lists of 4-byte numbers, into slices at row boundaries."""
    for values in batches:
        if pa.types.is_list(values.type):
            sizes = 4 * pc.list_value_length(values).to_numpy()
        else:
            sizes = pc.binary_length(values).to_numpy()
        for start, stop in split_by_weight(sizes, SLICE_BYTES):
            yield values[start:stop]


def with_task_columns(
    docs: DataFrame, task: Task, schema: str, input_col: Column | None = None
) -> DataFrame:
    """Add the columns that ``task`` computes from each row's text, or from ``input_col``.

    The task must yield one output row per input row. Existing columns with the same names are
    replaced, and all other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def task_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in task(slice_batches(batches)):
            yield _to_record_batch(columns, arrow_schema).to_struct_array()

    output_cols = F.inline(
        F.array(task_udf(sanitized_text() if input_col is None else input_col))
    )
    passthrough_cols = (
        name for name in docs.columns if name.lower() not in output_schema.names
    )
    return docs.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols), output_cols
    )


def flat_map_texts(docs: DataFrame, task: Task, schema: str) -> DataFrame:
    """Apply ``task`` to the texts, producing any number of output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(slice_batches(batch.column(0) for batch in batches)):
            yield _to_record_batch(columns, arrow_schema)

    return docs.select(sanitized_text().alias("text")).mapInArrow(map_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each record batch, producing any number of output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _to_record_batch(columns, arrow_schema) for columns in func(batch)
            )

    return df.mapInArrow(map_partition, schema)


def run_in_single_task(df: DataFrame, func: Callable[[pa.Table], Result]) -> Result:
    """Apply ``func`` to a table of bounded size, such as a training sample, and return the result.

    It runs on an executor and only the result is collected. Python processes rarely release memory,
    so running it on the driver would inflate driver memory for the rest of a long job.
    """
    arrow_schema = to_arrow_schema(df.schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            yield pa.record_batch(
                {"result": [pickle.dumps(func(pa.Table.from_batches(input_batches)))]}
            )

    results = df.repartition(1).mapInArrow(process_partition, "result binary").collect()
    return (
        pickle.loads(results[0].result) if results else func(arrow_schema.empty_table())
    )


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> Columns:
    """Return one row per ``bucket``, with each column's 64-bit integers packed into a byte string.

    Using one Spark row per word would take several times the corpus size in shuffle space.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    offsets = run_offsets(buckets)
    packed = {
        name: to_binary_array(values[order], 8 * offsets)
        for name, values in columns.items()
    }
    return {"bucket": buckets[offsets[:-1]], **packed}


def reduce_by_bucket(
    packed_df: DataFrame, n_buckets: int, reducer: Callable[..., Columns], schema: str
) -> DataFrame:
    """Call ``reducer`` on each bucket's arrays from :func:`pack_by_bucket`, one task per bucket."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_bucket(table: pa.Table) -> pa.Table:
        arrays = {
            name: np.frombuffer(
                b"".join(chunk.as_buffer() for chunk in table[name]), np.int64
            )
            for name in table.column_names
            if name != "bucket"
        }
        return pa.Table.from_batches(
            [_to_record_batch(reducer(**arrays), arrow_schema)]
        )

    partitioned_df = packed_df.repartitionById(n_buckets, "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)

"""Batch and streaming readers for the raw source tables."""

from pyspark.sql import DataFrame, SparkSession

from roamledger.functions.times import TimeWindow
from roamledger.operators.reshape import create_literal_df
from roamledger.sources.schemas import SOURCE_COLUMNS, get_source_schema
from roamledger.storage.layout import Partitioning


class MissingColumnError(ValueError):
    """Raised when a source is missing a column from its declared schema."""


def read_source(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a Parquet source with its declared schema, plus any partition columns.

    Spark would fill a missing column with nulls, so the file schema is validated first.
    """
    actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
    missing_columns = [
        column for column in SOURCE_COLUMNS[name] if column not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnError(f"{name} at {path} lacks {', '.join(missing_columns)}")
    return spark.read.schema(get_source_schema(name)).parquet(path)


def stream_source(
    spark: SparkSession,
    name: str,
    source_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a source's Parquet files as a stream as they arrive in a directory."""
    reader = spark.readStream.schema(get_source_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(str(source_dir))


class Sources:
    """Raw tables by name, passed as DataFrames or read from ``<base_dir>/<name>.parquet``."""

    def __init__(
        self, spark: SparkSession, base_dir: str | None = None, **tables: DataFrame
    ) -> None:
        self.spark = spark
        self._folder = base_dir
        self._tables = tables
        self._with_folders: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        return self._read(name).select(*SOURCE_COLUMNS[name])

    def in_window(self, name: str, column: str, window: TimeWindow) -> DataFrame:
        """Return the rows whose timestamp in ``column`` falls within the window.

        Spark does not use Parquet statistics for ``timestamp_ntz`` columns, so a large log should
        be partitioned by day, such as ``updated_day=2026-01-01``, to allow partition pruning.
        """
        df = self._tables[name] if name in self._tables else self._read(name)
        if (partition_column := Partitioning(column).name) in df.columns:
            df = df.filter(window.touches(f"try_cast({partition_column} AS date)"))
        return df.filter(window.holds(column)).select(*SOURCE_COLUMNS[name])

    def using(self, **tables: DataFrame) -> "Sources":
        """Return a copy with the given tables overridden."""
        return Sources(self.spark, self._folder, **(self._tables | tables))

    def without(self, *names: str) -> "Sources":
        """Return a copy with the named lookup tables empty, so Spark optimizes away their joins."""
        return self.using(
            **{
                name: create_literal_df(self.spark, [], get_source_schema(name))
                for name in names
            }
        )

    def _read(self, name: str) -> DataFrame:
        if name not in self._with_folders:
            if self._folder is None or name not in SOURCE_COLUMNS:
                raise KeyError(f"there is no source {name}")
            path = f"{self._folder}/{name}.parquet"
            self._with_folders[name] = read_source(self.spark, name, path)
        return self._with_folders[name]

"""Materialization of intermediate results to storage shared by all executors.

A materialized result is computed once, survives executor loss, and has size statistics that let
a later join decide whether to broadcast it.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roamledger.session import eager_shuffle_cleanup, scaled_shuffle_partitions
from roamledger.storage.files import Folder

# Random IDs account for most of a table's size, and Snappy compresses them poorly.
COMPRESSION = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roamledger-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/roamledger-{label}-{uuid4().hex}"


class Scratch:
    """A temporary directory for one job's intermediate results, deleted on ``with`` block exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folder = Folder(spark, make_temp_path(spark, "scratch"))
        self._saved: set[DataFrame] = set()

    def save(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``df`` unless it was already saved here, and return it without lineage."""
        if df not in self._saved:
            path = f"{self._own_folder.path}/{uuid4().hex}"
            with eager_shuffle_cleanup(df.sparkSession):
                df.write.parquet(path, compression=compression)
            df = self._spark.read.schema(df.schema).parquet(path)
            self._saved.add(df)
        return df

    def save_bulk(self, df: DataFrame) -> DataFrame:
        """Materialize a large DataFrame with zstd, scaling shuffle partitions to avoid spills."""
        with scaled_shuffle_partitions(df):
            return self.save(df, COMPRESSION)

    def save_bucketed(self, df: DataFrame, column: str, num_buckets: int) -> DataFrame:
        """Materialize ``df`` bucketed by ``column``, so a join on that column avoids shuffling it.

        Each task writes one file per bucket it has rows for, so it should hold few distinct values.
        Spark only buckets catalog tables, so an external table is created and immediately dropped,
        which leaves its files in place.
        """
        table_name = f"roamledger_{uuid4().hex}"
        path = f"{self._own_folder.path}/{table_name}"
        writer = df.write.bucketBy(num_buckets, column)
        writer.saveAsTable(
            table_name, format="parquet", path=path, compression=COMPRESSION
        )
        try:
            return df.sparkSession.table(table_name)
        finally:
            df.sparkSession.sql(f"DROP TABLE {table_name}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._own_folder.file_system.delete(self._own_folder.hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` without cleanup, for lazy results that outlive the calling function."""
    return Scratch(df.sparkSession).save(df)

"""SparkSession creation, library settings and scoped configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

BROADCAST_LIMIT_BYTES = "spark.roamledger.broadcastLimitBytes"
MIN_SLICE_ROWS = "spark.roamledger.minSliceRows"

_DEFAULTS = {BROADCAST_LIMIT_BYTES: 16 * 2**20, MIN_SLICE_ROWS: 20_000}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_PARTITION_KEYS = ("spark.sql.shuffle.partitions", _INITIAL_PARTITIONS_KEY)
# Rows take roughly ten times as much space during a sort as they do in Parquet.
_INPUT_BYTES_PER_PARTITION = 4 * 2**20
_MAX_PARTITIONS = 65_536
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_ADVISORY_PARTITION_BYTES = 16 * 2**20
# Spark's default size estimate for a relation without statistics.
_UNKNOWN_SIZE = 2**63 - 1

_WIDE_ROW_CONF = {
    # The JVM won't JIT-compile longer methods, so such stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": 8000,
    # AQE avoids sorting by using a shuffled hash join when all partitions of one side are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": _MAX_ADVISORY_PARTITION_BYTES,
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs run in any session; this one only speeds up startup."""
    builder = SparkSession.builder.appName("roamledger").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library setting from the session config, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def overriding(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit.

    Settings that already have the requested value are skipped, so that concurrent jobs in one
    session don't restore each other's overrides.
    """
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    previous_conf = {
        key: value for key, value in previous_conf.items() if value != str(conf[key])
    }
    for key in previous_conf:
        spark.conf.set(key, str(conf[key]))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which queries delete their shuffle files as soon as they end."""
    return overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def wide_row_tuning(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for cleaning, joining and writing wide rows."""
    return overriding(spark, _WIDE_ROW_CONF)


def scaled_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales shuffle partitions to the input size of ``df``.

    This keeps sorts from spilling. AQE still coalesces small partitions, but only up to a size
    that a task can sort in memory.
    """
    spark = df.sparkSession
    target_partitions = _estimate_partitions(df)
    current_partitions = _get_initial_partitions(spark)
    conf = (
        {_INITIAL_PARTITIONS_KEY: target_partitions}
        if target_partitions > current_partitions
        else {}
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if (
        target_partitions
        and parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY))
        > _MAX_ADVISORY_PARTITION_BYTES
    ):
        conf[_ADVISORY_PARTITION_SIZE_KEY] = _MAX_ADVISORY_PARTITION_BYTES
    return overriding(spark, conf)


def choose_shuffle_partitions(df: DataFrame, margin: int) -> int:
    """Return the session's partition count, or ``margin`` times the estimate for ``df`` if larger."""
    return max(
        _estimate_partitions(df, margin), _get_initial_partitions(df.sparkSession)
    )


def _get_initial_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or get_shuffle_partitions(spark)
    )


def _estimate_partitions(df: DataFrame, margin: int = 1) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    max_input_bytes = max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)
    return min(margin * max_input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)

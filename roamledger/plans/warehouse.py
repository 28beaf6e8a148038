"""Warehouse tables stored under one root directory, with a subdirectory per layer."""

import math
from dataclasses import replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roamledger.functions.times import TimeWindow
from roamledger.models.descriptions import COLUMN_DESCRIPTIONS
from roamledger.operators.joins import estimate_size_bytes
from roamledger.plans.catalog import RELATIONS
from roamledger.sources.raw import Sources
from roamledger.storage.files import Folder
from roamledger.storage.layout import Grain, Layout
from roamledger.storage.scratch import make_temp_path
from roamledger.storage.table import Table

# Hash-partitioned tables get one bucket per this many bytes of the status log.
LOG_BYTES_PER_BUCKET = 4 * 2**30
MIN_BUCKETS = 8


class Warehouse:
    """Provides access to stored tables by name.

    Args:
        grain: The partition granularity of time-partitioned tables: day (default) or month.
        buckets: The number of buckets for tables that are hash-partitioned by user.

    Both settings apply only to full builds; an upsert keeps the table's existing partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: Grain = "day",
        buckets: int = MIN_BUCKETS,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.grain = grain
        self.buckets = buckets
        self._tables: dict[str, Table] = {}

    @classmethod
    def new(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with daily partitions in the cluster's shared directory."""
        return cls(spark, make_temp_path(spark, "warehouse"))

    @classmethod
    def sized_for(
        cls, sources: Sources, root: str | None = None, grain: Grain = "day"
    ) -> "Warehouse":
        """Create a warehouse whose bucket count scales with the size of the status log.

        If ``root`` is omitted, a new path in the cluster's shared directory is used.
        """
        size_bytes = estimate_size_bytes(sources["raw_orders"])
        buckets = max(MIN_BUCKETS, math.ceil(size_bytes / LOG_BYTES_PER_BUCKET))
        return cls(
            sources.spark,
            root or make_temp_path(sources.spark, "warehouse"),
            grain,
            buckets,
        )

    def path(self, layer: str, name: str) -> str:
        """Return the storage path for ``name`` in the given layer."""
        return f"{self.root}/{layer}/{name}"

    def table(self, name: str) -> Table:
        """Return a catalog table, whether or not it has been built."""
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def read(self, name: str, window: TimeWindow | None = None) -> DataFrame:
        """Read a stored table; see :meth:`Table.read`."""
        return self.table(name).read(window)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        return self.table(name).replace(df).read()

    def export(self, name: str, day: date, df: DataFrame) -> DataFrame:
        """Write ``df`` to ``exports/<name>/<day>`` as plain Parquet and read it back.

        Any previous export for that day is moved to ``_superseded``, outside the day's directory.
        """
        export_dir = Folder(self.spark, self.path("exports", name))
        version_id = uuid4().hex
        df.write.parquet(f"{export_dir.path}/_draft-{version_id}")
        if export_dir.has(day.isoformat()):
            export_dir.rename(
                day.isoformat(), f"_superseded/{day.isoformat()}-{version_id}"
            )
        export_dir.rename(f"_draft-{version_id}", day.isoformat())
        return self.spark.read.schema(df.schema).parquet(
            f"{export_dir.path}/{day.isoformat()}"
        )

    def _open(self, name: str) -> Table:
        relation = RELATIONS[name]
        if relation.layout is None:
            raise ValueError(f"{name} is a view, not a stored table")
        path = self.path(relation.layer, name)
        layout = self._sized(relation.layout)
        return Table(
            self.spark, path, layout, relation.description, COLUMN_DESCRIPTIONS
        )

    def _sized(self, layout: Layout) -> Layout:
        partitioning = layout.partitioning
        if partitioning and partitioning.by == "bucket":
            partitioning = replace(partitioning, buckets=self.buckets)
        elif partitioning and partitioning.by == "day":
            partitioning = replace(partitioning, by=self.grain)
        return replace(layout, partitioning=partitioning)

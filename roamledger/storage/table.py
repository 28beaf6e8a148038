"""Partitioned Parquet tables with keyed upserts.

Spark has no MERGE for plain Parquet, and overwriting partitions in place is not atomic. Instead,
every write goes to a new directory, and a small commit file then lists the table's parts: whole
partition directories, or their remaining files after a partial rewrite::

    orders_enriched/
        _commits/00000002.json
        load=00000001-4f2a91c0/order_created_day=2025-11-30/part-....parquet
        load=00000002-b81d07e3/order_created_day=2025-12-01/part-....parquet

A few late-arriving changes touch nearly every daily partition, so files with few deleted rows use
merge-on-read: small Parquet files record position deletes, which reads apply with an anti-join.

A job that fails before committing leaves the table unchanged. Files are immutable, so a DataFrame
read from an earlier snapshot stays valid, and Spark can always recompute a lost task.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from posixpath import dirname
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roamledger.functions.times import TimeWindow
from roamledger.operators.joins import (
    COPARTITIONED_JOIN_CONF,
    ROW_LOCATION_COLUMNS,
    max_broadcast_rows,
    with_keys,
)
from roamledger.operators.reshape import create_literal_df
from roamledger.session import (
    overriding,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
    scaled_shuffle_partitions,
)
from roamledger.storage.files import Folder
from roamledger.storage.layout import Layout, Partitioning
from roamledger.storage.merge import (
    NEVER_REPLACE,
    ChangeSet,
    MergeRule,
    plan_insert_only,
    replace_if_changed,
    plan_upsert,
)
from roamledger.storage.scratch import COMPRESSION, Scratch

MAX_FOLDERS_PER_PARTITION = 32
# Approximate number of deleted rows per rewrite batch; their locations are broadcast.
ROWS_PER_REWRITE = 2_000_000
# A file is always rewritten once its fraction of deleted rows exceeds this threshold.
MAX_DELETED_ROW_FRACTION = 0.1

# File-open overhead dominates small partitioned writes, so they should still use every core.
_WIDE_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Rewrite tasks sort their input, which takes many times its on-disk size. Small splits avoid spills.
COPY_WRITE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}
_PREPARTITIONED_WRITE_CONF = (
    _WIDE_WRITE_CONF | COPY_WRITE_CONF | COPARTITIONED_JOIN_CONF
)
# Enough shuffle partitions that table partitions rarely collide; AQE then coalesces them evenly.
_MIN_WRITE_PARTITIONS = 256
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Identify files by table-relative path, which is independent of the URI used to access the table.
_RELATIVE_PATH_EXPR = "substring_index(_file, '/load=', -1)"
# That path always exceeds 80 bytes. Its suffix distinguishes most files without a string search.
_ROW_LOCATION_HASH_EXPR = "xxhash64(substr(binary(_file), -80), _row)"
_ROW_LOCATION_SCHEMA = "_file string, _row bigint"


def _parse_partition_value(part: str) -> str:
    partition_dir = [*part.split("/"), ""][1]
    return unquote(partition_dir.partition("=")[2])


def _to_relative_path(file_uri: str) -> str:
    return unquote(file_uri[file_uri.rindex("/load=") + 1 :])


def _drop_rows_by_location(df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Drop the rows at the given locations. ``locations_df`` must be small enough to broadcast."""
    file_hash_expr = f"xxhash64({_RELATIVE_PATH_EXPR})"
    deletes_df = locations_df.selectExpr(
        _ROW_LOCATION_HASH_EXPR, file_hash_expr, "_row"
    ).toDF("_gone", "_gone_file", "_gone_row")
    # Compare with XOR: plain equalities would become join keys, which Spark computes for every row.
    same_location_expr = f"(({file_hash_expr} ^ _gone_file) | (_row ^ _gone_row)) = 0"
    is_deleted = F.expr(f"{_ROW_LOCATION_HASH_EXPR} = _gone AND {same_location_expr}")
    return df.join(F.broadcast(deletes_df), is_deleted, "left_anti")


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the rows in ``parts``, minus the position deletes in ``retired``."""

    number: int
    description: str
    schema: StructType
    partitioning: Partitioning | None
    parts: Sequence[str]
    retired: str | None = None

    def parts_where(self, predicate: Callable[[str], bool]) -> list[str]:
        """Filter parts by partition value, which is an empty string for unpartitioned tables."""
        return [part for part in self.parts if predicate(_parse_partition_value(part))]

    def fragmented_partitions(self) -> set[str]:
        """Return the partitions that span too many directories and need compaction."""
        partition_dirs = {
            (part.partition("/")[0], _parse_partition_value(part))
            for part in self.parts
        }
        dir_counts = Counter(value for _, value in partition_dirs)
        return {
            value
            for value, count in dir_counts.items()
            if count >= MAX_FOLDERS_PER_PARTITION
        }

    def to_json(self) -> str:
        """Serialize the commit to JSON."""
        return json.dumps(asdict(self) | {"schema": self.schema.jsonValue()}, indent=1)

    @classmethod
    def from_json(cls, text: str) -> "Commit":
        """Deserialize a commit from JSON."""
        fields = json.loads(text)
        fields["schema"] = StructType.fromJson(fields["schema"])
        fields["partitioning"] = fields["partitioning"] and Partitioning(
            **fields["partitioning"]
        )
        return cls(**fields)


class Table:
    """A versioned Parquet table that supports concurrent readers and a single writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        description: str = "",
        column_comments: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._description = description
        self._column_comments = column_comments or {}
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._last_commit: Commit | None = None
        self._last_scan: tuple[tuple, DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._current_number() > 0

    def commit(self) -> Commit:
        """Return the latest commit."""
        version = self._current_number()
        if not version:
            raise FileNotFoundError(f"no table has been built at {self.path}")
        if self._last_commit is None or self._last_commit.number != version:
            self._last_commit = Commit.from_json(
                self._commits.read_text(_commit_file_name(version))
            )
        return self._last_commit

    def read(
        self, window: TimeWindow | None = None, with_folder: bool = False
    ) -> DataFrame:
        """Read the table, optionally pruning and filtering to a window on its partition timestamp.

        ``with_folder`` adds the partition value as a string column, such as ``created_day``, which
        Spark can use for its own partition pruning.
        """
        commit = self.commit()
        parts = commit.parts
        partition_column = commit.partitioning.name if with_folder else None
        if window is None:
            return self._scan(commit, parts, partition_column)
        parts = commit.parts_where(
            lambda value: commit.partitioning.overlaps(value, window)
        )
        df = self._scan(commit, parts, partition_column)
        return df.filter(window.holds(commit.partitioning.column))

    def read_with_places(self, hashed: bool = True) -> DataFrame:
        """Read all rows with their ``_file`` path, or its 64-bit hash, and ``_row`` index."""
        commit = self.commit()
        df = self._scan_with_places(commit, commit.parts)
        return df.withColumn("_file", F.xxhash64("_file")) if hashed else df

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        commit = self.commit()
        return self._scan(commit, self._parts_near(commit, df))

    def arrange(self, df: DataFrame, column: str) -> DataFrame:
        """Repartition ``df`` by the table's partition spec, applied to ``column``."""
        return self._rebalanced(df, replace(self.layout.partitioning, column=column))

    def replace(self, df: DataFrame, arranged: bool = False) -> "Table":
        """Overwrite the table with ``df``.

        Set ``arranged`` to skip the shuffle when ``df`` is already clustered by partition.
        Setting it for unclustered data still writes the same rows, but produces more files.
        """
        self._publish(
            self._current_number() + 1, df, self.layout.partitioning, [], arranged
        )
        return self

    def upsert(
        self,
        df: DataFrame,
        *,
        when: MergeRule | None = None,
        scope: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> int:
        """Merge ``df`` by key and return the changed row count. See :meth:`changes` for options."""
        with Scratch(self.spark) as scratch:
            changes = self.changes(df, scratch, when=when, scope=scope, near=near)
            self.apply(changes)
            return changes.count

    def insert_new(self, df: DataFrame) -> int:
        """Insert the rows whose key isn't in the table yet, leaving existing rows unchanged."""
        return self.upsert(df, when=NEVER_REPLACE)

    def changes(
        self,
        df: DataFrame,
        scratch: Scratch,
        *,
        when: MergeRule | None = None,
        scope: DataFrame | None = None,
        near: DataFrame | None = None,
        track: Sequence[str] = (),
    ) -> ChangeSet:
        """Plan a merge of ``df`` without modifying the table.

        A full scan reads only the key and at most one comparison column. If more columns are
        needed, they are read only from files that contain a match. If the key determines the
        partition, partition pruning avoids the full scan.

        Args:
            when: The update condition for matched rows; by default, that any column differs.
            scope: Column values selecting the target rows that ``df`` replaces. Rows in scope
                whose key is missing from ``df`` are deleted; rows out of scope are ignored.
            near: Rows used for partition pruning; must cover every partition that may have a match.
            track: Columns whose previous values are retained for :meth:`ChangeSet.affected`.
        """
        df, key = scratch.save_bulk(df), self.layout.key
        if not self.exists():
            return plan_insert_only(df, key)
        commit = self.commit()
        partitioning = commit.partitioning
        lookup_keys_df = df.selectExpr(*key) if scope is None else scope
        if partitioning is not None and partitioning.column in lookup_keys_df.columns:
            near = near or lookup_keys_df
        rule = when or replace_if_changed(*df.columns)
        required_columns = {
            *rule.reads,
            *track,
            *(set(commit.schema.names) - set(df.columns)),
        }
        if near is not None:
            parts = self._parts_near(commit, near)
        elif scope is None and len(required_columns - set(key)) <= 1:
            parts = commit.parts
        else:
            parts = self._files_holding(lookup_keys_df)
        changes = plan_upsert(
            self._scan_with_places(commit, parts),
            df,
            scratch,
            key=key,
            rule=rule,
            scope=scope,
            track=track,
        )
        return replace(changes, base_commit=commit.number)

    def revisions(
        self, transform: Callable[[DataFrame], DataFrame], scratch: Scratch
    ) -> ChangeSet:
        """Plan an update derived from the table's own rows, which needs no key join.

        ``transform`` receives all rows with their location columns. It must return only the updated
        rows, once each, with their key and location unchanged.
        """
        base_version = self.commit().number
        updated_df = scratch.save_bulk(transform(self.read_with_places(hashed=False)))
        changes = plan_insert_only(
            updated_df.drop(*ROW_LOCATION_COLUMNS), self.layout.key
        )
        return replace(changes, outdated=updated_df, base_commit=base_version)

    def preview(self, changes: ChangeSet, near: DataFrame | None = None) -> DataFrame:
        """Preview the table with ``changes`` applied, reading only ``near``'s partitions if set."""
        if not self.exists():
            return changes.written
        return changes.applied_to(
            self.read() if near is None else self.read_partitions_of(near)
        )

    def apply(self, changes: ChangeSet) -> None:
        """Commit the changes, failing if another job has committed since they were planned.

        Files with many deleted rows are rewritten by copying their live rows without a shuffle.
        Fragmented partitions are fully compacted.
        """
        if self._current_number() != changes.base_commit:
            raise FileExistsError(
                f"{self.path} was written by another job; merge again"
            )
        if not changes.base_commit:
            self._publish(1, changes.written, self.layout.partitioning, kept=[])
            return
        commit = self.commit()
        version = changes.base_commit + 1
        if not (
            changes.count or set(changes.written.columns) - set(commit.schema.names)
        ):
            return
        fragmented = commit.fragmented_partitions()
        deletes_df = self._lost_places(commit, changes)
        files_to_rewrite, deferred_files = self._sort_out(deletes_df, fragmented)
        retained_parts = self._parts_without(
            commit.parts_where(lambda value: value not in fragmented), files_to_rewrite
        )
        for df in self._survivors(deletes_df, files_to_rewrite):
            retained_parts += self._write(
                df, commit.partitioning, version, rebalance=False
            )
        deletes_dir = (
            self._retire(self._in_files(deletes_df, deferred_files), version)
            if deferred_files
            else None
        )
        compaction_df = self._scan(commit, commit.parts_where(fragmented.__contains__))
        df = (changes if fragmented else replace(changes, outdated=None)).applied_to(
            compaction_df
        )
        arranged = changes.arranged and not fragmented
        self._publish(
            version, df, commit.partitioning, retained_parts, arranged, deletes_dir
        )

    def superseded_files(self) -> list[str]:
        """List files only older commits reference, which can be vacuumed once no job reads them."""
        commits = [
            Commit.from_json(self._commits.read_text(name))
            for name in self._commits.names()
        ]
        old_dirs = {
            part.partition("/")[0] for commit in commits[:-1] for part in commit.parts
        }
        old_dirs |= {commit.retired for commit in commits[:-1]}
        existing_dirs = old_dirs.intersection(Folder(self.spark, self.path).names())
        paths = [f"{self.path}/{name}" for name in existing_dirs]
        if not paths:
            return []
        reader = self.spark.read.schema(commits[-1].schema).option(
            "recursiveFileLookup", "true"
        )
        current_df = self._files(commits[-1].schema, commits[-1].parts)
        return sorted(
            set(reader.parquet(*paths).inputFiles()) - set(current_df.inputFiles())
        )

    def _parts_near(self, commit: Commit, df: DataFrame) -> list[str]:
        if commit.partitioning is None:
            return list(commit.parts)
        partition_values = set(
            df.selectExpr(f"collect_set({commit.partitioning.sql})").first()[0]
        )
        return commit.parts_where(partition_values.__contains__)

    def _files_holding(self, lookup_keys_df: DataFrame) -> list[str]:
        """Find files containing the lookup keys by hash. A collision only reads an extra file."""
        commit = self.commit()
        cast_columns = (
            F.col(name).try_cast(commit.schema[name].dataType)
            for name in lookup_keys_df.columns
        )
        key_hash = F.xxhash64(*cast_columns).alias("_hash")
        target_keys_df = self._scan_with_places(commit, commit.parts).select(
            key_hash, "_file"
        )
        with eager_shuffle_cleanup(self.spark):
            files = (
                with_keys(target_keys_df, lookup_keys_df.select(key_hash))
                .select("_file")
                .distinct()
                .collect()
            )
        return sorted(_to_relative_path(uri) for (uri,) in files)

    def _parts_without(self, parts: list[str], file_uris: Iterable[str]) -> list[str]:
        """Remove files from ``parts``, expanding affected directories into the remaining files."""
        removed_files = set(map(_to_relative_path, file_uris))
        affected_dirs = set(map(dirname, removed_files)).intersection(parts)
        files = map(
            _to_relative_path,
            self._files(self.commit().schema, sorted(affected_dirs)).inputFiles(),
        )
        return [
            part
            for part in [*parts, *files]
            if part not in removed_files and part not in affected_dirs
        ]

    def _retired(self, commit: Commit) -> DataFrame:
        return self.spark.read.schema(_ROW_LOCATION_SCHEMA).parquet(
            f"{self.path}/{commit.retired}"
        )

    def _retire(self, deletes_df: DataFrame, version: int) -> str:
        deletes_dir = f"retired-{version:08d}-{uuid4().hex[:8]}"
        with eager_shuffle_cleanup(deletes_df.sparkSession):
            deletes_df.hint("rebalance").write.parquet(
                f"{self.path}/{deletes_dir}", compression=COMPRESSION
            )
        return deletes_dir

    def _lost_places(self, commit: Commit, changes: ChangeSet) -> DataFrame:
        """Return the existing position deletes plus those introduced by ``changes``."""
        deletes_df = (
            self._retired(commit)
            if commit.retired
            else create_literal_df(self.spark, [], _ROW_LOCATION_SCHEMA)
        )
        if changes.outdated is None:
            return deletes_df
        return deletes_df.union(
            changes.outdated.selectExpr(f"'/load=' || {_RELATIVE_PATH_EXPR}", "_row")
        )

    def _sort_out(
        self, deletes_df: DataFrame, compacted_partitions: set[str]
    ) -> tuple[dict[str, int], list[str]]:
        """Return the files to rewrite, with delete counts, and those deferred to merge-on-read.

        The deletes of all deferred files must together fit in a broadcast.
        """
        delete_stats = (
            deletes_df.groupBy("_file").agg(F.count("*"), F.max("_row")).collect()
        )
        files_to_rewrite = {}
        deferred_files = []
        broadcast_budget = max_broadcast_rows(self.spark)
        for file, delete_count, max_row_index in sorted(
            delete_stats, key=lambda row: (row[1], row[0])
        ):
            if _parse_partition_value(_to_relative_path(file)) in compacted_partitions:
                continue
            if delete_count <= min(
                broadcast_budget, MAX_DELETED_ROW_FRACTION * max_row_index
            ):
                deferred_files.append(file)
                broadcast_budget -= delete_count
            else:
                files_to_rewrite[file] = delete_count
        return files_to_rewrite, deferred_files

    def _in_files(self, locations_df: DataFrame, files: Sequence[str]) -> DataFrame:
        files_df = create_literal_df(self.spark, zip(files), "_file string")
        return locations_df.join(F.broadcast(files_df), "_file")

    def _survivors(
        self, deletes_df: DataFrame, files_to_rewrite: Mapping[str, int]
    ) -> Iterator[DataFrame]:
        """Yield the files' live rows, in batches of about :data:`ROWS_PER_REWRITE` deletes."""
        batches: dict[int, list[str]] = {}
        cumulative_deletes = 0
        for file in sorted(
            files_to_rewrite,
            key=lambda file: _parse_partition_value(_to_relative_path(file)),
        ):
            batches.setdefault(cumulative_deletes // ROWS_PER_REWRITE, []).append(file)
            cumulative_deletes += files_to_rewrite[file]
        for batch in batches.values():
            batch_df = self._files(
                self.commit().schema, [*map(_to_relative_path, batch)]
            )
            yield _drop_rows_by_location(
                batch_df, self._in_files(deletes_df, batch)
            ).drop(*ROW_LOCATION_COLUMNS)

    def _current_number(self) -> int:
        if self._last_commit is None:
            versions = (
                int(name.removesuffix(".json")) for name in self._commits.names()
            )
            return max(versions, default=0)
        # Probe forward from the cached commit so long-running jobs don't list the whole commit log.
        version = self._last_commit.number
        while self._commits.has(_commit_file_name(version + 1)):
            version += 1
        return version

    def _scan(
        self, commit: Commit, parts: Sequence[str], partition_column: str | None = None
    ) -> DataFrame:
        return self._scan_with_places(commit, parts, partition_column).drop(
            *ROW_LOCATION_COLUMNS
        )

    def _scan_with_places(
        self, commit: Commit, parts: Sequence[str], partition_column: str | None = None
    ) -> DataFrame:
        df = self._files(commit.schema, parts, partition_column)
        return (
            _drop_rows_by_location(df, self._retired(commit))
            if parts and commit.retired
            else df
        )

    def _files(
        self,
        schema: StructType,
        parts: Sequence[str],
        partition_column: str | None = None,
    ) -> DataFrame:
        """Read ``parts`` with row location columns, without applying position deletes."""
        if partition_column:
            schema = StructType([*schema, StructField(partition_column, StringType())])
        if not parts:
            empty_df = self.spark.range(1).filter("false").select().to(schema)
            return empty_df.selectExpr("*", "'' AS _file", "0L AS _row")
        if self._last_scan is None or self._last_scan[0] != (schema, parts):
            reader = self.spark.read.schema(schema)
            if partition_column:
                reader = reader.option("basePath", self.path)
            # Cap listing parallelism; Spark would otherwise start one task per directory.
            parallelism = self.spark.sparkContext.defaultParallelism
            with overriding(self.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
                df = reader.parquet(*(f"{self.path}/{part}" for part in parts))
            location_exprs = (
                "_metadata.file_path AS _file",
                "_metadata.row_index AS _row",
            )
            columns = schema.names if partition_column else ["*"]
            self._last_scan = (schema, parts), df.select(
                *columns, *map(F.expr, location_exprs)
            )
        return self._last_scan[1]

    def _publish(
        self,
        version: int,
        df: DataFrame,
        partitioning: Partitioning | None,
        kept: Sequence[str],
        arranged: bool = False,
        deletes_dir: str | None = None,
    ) -> None:
        with scaled_shuffle_partitions(df):
            new_parts = self._write(df, partitioning, version, rebalance=not arranged)
        schema = StructType([self._documented(field) for field in df.schema])
        parts = [*kept, *new_parts]
        commit = Commit(
            version, self._description, schema, partitioning, parts, deletes_dir
        )
        self._commits.create(_commit_file_name(version), commit.to_json().encode())
        self._last_commit = commit

    def _write(
        self,
        df: DataFrame,
        partitioning: Partitioning | None,
        version: int,
        rebalance: bool,
    ) -> list[str]:
        load_dir = f"load={version:08d}-{uuid4().hex[:8]}"
        path = f"{self.path}/{load_dir}"
        sort_columns = self.layout.cluster_by or self.layout.key
        if partitioning is None:
            with eager_shuffle_cleanup(df.sparkSession):
                df.sortWithinPartitions(*sort_columns).write.parquet(
                    path, compression=COMPRESSION
                )
            return [load_dir]
        if rebalance:
            df = self._rebalanced(df, partitioning)
        df = df.withColumn(partitioning.name, F.expr(partitioning.sql))
        write_conf = _WIDE_WRITE_CONF if rebalance else _PREPARTITIONED_WRITE_CONF
        with overriding(df.sparkSession, write_conf), eager_shuffle_cleanup(
            df.sparkSession
        ):
            sorted_df = df.sortWithinPartitions(partitioning.name, *sort_columns)
            sorted_df.write.partitionBy(partitioning.name).parquet(
                path, compression=COMPRESSION
            )
        return [f"{load_dir}/{name}" for name in Folder(self.spark, path).names()]

    def _rebalanced(self, df: DataFrame, partitioning: Partitioning) -> DataFrame:
        """Rebalance so small partitions get one file and skewed ones are split across tasks."""
        num_partitions = max(get_shuffle_partitions(self.spark), _MIN_WRITE_PARTITIONS)
        with_partition_df = df.withColumn(partitioning.name, F.expr(partitioning.sql))
        return with_partition_df.hint(
            "rebalance", num_partitions, partitioning.name
        ).drop(partitioning.name)

    def _documented(self, field: StructField) -> StructField:
        comment = self._column_comments.get(field.name)
        metadata = {"comment": comment} if comment else {}
        return StructField(field.name, field.dataType, metadata=metadata)

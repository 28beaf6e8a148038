"""Tests for table storage: upserts, partitioning, schema evolution and failure recovery."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from roamledger.functions.times import TimeWindow
from roamledger.operators.reshape import create_literal_df
from roamledger.session import overriding
from roamledger.storage.files import Folder
from roamledger.storage.layout import Layout, Partitioning
from roamledger.storage.merge import DuplicateKeyError, replace_if_greater
from roamledger.storage.scratch import Scratch, get_checkpoint_dir
from roamledger.storage.table import Table
from tests.compare import values
from tests.shop import at

JAN_1 = at("2025-01-01 10:00")
JAN_2 = at("2025-01-02")
FEB_1 = at("2025-02-01")
EXISTING_ROWS = [
    ("b", JAN_1, 1),
    ("a", JAN_1, None),
    ("c", JAN_2, 1),
    ("d", None, 1),
    (None, FEB_1, 1),
]
DAILY_LAYOUT = Layout(("id",), Partitioning("created_at"))


@pytest.fixture
def rows(spark):
    schema = "id string, created_at timestamp_ntz, version int"
    return lambda *records: create_literal_df(spark, records, schema)


@pytest.fixture
def table(spark, tmp_path, rows):
    new_table = Table(
        spark, tmp_path / "things", DAILY_LAYOUT, "Things.", {"id": "The id."}
    )
    return new_table.replace(rows(*EXISTING_ROWS))


def get_partition_days(files):
    return sorted(Path(file).parent.name.removeprefix("created_day=") for file in files)


def test_table_is_partitioned_by_day_and_sorted_by_key(table):
    days = get_partition_days(table.read().inputFiles())
    assert days == ["2025-01-01", "2025-01-02", "2025-02-01", "unknown"]
    (file,) = Path(table.path).glob("*/created_day=2025-01-01/*.parquet")
    assert pq.read_table(file)["id"].to_pylist() == ["a", "b"]


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    created_at_expr = (
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id < 100)) AS created_at"
    )
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        table.replace(
            spark.range(50_000, numPartitions=8).selectExpr(
                "md5(string(id)) AS id", created_at_expr
            )
        )
    days = get_partition_days(table.read().inputFiles())
    assert days.count("2025-01-01") >= 4
    assert days.count("2025-01-02") == 1


def test_table_and_column_descriptions_are_persisted(spark, table):
    reopened_table = Table(spark, table.path, DAILY_LAYOUT)
    assert reopened_table.commit().description == "Things."
    assert reopened_table.read().schema["id"].metadata == {"comment": "The id."}


def test_upsert_preserves_unmatched_rows_and_writes_only_changed_partitions(
    table, rows
):
    files_before = set(table.read().inputFiles())
    assert table.upsert(rows(("a", JAN_1, 2), ("c", JAN_2, 1), ("e", FEB_1, 1))) == 2
    files_after = set(table.read().inputFiles())
    assert get_partition_days(files_before - files_after) == ["2025-01-01"]
    assert set(get_partition_days(files_after - files_before)) == {
        "2025-01-01",
        "2025-02-01",
    }
    assert values(table.read(), "id") == [(None,), *zip("abcde")]
    assert values(table.read().filter("version != 1")) == [("a", JAN_1, 2)]


def test_upsert_rewrites_only_files_with_replaced_rows(spark, table, rows, monkeypatch):
    monkeypatch.setattr("roamledger.storage.table.ROWS_PER_REWRITE", 1)
    with overriding(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        table.replace(rows(*((key, JAN_1, 1) for key in "abcdef")))
    files_before = set(table.read().inputFiles())
    table.upsert(rows(("a", JAN_2, 2), ("f", JAN_1, 2)))
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert values(spark.read.parquet(unchanged_file), "id") == [("c",), ("d",)]
    assert files_before.intersection(table.superseded_files()) == files_before - {
        unchanged_file
    }
    table.upsert(rows(("c", JAN_1, 2)))
    assert values(table.read(), "id", "version") == list(
        zip("abcdef", [2, 1, 2, 1, 1, 2])
    )
    assert (
        table.read(with_folder=True).filter("created_day = '2025-01-01'").count() == 5
    )


def test_upsert_moves_rows_between_partitions_and_drops_empty_partitions(table, rows):
    table.upsert(rows(("c", None, 2), ("d", JAN_1, 2), (None, JAN_1, 2)))
    assert get_partition_days(table.read().inputFiles()) == [
        "2025-01-01",
        "2025-01-01",
        "unknown",
    ]
    assert values(table.read(), "id") == [(None,), ("a",), ("b",), ("c",), ("d",)]


def test_noop_upsert_creates_no_commit(table, rows):
    assert table.upsert(rows()) == table.upsert(rows(*EXISTING_ROWS)) == 0
    assert table.commit().number == 1


def test_conditional_upsert_treats_null_as_lowest_value(table, rows):
    updates_df = rows(("a", JAN_1, 0), ("b", FEB_1, None), ("c", JAN_1, 1))
    table.upsert(updates_df, when=replace_if_greater("version"))
    actual = values(table.read().filter("id < 'd'"))
    assert actual == [("a", JAN_1, 0), ("b", JAN_1, 1), ("c", JAN_2, 1)]


def test_insert_new_does_not_rewrite_files(table, rows):
    files_before = set(table.read().inputFiles())
    assert table.insert_new(rows(("a", JAN_1, 9), ("e", JAN_1, 9))) == 1
    assert files_before < set(table.read().inputFiles())
    assert values(table.read().filter("version = 9"), "id") == [("e",)]


def test_upsert_deletes_in_scope_rows_missing_from_source(table, rows):
    scope_df = rows(("a", JAN_1, 0), ("d", None, 0)).select("created_at")
    assert table.upsert(rows(("b", JAN_1, 1)), scope=scope_df) == 2
    assert values(table.read(), "id") == [(None,), ("b",), ("c",)]


def test_schema_evolution_appends_new_columns_and_preserves_missing_columns(
    table, rows
):
    updates_df = rows(("b", JAN_1, 7), ("e", JAN_1, 8)).withColumnRenamed(
        "version", "size"
    )
    table.upsert(updates_df)
    assert table.read().columns == ["id", "created_at", "version", "size"]
    actual = values(
        table.read().filter("id IN ('b', 'c', 'e')"), "id", "version", "size"
    )
    assert actual == [("b", 1, 7), ("c", 1, None), ("e", None, 8)]


def test_empty_upsert_adds_new_column(table, rows):
    files_before = set(table.read().inputFiles())
    table.upsert(rows().selectExpr("*", "0 AS size"))
    assert values(table.read(), "size") == [(None,)] * len(EXISTING_ROWS)
    assert set(table.read().inputFiles()) == files_before


def test_upsert_rejects_type_changes_and_duplicate_keys(table, rows):
    with pytest.raises(TypeError, match="version is stored as int"):
        table.upsert(
            rows().selectExpr("id", "created_at", "string(version) AS version")
        )
    with pytest.raises(DuplicateKeyError):
        table.upsert(rows((None, JAN_1, 2), (None, JAN_2, 3)))
    assert table.commit().number == 1


def test_failure_before_commit_leaves_table_unchanged(spark, table, rows, monkeypatch):
    def fail_commit(*_):
        raise OSError("made-up failure")

    rows_before = values(table.read())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create", fail_commit)
        table.upsert(rows(("a", JAN_2, 2)))
    reopened_table = Table(spark, table.path, DAILY_LAYOUT)
    assert values(reopened_table.read()) == rows_before
    assert reopened_table.upsert(rows(("a", JAN_2, 2))) == 1
    assert table.read().count() == len(EXISTING_ROWS)


def test_concurrent_write_rejects_stale_commit(spark, table, rows):
    with Scratch(spark) as scratch:
        stale_changes = table.changes(rows(("e", JAN_1, 1)), scratch)
        Table(spark, table.path, DAILY_LAYOUT).upsert(rows(("e", JAN_2, 2)))
        with pytest.raises(FileExistsError, match="another job"):
            table.apply(stale_changes)
    assert values(table.read().filter("id = 'e'")) == [("e", JAN_2, 2)]


def test_repeated_appends_to_partition_trigger_compaction(table, rows, monkeypatch):
    monkeypatch.setattr("roamledger.storage.table.MAX_FOLDERS_PER_PARTITION", 3)
    for key in "xyz":
        table.insert_new(rows((key, JAN_1, 1)))
    assert get_partition_days(table.read().inputFiles()).count("2025-01-01") == 1
    assert table.read().count() == len(EXISTING_ROWS) + 3


def test_many_files_from_single_write_do_not_trigger_compaction(spark, table, rows):
    with overriding(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        table.replace(rows(*((str(n), JAN_1, 1) for n in range(40))))
    files_before = set(table.read().inputFiles())
    for key in "12":
        table.upsert(rows((key, JAN_1, 2)))
    assert len(files_before - set(table.read().inputFiles())) == 2


def test_earlier_snapshot_remains_readable_after_replace(table, rows):
    snapshot_df = table.read()
    assert table.replace(rows()).read().schema == snapshot_df.schema
    assert table.read().isEmpty()
    assert snapshot_df.count() == len(EXISTING_ROWS)
    assert len(table.superseded_files()) == 4


def test_upsert_preserves_existing_partitioning(spark, table, rows):
    monthly_table = Table(
        spark, table.path, Layout(("id",), Partitioning("created_at", "month"))
    )
    monthly_table.upsert(rows(("c", JAN_2, 2)))
    assert monthly_table.commit().partitioning.by == "day"
    assert monthly_table.read().count() == len(EXISTING_ROWS)


def test_read_with_time_window_prunes_partitions(table):
    result_df = table.read(TimeWindow(date(2025, 1, 2), date(2025, 2, 1)))
    assert get_partition_days(result_df.inputFiles()) == ["2025-01-02"]
    overnight_window = TimeWindow(at("2025-01-01 11:00"), at("2025-01-02 01:00"))
    assert values(table.read(overnight_window), "id") == [("c",)]
    assert table.read(TimeWindow(date(2030, 1, 1), date(2030, 2, 1))).isEmpty()


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "absent", DAILY_LAYOUT).read()


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    assert str(checkpoint_dir) == spark.conf.get("spark.checkpoint.dir")
    paths_before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        saved_df = scratch.save(spark.range(3))
        assert scratch.save(saved_df) is saved_df
        assert all(str(checkpoint_dir) in file for file in saved_df.inputFiles())
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

"""Tests that merges with too many keys to broadcast avoid shuffling or rewriting unmatched rows."""

import pytest

from roamledger.models.orders import orders_of
from roamledger.operators.joins import with_keys, without_keys
from roamledger.operators.ranking import count_rows_and_keys
from roamledger.operators.reshape import create_literal_df
from roamledger.session import BROADCAST_LIMIT_BYTES, overriding
from roamledger.storage.layout import Layout, Partitioning
from roamledger.storage.table import Table
from tests.compare import assert_same_rows
from tests.work import find_plan_nodes, recorded_plans

NUM_STORED_ROWS = 100_000


@pytest.fixture(autouse=True)
def few_broadcasts(spark):
    limits = {BROADCAST_LIMIT_BYTES: 4000, "spark.sql.autoBroadcastJoinThreshold": -1}
    with overriding(spark, limits):
        yield


@pytest.fixture
def stored(spark):
    id_exprs = "md5(string(id)) AS order_id", "sha1(string(nullif(id, 0))) AS user_id"
    return spark.range(NUM_STORED_ROWS).selectExpr(*id_exprs, "id", "0 AS version")


def get_shuffle_write_bytes(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize(
    "match, wanted",
    [
        (with_keys, "id % 100 = 0"),
        (orders_of, "id % 100 = 0"),
        (without_keys, "id % 100 != 0"),
    ],
)
def test_unmatched_rows_are_not_shuffled(spark, stored, match, wanted):
    bytes_before = get_shuffle_write_bytes(spark)
    actual = match(stored, stored.filter("id % 100 = 0").select("user_id")).toArrow()
    assert get_shuffle_write_bytes(spark) - bytes_before < 10 * NUM_STORED_ROWS
    assert actual.sort_by("id") == stored.filter(wanted).toArrow()


def test_join_keys_match_across_data_types(spark, stored):
    assert (
        with_keys(stored, spark.range(2000).selectExpr("int(id) AS id")).count() == 2000
    )


def test_upsert_does_not_shuffle_any_full_column(spark, stored, tmp_path):
    table = Table(spark, tmp_path, Layout(("order_id",), Partitioning("id", "bucket")))
    table.replace(stored.filter("id > 100"))
    expected = stored.selectExpr(
        "* EXCEPT (version)", "int(id % 100 = 0 OR id < 100) AS version"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert table.upsert(expected.filter("version = 1")) == 1099
    assert get_shuffle_write_bytes(spark) - bytes_before < 10 * NUM_STORED_ROWS
    assert table.read().count() == NUM_STORED_ROWS
    assert_same_rows(table.read().filter("version = 1"), expected.filter("version = 1"))


def test_shuffle_partitions_scale_with_input_size(spark, stored, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "roamledger.session._INPUT_BYTES_PER_PARTITION", 8 * NUM_STORED_ROWS // 500
    )
    with recorded_plans(spark) as plans:
        Table(spark, tmp_path, Layout(("user_id",))).replace(
            stored.groupBy("user_id").count()
        )
    (shuffle,) = find_plan_nodes(plans, "Exchange")
    assert ", 500)" in shuffle["simpleString"]


def test_distinct_key_count_handles_hash_collisions(spark):
    df = create_literal_df(spark, [("x", None), (None, "x")], "a string, b string")
    assert df.selectExpr("xxhash64(a, b)").distinct().count() == 1
    assert count_rows_and_keys(df, ["a", "b"]) == (2, 2)
    assert count_rows_and_keys(df.union(df), ["a", "b"]) == (4, 2)


def test_files_are_rewritten_only_past_deleted_row_threshold(spark, stored, tmp_path):
    layout = Layout(("order_id",), Partitioning("id", "bucket"))
    table = Table(spark, tmp_path / "two words", layout).replace(stored)
    initial_snapshot = table.read()
    for version in (1, 2):
        updates_df = stored.selectExpr("* EXCEPT (version)", f"{version} AS version")
        assert table.upsert(updates_df.filter("id < 100")) == 100
        assert set(initial_snapshot.inputFiles()) <= set(table.read().inputFiles())

    (tmp_path / "link").symlink_to(table.path)
    reader = Table(spark, tmp_path / "link", layout)
    agg_exprs = "count(*)", "sum(version)"
    assert reader.read(with_folder=True).selectExpr(*agg_exprs).first() == (
        NUM_STORED_ROWS,
        200,
    )
    assert (
        table.upsert(
            updates_df.limit(0), scope=stored.filter("id = 500").select("order_id")
        )
        == 1
    )
    assert table.upsert(updates_df.filter("id < 400")) == 300
    assert (
        0 < len(set(initial_snapshot.inputFiles()) & set(table.read().inputFiles())) < 8
    )
    assert reader.read().selectExpr(*agg_exprs).first() == (NUM_STORED_ROWS - 1, 800)
    assert not set(table.superseded_files()) & set(table.read().inputFiles())
    assert initial_snapshot.selectExpr(*agg_exprs).first() == (NUM_STORED_ROWS, 0)

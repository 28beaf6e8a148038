"""Tests for skew handling: windows and joins stay exact when a hot key is split across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from roamledger.operators.joins import (
    estimate_size_bytes,
    is_broadcastable,
    join_dimension,
    with_keys,
    without_keys,
)
from roamledger.operators.ranking import latest_by_key
from roamledger.operators.reshape import create_literal_df
from roamledger.operators.sequence import (
    count_preceding,
    next_value,
    previous_value,
    min_value,
    with_window_columns,
)
from roamledger.operators.skew import SLICE_COLUMN, find_hot_keys
from roamledger.session import BROADCAST_LIMIT_BYTES, overriding
from roamledger.storage.scratch import materialize
from tests.compare import get_physical_plan, values

ORDER_BY = ["moment", "id"]
WINDOW_COLUMNS = {
    "earlier": count_preceding(),
    "earlier_odd": count_preceding("value % 2 = 1"),
    "before": previous_value("value"),
    "next_large": next_value("value", where="value > 97"),
    "least": min_value("value"),
}


@pytest.fixture(scope="module")
def events():
    """Generate events with two hot keys (one of them null) and mostly tied or null timestamps."""
    rng = random.Random(3)
    return [
        (
            event_id,
            rng.choice(["hot", None, str(rng.randint(1, 200))]),
            rng.choice([None, 5, 5, rng.randint(1, 9)]),
            rng.choice([None, rng.randint(1, 100)]),
        )
        for event_id in range(1500)
    ]


@pytest.fixture
def rows(spark, events):
    return create_literal_df(spark, events, "id int, key string, moment int, value int")


def brute_force_window_columns(events):
    for key in {event[1] for event in events}:
        history = sorted(
            (e for e in events if e[1] == key), key=lambda e: (e[2] or 0, e[0])
        )
        for index, event in enumerate(history):
            preceding = [e[3] for e in history[:index] if e[3]]
            following_large = [e[3] for e in history[index + 1 :] if e[3] and e[3] > 97]
            minimum = min((e[3] for e in history if e[3]), default=None)
            odd_count = sum(value % 2 for value in preceding)
            yield event[0], index, odd_count, next(reversed(preceding), None), next(
                iter(following_large), None
            ), minimum


def largest_task_share(spark, df):
    """Return the largest fraction of the hot key's rows produced by a single task."""
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        tagged_rows = df.withColumn("task", F.spark_partition_id()).collect()
    partition_ids = [row.task for row in tagged_rows if row.key == "hot"]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_window_columns_without_slicing(rows, events):
    result_df = with_window_columns(rows, "key", ORDER_BY, WINDOW_COLUMNS)
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert values(result_df, "id", *WINDOW_COLUMNS) == sorted(
        brute_force_window_columns(events)
    )


def test_window_columns_across_slices(spark, rows, events, as_if_huge):
    with overriding(spark, {"spark.sql.shuffle.partitions": 32}):
        result_df = with_window_columns(
            rows.repartition("key"), "key", ORDER_BY, WINDOW_COLUMNS
        )
        assert result_df.columns == [*rows.columns, *WINDOW_COLUMNS]
        assert values(result_df, "id", *WINDOW_COLUMNS) == sorted(
            brute_force_window_columns(events)
        )
        assert largest_task_share(spark, result_df) < 0.25


def test_inaccurate_skew_estimate_does_not_change_results(rows, events, as_if_huge):
    skew_proxy_df = rows.selectExpr(
        "IF(id % 2 = 0, '7', 'hot') AS key", "id % 9 AS moment", "id"
    )
    result_df = with_window_columns(
        rows, "key", ORDER_BY, WINDOW_COLUMNS, skew_proxy_df
    )
    assert values(result_df, "id", *WINDOW_COLUMNS) == sorted(
        brute_force_window_columns(events)
    )


def test_slices_preserve_sort_order_and_split_timestamp_ties(rows, as_if_huge):
    sliced_df = find_hot_keys(rows, "key", ORDER_BY).slice(rows)
    hot_key_rows = values(sliced_df.filter("key IS NULL"), *ORDER_BY, SLICE_COLUMN)
    assert [row[2] for row in hot_key_rows] == sorted(row[2] for row in hot_key_rows)
    assert len({row[2] for row in hot_key_rows if row[0] == 5}) > 1
    assert values(sliced_df.filter("key != 'hot'").select(SLICE_COLUMN).distinct()) == [
        (0,)
    ]


def test_plan_stays_small_with_thousands_of_slices(spark, as_if_huge):
    df = spark.range(200_000).selectExpr("id", "0 AS key", "-id AS moment")
    with overriding(spark, {"spark.sql.shuffle.partitions": 2000}):
        numbered_df = with_window_columns(
            df, "key", ORDER_BY, {"earlier": count_preceding()}
        )
        joined_df = join_dimension(
            numbered_df, spark.sql("SELECT 0 AS key"), "key", spread_by="id", outline=df
        )
    assert get_physical_plan(joined_df).count("_cuts") < 200
    assert joined_df.filter("earlier = 199999 - id").count() == 200_000


def test_hot_key_detection_ignores_uniform_keys_and_exact_duplicates(spark, as_if_huge):
    df = spark.range(3000).selectExpr("least(id, 2000) AS key", "0 AS moment")
    assert find_hot_keys(df, "key", ["moment"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, rows, as_if_huge, how, nulls_match):
    dimension_rows = [("hot", 10), ("hot", 60), (None, 30), ("7", 0), ("unused", 0)]
    dimension_df = create_literal_df(spark, dimension_rows, "key string, floor int")
    options = {"how": how, "where": "value > floor", "nulls_match": nulls_match}
    salted_df = join_dimension(rows, dimension_df, "key", spread_by="id", **options)
    condition = F.expr(f"key {'<=>' if nulls_match else '='} other AND value > floor")
    unsalted_df = rows.join(
        dimension_df.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    assert values(salted_df) == values(unsalted_df)


def test_salted_join_distributes_hot_key_across_tasks(spark, rows, as_if_huge):
    dimension_df = rows.groupBy("key").count()
    with overriding(spark, {"spark.sql.shuffle.partitions": 32}):
        assert (
            largest_task_share(
                spark, join_dimension(rows, dimension_df, "key", spread_by="id")
            )
            < 0.25
        )


def test_broadcasts_only_small_dimensions(spark, rows):
    def get_join_plan(num_rows):
        dimension_df = spark.range(num_rows).selectExpr(
            "string(id) AS key", "id AS label"
        )
        return get_physical_plan(
            join_dimension(rows, dimension_df, "key", spread_by="id")
        )

    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "BroadcastHashJoin" in get_join_plan(100)
        assert "Broadcast" not in get_join_plan(10**9)


def test_highly_compressed_table_with_many_rows_is_not_broadcastable(spark):
    with overriding(spark, {BROADCAST_LIMIT_BYTES: 2**14}):
        df = materialize(spark.range(10**6, numPartitions=1).selectExpr("0 AS key"))
        assert estimate_size_bytes(df) < 2**14
        assert not is_broadcastable(df)


def test_highly_compressed_table_with_long_values_is_not_broadcastable(spark):
    with overriding(spark, {BROADCAST_LIMIT_BYTES: 2**16}):
        df = materialize(
            spark.range(100, numPartitions=1).selectExpr("repeat('x', 2000) AS key")
        )
        assert estimate_size_bytes(df) < 2**16
        assert not is_broadcastable(df)


def test_key_matching_is_null_safe(spark):
    df = create_literal_df(
        spark, [("a", 1), ("a", None), (None, None)], "x string, y int"
    )
    keys_df = create_literal_df(spark, [("a", None), ("a", None)], "x string, y int")
    assert values(with_keys(df, keys_df)) == [("a", None)]
    assert values(without_keys(df, keys_df)) == [(None, None), ("a", 1)]


def test_latest_by_key_reduces_rows_before_shuffle(rows, events):
    latest_df = latest_by_key(rows, ["key"], ORDER_BY)
    assert "Partial" in get_physical_plan(latest_df).split("Exchange")[1]
    expected = max(
        (e for e in events if e[1] == "hot"), key=lambda e: (e[2] or 0, e[0])
    )
    assert values(latest_df.filter("key = 'hot'")) == [expected]

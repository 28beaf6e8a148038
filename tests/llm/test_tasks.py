"""Tests for running functions on executors."""

import os

import pytest

from roamledger.llm.tasks import run_in_single_task


def test_single_task_receives_all_rows_in_worker_process(spark):
    df = spark.range(25_000, numPartitions=5)
    worker_pid, ids = run_in_single_task(
        df, lambda table: (os.getpid(), table["id"].to_pylist())
    )
    assert worker_pid != os.getpid()
    assert sorted(ids) == list(range(25_000))


@pytest.mark.parametrize("condition", ["false", "id < 0"])
def test_single_task_preserves_columns_for_empty_input(spark, condition):
    empty_df = spark.range(10).filter(condition)
    assert run_in_single_task(empty_df, lambda table: table.to_pydict()) == {"id": []}

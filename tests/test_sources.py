"""Tests for reading the raw tables and the country file."""

import random
from datetime import date

import pytest

from roamledger.functions.times import TimeWindow
from roamledger.sources.raw import MissingColumnError, Sources
from tests.compare import values
from tests.shop import make_status_change, source, write_source


def test_missing_source_column_raises(spark, tmp_path):
    spark.sql("SELECT 'EUR' AS currency").write.parquet(
        f"{tmp_path}/raw_exchange_rates.parquet"
    )
    with pytest.raises(MissingColumnError, match="usd_rate"):
        Sources(spark, tmp_path)["raw_exchange_rates"]


def test_in_window_prunes_daily_source_partitions(spark, tmp_path):
    log = [make_status_change(day, created=f"2025-01-0{day} 12:00") for day in "123"]
    files = [
        tmp_path / f"raw_orders.parquet/updated_day=2025-01-0{day}/a.parquet"
        for day in "123"
    ]
    for file, row in zip(files, log):
        file.parent.mkdir(parents=True)
        write_source(file, "raw_orders", [row])
    window = TimeWindow.day_before(date(2025, 1, 3))
    partitioned_sources = Sources(spark, tmp_path)
    result_df = partitioned_sources.in_window("raw_orders", "updated_at", window)
    # Corrupt the files outside the window so the scan fails unless they are pruned.
    for file in files[::2]:
        file.write_bytes(b"not Parquet")
    assert values(result_df, "order_id") == [("2",)]
    assert (
        result_df.columns == partitioned_sources["raw_orders"].columns == list(log[0])
    )
    unpartitioned_sources = Sources(spark, raw_orders=source(spark, "raw_orders", log))
    assert values(
        unpartitioned_sources.in_window("raw_orders", "updated_at", window)
    ) == values(result_df)

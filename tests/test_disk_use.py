"""Tests for disk usage: output compression and shuffle file cleanup."""

import time
from pathlib import Path

import pyarrow.parquet as pq
from roamledger.storage.layout import Layout, Partitioning
from roamledger.storage.scratch import materialize
from roamledger.storage.table import Table
from tests.compare import values


def list_shuffle_files(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = (
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    )
    return {
        file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*.data")
    }


def test_write_uses_zstd_and_cleans_up_shuffle_files(spark, tmp_path):
    existing_files = list_shuffle_files(spark)
    df = materialize(spark.range(100).repartition("id"))
    table = Table(
        spark, tmp_path, Layout(("id",), Partitioning("id", "bucket"))
    ).replace(df)
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    footers = map(pq.read_metadata, Path(table.path).glob("*/*/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}

"""Shared fixtures: a Spark session, the sample tables and a small edge-case dataset."""

import os
from pathlib import Path

import pytest

from roamledger.plans.lineage import Project
from roamledger.plans.warehouse import Warehouse
from roamledger.session import (
    BROADCAST_LIMIT_BYTES,
    MIN_SLICE_ROWS,
    get_session,
    overriding,
)
from roamledger.sources.raw import Sources
from tests.shop import write_edge_case_dataset

UNLOGGED_EVENTS = ",".join(
    f"SparkListener{event}"
    for event in (
        "JobStart",
        "StageSubmitted",
        "StageCompleted",
        "TaskStart",
        "TaskEnd",
    )
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Tests read executed query plans from the event log.
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": UNLOGGED_EVENTS,
            "spark.sql.ui.explainMode": "simple",
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def project(spark, shop_dir, warehouse):
    return Project(Sources(spark, shop_dir), warehouse)


@pytest.fixture
def as_if_huge(spark):
    """Force large-input code paths on small data: disable broadcasts and split hot keys."""
    limits = {BROADCAST_LIMIT_BYTES: 0, MIN_SLICE_ROWS: 1}
    with overriding(spark, limits | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield

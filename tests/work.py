"""Helpers for capturing and inspecting the physical plans Spark executes."""

import json
from contextlib import contextmanager
from pathlib import Path

from roamledger.session import overriding


@contextmanager
def recorded_plans(spark):
    """Yield a list that is filled on exit with the final plan tree of each query run in the block."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    (event_log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def flush_and_get_log_size():
        spark.range(1).collect()
        listener_bus.waitUntilEmpty()
        return event_log_path.stat().st_size

    start_offset, plans = flush_and_get_log_size(), []
    with overriding(spark, {"spark.sql.maxMetadataStringLength": 100_000}):
        yield plans
    num_bytes = flush_and_get_log_size() - start_offset
    with event_log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        lines = log_file.read(num_bytes).split(b"\n")[:-1]
    plan_events = (
        json.loads(line)
        for line in lines
        if line.startswith(b'{"Event') and b'"sparkPlanInfo"' in line
    )
    plans += {
        event["executionId"]: event["sparkPlanInfo"] for event in plan_events
    }.values()


def find_plan_nodes(plans, prefix=""):
    """Recursively yield the plan nodes whose name starts with ``prefix``."""
    for plan in plans:
        if plan["nodeName"].startswith(prefix):
            yield plan
        yield from find_plan_nodes(plan["children"], prefix)


def find_scans(plans, path_fragment):
    """Return (location, read schema) strings for Parquet scans whose location contains ``path_fragment``."""
    scan_metadata = (
        node["metadata"] for node in find_plan_nodes(plans, "Scan parquet")
    )
    return [
        (scan["Location"], scan["ReadSchema"])
        for scan in scan_metadata
        if path_fragment in scan["Location"]
    ]

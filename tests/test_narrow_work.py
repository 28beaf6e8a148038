"""Tests that job reads, shuffles and writes scale with changed data rather than table size."""

from datetime import date
from pathlib import Path

import pytest

from roamledger.functions.times import TimeWindow
from roamledger.models.live import LiveModels
from roamledger.plans.refresh import refresh
from roamledger.quality import queries as quality
from roamledger.reports import queries as reports
from tests.compare import assert_same_rows, run_sql, values
from tests.shop import make_status_change, user
from tests.work import find_plan_nodes, recorded_plans, find_scans

JANUARY = TimeWindow(date(2025, 1, 1), date(2025, 2, 1))
ONE_DAY = TimeWindow.day_before(date(2025, 2, 2))
STATUS_LOG = [
    make_status_change("early", created="2025-01-05"),
    make_status_change("fails", created="2025-01-06"),
    make_status_change("neighbour", created="2025-01-06", user_id="2"),
    make_status_change("later", created="2025-01-07"),
    make_status_change("elsewhere", created="2025-01-08", user_id="2"),
    make_status_change("fails", "failed", "2025-01-06", updated="2025-02-01"),
]
USERS = [user("1", "2024-01-01"), user("2", "2024-02-01")]


def get_scanned_partitions(df):
    return sorted(
        {Path(file).parent.name.partition("=")[2] for file in df.inputFiles()}
    )


def test_log_is_deduplicated_and_sampled_once_under_customer_skew(
    spark, shop_dir, as_if_huge
):
    with recorded_plans(spark) as plans:
        live = LiveModels.at(spark, shop_dir)
        assert_same_rows(live.orders_mart, run_sql(shop_dir, "orders_mart"))
    shuffles = [node["simpleString"] for node in find_plan_nodes(plans, "Exchange")]
    assert sum("hashpartitioning(order_id" in shuffle for shuffle in shuffles) == 1
    assert len(find_scans(plans, "raw_orders")) == len(
        ("count", "sample", "deduplication")
    )


@pytest.mark.parametrize(
    "query, unread",
    [
        (reports.purchase_frequency, "raw_exchange_rates"),
        (reports.second_purchase_survival, "raw_exchange_rates"),
        (quality.data_tests_report, "country_names"),
    ],
)
def test_query_does_not_scan_unused_tables(spark, shop_dir, query, unread):
    with recorded_plans(spark) as plans:
        query(spark, shop_dir).collect()
    assert find_scans(plans, "raw_orders") and not find_scans(plans, unread)

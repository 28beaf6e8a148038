"""Tests for the CLI, using a shared warehouse created by its build command."""

import shlex

import pytest

from roamledger.cli import main
from roamledger.plans.build import publish_views
from roamledger.plans.lineage import Project
from roamledger.plans.warehouse import Warehouse
from roamledger.reports.stored import REPORTS, run_report
from roamledger.sources.raw import Sources
from tests.compare import assert_same_rows, run_sql, values
from tests.shop import make_status_change, write_source


@pytest.fixture(scope="module")
def built(spark, shop_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("built"))
    assert main(["--sources", shop_dir, "--warehouse", root, "build"], spark) == 0
    return Project(Sources(spark, shop_dir), Warehouse(spark, root))


@pytest.fixture
def run(spark, shop_dir, built):
    def run_command(command, root=built.warehouse.root):
        return main(
            ["--sources", shop_dir, "--warehouse", root, *shlex.split(command)], spark
        )

    return run_command


def test_build_produces_data_dictionary_test_outcomes_and_documented_views(
    spark, built
):
    dictionary_df = built.warehouse.read("dictionary")
    assert dictionary_df.select("model").distinct().count() == 11
    assert dictionary_df.filter("column_description IS NULL").isEmpty()
    assert built.warehouse.read("test_outcomes").count() == 48
    publish_views(built)
    for view in ("staging_stg_users", "marts_orders_mart"):
        assert all(row.comment for row in spark.sql(f"DESCRIBE {view}").collect())


@pytest.mark.parametrize("name", sorted(set(REPORTS) - {"order_metrics_by_dimension"}))
def test_reports_from_stored_marts_match_sql(built, shop_dir, name):
    assert_same_rows(run_report(built, name), run_sql(shop_dir, name))


def test_build_partitions_orders_and_customers_by_day(built, run, capsys):
    partition_columns = {
        "orders_numbered": "order_created_day",
        "customers_mart": "signup_day",
    }
    for name, column in partition_columns.items():
        assert all(f"/{column}=" in file for file in built[name].inputFiles())
    assert run("sql 'SELECT max(signup_day) FROM marts_customers_mart'") == 0
    assert "signup_day" in capsys.readouterr().out


def test_exit_code_reports_errors(run):
    assert run("test --select stg_users raw_users") == 0
    assert run("test --select stg_orders --offenders") == 1
    assert run("freshness --at 2026-01-02") == 0
    assert run("freshness --at 2026-02-01") == 1
    assert run("refresh --select orders_mart") == run("metrics orders_mart profit") == 2
    assert run("metrics orders_mart --by order_status__month") == 2


def test_results_are_printed_or_written_to_parquet(spark, run, tmp_path, capsys):
    assert run("report purchase_frequency") == run("audience 2026-01-01") == 0
    assert "1 (one-time)" in capsys.readouterr().out
    metrics_args = (
        "customers_mart total_customers --by platform --filter platform in ios web"
    )
    assert (
        run(
            f"--output {tmp_path}/answer metrics {metrics_args} --filter total_orders >= 0"
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/answer"), "platform") == [
        ("ios",),
        ("web",),
    ]


def test_subsequent_runs_use_loaded_country_file(run, warehouse, tmp_path):
    (tmp_path / "countries.csv").write_text("country_code,country_name\nZZ,Zenda\n")
    assert run(f"load-countries {tmp_path}/countries.csv", warehouse.root) == 0
    selection = "--select orders_enriched --with-upstream"
    assert (
        run(f"refresh --window 2025-01-01 2025-02-01 {selection}", warehouse.root) == 0
    )
    country_names_df = (
        warehouse.read("orders_enriched").select("order_card_country_name").distinct()
    )
    assert values(country_names_df) == [(None,), ("Zenda",)]
    assert not warehouse.table("orders_numbered").exists()
    assert run("build", warehouse.root) == 0
    assert values(warehouse.read("country_names")) == [("ZZ", "Zenda")]


def test_daily_commands_run_in_sequence(spark, run, warehouse, shop_dir):
    for command in (
        "run-day 2026-01-01",
        "backfill --window 2026-01-01 2026-01-02",
        "reprice",
    ):
        assert run(command, warehouse.root) == 0
    assert_same_rows(
        warehouse.read("orders_numbered"), run_sql(shop_dir, "orders_mart")
    )
    assert run("snapshot users --at 2026-01-02", warehouse.root) == 0
    assert (
        warehouse.read("users_snapshot").count()
        == Sources(spark, shop_dir)["raw_users"].count()
    )


def test_stream_ingests_available_files_from_landing_directory(
    run, warehouse, tmp_path
):
    (tmp_path / "raw_orders").mkdir()
    write_source(
        tmp_path / "raw_orders/1.parquet",
        "raw_orders",
        [make_status_change("a"), make_status_change("a")],
    )
    assert run(f"stream status_changes --landing {tmp_path}", warehouse.root) == 0
    assert values(warehouse.read("status_changes"), "order_id") == [("a",)]

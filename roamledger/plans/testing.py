"""Run the declared data tests and store their results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from roamledger.operators.reshape import create_literal_df
from roamledger.plans.warehouse import Warehouse
from roamledger.quality.checks import list_failures, run_checks
from roamledger.quality.declared import get_checks
from roamledger.storage.scratch import Scratch


def record_test_outcomes(
    warehouse: Warehouse, models: Mapping[str, DataFrame], *model_names: str
) -> DataFrame:
    """Test the named models (default: all) and store the outcomes. Failures don't stop the run."""
    with Scratch(warehouse.spark) as scratch:
        outcomes_df = run_checks(models, get_checks(*model_names), scratch)
        return _store_results(warehouse, "test_outcomes", outcomes_df, model_names)


def record_test_failures(
    warehouse: Warehouse, models: Mapping[str, DataFrame], *model_names: str
) -> DataFrame:
    """Test the named models (default: all) and store every failing value or identifier."""
    return _store_results(
        warehouse,
        "test_offenders",
        list_failures(models, get_checks(*model_names)),
        model_names,
    )


def _store_results(
    warehouse: Warehouse, table_name: str, results_df: DataFrame, model_names: tuple
) -> DataFrame:
    if not model_names:
        return warehouse.store(table_name, results_df)
    tested_models_df = create_literal_df(
        warehouse.spark, [(model,) for model in model_names], "model string"
    )
    warehouse.table(table_name).upsert(results_df, scope=tested_models_df)
    stored_df = warehouse.read(table_name)
    return stored_df.filter(stored_df["model"].isin(*model_names))

"""Full warehouse build, including data tests."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from roamledger.models.descriptions import COLUMN_DESCRIPTIONS
from roamledger.operators.ranking import count_rows_and_keys
from roamledger.operators.reshape import create_literal_df
from roamledger.plans.catalog import RELATIONS
from roamledger.plans.lineage import MODELS, STORED_MODELS, Project
from roamledger.plans.loading import build_model
from roamledger.plans.published import publish_marts
from roamledger.plans.snapshots import keep_rates
from roamledger.plans.testing import record_test_outcomes
from roamledger.quality.checks import get_identity_column


def build_warehouse(project: Project, run_at: datetime | None = None) -> DataFrame:
    """Build every layer from the sources and return counts read back from the published relations.

    Data test results are recorded but do not fail the build; see :mod:`roamledger.plans.gates` for
    the blocking variant. An existing ``country_names`` table is not overwritten.
    """
    warehouse = project.warehouse
    if not warehouse.table("country_names").exists():
        warehouse.table("country_names").replace(project.sources["country_names"])
    keep_rates(project, run_at or datetime.now(timezone.utc))
    for name in STORED_MODELS:
        build_model(project, name)

    publish_marts(warehouse)
    published = publish_views(project)
    warehouse.table("dictionary").replace(_build_data_dictionary(project, published))
    record_test_outcomes(warehouse, project)
    report = [
        (
            name,
            RELATIONS[name].layer,
            RELATIONS[name].layout is not None,
            *_count_rows_and_non_null_keys(df),
        )
        for name, df in published.items()
    ]
    schema = "model string, layer string, is_stored boolean, row_count bigint, distinct_keys bigint"
    return create_literal_df(project.spark, report, schema)


def publish_views(project: Project) -> dict[str, DataFrame]:
    """Register the relations of a built warehouse as temporary views named ``<layer>_<model>``.

    A view of a stored table is a snapshot as of this call. Readers that need to see every refresh
    should use :class:`~roamledger.plans.published.MartReader`.
    """
    published = {
        name: project.warehouse.read(name)
        for name in ("country_names", "rates_snapshot")
    }
    published |= {name: project[name] for name in MODELS}
    for name, df in published.items():
        if RELATIONS[name].layer == "staging":
            for column in df.columns:
                df = df.withMetadata(column, {"comment": COLUMN_DESCRIPTIONS[column]})
        df.createOrReplaceTempView(f"{RELATIONS[name].layer}_{name}")
    return published


def _count_rows_and_non_null_keys(df: DataFrame) -> tuple[int, int]:
    key = get_identity_column(df)
    return df.count(), count_rows_and_keys(df.filter(f"{key} IS NOT NULL"), [key])[1]


def _build_data_dictionary(
    project: Project, published: dict[str, DataFrame]
) -> DataFrame:
    entries = [
        (
            name,
            RELATIONS[name].description,
            position,
            column,
            dtype,
            COLUMN_DESCRIPTIONS.get(column),
        )
        for name, df in published.items()
        for position, (column, dtype) in enumerate(df.dtypes, start=1)
    ]
    schema = """model string, model_description string, position int, column_name string,
                column_type string, column_description string"""
    return create_literal_df(project.spark, entries, schema)

"""Full refresh of a stored model, with at most one shuffle of its wide rows.

All order tables are partitioned by creation day. The first one clusters the orders by day, and the
downstream tables preserve the layout of their input table.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from roamledger.models.orders import latest_status
from roamledger.operators.joins import is_broadcastable
from roamledger.plans.lineage import MODELS, Project
from roamledger.session import (
    SHUFFLE_PARTITION_KEYS,
    overriding,
    wide_row_tuning,
    choose_shuffle_partitions,
)
from roamledger.storage.scratch import Scratch
from roamledger.storage.table import COPY_WRITE_CONF


def build_model(project: Project, name: str, **inputs: DataFrame) -> None:
    """Rebuild a model and overwrite its table. For ``inputs``, see :meth:`Project.derive`."""
    with wide_row_tuning(project.spark):
        _build(project, name, inputs)


def _build(project: Project, name: str, inputs: dict[str, DataFrame]) -> None:
    table = project.warehouse.table(name)
    source_name = MODELS[name].inputs[0]
    if name == "orders_latest_status":
        status_log_df = (
            inputs[source_name] if source_name in inputs else project[source_name]
        )
        with Scratch(project.spark) as scratch:
            table.replace(
                latest_status(status_log_df, scratch, table.arrange), arranged=True
            )
    elif name in ("orders_enriched", "orders_numbered") and not inputs:
        preserves_layout = name == "orders_numbered" or has_broadcastable_lookups(
            project
        )
        source_df = project.warehouse.table(source_name).read_with_places()
        if not preserves_layout or (
            name == "orders_enriched" and is_broadcastable(project["stg_users"])
        ):
            table.replace(
                project.derive(name, **{source_name: source_df}), preserves_layout
            )
        else:
            with _stage_bucketed_by_file(source_df) as bucketed_df:
                table.replace(
                    project.derive(name, **{source_name: bucketed_df}), preserves_layout
                )
    else:
        table.replace(project.derive(name, **inputs))


@contextmanager
def _stage_bucketed_by_file(stored: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary copy of ``stored``, bucketed by ``_file``, to join new columns back to.

    The Parquet copy is much smaller than the shuffle data for the same rows.
    """
    spark = stored.sparkSession
    # Use twice the usual partition count, because files are distributed unevenly across buckets.
    num_buckets = choose_shuffle_partitions(stored, margin=2)
    with Scratch(spark) as scratch:
        with overriding(spark, COPY_WRITE_CONF):
            bucketed_df = scratch.save_bucketed(stored, "_file", num_buckets)
        # The other side of the join must have as many partitions as there are buckets.
        with overriding(spark, dict.fromkeys(SHUFFLE_PARTITION_KEYS, num_buckets)):
            yield bucketed_df


def has_broadcastable_lookups(project: Project) -> bool:
    """Return whether rates and countries can be broadcast, so joining them shuffles no orders."""
    return is_broadcastable(project.rates) and is_broadcastable(
        project["country_names"]
    )

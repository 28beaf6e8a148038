"""Incremental renumbering of customers' orders that avoids rewriting unchanged orders."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.models.orders import SEQUENCE_COLUMNS, number_orders, orders_mart
from roamledger.operators.joins import is_broadcastable, prefilter_by_keys, without_keys
from roamledger.storage.merge import row_hash_expr
from roamledger.storage.scratch import Scratch
from roamledger.storage.table import Table


def renumber_orders(
    numbered_table: Table,
    history_df: DataFrame,
    merged_df: DataFrame,
    read_enriched: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Return the rows to upsert into ``numbered_table``: merged orders and renumbered orders.

    Args:
        history_df: All orders of the affected customers, projected to the history columns.
        read_enriched: Returns the full enriched rows for a materialized subset of the history.
            The result may include extra rows.
    """
    numbered_df = scratch.save_bulk(number_orders(history_df))
    key_and_hash = "order_id", f"{row_hash_expr(numbered_df.columns)} AS state"
    stored_df = numbered_table.read_partitions_of(numbered_df).selectExpr(*key_and_hash)
    unmerged_df = without_keys(
        prefilter_by_keys(stored_df, numbered_df.selectExpr(*key_and_hash)),
        merged_df.select("order_id"),
    )
    expected_df = numbered_df.selectExpr(
        *key_and_hash, "order_created_at", *SEQUENCE_COLUMNS
    )
    changed_df = expected_df.join(unmerged_df, ["order_id", "state"], "left_anti").drop(
        "state"
    )
    changed_df = scratch.save_bulk(changed_df)
    orders_df = read_enriched(changed_df)
    sequence_df = changed_df.select("order_id", *SEQUENCE_COLUMNS)
    if is_broadcastable(sequence_df):
        sequence_df = F.broadcast(sequence_df)
    else:
        orders_df = prefilter_by_keys(orders_df, changed_df.select("order_id"))
    return orders_mart(orders_df.join(sequence_df, "order_id"))

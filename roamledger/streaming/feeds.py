"""Append-only feeds that store each event exactly once, even after a late redelivery.

Each table is partitioned by a timestamp in its key, so a batch is deduplicated against only the
partitions for its own dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.times import hours_between
from roamledger.models.history import convert_to_usd
from roamledger.models.staging import distinct_status_changes, stage_orders, stage_users
from roamledger.operators.joins import join_dimension
from roamledger.plans.warehouse import Warehouse
from roamledger.storage.scratch import Scratch
from roamledger.storage.table import Table
from roamledger.streaming.job import StreamJob

CONVERSION_DAYS = 7


def land_status_changes(warehouse: Warehouse, raw_orders: DataFrame) -> StreamJob:
    """Clean, deduplicate and append incoming status changes."""

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.table("status_changes").insert_new(distinct_status_changes(batch_df))

    return StreamJob(warehouse, "status_changes", raw_orders, process_batch)


def publish_refunds(warehouse: Warehouse, raw_orders: DataFrame) -> StreamJob:
    """Publish refunds, converted to USD using the stored exchange rate as of the refund time."""
    refunds = (
        stage_orders(raw_orders)
        .filter("is_refunded")
        .selectExpr(
            "order_id", "updated_at AS refunded_at", "user_id", "currency", "amount"
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        converted = convert_to_usd(
            batch_df.distinct(), warehouse.read("rates_snapshot"), "refunded_at"
        )
        feed = converted.selectExpr(
            *batch_df.columns, "usd_rate", "amount_usd AS refund_usd"
        )
        warehouse.table("refunds").insert_new(feed)

    return StreamJob(warehouse, "refunds", refunds, process_batch)


def match_signup_payments(
    warehouse: Warehouse, raw_users: DataFrame, raw_orders: DataFrame
) -> StreamJob:
    """Join signups to payments completed within the conversion window, in either arrival order.

    Both streams are persisted on arrival, and each batch is joined to the other stream's table.
    """
    signups = warehouse.table("signups")
    payments = warehouse.table("completed_payments")
    signup_events = stage_users(raw_users).selectExpr(
        "user_id", "created_at AS signup_at", "acquisition_channel"
    )
    payment_events = (
        stage_orders(raw_orders)
        .filter("is_completed AND user_id IS NOT NULL")
        .selectExpr("order_id", "updated_at AS completed_at", "user_id")
    )

    def process_batch(batch_df: DataFrame) -> None:
        with Scratch(warehouse.spark) as scratch:
            events = scratch.save(batch_df.distinct())
            new_signups = events.filter("signup_at IS NOT NULL").select(
                *signup_events.columns
            )
            new_payments = events.filter("completed_at IS NOT NULL").select(
                *payment_events.columns
            )
            signups.insert_new(new_signups)
            payments.insert_new(new_payments)

            earlier_signups = _read_nearby_partitions(
                signups, new_payments, "completed_at", -CONVERSION_DAYS
            )
            later_payments = _read_nearby_partitions(
                payments, new_signups, "signup_at", CONVERSION_DAYS
            )
            conversions = find_conversions(new_payments, earlier_signups).union(
                find_conversions(later_payments, new_signups)
            )
            warehouse.table("signup_conversions").insert_new(conversions.distinct())

    events = signup_events.unionByName(payment_events, allowMissingColumns=True)
    return StreamJob(warehouse, "signup_conversions", events, process_batch)


def find_conversions(payments: DataFrame, signups: DataFrame) -> DataFrame:
    """Return the payments completed within :data:`CONVERSION_DAYS` of the user's signup."""
    in_window = f"""completed_at >= signup_at
                AND completed_at < signup_at + INTERVAL {CONVERSION_DAYS} DAYS"""
    matched = join_dimension(
        payments, signups, "user_id", spread_by="order_id", how="inner", where=in_window
    )
    return matched.withColumn(
        "hours_after_signup", hours_between("signup_at", "completed_at")
    )


def _read_nearby_partitions(
    table: Table, events: DataFrame, time_column: str, offset_days: int
) -> DataFrame:
    """Read the partitions from each event's date to ``offset_days`` later (earlier if negative)."""
    dates = F.expr(
        f"explode(sequence(date({time_column}), date({time_column}) + {offset_days}))"
    )
    return table.read_partitions_of(
        events.select(dates.alias(table.layout.partitioning.column))
    )

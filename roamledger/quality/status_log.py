"""Data quality audits of each order's history in the status log."""

from pyspark.sql import DataFrame

from roamledger.functions.columns import aliased_columns
from roamledger.functions.times import hours_between
from roamledger.operators.graph import connected_components
from roamledger.operators.groups import count_co_members, find_shared_memberships
from roamledger.operators.joins import join_dimension
from roamledger.operators.reshape import unpivot_expressions
from roamledger.operators.sequence import previous_value, with_window_columns
from roamledger.storage.scratch import materialize

# Fields that should be constant across all log rows of an order.
IMMUTABLE_FIELDS = (
    "user_id",
    "created_at",
    "amount",
    "currency",
    "esim_package",
    "payment_method",
    "card_country",
    "destination_country",
)


def find_field_conflicts(staged: DataFrame) -> DataFrame:
    """Find each order's immutable fields that have multiple values, counting null as a value.

    Conflicts are rare, so the affected orders are identified first and only those are unpivoted.
    """
    fields_struct = f"struct({', '.join(IMMUTABLE_FIELDS)})"
    conflicting_ids = materialize(
        staged.selectExpr("order_id", f"{fields_struct} AS fields")
        .groupBy("order_id")
        .agg(*aliased_columns(differs="min(fields) != max(fields)"))
        .filter("differs")
        .select("order_id")
    )
    changes = join_dimension(
        staged, conflicting_ids, "order_id", spread_by="updated_at", how="left_semi"
    )
    string_casts = {name: f"string({name})" for name in IMMUTABLE_FIELDS}
    return (
        unpivot_expressions(changes.distinct(), string_casts, "field_name", "value")
        .groupBy("order_id", "field_name")
        .agg(
            *aliased_columns(
                distinct_values="count(DISTINCT struct(value))",
                status_changes="count(*)",
            )
        )
        .filter("distinct_values > 1")
    )


def summarize_transitions(staged: DataFrame) -> DataFrame:
    """Summarize the frequency and duration of each order status transition.

    A late transition occurs after the order's creation date, so it updates an older partition.
    """
    changes = staged.select("order_id", "updated_at", "created_at", "status").distinct()
    lag_columns = {"before": previous_value("struct(status, updated_at)")}
    return (
        with_window_columns(
            changes, "order_id", ["updated_at"], lag_columns, outline=staged
        )
        .filter("before IS NOT NULL")
        .withColumn("hours", hours_between("before.updated_at", "updated_at"))
        .groupBy(*aliased_columns(from_status="before.status", to_status="status"))
        .agg(
            *aliased_columns(
                transitions="count(*)",
                orders="count(DISTINCT order_id)",
                avg_hours="avg(hours)",
                max_hours="max(hours)",
                late_transitions="count_if(date(updated_at) > date(created_at))",
            )
        )
    )


def find_linked_account_groups(staged: DataFrame) -> DataFrame:
    """Group accounts that share an order, directly or transitively, into connected components."""
    owners = find_shared_memberships(staged, group="order_id", member="user_id")
    # Linking each owner to the order's minimum user ID connects them all with one edge per owner.
    edges = owners.selectExpr("member AS a", "least_member AS b")
    groups = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = groups.groupBy("group_id").agg(
        *aliased_columns(group_size="count(*)")
    )
    link_counts = count_co_members(owners).toDF("user_id", "direct_links")
    return join_dimension(groups, group_sizes, "group_id", spread_by="user_id").join(
        link_counts, "user_id"
    )

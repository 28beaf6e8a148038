"""Catalog of the warehouse's relations, with the layer, description and storage layout of each."""

from dataclasses import dataclass

from roamledger.models.staging import STATUS_CHANGE_KEY
from roamledger.storage.layout import Layout, Partitioning


@dataclass(frozen=True)
class Relation:
    """A published table, or a view if ``layout`` is ``None``."""

    layer: str
    description: str
    layout: Layout | None = None


_ORDER, _USER = ("order_id",), ("user_id",)
_TEST_KEY = ("model", "column_name", "test")
_BY_ORDER_DAY = Partitioning("order_created_at")
_BY_USER_HASH = Partitioning("user_id", "bucket")
# Open versions share the null-date partition. Closed versions are appended and never rewritten.
_BY_CLOSING_DAY = Partitioning("valid_to")
_STATUS_CHANGES_LAYOUT = Layout(STATUS_CHANGE_KEY, Partitioning("updated_at"))

RELATIONS = {
    "country_names": Relation(
        "raw", "The name of each country code.", Layout(("country_code",))
    ),
    "rates_snapshot": Relation(
        "snapshots",
        "Every version of each currency's rate, with the time in which it held.",
        Layout(("currency", "valid_from")),
    ),
    "users_snapshot": Relation(
        "snapshots",
        "Every version of each user's signup attributes, with the time in which it held.",
        Layout(("user_id", "valid_from"), _BY_CLOSING_DAY),
    ),
    "stg_orders": Relation(
        "staging", "The order status log, cleaned and typed row by row."
    ),
    "stg_users": Relation("staging", "The registered users, cleaned and typed."),
    "stg_exchange_rates": Relation("staging", "The current rates as exact decimals."),
    "orders_latest_status": Relation(
        "intermediate",
        "Each order as its most recent status change left it.",
        Layout(_ORDER, Partitioning("created_at"), _ORDER + _USER),
    ),
    "orders_enriched": Relation(
        "intermediate",
        "Each order with its buyer's signup, country names and its amount in US dollars.",
        Layout(_ORDER, _BY_ORDER_DAY, _ORDER + _USER),
    ),
    "orders_numbered": Relation(
        "intermediate",
        "Each order with its place among its customer's attempts and purchases.",
        Layout(_ORDER, _BY_ORDER_DAY),
    ),
    "customer_order_totals": Relation(
        "intermediate",
        "Counts, revenue and milestones of everyone who has ordered.",
        Layout(_USER, _BY_USER_HASH),
    ),
    "orders_mart": Relation(
        "marts", "All orders of every status, for dashboards and analysts."
    ),
    "customers_mart": Relation(
        "marts",
        "All registered users with their order totals, cohort and repeat flags.",
        Layout(_USER, Partitioning("signup_at")),
    ),
    "daily_revenue": Relation(
        "marts",
        "Orders by status, revenue and refunds per order day.",
        Layout(("order_date",)),
    ),
    "customer_sketches": Relation(
        "marts",
        "A mergeable sketch of the customers of each month and destination.",
        Layout(("order_month", "destination_country")),
    ),
    "destination_suggestions": Relation(
        "marts",
        "The destinations to offer each customer next.",
        Layout(("user_id", "suggestion_rank")),
    ),
    "status_changes": Relation(
        "streams", "Every status change that has arrived, once.", _STATUS_CHANGES_LAYOUT
    ),
    "refunds": Relation(
        "streams",
        "Every refund, in US dollars at the rate of its time.",
        Layout(("order_id", "refunded_at"), Partitioning("refunded_at")),
    ),
    "order_outcomes": Relation(
        "streams",
        "The day, latest status and value of every order that has arrived.",
        Layout(_ORDER, Partitioning("order_date")),
    ),
    "payment_outcomes": Relation(
        "streams",
        "The method and outcome of every dated status change.",
        _STATUS_CHANGES_LAYOUT,
    ),
    "payment_failure_windows": Relation(
        "streams",
        "Each payment method's share of failures in sliding windows.",
        Layout(
            ("window_start", "payment_method"), Partitioning("window_start", "month")
        ),
    ),
    "checkout_attempts": Relation(
        "streams",
        "Every attempt of a user to place an order, and whether it ever failed.",
        Layout(("user_id", "created_at", "order_id"), Partitioning("created_at")),
    ),
    "checkout_sessions": Relation(
        "streams",
        "Runs of a user's attempts without a long pause.",
        Layout(("user_id", "session_start"), Partitioning("session_end")),
    ),
    "signups": Relation(
        "streams",
        "Every dated signup that has arrived.",
        Layout(("user_id", "signup_at"), Partitioning("signup_at")),
    ),
    "completed_payments": Relation(
        "streams",
        "Every dated completion of a user's order that has arrived.",
        Layout(("order_id", "completed_at"), Partitioning("completed_at"), _USER),
    ),
    "signup_conversions": Relation(
        "streams",
        "Payments completed in a user's first days.",
        Layout(("order_id", "completed_at"), Partitioning("completed_at")),
    ),
    "accepted_orders": Relation(
        "raw",
        "The distinct raw status changes that passed screening.",
        _STATUS_CHANGES_LAYOUT,
    ),
    "quarantined_orders": Relation(
        "audit",
        "Status changes that would fail a blocking test, with raw values and reasons.",
        Layout(STATUS_CHANGE_KEY),
    ),
    "rejected_country_lines": Relation(
        "audit", "The malformed lines of the last country file.", Layout(("line_no",))
    ),
    "test_outcomes": Relation(
        "audit", "The latest outcome of each data test.", Layout(_TEST_KEY)
    ),
    "test_offenders": Relation(
        "audit",
        "What failed each data test, in one folder for each model.",
        Layout((*_TEST_KEY, "offender"), Partitioning("model", "value")),
    ),
    "dictionary": Relation(
        "audit",
        "The description of every published model and column.",
        Layout(("model", "position")),
    ),
}

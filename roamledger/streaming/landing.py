"""Registry of streaming jobs that ingest new files from a landing directory."""

from roamledger.plans.lineage import Project
from roamledger.sources.raw import stream_source
from roamledger.streaming import checkout, feeds, marts
from roamledger.streaming.job import StreamJob

# Jobs are keyed by target table. These need the project's users, rates or countries.
_MODEL_JOBS = {
    "orders_latest_status": marts.keep_latest_status,
    "orders_numbered": marts.keep_orders_mart,
    "customers_mart": marts.keep_customers_mart,
    "daily_revenue": marts.keep_daily_revenue,
}
# These need only the stream and the warehouse.
_EVENT_JOBS = {
    "status_changes": feeds.land_status_changes,
    "refunds": feeds.publish_refunds,
    "payment_failure_windows": checkout.watch_payment_failures,
    "checkout_sessions": checkout.keep_checkout_sessions,
}

STREAMED_TABLES = (*_MODEL_JOBS, *_EVENT_JOBS, "signup_conversions")


def create_stream_job(project: Project, table: str, landing_dir: str) -> StreamJob:
    """Create the job that maintains ``table`` from ``raw_orders`` and ``raw_users`` in ``landing_dir``."""
    orders = stream_source(project.spark, "raw_orders", f"{landing_dir}/raw_orders")
    if table == "signup_conversions":
        users = stream_source(project.spark, "raw_users", f"{landing_dir}/raw_users")
        return feeds.match_signup_payments(project.warehouse, users, orders)
    if table in _MODEL_JOBS:
        return _MODEL_JOBS[table](project, orders)
    return _EVENT_JOBS[table](project.warehouse, orders)

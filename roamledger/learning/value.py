"""Revenue forecasting for existing customers."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.money import total
from roamledger.functions.times import days_between, time_literal
from roamledger.learning.registry import TrainingResult, ModelRegistry
from roamledger.learning.training import (
    FeatureSpec,
    area_under_roc,
    build_constant_model,
)
from roamledger.models.orders import IS_PURCHASE
from roamledger.plans.warehouse import Warehouse
from roamledger.storage.scratch import materialize

HORIZON = timedelta(days=90)

VALUE_FEATURES = FeatureSpec(
    categories={},
    numbers={name: name for name in ("silent_days", "purchases", "recent_purchases")},
)

# Approximate spend over one forecast horizon if the customer stays active; never 0.
_RUN_RATE_SQL = (
    "(greatest(double(revenue), 0) / purchases + 1) * greatest(recent_purchases, 3)"
)


def build_customer_features(
    orders_df: DataFrame, users_df: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute each registered buyer's features before each cutoff and ``actual_usd`` after it."""
    before_cutoff = "days_ahead < 0"
    horizon_days = HORIZON.days
    agg_exprs = aliased_columns(
        purchases=f"count_if({before_cutoff})",
        recent_purchases=f"count_if({before_cutoff} AND days_ahead >= -{horizon_days})",
        silent_days=f"-max(IF({before_cutoff}, days_ahead, NULL))",
        revenue=total("order_amount_usd", f"order_is_completed AND {before_cutoff}"),
        actual_usd=total(
            "order_amount_usd", f"order_is_completed AND NOT {before_cutoff}"
        ),
    )
    buyers_df = (
        orders_df.filter(IS_PURCHASE)
        .withColumn(
            "cut", F.expr(f"explode(array({', '.join(map(time_literal, cutoffs))}))")
        )
        .withColumn("days_ahead", days_between("cut", "order_created_at"))
        .filter(f"days_ahead < {horizon_days}")
        .groupBy("user_id", "cut")
        .agg(*agg_exprs)
        .filter("purchases > 0")
        .join(users_df.select("user_id"), "user_id")
        .withColumn("run_rate", F.expr(_RUN_RATE_SQL))
    )
    return VALUE_FEATURES.added_to(
        buyers_df, "user_id", "cut", "actual_usd", "run_rate"
    )


def forecast_customer_value(
    warehouse: Warehouse, orders_df: DataFrame, users_df: DataFrame, cutoff: date
) -> TrainingResult:
    """Return each buyer's predicted and actual revenue over the horizon after ``cutoff``.

    A regression tree is trained on the horizon before the cutoff to predict spend as a fraction of
    the customer's run rate. Predicting a ratio rather than an amount lets one model cover both
    tourists and resellers. No data after the cutoff is used for training. If there are no earlier
    buyers to train on, the forecast is 0.
    """
    features_df = materialize(
        build_customer_features(orders_df, users_df, [cutoff - HORIZON, cutoff])
    )
    train_df = features_df.filter(f"cut < {time_literal(cutoff)}").select(
        "*",
        *aliased_columns(
            target="greatest(double(actual_usd), 0) / run_rate", weight="run_rate"
        ),
    )
    estimator = DecisionTreeRegressor(
        labelCol="target",
        weightCol="weight",
        maxDepth=4,
        minInstancesPerNode=50,
        seed=1,
    )
    registry = ModelRegistry(warehouse, "customer_value")
    if train_df.isEmpty():
        model = registry.store(build_constant_model("prediction", 0.0))
    else:
        model = registry.store(VALUE_FEATURES.fit(estimator, train_df))

    forecast_df = model.transform(
        features_df.filter(f"cut = {time_literal(cutoff)}")
    ).selectExpr("user_id", "actual_usd", "prediction * run_rate AS predicted_usd")
    metric_exprs = aliased_columns(
        customers="count(*)",
        actual_usd="double(sum(actual_usd))",
        predicted_usd="sum(predicted_usd)",
    )
    metrics = forecast_df.agg(*metric_exprs).first().asDict()
    metrics["area_under_roc"] = area_under_roc(
        forecast_df, "predicted_usd", "actual_usd > 0"
    )
    return registry.publish(forecast_df, metrics)

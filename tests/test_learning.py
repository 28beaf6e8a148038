"""Tests for the ML models, evaluated on held-out data."""

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from roamledger.learning import queries
from roamledger.learning.propensity import FAILURE_FEATURES, predict_payment_failure
from roamledger.learning.registry import ModelRegistry
from roamledger.learning.segments import RFM_COLUMNS, assign_segments, train_segments
from roamledger.learning.suggestions import suggest_destinations
from roamledger.learning.training import FeatureSpec, predict_probability
from roamledger.learning.value import forecast_customer_value
from roamledger.models.live import LiveModels
from tests.compare import assert_same_rows, run_sql, values
from tests.shop import make_status_change, make_sources


@pytest.fixture(scope="module")
def folder(sample_dir):
    return str(sample_dir / "sf0.01")


def area_under_roc(scores, labels):
    labels = labels.astype(bool)
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_repeat_purchase_model_generalizes_to_later_buyers(spark, folder):
    scored = queries.repeat_purchase_model(spark, folder).toPandas()
    buyers = (
        run_sql(folder, "customers_mart").to_pandas().dropna(subset="first_purchase_at")
    )
    assert sorted(scored.user_id) == sorted(buyers.user_id)
    assert (scored.label.isna() == (scored.split == "open")).all()
    test_set = scored[scored.split == "test"]
    assert area_under_roc(test_set.probability, test_set.label) >= 0.63
    assert test_set.probability.mean() == pytest.approx(test_set.label.mean(), abs=0.08)


def test_payment_failure_model_generalizes_to_later_attempts(spark, folder):
    scored = queries.payment_failure_model(spark, folder).toPandas()
    test_set = scored[scored.split == "test"]
    assert area_under_roc(test_set.probability, test_set.label) >= 0.63
    assert test_set.probability.mean() == pytest.approx(test_set.label.mean(), abs=0.04)


def test_saved_model_scores_nulls_and_unseen_values(spark, warehouse, shop_dir):
    without_history = LiveModels(
        make_sources(spark, [make_status_change("a", created="2025-12-01")])
    )
    result = predict_payment_failure(
        warehouse, without_history.orders_mart, queries.CUTOFF_DATE
    )
    registry = ModelRegistry(warehouse, "payment_failure")
    assert registry.report()["quality"] == result.quality
    assert values(result.rows, "probability") == [(0.5,)]

    history = [
        make_status_change("a"),
        make_status_change("b", "failed", payment_method="Voucher"),
    ]
    orders = LiveModels(make_sources(spark, history)).orders_mart
    predict_payment_failure(warehouse, orders, queries.CUTOFF_DATE)

    edge_cases_df = FAILURE_FEATURES.added_to(
        LiveModels.at(spark, shop_dir).orders_mart, "order_id"
    )
    assert (
        predict_probability(registry.load(), edge_cases_df)
        .toPandas()
        .probability.between(0, 1)
        .all()
    )


def test_fit_uses_only_given_training_rows(spark):
    train_df = spark.sql(
        "FROM VALUES (1D, 5D), (2D, 5D) AS rows(size, target) SELECT *"
    )
    mean_regressor = DecisionTreeRegressor(labelCol="target", maxDepth=0)
    model = FeatureSpec({}, {"size": "size"}).fit(mean_regressor, train_df)
    assert values(model.transform(train_df), "prediction") == [(5,), (5,)]


def test_forecast_approximates_total_revenue_and_ranks_returning_customers(
    spark, folder
):
    forecast = queries.customer_value_forecast(spark, folder).toPandas()
    assert (forecast.predicted_usd >= 0).all()
    assert forecast.predicted_usd.sum() == pytest.approx(
        float(forecast.actual_usd.sum()), rel=0.3
    )
    assert area_under_roc(forecast.predicted_usd, forecast.actual_usd > 0) >= 0.75


def test_forecast_has_no_data_leakage_past_cutoff(spark, warehouse, shop_dir):
    live = LiveModels.at(spark, shop_dir)
    orders = live.priced(live.orders)
    with_future, without_future = (
        forecast_customer_value(
            warehouse, df, live.stg_users, queries.CUTOFF_DATE
        ).rows.drop("actual_usd")
        for df in (orders, orders.where(f"order_created_at < '{queries.CUTOFF_DATE}'"))
    )
    assert np.isfinite(with_future.toPandas().predicted_usd).all()
    assert dict(values(with_future)) == pytest.approx(dict(values(without_future)))


def test_segments_are_compact_and_assignments_are_reproducible(
    spark, warehouse, folder
):
    customers = LiveModels.at(spark, folder).customers
    segments_df = train_segments(warehouse, customers, queries.AS_OF).rows
    assert_same_rows(assign_segments(warehouse, customers, queries.AS_OF), segments_df)

    buyers = segments_df.toPandas()
    features = np.log1p(buyers[list(RFM_COLUMNS)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(buyers)), buyers.segment].sum()
        <= 0.3 * features.size
    )


def test_suggestions_outperform_popularity_baseline(spark, warehouse, folder):
    live = LiveModels.at(spark, folder)
    result = suggest_destinations(
        warehouse, live.with_signup(live.orders), queries.CUTOFF_DATE
    )
    suggestions = result.rows.toPandas()
    assert (suggestions.groupby("user_id").destination_country.nunique() == 3).all()

    orders = run_sql(folder, "orders_mart").to_pandas()
    purchases = orders.dropna(subset="customer_purchase_number")
    trips = purchases.dropna(subset=["user_id", "order_destination_country"])
    history = trips[trips.order_created_at < str(queries.CUTOFF_DATE)]
    assert set(suggestions.user_id) == set(history.user_id)
    top_destinations = history.order_destination_country.value_counts().index[:3]
    labeled = suggestions.dropna(subset="next_destination")
    hit_rate = 3 * (labeled.destination_country == labeled.next_destination).mean()
    assert hit_rate >= 2 * labeled.next_destination.isin(top_destinations).mean()
    assert result.quality["hit_rate"] == pytest.approx(hit_rate)


def test_suggests_only_destinations_seen_before_cutoff(spark, warehouse):
    status_log = [
        make_status_change("a", destination_country="AA"),
        make_status_change("b", destination_country="BB", user_id="404"),
        make_status_change("c", created="2025-10-01", destination_country="CC"),
    ]
    live = LiveModels(make_sources(spark, status_log))
    suggestions = suggest_destinations(
        warehouse, live.orders_mart, queries.CUTOFF_DATE
    ).rows
    assert values(
        suggestions, "user_id", "destination_country", "next_destination"
    ) == [
        ("1", "AA", "CC"),
        ("1", "BB", "CC"),
        ("404", "AA", None),
        ("404", "BB", None),
    ]

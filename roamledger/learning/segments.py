"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.times import days_between, time_literal
from roamledger.learning.registry import TrainingResult, ModelRegistry
from roamledger.learning.training import log1p_sql
from roamledger.plans.warehouse import Warehouse
from roamledger.storage.scratch import materialize

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "total_purchases", "total_revenue_usd")

_MODEL_NAME = "customer_segments"


def train_segments(
    warehouse: Warehouse, customers_df: DataFrame, as_of: date
) -> TrainingResult:
    """Cluster buyers with k-means on standardized, log-scaled RFM features and save the model."""
    buyers_df = materialize(_buyers(customers_df, as_of))
    n_buyers = buyers_df.count()
    if not n_buyers:
        return TrainingResult(
            buyers_df.withColumn("segment", F.expr("0L")), {"customers": 0}
        )
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    model = Pipeline(
        stages=[scaler, KMeans(k=NUM_SEGMENTS, seed=1, maxIter=50, tol=5e-3)]
    ).fit(_add_rfm_vector(buyers_df))
    unexplained_variance = model.stages[-1].summary.trainingCost / (
        len(RFM_COLUMNS) * n_buyers
    )
    registry = ModelRegistry(warehouse, _MODEL_NAME)
    segments_df = _predict_segments(registry.store(model), buyers_df)
    return registry.publish(
        segments_df,
        {"customers": n_buyers, "unexplained_variance": unexplained_variance},
    )


def assign_segments(
    warehouse: Warehouse, customers_df: DataFrame, as_of: date
) -> DataFrame:
    """Assign buyers to segments using the saved model, without retraining."""
    return _predict_segments(
        ModelRegistry(warehouse, _MODEL_NAME).load(), _buyers(customers_df, as_of)
    )


def _buyers(customers_df: DataFrame, as_of: date) -> DataFrame:
    recency = aliased_columns(
        recency_days=days_between("last_purchase_at", time_literal(as_of))
    )
    return customers_df.filter("last_purchase_at IS NOT NULL").select(
        "user_id", *recency, *RFM_COLUMNS[1:]
    )


def _add_rfm_vector(buyers_df: DataFrame) -> DataFrame:
    log_features = F.array(*(F.expr(log1p_sql(column)) for column in RFM_COLUMNS))
    return buyers_df.withColumn("traits", array_to_vector(log_features))


def _predict_segments(model: PipelineModel, buyers_df: DataFrame) -> DataFrame:
    predictions_df = model.transform(_add_rfm_vector(buyers_df))
    return predictions_df.selectExpr(
        *buyers_df.columns, "bigint(prediction) AS segment"
    )

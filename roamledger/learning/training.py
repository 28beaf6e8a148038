"""Shared feature encoding, training and evaluation helpers for the supervised models."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.learning.registry import TrainingResult, ModelRegistry
from roamledger.storage.scratch import materialize

# L2 regularization strength, as the rows of evidence needed to move a coefficient away from 0.
PRIOR_STRENGTH = 8.0
NUM_HASH_FEATURES = 4096


@dataclass(frozen=True)
class FeatureSpec:
    """A model's categorical and numeric features, as mappings from name to SQL expression.

    Categorical features are hashed, so there is no vocabulary to fit and unseen values need no
    special handling.
    """

    categories: Mapping[str, str]
    numbers: Mapping[str, str]

    def added_to(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Select only ``keep_cols`` and the null-filled features, to prevent data leakage."""
        return df.selectExpr(
            *keep_cols,
            *(
                f"nvl(string({sql}), '?') AS {name}"
                for name, sql in self.categories.items()
            ),
            *(f"nvl(double({sql}), 0) AS {name}" for name, sql in self.numbers.items()),
        )

    def fit(self, estimator: Estimator, train_df: DataFrame) -> PipelineModel:
        """Fit a pipeline to predict the ``target`` column. ``train_df`` must not be empty."""
        encoder = (
            FeatureHasher(numFeatures=NUM_HASH_FEATURES)
            if self.categories
            else VectorAssembler()
        )
        encoder.setParams(
            inputCols=[*self.categories, *self.numbers], outputCol="features"
        )
        return Pipeline(stages=[encoder, estimator]).fit(train_df)


def build_constant_model(column: str, value: float) -> PipelineModel:
    """Build a fallback model that predicts a constant, for when training data is insufficient."""
    statement = f"SELECT *, {value}D AS {column} FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def log1p_sql(column: str) -> str:
    """Return SQL that log-scales a heavy-tailed value: ln(1 + x), or 0 if null or negative."""
    return f"log1p(greatest(double({column}), 0))"


def area_under_roc(df: DataFrame, score_expr: str, label_expr: str) -> float | None:
    """Return the area under the ROC curve, or ``None`` unless both classes are present."""
    scores_df = df.selectExpr(
        f"{score_expr} AS score", f"double({label_expr}) AS label"
    )
    if not scores_df.selectExpr("min(label) < max(label)").first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scores_df)


def predict_probability(
    model: PipelineModel, df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` and the predicted ``probability`` of the positive class."""
    scored_df = model.transform(df)
    if dict(scored_df.dtypes)["probability"] == "vector":
        scored_df = scored_df.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return scored_df.select(*keep_cols, "probability")


def train_and_evaluate_classifier(
    registry: ModelRegistry, df: DataFrame, key_col: str, features: FeatureSpec
) -> TrainingResult:
    """Fit a classifier for ``label`` on the ``train`` split, score all rows, evaluate on ``test``.

    If either class is missing from the training split, predict the Laplace-smoothed positive rate
    for every row.
    """
    examples_df = materialize(features.added_to(df, key_col, "split", "label"))
    train_df = examples_df.filter("split = 'train'").withColumn(
        "target", F.expr("double(label)")
    )
    n_rows, n_positive = train_df.selectExpr("count(*)", "count_if(label)").first()
    estimator = LogisticRegression(
        labelCol="target",
        regParam=PRIOR_STRENGTH / max(n_rows, 1),
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    if 0 < n_positive < n_rows:
        model = registry.store(features.fit(estimator, train_df))
    else:
        model = registry.store(
            build_constant_model("probability", (n_positive + 1) / (n_rows + 2))
        )
    scored_df = predict_probability(model, examples_df, key_col, "split", "label")

    test_df = scored_df.filter("split = 'test'")
    metric_exprs = aliased_columns(
        test_rows="count(*)",
        label_share="avg(int(label))",
        mean_probability="avg(probability)",
    )
    metrics = test_df.agg(*metric_exprs).first().asDict()
    metrics["area_under_roc"] = area_under_roc(test_df, "probability", "label")
    return registry.publish(scored_df, metrics)

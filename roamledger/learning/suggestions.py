"""Next-destination recommendations for each customer.

Four signals each estimate the probability of a destination: the customer's own visit history,
transitions from the same previous destination, popularity within their home country, and global
popularity. A destination's score is its highest estimate. Each of the overall top three is
therefore in the top three of some signal, so 12 candidates per customer give exactly the same
result as scoring every destination.

Cross-customer signals count distinct customers rather than orders, so a reseller counts only once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.functions.times import time_literal
from roamledger.learning.registry import TrainingResult, ModelRegistry
from roamledger.models.orders import HISTORY_ORDER, IS_PURCHASE
from roamledger.operators.joins import join_dimension
from roamledger.operators.ranking import top_by_key
from roamledger.operators.reshape import unpivot_expressions
from roamledger.operators.sequence import previous_value, with_window_columns
from roamledger.operators.skew import sort_key_expr
from roamledger.plans.warehouse import Warehouse
from roamledger.storage.scratch import Scratch

NUM_SUGGESTIONS = 3
# Added to each context's denominator to shrink estimates based on few customers toward zero.
SMOOTHING = 10

_MODEL_NAME = "destination_suggestions"
_HISTORY_POSITION = sort_key_expr(HISTORY_ORDER)


def suggest_destinations(
    warehouse: Warehouse, orders_df: DataFrame, cutoff: date
) -> TrainingResult:
    """Store three suggestions per buyer as of ``cutoff`` and evaluate them on the next trip."""
    with Scratch(warehouse.spark) as scratch:
        trips_df = scratch.save(
            orders_df.filter(IS_PURCHASE)
            .select(
                "user_id",
                *HISTORY_ORDER,
                *aliased_columns(
                    place="order_destination_country", home="user_signup_ip_country"
                ),
            )
            .dropna(subset=["user_id", "order_created_at", "place"])
        )
        history_df = trips_df.filter(f"order_created_at < {time_literal(cutoff)}")
        next_trips_df = (
            trips_df.filter(f"order_created_at >= {time_literal(cutoff)}")
            .groupBy("user_id")
            .agg(
                *aliased_columns(next_destination=f"min_by(place, {_HISTORY_POSITION})")
            )
        )
        suggestions_df = _build_suggestions(history_df, scratch).join(
            next_trips_df, "user_id", "left"
        )
        stored_df = warehouse.store(_MODEL_NAME, suggestions_df)
        return ModelRegistry(warehouse, _MODEL_NAME).publish(
            stored_df, _compute_hit_rates(stored_df, history_df)
        )


def _build_suggestions(history_df: DataFrame, scratch: Scratch) -> DataFrame:
    profiles_df = history_df.groupBy("user_id").agg(
        *aliased_columns(
            home="max(home)", last_place=f"max_by(place, {_HISTORY_POSITION})"
        )
    )
    top_destinations_df = scratch.save(_top_destinations_by_context(history_df))
    context_candidates_df = join_dimension(
        _explode_contexts(profiles_df),
        top_destinations_df,
        "context",
        spread_by="user_id",
        how="inner",
    )
    candidates_df = _score_revisits(history_df).union(
        context_candidates_df.select("user_id", "place", "chance")
    )
    scores_df = candidates_df.groupBy("user_id", "place").agg(
        *aliased_columns(chance="max(chance)")
    )
    return _top_k_by_probability(scores_df, ["user_id"]).selectExpr(
        "user_id", "bigint(rank) AS suggestion_rank", "place AS destination_country"
    )


def _explode_contexts(df: DataFrame) -> DataFrame:
    context_exprs = {"after": "last_place", "from": "home", "anyone": "''"}
    contexts_df = unpivot_expressions(df, context_exprs, "kind", "value").filter(
        "value IS NOT NULL"
    )
    return contexts_df.withColumn("context", F.expr("kind || ' ' || value"))


def _top_destinations_by_context(history_df: DataFrame) -> DataFrame:
    trips_df = with_window_columns(
        history_df, "user_id", HISTORY_ORDER, {"last_place": previous_value("place")}
    )
    probability = F.expr(
        f"votes / (sum(votes) OVER (PARTITION BY context) + {SMOOTHING})"
    )
    probabilities_df = (
        _explode_contexts(trips_df)
        .groupBy("context", "place")
        .agg(*aliased_columns(votes="count(DISTINCT user_id)"))
        .select("context", "place", probability.alias("chance"))
    )
    return _top_k_by_probability(probabilities_df, ["context"]).drop("rank")


def _score_revisits(history_df: DataFrame) -> DataFrame:
    """Score each customer's past destinations as visit share times the global revisit rate."""
    visits_df = history_df.groupBy("user_id", "place").count()
    revisit_rate_sql = (
        "try_divide(sum(count) - count(*), sum(count) - count(DISTINCT user_id))"
    )
    visit_share = F.expr("count / sum(count) OVER (PARTITION BY user_id)")
    probability = visit_share * (
        visits_df.selectExpr(revisit_rate_sql).first()[0] or 0.0
    )
    return visits_df.select("user_id", "place", probability.alias("chance"))


def _top_k_by_probability(scored_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return top_by_key(
        scored_df, key_cols, ["chance DESC", "place"], NUM_SUGGESTIONS, "rank"
    )


def _compute_hit_rates(
    suggestions_df: DataFrame, history_df: DataFrame
) -> dict[str, float | None]:
    popularity_df = (
        history_df.groupBy("place").count().orderBy(F.desc("count"), "place")
    )
    popular_destinations = [row.place for row in popularity_df.take(NUM_SUGGESTIONS)]
    n_customers = F.count_if(F.col("suggestion_rank") == 1)
    hits = F.count_if(F.col("destination_country") == F.col("next_destination"))
    is_popular = F.col("next_destination").isin(popular_destinations)
    baseline_hits = F.count_if((F.col("suggestion_rank") == 1) & is_popular)
    metric_exprs = aliased_columns(
        customers=n_customers,
        hit_rate=F.try_divide(hits, n_customers),
        best_seller_hit_rate=F.try_divide(baseline_hits, n_customers),
    )
    return (
        suggestions_df.filter("next_destination IS NOT NULL")
        .agg(*metric_exprs)
        .first()
        .asDict()
    )

"""Repeat purchase prediction for customers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.layers import open_layers
from tallyhouse.learning.logistic import predict_probability
from tallyhouse.reports.measures import PURCHASE_COLUMNS
from tallyhouse.session import materialize

# Aggregates over a customer's prior purchase dates; "age" is the number of days before the as-of date.
_FEATURES = {
    "recency": "ln(min(age))",
    "idle_years": "min(age) / 365",
    "tenure": "ln(max(age))",
    "purchase_days": "ln(count(age))",
    "in_last_quarter": "log1p(count_if(age <= 91))",
    "in_last_year": "log1p(count_if(age <= 365))",
    "missed_purchases": "log1p(min(age) * count(age) / max(age))",
}


def learn_repeat_purchase(
    spark: SparkSession,
    location: str,
    cutoff: date = date(2024, 5, 1),
    horizon_days: int = 180,
) -> DataFrame:
    """Return the repeat purchase probability and actual outcome for each customer who bought before ``cutoff``."""
    return predict_repeat_purchase(
        open_layers(spark, location).sales_lines(*PURCHASE_COLUMNS),
        cutoff,
        horizon_days,
    )


def predict_repeat_purchase(
    purchases: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict the probability of a purchase within ``horizon_days`` of ``cutoff``, using only prior purchases.

    The model trains on two snapshot dates whose labels were known by the cutoff: the most recent
    such date, and the most recent one at the same time of year.
    """
    seasonal_lag_days = 365 * -(-horizon_days // 365)
    as_of_dates = {
        cutoff - timedelta(days=lag) for lag in (0, horizon_days, seasonal_lag_days)
    }
    features_df = materialize(
        _build_customer_features(purchases, sorted(as_of_dates), horizon_days)
    )
    is_scoring_row = F.col("as_of") == F.lit(cutoff)
    train_df = features_df.filter(~is_scoring_row).selectExpr(
        *_FEATURES, "bought_again AS outcome", "1 AS weight"
    )
    scored = predict_probability(
        train_df,
        features_df.filter(is_scoring_row),
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
    )
    return scored.select("customer_id", "last_order_date", "bought_again", "score")


def _build_customer_features(
    purchases: DataFrame, as_of_dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and labels at each as-of date, for customers with a prior purchase."""
    return (
        purchases.select("customer_id", "order_date")
        .distinct()
        .withColumn("as_of", F.explode(F.array(*map(F.lit, as_of_dates))))
        .withColumn(
            "age", F.expr("if(order_date < as_of, datediff(as_of, order_date), NULL)")
        )
        .groupBy("customer_id", "as_of")
        .agg(
            F.expr("date_sub(as_of, min(age)) AS last_order_date"),
            F.expr(
                f"bool_or(age IS NULL AND datediff(order_date, as_of) < {horizon_days:d}) AS bought_again"
            ),
            *[F.expr(f"{expr} AS {name}") for name, expr in _FEATURES.items()],
        )
        .filter("last_order_date IS NOT NULL")
    )

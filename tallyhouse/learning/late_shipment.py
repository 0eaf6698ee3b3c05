"""Late shipment prediction for order lines."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.layers import open_layers
from tallyhouse.learning.logistic import predict_probability
from tallyhouse.session import materialize

# Features known at order time. All are categorical, so matching lines aggregate into one weighted example.
_FEATURES = {
    "destination": "country",
    # The category id prefix identifies the category, even if the id is missing from the lookup table.
    "goods": "substring_index(category_id, '_', 1)",
    "days_allowed": "least(greatest(datediff(due_date, order_date), -1), 30)",
    "season": "month(order_date)",
    "units": "least(greatest(quantity, 0), 10)",
}
_HASHED_FEATURES = 2**12


def learn_late_shipment(
    spark: SparkSession, location: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return the late shipment probability and actual outcome for each line ordered on or after ``cutoff``."""
    layers = open_layers(spark, location)
    order_lines = layers.sales_lines(
        "order_number", "product_number", "order_date", "shipping_date", "due_date"
    )
    return predict_late_shipment(
        layers.with_customers(layers.with_category_id(order_lines), "country"), cutoff
    )


def predict_late_shipment(order_lines: DataFrame, cutoff: date) -> DataFrame:
    """Train on lines ordered before ``cutoff`` and score the rest. Requires ``country`` and ``category_id``."""
    features_df = materialize(
        order_lines.selectExpr(
            "order_number AS sls_ord_num",
            "product_number AS sls_prd_key",
            "shipping_date > due_date AS is_late",
            f"order_date < DATE '{cutoff}' AS is_history",
            *[
                f"coalesce(string({expr}), '') AS {name}"
                for name, expr in _FEATURES.items()
            ],
        )
    )
    history = features_df.filter("is_history").groupBy(
        *_FEATURES, F.expr("is_late AS outcome")
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), numFeatures=_HASHED_FEATURES, outputCol="features"
    )
    scored = predict_probability(
        history.agg(F.expr("count(*) AS weight")),
        features_df.filter("NOT is_history"),
        hasher,
    )
    return scored.select("sls_ord_num", "sls_prd_key", "is_late", "score")

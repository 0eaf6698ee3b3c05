"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.layers import open_layers
from tallyhouse.reports.customers import compute_rfm_measures
from tallyhouse.reports.measures import PURCHASE_COLUMNS
from tallyhouse.session import map_concurrently

_FEATURES = ("log1p(recency_days)", "log1p(frequency)", "log1p(greatest(monetary, 0))")
_KMEANS_RUNS = 3


def learn_customer_clusters(
    spark: SparkSession, location: str, segments: int = 5
) -> DataFrame:
    """Return the RFM measures and assigned segment for each customer with a purchase."""
    return cluster_customers(
        compute_rfm_measures(
            open_layers(spark, location).sales_lines(*PURCHASE_COLUMNS)
        ),
        segments,
    )


def cluster_customers(rfm_df: DataFrame, segments: int) -> DataFrame:
    """Add a 1-based ``segment`` column using k-means on the log-transformed, standardized RFM measures.

    k-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is kept.
    """
    stats = rfm_df.selectExpr(
        *[f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURES]
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm_df.withColumn("segment", F.lit(1))
    standardized = [
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(_FEATURES, stats, strict=True)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*standardized)))
    models = map_concurrently(
        rfm_df.sparkSession,
        lambda seed: KMeans(
            k=segments, seed=seed, initSteps=3, maxIter=200, tol=0.005
        ).fit(features_df),
        range(_KMEANS_RUNS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).selectExpr(
        *rfm_df.columns, "prediction + 1 AS segment"
    )

"""Logistic regression scoring, with a base rate fallback for empty or single-class training data."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import total
from tallyhouse.session import materialize


def predict_probability(
    train_df: DataFrame, scoring_df: DataFrame, encoder: Transformer
) -> DataFrame:
    """Fit on ``train_df`` and add the predicted probability of the outcome to ``scoring_df`` as ``score``.

    ``train_df`` has a boolean ``outcome`` and a ``weight``, the number of rows each example represents.
    ``encoder`` builds the ``features`` column for both DataFrames. Unless both classes are present,
    every row gets the Laplace-smoothed positive rate.
    """
    train_df = materialize(
        encoder.transform(train_df).selectExpr(
            "features", "double(outcome) AS label", "weight"
        )
    )
    num_positives, num_rows = train_df.agg(
        total(F.expr("label * weight")), total("weight")
    ).first()
    if not 0 < num_positives < num_rows:
        return scoring_df.withColumn(
            "score", F.lit((num_positives + 1) / (num_rows + 2))
        )
    # The L2 penalty is a standard normal prior on each coefficient, so it weakens as the training set grows.
    lr = LogisticRegression(
        weightCol="weight",
        regParam=1 / num_rows,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    scored = lr.fit(train_df).transform(encoder.transform(scoring_df))
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("score")
    )

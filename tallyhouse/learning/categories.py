"""Predict a product's category from its name, cost and product line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.layers import open_layers
from tallyhouse.operators.joins import Lookup, look_up
from tallyhouse.session import materialize

#: Smoothing pseudocount added to each term's total product count to down-weight rare terms.
_PRIOR_PRODUCTS = 2


def learn_missing_category(
    spark: SparkSession, location: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict a category ID for products that have no category lookup match or start on or after ``cutoff``.

    The known category is also returned where available, so predictions can be evaluated.
    """
    products = open_layers(spark, location).star.products(
        "product_key",
        "product_name",
        "cost",
        "product_line",
        "category_id",
        "category",
        "start_date",
    )
    is_training = F.expr(
        f"category IS NOT NULL AND (start_date < DATE '{cutoff}') IS TRUE"
    )
    return predict_categories(
        products.filter(is_training), products.filter(~is_training)
    ).selectExpr(
        "product_key",
        "product_name",
        "if(category IS NULL, NULL, category_id) AS known_category_id",
        "predicted_category_id",
    )


def predict_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category_id`` to ``products``, learned from the ``category_id`` labels in ``train_df``.

    Each of a product's terms votes for categories in proportion to its training frequency in each.
    Unlike naive Bayes, this does not penalize a category for unseen terms, which matters with few
    examples per category. Products with no votes fall back to the most frequent category.
    """
    term_votes = look_up(
        products.select("product_key", _explode_terms()),
        "term",
        _compute_term_votes(train_df),
    ).filter("vote IS NOT NULL")
    top_categories = (
        term_votes.groupBy("product_key", "category_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_key")
        .agg(F.expr("max(struct(votes, category_id)).category_id AS winner"))
    )
    fallback_category = (
        train_df.groupBy("category_id")
        .count()
        .selectExpr("max(struct(count, category_id)).category_id")
    )
    prediction = F.coalesce("winner", fallback_category.scalar()).alias(
        "predicted_category_id"
    )
    return products.join(top_categories, "product_key", "left").select(
        *products.columns, prediction
    )


def _compute_term_votes(train_df: DataFrame) -> Lookup:
    """Compute vote weights per term and category, as decimals so that their sums do not depend on row order."""
    term_total = F.sum("count").over(Window.partitionBy("term"))
    vote = (F.col("count") / (term_total + _PRIOR_PRODUCTS)).cast("decimal(7, 6)")
    term_counts = (
        train_df.select(_explode_terms(), "category_id")
        .groupBy("term", "category_id")
        .count()
    )
    votes = materialize(term_counts.select("term", "category_id", vote.alias("vote")))
    return Lookup(votes, "term", votes.count())


def _explode_terms() -> Column:
    """Explode into terms: name tokens, product line and two cost buckets that overlap to reduce boundary effects."""
    tokens = F.regexp_extract_all(
        F.upper(F.lower("product_name")), F.lit(r"([\p{L}\p{M}\p{N}]+)")
    )
    log_cost = "log2(greatest(cost, 0) + 1D)"
    features = f"array('line ' || product_line, 'cost ' || floor({log_cost}), 'about ' || floor({log_cost} + 0.5))"
    return F.explode(
        F.array_union(F.coalesce(tokens, F.array()), F.expr(features))
    ).alias("term")

"""Detect orders that deviate from the customer's other orders and from the seasonal baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.layers import open_layers
from tallyhouse.operators.joins import (
    Lookup,
    broadcast_if_small,
    look_up,
    prepare_for_skew_join,
)
from tallyhouse.operators.medians import mark_median_rows
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.partitions import spread
from tallyhouse.operators.tallies import union_all
from tallyhouse.session import materialize, run_concurrently

#: Weight, in lines, of the seasonal prior in a customer's profile, so new customers get the seasonal baseline.
_PRIOR_LINES = 10
#: Standard deviation of log price expected from normal price changes and discounts.
_PRICE_SPREAD = 0.25
#: Lower bound on the standard deviation of log quantity.
_MIN_QUANTITY_SPREAD = 0.25
#: Weight, in lines, of a product's all-time price as the prior for its quarterly price.
_PRIOR_PRICES = 3
#: Sentinel season for undated orders, which are scored against the full-year baseline.
_ALL_SEASONS = 0
#: Skew threshold: a buyer with at most this many lines is processed in one task. Affects performance only.
_FEW_LINES = 500

_SCORE_COMPONENTS = ("product", "quantity", "price")
_ORDER_KEYS = ("order_number", "customer_id")
#: An order without a customer is treated as a separate buyer with no order history.
_BUYER_KEYS = ("customer_id", "lone_order")
#: Profile statistics: line count; count, sum and sum of squares of log quantity; and sum of markups.
_PROFILE_COLUMNS = ("lines", "sized", "sizes", "squares", "markups")


def learn_order_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Rank all orders, most anomalous first, for review before reporting.

    Each row includes the ``anomaly_score``, its three components, the largest component as
    ``main_reason`` and the product on the order's most anomalous line.
    """
    layers = open_layers(spark, location)
    return rank_anomalous_orders(
        layers.with_category_id(layers.sales_lines("order_number"))
    )


def rank_anomalous_orders(lines: DataFrame) -> DataFrame:
    """Score and rank the orders in ``lines``, which must include ``category_id``.

    Each score component is the surprisal, in nats, of the order's most anomalous line. Category and
    quantity are scored against the customer's other purchases and all sales in that calendar month.
    Price is scored against the product's quarterly median and the customer's typical discount.
    Customer profiles are leave-one-out, so a large outlier cannot mask itself by shifting its own
    baseline. Orders without a customer use only the seasonal baseline, and undated orders use the
    full-year baseline.
    """
    score = " + ".join(f"{component}_score" for component in _SCORE_COMPONENTS)
    reasons = ", ".join(
        f"struct({component}_score AS score, '{component}' AS reason)"
        for component in _SCORE_COMPONENTS
    )
    orders = (
        _add_surprisal_scores(_build_order_profiles(lines))
        .groupBy(*_ORDER_KEYS)
        .agg(
            F.expr("min(order_date) AS order_date"),
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(sales_amount) AS total_sales"),
            *[
                F.expr(f"round(max({component}_score), 6) AS {component}_score")
                for component in _SCORE_COMPONENTS
            ],
            F.expr(
                f"max(struct({score}, product_number)).product_number AS product_number"
            ),
        )
        .withColumns(
            {
                "anomaly_score": F.expr(score),
                "main_reason": F.expr(f"greatest({reasons}).reason"),
            }
        )
    )
    return number_rows(orders, [F.desc("anomaly_score"), *_ORDER_KEYS], "position")


def _build_order_profiles(lines: DataFrame) -> DataFrame:
    """Return the :func:`_aggregate_order_categories` rows, each with a profile of the buyer's other orders.

    Typical buyers need only one shuffle of the lines. Skewed buyers are too large for a single
    task, so their profiles are aggregated separately and joined back.
    """
    lines = materialize(
        lines.select(
            *_ORDER_KEYS,
            "order_date",
            "product_number",
            "sales_amount",
            "price",
            F.expr("if(customer_id IS NULL, order_number, NULL) AS lone_order"),
            F.expr("coalesce(category_id, '') AS category_id"),
            _signed_log("quantity").alias("size"),
            F.expr(
                "struct(product_number, trunc(order_date, 'quarter') AS quarter) AS offer"
            ),
        )
    )
    hashed_lines = lines.withColumn("digest", F.xxhash64(*_BUYER_KEYS))
    skewed_buyers, baseline_prices, line_count = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            hashed_lines.groupBy("digest").count().filter(f"count > {_FEW_LINES}")
        ),
        lambda: _build_baseline_prices(lines),
        lines.count,
    )
    skew_lookup = Lookup(skewed_buyers, "digest", skewed_buyers.count())
    flagged_lines = look_up(hashed_lines, "digest", skew_lookup)

    def select_with_markup(condition: str) -> DataFrame:
        joined = look_up(
            flagged_lines.filter(condition).select(lines.columns),
            "offer",
            baseline_prices,
        )
        return joined.withColumn("markup", _signed_log("price") - F.col("usual_price"))

    profiles = [
        _add_colocated_profiles(
            _aggregate_order_categories(
                spread(select_with_markup("count IS NULL"), _BUYER_KEYS, line_count)
            )
        )
    ]
    if skew_lookup.at_most:
        profiles.append(
            _join_buyer_profiles(
                materialize(
                    _aggregate_order_categories(select_with_markup("count IS NOT NULL"))
                )
            )
        )
    return materialize(union_all(map(_exclude_current_order, profiles)))


def _aggregate_order_categories(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order and category, with profile statistics and the range of price deviations."""
    # Clip markups so that normal discounts shape the profile but pricing errors do not distort it.
    clipped_markup = (
        f"least(greatest(nvl(markup, 0), -{_PRICE_SPREAD}D), {_PRICE_SPREAD}D)"
    )
    return lines.groupBy(*_BUYER_KEYS, "category_id", "order_number").agg(
        F.expr("min(order_date) AS order_date"),
        F.expr(f"nvl(month(min(order_date)), {_ALL_SEASONS}) AS season"),
        F.expr("sum(sales_amount) AS sales_amount"),
        F.expr("count(*) AS lines"),
        F.expr("count(size) AS sized"),
        F.expr("coalesce(sum(size), 0) AS sizes"),
        F.expr("sum(size * size) AS squares"),
        F.expr("min(size) AS least_size"),
        F.expr("max(size) AS greatest_size"),
        F.expr(f"sum({clipped_markup}) AS markups"),
        F.expr("min(markup) AS least_markup"),
        F.expr("max(markup) AS greatest_markup"),
        F.expr(
            "max(struct(abs(markup), size, product_number)).product_number AS product_number"
        ),
    )


def _add_colocated_profiles(parts: DataFrame) -> DataFrame:
    """Add buyer profiles to order-category rows that are already partitioned by buyer."""
    buyer_totals = {
        f"own_{name}": F.sum(name).over(Window.partitionBy(*_BUYER_KEYS))
        for name in _PROFILE_COLUMNS
    }
    category_line_count = F.sum("lines").over(
        Window.partitionBy(*_BUYER_KEYS, "category_id")
    )
    return parts.withColumns({"own_in_category": category_line_count, **buyer_totals})


def _join_buyer_profiles(parts: DataFrame) -> DataFrame:
    """Add buyer profiles with a skew join, to avoid shuffling all of a buyer's rows into one partition."""
    parts = parts.withColumn("buyer", F.struct(*_BUYER_KEYS))
    return parts.join(
        prepare_for_skew_join(_aggregate_profiles(parts, "buyer", "own")),
        ["buyer", "category_id"],
    ).drop("buyer")


def _exclude_current_order(parts: DataFrame) -> DataFrame:
    """Subtract each order's contribution from the buyer profile on its rows (leave-one-out)."""
    order_window = Window.partitionBy(*_BUYER_KEYS, "order_number")
    other_totals = {
        f"own_{name}": F.col(f"own_{name}") - F.sum(name).over(order_window)
        for name in _PROFILE_COLUMNS
    }
    return parts.withColumns(
        {"own_in_category": F.expr("own_in_category - lines"), **other_totals}
    ).drop("own_squares")


def _add_surprisal_scores(parts: DataFrame) -> DataFrame:
    """Add category, quantity and price surprisal scores to each order-category row."""
    exploded = parts.withColumn(
        "season", F.expr(f"explode(array_distinct(array(season, {_ALL_SEASONS})))")
    )
    seasonal_profiles = materialize(_aggregate_profiles(exploded, "season", "all"))
    joined = parts.join(
        broadcast_if_small(seasonal_profiles, seasonal_profiles.count()),
        ["season", "category_id"],
    )
    seasonal_log_qty = F.try_divide("all_sizes", "all_sized")
    variance = F.greatest(
        F.try_divide("all_squares", "all_sized") - seasonal_log_qty**2,
        F.lit(_MIN_QUANTITY_SPREAD**2),
    )
    expected_log_qty = _smoothed_mean("own_sizes", "own_sized", seasonal_log_qty)
    qty_deviation = F.greatest(
        F.col("greatest_size") - expected_log_qty,
        expected_log_qty - F.col("least_size"),
    )
    category_share = _smoothed_mean(
        "own_in_category", "own_lines", F.expr("all_in_category / all_lines")
    )
    expected_markup = _smoothed_mean("own_markups", "own_lines", F.lit(0))
    price_deviation = F.greatest(
        F.col("greatest_markup") - expected_markup,
        expected_markup - F.col("least_markup"),
    )
    return joined.withColumns(
        {
            "product_score": -F.log(category_share),
            "quantity_score": F.zeroifnull(qty_deviation**2 / (2 * variance)),
            "price_score": F.zeroifnull((price_deviation / _PRICE_SPREAD) ** 2 / 2),
        }
    )


def _aggregate_profiles(parts: DataFrame, key: str, prefix: str) -> DataFrame:
    """Return the line count per key and category, along with the key's totals across all categories."""
    by_category = parts.groupBy(key, "category_id").agg(
        *[F.sum(name).alias(name) for name in _PROFILE_COLUMNS]
    )
    key_totals = [
        F.sum(name).over(Window.partitionBy(key)).alias(f"{prefix}_{name}")
        for name in _PROFILE_COLUMNS
    ]
    return by_category.select(
        key, "category_id", F.col("lines").alias(f"{prefix}_in_category"), *key_totals
    )


def _smoothed_mean(sum_column: str, count_column: str, prior_mean: Column) -> Column:
    return (F.expr(sum_column) + _PRIOR_LINES * prior_mean) / (
        F.expr(count_column) + _PRIOR_LINES
    )


def _build_baseline_prices(lines: DataFrame) -> Lookup:
    """Build a lookup of log median price per ``offer`` (product and quarter), shrunk toward the all-time median."""
    product_lines = lines.filter("product_number IS NOT NULL").withColumn(
        "price", F.expr("if(price > 0, price, NULL)")
    )
    price_counts = materialize(
        product_lines.groupBy("offer", "product_number", "price").count()
    )

    def compute_medians(key: str) -> DataFrame:
        histogram = price_counts.groupBy(key, "price").agg(
            F.expr("sum(count) AS count")
        )
        grouped = mark_median_rows(histogram, [key], "price", "count").groupBy(key)
        return grouped.agg(
            F.expr(f"log1p(avg(middle)) AS of_{key}"),
            F.expr(f"sum(count) - 1 AS others_of_{key}"),
        )

    medians = compute_medians("offer").join(
        compute_medians("product_number"),
        F.expr("offer.product_number = product_number"),
    )
    adjustment = f"nvl(of_offer - of_product_number, 0) * others_of_offer / (others_of_offer + {_PRIOR_PRICES})"
    baseline_prices = materialize(
        medians.selectExpr("offer", f"of_product_number + {adjustment} AS usual_price")
    )
    return Lookup(baseline_prices, "offer", baseline_prices.count())


def _signed_log(column: str) -> Column:
    """Apply a signed log1p transform, which also handles zero and negative values."""
    return F.expr(f"signum({column}) * log1p(abs(double({column})))")

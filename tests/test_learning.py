"""Tests that evaluate the models on held-out sales and on small cases with known results."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import open_layers
from tallyhouse.jobs import all_jobs
from tallyhouse.learning.anomalies import rank_anomalous_orders
from tallyhouse.learning.categories import predict_categories
from tallyhouse.learning.demand import forecast_demand
from tallyhouse.learning.repeat_purchase import predict_repeat_purchase
from tallyhouse.learning.segments import cluster_customers
from tallyhouse.reports.measures import PURCHASE_COLUMNS
from tallyhouse.sql_definitions import sql_for
from tests.support import to_multiset, connect_duckdb, run_cases_concurrently

MODELS = [name for name in all_jobs() if name.startswith("learn_")]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def export(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def learned(spark, export):
    futures = run_cases_concurrently(
        lambda name: all_jobs()[name](spark, export).toArrow().to_pandas(), MODELS
    )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def db(export):
    connection = connect_duckdb(export)
    connection.execute(f"CREATE TABLE sales AS {sql_for('load_silver_sales')}")
    return connection


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_clusters_converge_with_inertia_close_to_best_of_random_restarts(learned, db):
    result = learned("learn_customer_clusters")
    feature_cols = ["recency_days", "frequency", "monetary"]
    rfm_sql = sql_for("report_customer_rfm")
    expected = db.execute(
        f"SELECT customer_id, {', '.join(feature_cols)} FROM ({rfm_sql})"
    ).fetchall()
    assert to_multiset(
        result[["customer_id", *feature_cols]].to_numpy().tolist()
    ) == to_multiset(expected)
    assert set(result.segment) == {1, 2, 3, 4, 5}

    points = np.log1p(result[feature_cols].clip(lower=0).to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assignments = result.segment.to_numpy() - 1
    distances = squared_distances(points, assignments)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.98

    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(10):
        labels = (
            ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(30):
            labels = squared_distances(points, labels).argmin(axis=1)
        best_inertia = min(
            best_inertia, squared_distances(points, labels).min(axis=1).sum()
        )
    assert (
        distances[np.arange(len(assignments)), assignments].sum() <= 1.1 * best_inertia
    )


def test_repeat_purchase_scores_meet_recency_baseline_auc_and_are_calibrated(
    learned, db
):
    result = learned("learn_repeat_purchase")
    expected = db.execute(
        f"""SELECT customer_id, max(order_date) FILTER (order_date < '2024-05-01') AS last,
                   bool_or(order_date BETWEEN '2024-05-01' AND '2024-10-27')
            FROM ({sql_for("purchases")}) GROUP BY customer_id HAVING last IS NOT NULL"""
    ).fetchall()
    assert to_multiset(
        result.drop(columns="score").itertuples(index=False)
    ) == to_multiset(expected)
    assert result.score.between(0, 1).all()
    recency_auc = area_under_curve(result.bought_again, result.last_order_date)
    assert area_under_curve(result.bought_again, result.score) >= recency_auc
    assert result.score.mean() == pytest.approx(result.bought_again.mean(), abs=0.06)


def test_late_shipment_scores_beat_days_until_due_baseline(learned, db):
    result = learned("learn_late_shipment")
    lines = db.execute(
        """SELECT sls_ord_num, sls_prd_key, sls_ship_dt > sls_due_dt AS is_late, sls_order_dt - sls_due_dt AS urgency
           FROM sales WHERE sls_order_dt >= '2024-07-01' AND is_late IS NOT NULL
            AND sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL"""
    ).df()
    scored = lines.merge(result)
    assert len(scored) == len(lines) == len(result)
    assert scored.score.between(0, 1).all()
    assert (
        area_under_curve(scored.is_late, scored.score)
        >= area_under_curve(scored.is_late, scored.urgency) + 0.15
    )


def test_demand_forecast_beats_naive_last_month_baseline(learned, db):
    result = learned("learn_demand_forecast")
    monthly_totals = db.execute(
        f"""SELECT category, date_trunc('month', order_date)::DATE, sum(quantity)
            FROM ({sql_for("star")}) WHERE quantity > 0 AND category IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    units = {(category, month): total for category, month, total in monthly_totals}
    months = [date(2024, month, 1) for month in (8, 9, 10)]
    expected = [
        (category, month, units.get((category, month), 0))
        for category in {key[0] for key in units}
        for month in months
    ]
    assert to_multiset(
        result.drop(columns="forecast_units").itertuples(index=False)
    ) == to_multiset(expected)
    baseline = result.category.map(
        lambda category: units.get((category, date(2024, 7, 1)), 0)
    )
    assert (result.forecast_units - result.actual_units).abs().sum() <= 0.6 * (
        baseline - result.actual_units
    ).abs().sum()


def test_predicted_categories_match_known_labels(learned, db):
    result = learned("learn_missing_category")
    expected = db.execute(
        f"""SELECT product_key, product_name, if(category IS NULL, NULL, category_id)
            FROM ({sql_for("gold_dim_products")})
            WHERE (category IS NOT NULL AND start_date < '2024-01-01') IS NOT TRUE"""
    ).fetchall()
    assert to_multiset(
        result.drop(columns="predicted_category_id").itertuples(index=False)
    ) == to_multiset(expected)
    assert result.predicted_category_id.notna().all()
    labeled = result.dropna(subset="known_category_id")
    assert (labeled.known_category_id == labeled.predicted_category_id).mean() >= (
        0.85 if len(labeled) > 500 else 0.75
    )


def test_all_orders_are_ranked_with_price_outliers_first(learned, db):
    result = learned("learn_order_anomalies")
    orders = db.sql(
        "SELECT sls_ord_num, ifnull(sls_cust_id, -1), count(sls_ord_num) n FROM sales GROUP BY ALL"
    )
    ranked = (
        result[["order_number", "customer_id", "line_count"]]
        .fillna(-1)
        .astype({"customer_id": int})
    )
    assert to_multiset(ranked.itertuples(index=False)) == to_multiset(
        orders.filter("n > 0").fetchall()
    )
    assert list(result.position) == list(range(1, len(result) + 1))
    assert (
        result.anomaly_score.is_monotonic_decreasing
        and np.isfinite(result.anomaly_score).all()
    )
    outlier_orders = db.execute(sql_for("quality_price_outliers")).df().sls_ord_num
    assert (
        area_under_curve(result.order_number.isin(outlier_orders), result.anomaly_score)
        > 0.95
    )


def test_models_handle_adversarial_and_empty_tables(
    spark, hostile_export, empty_export
):
    cases = [
        (name, export) for name in MODELS for export in (hostile_export, empty_export)
    ]
    futures = run_cases_concurrently(
        lambda case: all_jobs()[case[0]](spark, case[1]).toArrow(), cases
    )
    for name in MODELS:
        populated = futures[name, hostile_export].result()
        empty = futures[name, empty_export].result()
        assert populated.num_rows > 0 and empty.num_rows == 0, name
        assert populated.schema.types == empty.schema.types, name
        assert populated.columns[-1].null_count == 0, name


def test_five_distinct_feature_vectors_produce_five_segments(spark):
    points = [(1, 1, 10), (1, 1, 11), (2, 1, 10), (300, 9, 5000), (30, 2, -7)]
    rows = [
        (customer, *points[customer % 5 if customer < 10 else 3])
        for customer in range(400)
    ]
    customers = spark.createDataFrame(
        rows, "customer_id long, recency_days int, frequency long, monetary long"
    )
    segments = {
        (*row[1:4], row.segment) for row in cluster_customers(customers, 5).collect()
    }
    assert sorted(segment for *_, segment in segments) == [1, 2, 3, 4, 5]


def test_purchases_after_cutoff_do_not_leak_into_repeat_purchase_scores(
    spark, data_dir
):
    purchases = open_layers(spark, str(data_dir / "sf0.001")).sales_lines(
        *PURCHASE_COLUMNS
    )
    cutoff = date(2024, 5, 1)
    scores = [
        dict(
            predict_repeat_purchase(df, cutoff, 180)
            .select("customer_id", "score")
            .collect()
        )
        for df in (purchases, purchases.where(F.col("order_date") < F.lit(cutoff)))
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_forecast_applies_seasonality_and_growth_and_ignores_future_data(spark):
    def monthly_units(year, month):
        return (100 + 100 * month) * {2022: 4, 2023: 6, 2024: 9}[year]

    rows = [
        ("Tents", date(year, month, 9), monthly_units(year, month))
        for year in (2022, 2023)
        for month in range(1, 13)
    ]
    rows += [("Tents", date(2024, 1, 9), 1), ("Later", date(2024, 1, 9), 5)]
    sales = spark.createDataFrame(
        rows, "category string, order_date date, quantity int"
    )
    assert to_multiset(forecast_demand(sales, date(2024, 1, 1), 2)) == to_multiset(
        [
            ("Tents", date(2024, 1, 1), 1, float(monthly_units(2024, 1))),
            ("Tents", date(2024, 2, 1), 0, float(monthly_units(2024, 2))),
        ]
    )


def test_forecast_falls_back_to_recent_average_without_seasonal_history(spark):
    rows = [("New", date(2023, 11, 1), 10), ("New", date(2023, 12, 31), 20)]
    sales = spark.createDataFrame(
        rows, "category string, order_date date, quantity int"
    )
    assert [
        row.forecast_units
        for row in forecast_demand(sales, date(2024, 1, 1), 2).collect()
    ] == [15, 15]


def test_category_predictions_ignore_case_and_handle_null_names(spark):
    feature_schema = "product_name string, cost int, product_line string"
    labeled = [
        ("Écru Tent", 90, "Road", "TENT"),
        ("Red Stove", 9, "Road", "STOVE"),
        *[("Red", 1, "Road", "PEG")] * 2,
    ]
    unlabeled = [
        ("ÉCRU", 30, "n/a", 1),
        ("sTOVE", 30, "n/a", 2),
        (None, 9, "n/a", 3),
        ("Unheard of", 30, "n/a", 4),
    ]
    training_df = spark.createDataFrame(
        labeled, f"{feature_schema}, category_id string"
    )
    products = spark.createDataFrame(unlabeled, f"{feature_schema}, product_key long")
    predictions = predict_categories(training_df, products).select(
        "product_name", "predicted_category_id"
    )
    assert dict(predictions.collect()) == {
        "ÉCRU": "TENT",
        "sTOVE": "STOVE",
        None: "STOVE",
        "Unheard of": "PEG",
    }


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    def make_line(
        order, customer, day, product="peg", category="camp", quantity=2, price=10
    ):
        return (
            order,
            customer,
            date(2024, 1, 1) + timedelta(days=day),
            product,
            category,
            quantity,
            price,
            20,
        )

    rows = [
        make_line(f"O{customer}-{day}", customer, day, price=9 + day % 3)
        for customer in range(8)
        for day in range(30)
    ]
    rows += [
        make_line("price", 1, 3, price=100),
        make_line("quantity", 2, 4, quantity=60),
    ]
    rows += [make_line("product", 3, 5, "kayak", "water")]
    rows += [make_line("bare", 4, 6, None, "camp", None, None)]
    schema = "order_number string, customer_id long, order_date date, product_number string, category_id string"
    lines = spark.createDataFrame(
        rows, f"{schema}, quantity int, price int, sales_amount long"
    )
    top_anomalies = (
        rank_anomalous_orders(lines)
        .where("position <= 3")
        .select("order_number", "main_reason")
    )
    assert dict(top_anomalies.collect()) == {
        reason: reason for reason in ("price", "quantity", "product")
    }


def test_price_baseline_is_seasonal_even_for_null_customer_and_all_time_for_null_date(
    spark,
):
    def make_line(order, customer, month, price):
        return (
            order,
            customer,
            month and date(2024, month, 1),
            "ski",
            "snow",
            1,
            price,
            price,
        )

    rows = [
        make_line(f"O{i}", i, 1 + i % 9, 40 if i % 9 > 5 else 100) for i in range(180)
    ]
    rows += [
        make_line("summer price in winter", None, 1, 40),
        make_line("winter price in summer", 1, 8, 100),
    ]
    rows += [make_line("undated slip", 2, None, 1000)]
    schema = "order_number string, customer_id long, order_date date, product_number string, category_id string"
    lines = spark.createDataFrame(
        rows, f"{schema}, quantity int, price int, sales_amount long"
    )
    outliers = (
        rank_anomalous_orders(lines).where("price_score > 1").select("order_number")
    )
    assert to_multiset(outliers) == to_multiset(row[:1] for row in rows[180:])


def test_forecast_uses_weighted_average_of_all_prior_years(spark):
    rows = [
        ("Tents", date(2019, 1, 9), 1000),
        *[("Tents", date(year, 6, 9), 10) for year in range(2019, 2024)],
    ]
    sales = spark.createDataFrame(
        rows, "category string, order_date date, quantity int"
    )
    weights = [0.75**years_ago for years_ago in range(1, 6)]
    forecast = forecast_demand(sales, date(2024, 1, 1), 1).first().forecast_units
    assert forecast == pytest.approx(1000 * weights[-1] / sum(weights))

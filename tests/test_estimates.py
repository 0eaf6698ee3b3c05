"""Tests that sketch-based reports match exact results within their documented error bounds."""

import pytest

from tallyhouse.feeds import FEEDS, TEXT
from tallyhouse.quality.profile import approx_feed_profile
from tallyhouse.reports.estimates import (
    ORDER_VALUE_QUANTILES,
    approx_active_customers,
    approx_heavy_sellers,
    approx_order_value_quantiles,
)
from tallyhouse.sql_definitions import sql_for
from tests.support import connect_duckdb


@pytest.fixture(scope="module", params=["large", "hostile", "empty"])
def export(request, data_dir, hostile_export, empty_export):
    return {
        "large": str(data_dir / "sf0.1"),
        "hostile": hostile_export,
        "empty": empty_export,
    }[request.param]


def near(count: int):
    return pytest.approx(count, rel=0.04, abs=2)


def test_active_customers(spark, export):
    exact = connect_duckdb(export).execute(f"""WITH lines AS (
                SELECT country, date_trunc('month', sls_order_dt)::DATE AS month, customer_id
                FROM ({sql_for("load_silver_sales")})
                JOIN ({sql_for("gold_dim_customers")}) ON customer_id = sls_cust_id
                WHERE month IS NOT NULL)
            SELECT country, month, count(*), count(DISTINCT customer_id),
                   (SELECT count(DISTINCT customer_id) FROM lines year
                    WHERE year.country IS NOT DISTINCT FROM lines.country
                      AND year.month BETWEEN lines.month - INTERVAL 11 MONTH AND lines.month)
            FROM lines GROUP BY country, month""")
    expected = {
        row[:2]: (row[2], near(row[3]), near(row[4])) for row in exact.fetchall()
    }
    assert {
        row[:2]: row[2:] for row in approx_active_customers(spark, export).collect()
    } == expected


def test_order_value_quantiles(spark, export):
    exact = connect_duckdb(export).execute(
        f"""SELECT date_trunc('month', order_date)::DATE AS month, list(total_sales)
            FROM ({sql_for("gold_fact_orders")}) WHERE month IS NOT NULL AND total_sales IS NOT NULL GROUP BY month"""
    )
    values_by_month = dict(exact.fetchall())
    rows = approx_order_value_quantiles(spark, export).collect()
    assert dict(row[:2] for row in rows) == {
        month: len(values) for month, values in values_by_month.items()
    }
    for row in rows:
        values = sorted(values_by_month[row.order_month])
        for name, quantile in ORDER_VALUE_QUANTILES.items():
            rank_errors = [
                abs(rank - quantile * len(values))
                for rank, value in enumerate(values, 1)
                if value == row[name]
            ]
            assert min(rank_errors) <= 0.001 * len(values) + 1


def test_heavy_sellers(spark, export):
    rows = approx_heavy_sellers(spark, export).collect()
    for dimension, column in (("product", "sls_prd_key"), ("customer", "sls_cust_id")):
        query = f"SELECT {column}::TEXT, count(*) FROM crm_sales_details WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = dict(connect_duckdb(export).execute(query).fetchall())
        total = sum(counts.values())
        heavy_hitters = [row for row in rows if row.dimension == dimension]
        assert {key for key, count in counts.items() if count >= 0.0045 * total} <= {
            row.key_value for row in heavy_hitters
        }
        assert len({row.key_value for row in heavy_hitters}) == len(heavy_hitters)
        for row in heavy_hitters:
            assert row.total_rows == total and counts[row.key_value] >= 0.0035 * total
            assert abs(row.estimated_rows - counts[row.key_value]) <= 0.0005 * total


def test_feed_profile(spark, export):
    db, expected = connect_duckdb(export), {}
    for feed in FEEDS:
        for field in feed.schema:
            values = [
                value
                for (value,) in db.execute(
                    f"SELECT {field.name} FROM {feed.name}"
                ).fetchall()
            ]
            texts = [
                value
                for value in values
                if value is not None and field.dataType == TEXT
            ]
            blank = sum(not text.strip(" ") for text in texts)
            padded = sum(text.strip(" ") not in ("", text) for text in texts)
            distinct = near(len(set(values) - {None}))
            expected[feed.bronze_table, field.name] = (
                len(values),
                values.count(None),
                blank,
                padded,
                distinct,
            )
    assert {
        row[:2]: row[2:] for row in approx_feed_profile(spark, export).collect()
    } == expected

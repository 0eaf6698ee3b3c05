"""Data-quality scorecards for the gold layer. Each returns one row per check, even with no violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import SALES
from tallyhouse.functions.cleaning import (
    CRM_GENDERS,
    MARITAL_STATUSES,
    PRODUCT_LINES,
    UNKNOWN,
)
from tallyhouse.functions.common import all_not_null, isin_strings, is_blank, total
from tallyhouse.layers import open_layers
from tallyhouse.operators.partitions import spread
from tallyhouse.operators.tallies import build_scorecard, union_all
from tallyhouse.plans.quarantine import MEASURE_FAULTS

MAX_PLAUSIBLE_AGE = 120
MAINTENANCE_FLAGS = ("Yes", "No")
#: Values up to this length are country codes that the cleaning rules did not map to a name.
MAX_COUNTRY_CODE_LENGTH = 3


def quality_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    """Check that both dimensions have unique surrogate and business keys, as many-to-one joins require."""
    customer_keys = ["customer_key", "customer_id", "customer_number"]
    product_keys = ["product_key", "product_id", "product_number"]
    return union_all(
        map(
            _count_duplicate_values,
            open_layers(spark, location).star.dimensions(customer_keys, product_keys),
        )
    )


def quality_identifiers(spark: SparkSession, location: str) -> DataFrame:
    """Check for null or blank values in the business identifiers that trace rows to their source."""
    star = open_layers(spark, location).star

    def count_missing_values(rows: DataFrame) -> DataFrame:
        counts = {
            name: {
                "null_rows": F.count_if(F.isnull(name)),
                "blank_rows": F.count_if(is_blank(name)),
            }
            for name in rows.columns
        }
        return build_scorecard(rows, counts).withColumn(
            "violations", F.expr("null_rows + blank_rows")
        )

    dimensions = star.dimensions(
        ["customer_id", "customer_number"], ["product_id", "product_number"]
    )
    return union_all(
        map(count_missing_values, [*dimensions, star.sales("order_number")])
    )


def quality_domains(spark: SparkSession, location: str) -> DataFrame:
    """Check that descriptive attributes hold standardized values, and count the unknown ones."""
    customer_rules = {
        "first_name": _is_trimmed("first_name"),
        "last_name": _is_trimmed("last_name"),
        "country": _is_trimmed("country")
        & (F.length("country") > MAX_COUNTRY_CODE_LENGTH),
        "marital_status": isin_strings("marital_status", MARITAL_STATUSES.values()),
        "gender": isin_strings("gender", CRM_GENDERS.values()),
    }
    product_rules = {
        "product_name": _is_trimmed("product_name"),
        "product_line": isin_strings("product_line", PRODUCT_LINES.values()),
        "maintenance_required": isin_strings("maintenance_required", MAINTENANCE_FLAGS),
    }

    def build_metrics(name: str, rule: Column) -> dict[str, Column]:
        is_unknown = F.expr(f"{name} IS NULL OR {name} = '{UNKNOWN}'")
        return {
            "unknown_rows": F.count_if(is_unknown),
            "violations": F.count_if(~(is_unknown | rule)),
        }

    dimensions = open_layers(spark, location).star.dimensions(
        list(customer_rules), list(product_rules)
    )
    return union_all(
        build_scorecard(
            rows, {name: build_metrics(name, rule) for name, rule in rules.items()}
        )
        for rows, rules in zip(dimensions, (customer_rules, product_rules), strict=True)
    )


def quality_dates(spark: SparkSession, location: str) -> DataFrame:
    """Check that dates are present and chronologically consistent."""
    layers = open_layers(spark, location)
    today = f"DATE '{layers.as_of}'"
    sales_checks = {
        "order_date_missing": "order_date IS NULL",
        "shipping_date_missing": "shipping_date IS NULL",
        "due_date_missing": "due_date IS NULL",
        "shipped_before_order": "shipping_date < order_date",
        "due_before_order": "due_date < order_date",
        "ordered_before_customer": "order_date < create_date",
    }
    customer_checks = {
        "create_date_missing": "create_date IS NULL",
        "birthdate_missing": "birthdate IS NULL",
        "birthdate_implausible": f"birthdate NOT BETWEEN {today} - INTERVAL {MAX_PLAUSIBLE_AGE} YEARS AND {today}",
    }
    return union_all(
        [
            _count_violations(
                layers.star.sales(
                    "order_date", "shipping_date", "due_date", "create_date"
                ),
                sales_checks,
            ),
            _count_violations(
                layers.star.customers("create_date", "birthdate"), customer_checks
            ),
            _count_violations(
                layers.star.products("start_date"),
                {"start_date_missing": "start_date IS NULL"},
            ),
        ]
    )


def quality_measures(spark: SparkSession, location: str) -> DataFrame:
    """Check that quantity, price and amount in the fact table are present, positive and consistent."""
    return _count_violations(
        open_layers(spark, location).star.sales("sales_amount", "quantity", "price"),
        MEASURE_FAULTS,
    )


def quality_fact_grain(spark: SparkSession, location: str) -> DataFrame:
    """Check that a product appears once per order: by product key, by product number and within each raw load.

    A duplicate by key blocks the gold load. A duplicate by number indicates join fan-out from a
    product with multiple current versions.
    """
    layers = open_layers(spark, location)
    line_key = ["order_number", "product_number"]
    sales = layers.star.product_sales(*line_key, "product_key").filter(
        all_not_null(["order_number"])
    )
    # A product key maps to one product number, so a single sort numbers the rows of both groupings.
    window = Window.partitionBy(line_key).orderBy("product_key")
    ranked = spread(sales, line_key, layers.underlying(SALES).count()).select(
        F.row_number().over(window).alias("nth"),
        F.rank().over(window).alias("first_of_key"),
    )
    load_line_key = ["sls_ord_num", "sls_prd_key", "ingestion_timestamp"]
    bronze = layers.bronze(SALES).filter(all_not_null(load_line_key))
    load_counts = bronze.groupBy(load_line_key).agg(F.expr("count(*) AS rows"))

    def count_duplicates(offset: str) -> dict[str, Column]:
        return {
            "violations": F.expr(f"count_if({offset} = 1)"),
            "surplus_rows": F.expr(f"count_if({offset} > 0)"),
        }

    fact_checks = {
        "fact_product_key": count_duplicates("nth - first_of_key"),
        "fact_product_number": count_duplicates("nth - 1"),
    }
    sum_exprs = {
        "checked_rows": "rows",
        "violations": "int(rows > 1)",
        "surplus_rows": "rows - 1",
    }
    feed_checks = {
        "feed_load": {name: total(F.expr(expr)) for name, expr in sum_exprs.items()}
    }
    return build_scorecard(ranked, fact_checks).unionByName(
        build_scorecard(load_counts, feed_checks)
    )


def _count_violations(rows: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
    return build_scorecard(
        rows,
        {
            check: {"violations": F.count_if(F.expr(expr))}
            for check, expr in predicates.items()
        },
    )


def _count_duplicate_values(rows: DataFrame) -> DataFrame:
    columns = rows.columns
    values = rows.selectExpr(
        *[f"string({name}) AS {name}" for name in columns]
    ).unpivot([], columns, "name", "value")
    value_counts = (
        values.filter("value IS NOT NULL")
        .groupBy("name", "value")
        .agg(F.expr("count(*) AS rows"))
    )
    return build_scorecard(
        value_counts,
        {
            name: {
                "checked_rows": total(F.expr(f"if(name = '{name}', rows, 0)")),
                "violations": F.expr(f"count_if(name = '{name}' AND rows > 1)"),
                "affected_rows": total(
                    F.expr(f"if(name = '{name}' AND rows > 1, rows, 0)")
                ),
            }
            for name in columns
        },
    )


def _is_trimmed(column: str) -> Column:
    """Check that a value has no leading or trailing space, tab or no-break space."""
    return ~F.rlike(column, F.lit(r"\A[ \t\xA0]|[ \t\xA0]\z"))

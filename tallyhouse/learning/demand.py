"""Monthly demand forecasting per product category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null, calendar_months_between
from tallyhouse.layers import open_layers
from tallyhouse.session import materialize

#: Sales volume, in units, at which a category's own growth and the overall growth are weighted equally.
_POOLING_UNITS = 5000
#: Limit on the yearly growth factor, up or down. Anything beyond it is treated as a temporary ramp-up or wind-down.
_MAX_GROWTH = 2.0
#: Cap on compounded growth, so that a sale dated in the wrong century cannot dominate the forecast.
_MAX_TOTAL_GROWTH = 8.0
#: Exponential decay of the seasonal average: each year gets this fraction of the following year's weight.
_YEARLY_DECAY = 0.75
#: Number of recent months averaged as a fallback when a calendar month has no history.
_RECENT_MONTHS = 3


def learn_demand_forecast(
    spark: SparkSession,
    location: str,
    first_month: date = date(2024, 8, 1),
    months: int = 3,
) -> DataFrame:
    """Return forecast and actual units per category for ``months`` months starting at ``first_month``."""
    sales = open_layers(spark, location).star.product_sales(
        "category", "order_date", "quantity"
    )
    valid_sales = sales.filter(all_not_null(["category", "order_date"])).filter(
        "quantity > 0"
    )
    return forecast_demand(valid_sales, first_month, months)


def forecast_demand(sales: DataFrame, first_month: date, months: int) -> DataFrame:
    """Forecast demand with a seasonal growth model fitted on the sales before ``first_month``.

    Each forecast is a growth-adjusted weighted average of the same calendar month in all prior years.
    Growth compares the last twelve months with the previous twelve. It is mostly noise for
    low-volume categories, so it is shrunk towards the overall growth across categories.
    """
    monthly_units = materialize(
        sales.groupBy(
            "category",
            calendar_months_between(F.lit(first_month), "order_date").alias("month"),
        ).agg(F.expr("sum(quantity) AS units"))
    )
    history = monthly_units.filter("month < 0")
    earliest_month = history.agg(F.min("month")).first()[0] or -1
    yoy_months = min(12, max(0, -earliest_month - 12))
    trends = history.groupBy("category").agg(
        F.expr("min(month) AS since"),
        F.expr(f"sum(if(month >= {-yoy_months}, units, 0)) AS this_year"),
        F.expr(
            f"sum(if(month BETWEEN {-yoy_months - 12} AND -13, units, 0)) AS last_year"
        ),
        F.expr(
            f"sum(if(month >= {-_RECENT_MONTHS}, units, 0)) / least({_RECENT_MONTHS}, -min(month)) AS recent"
        ),
    )
    series = monthly_units.groupBy("category").agg(
        F.expr("map_from_entries(collect_list(struct(month, units))) AS units")
    )
    overall_growth = trends.selectExpr(
        "coalesce(try_divide(sum(this_year), sum(last_year)), 1)"
    )
    pooled_growth = (
        f"(this_year + {_POOLING_UNITS} * overall) / (last_year + {_POOLING_UNITS})"
    )
    projected = f"coalesce(units[int(month - 12 * years)], 0) * least(pow(growth, years), {_MAX_TOTAL_GROWTH}D)"
    weight = (
        f"if(month - 12 * years BETWEEN since AND -1, pow({_YEARLY_DECAY}D, years), 0)"
    )
    return (
        trends.withColumn("overall", overall_growth.scalar())
        .withColumn(
            "growth",
            F.expr(
                f"least(greatest({pooled_growth}, 1 / {_MAX_GROWTH}D), {_MAX_GROWTH}D)"
            ),
        )
        .join(series, "category")
        .withColumn("month", F.expr(f"explode(sequence(0, {months - 1:d}))"))
        .withColumn("years", F.expr("explode(sequence(0, (month - since) div 12))"))
        .groupBy(
            "category",
            F.add_months(F.lit(first_month.replace(day=1)), "month").alias(
                "forecast_month"
            ),
        )
        .agg(
            F.expr("coalesce(max(units[month]), 0) AS actual_units"),
            F.expr(
                f"coalesce(try_divide(sum({weight} * {projected}), sum({weight})), max(recent)) AS forecast_units"
            ),
        )
    )

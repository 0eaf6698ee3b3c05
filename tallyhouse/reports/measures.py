"""Business definitions shared across reports and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Additive measures in the fact table.
MEASURES = ("sales_amount", "quantity")

#: Columns that must be non-null for a sales line to count as a customer purchase.
PURCHASE_COLUMNS = ("customer_id", "order_number", "order_date")


def totals() -> list[Column]:
    """Return aggregate expressions for total revenue and quantity."""
    return [
        F.expr("sum(sales_amount) AS total_sales"),
        F.expr("sum(quantity) AS total_quantity"),
    ]


def subtotals() -> list[Column]:
    """Return ``line_count`` and per-measure sums, keeping the measure names so :func:`totals` can re-aggregate them."""
    return [
        F.expr("count(*) AS line_count"),
        *[F.expr(f"sum({name}) AS {name}") for name in MEASURES],
    ]

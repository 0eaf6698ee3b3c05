"""Exact medians computed without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mark_median_rows(
    histogram: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    weight_column: str,
) -> DataFrame:
    """Add ``middle``: the value on the one or two rows at each group's median position, null elsewhere.

    ``histogram`` has one row per group and distinct value, with its frequency in ``weight_column``.
    The mean of ``middle`` per group is the exact median. Null values are ignored. A task only
    processes a group's distinct values, regardless of how many rows they represent.
    """
    window = Window.partitionBy(*group_columns).orderBy(value_column)
    weight = F.when(F.isnotnull(value_column), F.col(weight_column))
    cumulative_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_median_row = (2 * (cumulative_weight - weight) <= total_weight) & (
        2 * cumulative_weight >= total_weight
    )
    return histogram.withColumn("middle", F.when(is_median_row, F.col(value_column)))

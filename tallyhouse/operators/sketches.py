"""Mergeable sketches for approximate distinct counts, frequent values and quantiles.

Every task builds its own sketch, and a large table has hundreds of thousands of tasks. Sketches are
therefore merged in two stages, first per task group, so that no single task receives all of them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TASK_GROUPS = 512
#: Keeps the count error below 0.03 percent of the total row count.
_MIN_COUNTERS = 10_000
#: Keeps the quantile rank error below 0.05 percent of the total row count.
_QUANTILE_SKETCH_SIZE = 8192


def task_group() -> Column:
    """Return the grouping key for the first of the two merge stages."""
    return (F.spark_partition_id() % _TASK_GROUPS).alias("task_group")


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into an HLL sketch with a standard error below one percent."""
    # Hash first to support every data type, as well as empty strings, which the sketch would skip.
    return F.expr(f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), 14)")


def estimate_frequent_values(
    df: DataFrame, column: str, min_share: float, per: Sequence[str] = ()
) -> DataFrame:
    """Estimate which values of ``column`` make up at least ``min_share`` of the non-null rows in each ``per`` group.

    Each value is returned with its ``estimated_rows`` and the group's exact ``total_rows``. At most
    ``2 / min_share`` values are returned per group.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = max(top_k, _MIN_COUNTERS)
    return (
        df.filter(F.isnotnull(column))
        .groupBy(*per, task_group())
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {num_counters}) AS sketch"),
            F.expr("count(*) AS rows"),
        )
        .groupBy(*per, F.lit("all tasks"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(rows) AS total_rows"),
        )
        .selectExpr(
            *per,
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS ({column}, estimated_rows)",
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )


def estimate_quantiles(
    df: DataFrame, column: str, quantiles: Mapping[str, float], per: Sequence[str]
) -> DataFrame:
    """Estimate the named quantiles of an integer column per group, with the exact non-null count in ``rows``.

    An estimate is always a value that occurs in the group.
    """
    estimates = [
        f"kll_sketch_get_quantile_bigint(sketch, {q}D) AS {name}"
        for name, q in quantiles.items()
    ]
    return (
        df.filter(F.isnotnull(column))
        .groupBy(*per, task_group())
        .agg(
            F.expr(
                f"kll_sketch_agg_bigint({column}, {_QUANTILE_SKETCH_SIZE}) AS sketch"
            ),
            F.expr("count(*) AS rows"),
        )
        .groupBy(*per)
        .agg(
            F.expr(f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE}) AS sketch"),
            F.expr("sum(rows) AS rows"),
        )
        .selectExpr(*per, "rows", *estimates)
    )

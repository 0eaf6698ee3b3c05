"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import unique


def deduplicate_by_precedence(
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Keep the greatest row per key by ``precedence``, breaking ties on the remaining columns in order.

    Nulls sort lowest, and null keys compare equal. This uses an aggregation rather than a window,
    so every task reduces a hot key to one row before the shuffle. Additional ``aggregates`` are
    computed over all rows of each key and added as columns without an extra shuffle.
    """
    sort_columns = ", ".join(
        column for column in unique(*precedence, *rows.columns) if column not in keys
    )
    extra_aggregates = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduped = rows.groupBy(*keys).agg(
        F.expr(f"max(struct({sort_columns})) AS winner"), *extra_aggregates
    )
    return deduped.selectExpr(
        *[name if name in keys else f"winner.{name}" for name in rows.columns],
        *aggregates,
    )

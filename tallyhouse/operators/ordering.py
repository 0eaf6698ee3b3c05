"""Row numbers, ranks and running totals for data too large to sort in one task.

A window sorts each of its partitions in one task: the whole table if it has no partition key, a
third of it if one key is hot. These operators split the data into evenly sized range partitions
("slices"), compute within each slice, and add an offset from the preceding slices. Range boundaries
are sampled, so the partitioned rows are materialized before anything is derived from them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.session import materialize

# monotonically_increasing_id() stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Prepend ``output_column`` with row numbers 1 to N in the given order.

    Requires one shuffle, and collects one row count per slice to the driver.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sliced = materialize(
        ordered.selectExpr(
            "*", "spark_partition_id() _slice", "monotonically_increasing_id() _id"
        )
    )
    row_counts = dict(sliced.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    slice_offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sliced.selectExpr(
        f"{slice_offset} + (_id & {2**_ROW_BITS - 1}) AS {output_column}", *df.columns
    )


def add_preceding_aggregates(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column | str],
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``sums`` and ``maxima`` map output column names to their inputs; for a group's first row they
    are 0 and null respectively. ``order`` must be unique within a group. If ``within`` is empty,
    the whole table is one group.
    """
    maxima = maxima or {}
    inputs = {**sums, **maxima}
    agg_funcs = {name: F.sum if name in sums else F.max for name in inputs}
    group_key = F.struct(*within) if within else F.lit(0)
    sliced = materialize(
        df.repartitionByRange(*within, *order).withColumns(
            {"_group": group_key, "_slice": F.spark_partition_id()}
        )
    )

    # Only a slice's last group can span into the next slice, so both broadcasts hold at most two rows per slice.
    boundary_groups = sliced.groupBy("_slice").agg(F.max("_group").alias("_group"))
    preceding_slices = _preceding_frame(Window.partitionBy("_group").orderBy("_slice"))
    offsets = (
        sliced.join(F.broadcast(boundary_groups), "_group", "left_semi")
        .groupBy("_slice", "_group")
        .agg(*[agg_funcs[name](value).alias(name) for name, value in inputs.items()])
        .select(
            "_slice",
            "_group",
            *[
                agg_funcs[name](name).over(preceding_slices).alias(f"_{name}")
                for name in inputs
            ],
        )
    )

    preceding_rows = _preceding_frame(
        Window.partitionBy("_slice", "_group").orderBy(*order)
    )
    results = {
        name: F.zeroifnull(F.sum(value).over(preceding_rows)) + F.zeroifnull(f"_{name}")
        for name, value in sums.items()
    } | {
        name: F.greatest(F.max(value).over(preceding_rows), f"_{name}")
        for name, value in maxima.items()
    }
    joined = sliced.join(F.broadcast(offsets), ["_slice", "_group"], "left")
    return joined.select(
        *df.columns, *[result.alias(name) for name, result in results.items()]
    )


def rank_descending(
    df: DataFrame, within: Sequence[str], value_column: str, rank_column: str
) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows in the group with a greater ``value_column``, nulls last.

    Ranks distinct values rather than rows, so ties add no ranking cost. ``df``
    is read twice.
    """
    value_counts = df.groupBy(*within, value_column).count()
    ranks = add_preceding_aggregates(
        value_counts,
        within,
        [F.desc_nulls_last(value_column)],
        sums={rank_column: "count"},
    )
    return join_null_safe(
        df,
        ranks.selectExpr(*within, value_column, f"{rank_column} + 1 AS {rank_column}"),
        [*within, value_column],
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

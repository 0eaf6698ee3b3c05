"""Cube aggregation with exact distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import total
from tallyhouse.operators.tallies import union_all
from tallyhouse.session import materialize


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, str],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Compute sums and distinct counts for every subset of ``dimensions``, with the grouping id in ``rolled_up``.

    Spark's built-in cube expands each row once per grouping set and distinct count before the
    shuffle: 48 times for four dimensions and two counts. This avoids shuffling expanded rows.
    Sums roll up from the finest-grain cells. For a distinct count, each entity's finest-grain cells
    are collected into a set, which is bounded by the cube size even for a hot key. The entity is
    then counted once in every cell that those roll up to.

    Each cell has a 64-bit id, the XOR of the hashes of its dimension values. On an id collision
    the job fails rather than merging the cells.
    """
    df = materialize(df.select(*dimensions, *sums.values(), *distinct_counts.values()))
    hashes = f"struct({', '.join(f'xxhash64({index}, {name}) AS {name}' for index, name in enumerate(dimensions))})"
    grouping_sets = [
        [
            name
            for bit, name in enumerate(reversed(dimensions))
            if not grouping_id >> bit & 1
        ]
        for grouping_id in range(2 ** len(dimensions))
    ]
    cell_ids = ", ".join(
        " ^ ".join(f"hashes.{name}" for name in columns) or "0L"
        for columns in grouping_sets
    )

    def count_distinct_per_cell(name: str, column: str) -> DataFrame:
        entity_cells = (
            df.filter(F.isnotnull(column))
            .groupBy(column)
            .agg(F.expr(f"collect_set({hashes}) AS finest"))
        )
        cells = (
            f"array_distinct(flatten(transform(finest, hashes -> array({cell_ids}))))"
        )
        return (
            entity_cells.selectExpr(f"explode({cells}) AS cell_id")
            .groupBy("cell_id")
            .agg(F.count("*").alias(name))
        )

    masked_dims = [
        f"if(getbit(rolled_up, {bit}) = 0, {name}, NULL) AS {name}"
        for bit, name in enumerate(dimensions[::-1])
    ]
    partial_sums = (
        df.groupBy(*dimensions)
        .agg(
            *[F.sum(column).alias(name) for name, column in sums.items()],
            F.expr(f"{hashes} AS hashes"),
        )
        .selectExpr("*", f"posexplode(array({cell_ids})) AS (rolled_up, cell_id)")
        .selectExpr(
            "cell_id",
            f"struct(rolled_up, {', '.join(masked_dims[::-1])}) AS cell",
            *sums,
        )
    )
    return (
        union_all(
            [
                partial_sums,
                *(
                    count_distinct_per_cell(name, column)
                    for name, column in distinct_counts.items()
                ),
            ]
        )
        .groupBy("cell_id")
        .agg(
            F.expr(
                "if(min(cell) = max(cell), min(cell), raise_error('Two cube cells share a number')) AS cell"
            ),
            *[F.sum(name).alias(name) for name in sums],
            *[total(name).alias(name) for name in distinct_counts],
        )
        .select("cell.*", *sums, *distinct_counts)
    )

"""Counts computed in a single job: across tables, across checks, or between two versions of a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import unique
from tallyhouse.session import create_local_dataframe


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def count_rows(tables: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Return one row per ``table_name``, with a row count column for each of its named DataFrames.

    All DataFrames are scanned in one stage. A table whose DataFrames are all empty gets counts of 0.
    """
    count_columns = unique(*[name for dfs in tables.values() for name in dfs])
    tagged = union_all(
        df.selectExpr(f"'{table}' AS table_name", f"'{name}' AS counted")
        for table, dfs in tables.items()
        for name, df in dfs.items()
    )
    placeholders = create_local_dataframe(
        tagged.sparkSession, [(table, "") for table in tables], tagged.schema
    )
    counts = [
        F.expr(f"count_if(counted = '{name}') AS {name}") for name in count_columns
    ]
    return tagged.union(placeholders.coalesce(1)).groupBy("table_name").agg(*counts)


def build_scorecard(
    df: DataFrame, checks: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute one row of aggregates per ``check_name`` in one pass. ``checked_rows`` defaults to the row count."""

    def build_result(check_name: str, aggregates: Mapping[str, Column]) -> Column:
        columns = {
            "check_name": F.lit(check_name),
            "checked_rows": F.count("*"),
            **aggregates,
        }
        return F.struct(*[value.alias(name) for name, value in columns.items()])

    results = F.array(
        *[
            build_result(check_name, aggregates)
            for check_name, aggregates in checks.items()
        ]
    )
    return df.agg(results.alias("results")).select(F.inline("results"))


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with both row counts and the number of rows removed and added, including duplicates.

    Both differences are computed in a single shuffle, whereas ``exceptAll`` would need one for each.
    """
    tagged = before.selectExpr("*", "1 AS _before", "0 AS _after").unionByName(
        after.selectExpr("*", "0 AS _before", "1 AS _after")
    )
    counts = tagged.groupBy(before.columns).agg(
        F.expr("sum(_before) AS _before"), F.expr("sum(_after) AS _after")
    )
    return counts.selectExpr(
        "coalesce(sum(_before), 0) AS rows_before",
        "coalesce(sum(_after), 0) AS rows_after",
        "coalesce(sum(greatest(_before - _after, 0)), 0) AS rows_removed",
        "coalesce(sum(greatest(_after - _before, 0)), 0) AS rows_added",
    )

"""``MERGE`` as a DataFrame transformation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Return ``target`` with ``source`` merged into it. Keys without nulls must be unique on each side.

    A matched row is updated with all of the source's values, including nulls, except in the
    ``insert_only`` columns. Unmatched source rows are inserted and unmatched target rows are kept.
    Rows with a null in the key never match; they are salted to avoid partition skew.
    """
    salt = F.when(all_not_null(keys), 0).otherwise(F.spark_partition_id())
    old = target.withColumn("_salt", salt).alias("old")
    new = source.withColumn("_salt", salt).alias("new")
    joined = old.join(
        new,
        F.expr(" AND ".join(f"old.{key} = new.{key}" for key in (*keys, "_salt"))),
        "full",
    )

    def build_merge_expr(column: str) -> str:
        preferred, fallback = (
            ("old", "new") if column in insert_only else ("new", "old")
        )
        return f"if({preferred}._salt IS NOT NULL, {preferred}.{column}, {fallback}.{column}) AS {column}"

    return joined.selectExpr(*map(build_merge_expr, target.columns))


def replace_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the target rows whose key appears in ``source``, then insert all source rows.

    Unlike the full outer join in :func:`upsert`, this avoids shuffling the target whenever Spark
    finds the source small enough to broadcast.
    """
    return (
        target.join(source, list(keys), "left_anti")
        .select(target.columns)
        .unionByName(source)
    )

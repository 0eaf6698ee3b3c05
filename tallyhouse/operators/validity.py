"""Validity ranges of versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null, salt
from tallyhouse.operators.joins import Lookup, look_up

_SHARDS_PER_DAY = 64
# The years 1 to 9999 have fewer than 2**22 days.
_CALENDAR_BITS = 22


def close_versions(
    versions: DataFrame,
    entity_keys: Sequence[str],
    start_column: str,
    tiebreakers: Sequence[str],
    end_column: str,
) -> DataFrame:
    """Set ``end_column`` to the day before the entity's next version starts, or null if there is none.

    Versions are ordered by ``start_column``, then ``tiebreakers``, ascending with nulls last. To
    avoid processing a hot entity in one task, versions are first sharded by start date and salt.
    Every version but the last in its shard has a same-day successor, which determines its end date.
    Only the last ones, a bounded number per day, are then sorted per entity.
    """
    order = [F.asc_nulls_last(column) for column in (start_column, *tiebreakers)]
    shard_window = Window.partitionBy(*entity_keys, "_shard").orderBy(*order)
    has_next = F.lead(F.lit(True), default=False).over(shard_window)
    next_start = F.when(
        F.isnull("_shard"), F.lead(start_column).over(shard_window)
    ).otherwise(F.col(start_column))
    return (
        versions.withColumn(
            "_shard",
            F.struct(start_column, salt(*tiebreakers, buckets=_SHARDS_PER_DAY)),
        )
        .withColumn("_shard", F.when(has_next, F.col("_shard")))
        .withColumn(end_column, F.date_sub(next_start, 1))
        .drop("_shard")
    )


def join_as_of(
    events: DataFrame,
    versions: Lookup,
    date_column: str,
    start_column: str,
    similar_rows: DataFrame | None = None,
) -> DataFrame:
    """Left-join each event to the latest version of its key that started on or before ``date_column``.

    Among versions with the same start date, the greatest by the remaining columns in order is used.

    A range join would compare every event with every version of its key, then shuffle the events
    again to pick one. Instead, each key's versions are collected into a sorted timeline with at most
    one entry per day. The join is then a plain :func:`look_up` followed by a binary search per event.
    """
    key = versions.key
    version = F.struct(
        start_column,
        *[
            column
            for column in versions.rows.columns
            if column not in (key, start_column)
        ],
    )
    daily = (
        versions.rows.filter(all_not_null([key, start_column]))
        .groupBy(key, start_column)
        .agg(F.max(version).alias("version"))
    )
    timelines = daily.groupBy(key).agg(
        F.sort_array(F.collect_list("version")).alias("_timeline")
    )
    joined = look_up(
        events, key, versions._replace(rows=timelines), similar_rows
    ).withColumn("_at", F.lit(-1))
    # Unroll the binary search: a lambda over the array would fall back from codegen and copy the array for each row.
    for step in (2**bit for bit in reversed(range(_CALENDAR_BITS))):
        next_index = f"_at + {step}"
        joined = joined.withColumn(
            "_at",
            F.expr(
                f"if(get(_timeline, {next_index}).{start_column} <= {date_column}, {next_index}, _at)"
            ),
        )
    return joined.withColumn("_version", F.expr("get(_timeline, _at)")).select(
        *events.columns, "_version.*"
    )

"""Column profiling of the raw feeds, showing the source data before any cleaning rules are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyhouse.feeds import FEEDS, TEXT, Feed, build_schema
from tallyhouse.functions.common import total
from tallyhouse.layers import open_layers
from tallyhouse.operators.sketches import distinct_sketch, task_group
from tallyhouse.operators.tallies import union_all
from tallyhouse.session import create_local_dataframe

_COUNT_COLUMNS = ("row_count", "null_rows", "blank_rows", "padded_rows")


def approx_feed_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return exact null, blank and padded value counts and an approximate distinct count for each feed column.

    Each table is scanned once, and only its sketches are shuffled. An empty table yields zero counts.
    """
    layers = open_layers(spark, location)
    table_columns = [
        (feed.bronze_table, column) for feed in FEEDS for column in feed.columns
    ]
    columns_df = create_local_dataframe(
        spark, table_columns, build_schema(table_name=TEXT, column_name=TEXT)
    )
    return (
        union_all(
            [
                columns_df,
                *(
                    _compute_partial_profiles(layers.bronze(feed), feed)
                    for feed in FEEDS
                ),
            ]
        )
        .groupBy(columns_df.columns)
        .agg(
            *[total(f"counts.{name}").alias(name) for name in _COUNT_COLUMNS],
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
        )
    )


def _compute_partial_profiles(df: DataFrame, feed: Feed) -> DataFrame:
    profiles = df.groupBy(task_group()).agg(
        F.array(*map(_column_profile, feed.schema)).alias("columns")
    )
    return profiles.select(
        F.lit(feed.bronze_table).alias("table_name"), F.inline("columns")
    )


def _column_profile(field: StructField) -> Column:
    name = field.name
    text_expr = name if field.dataType == TEXT else "string(NULL)"
    conditions = (
        "true",
        f"{name} IS NULL",
        f"trim({text_expr}) = ''",
        f"trim({text_expr}) NOT IN ('', {text_expr})",
    )
    counts = ", ".join(
        f"count_if({condition}) AS {alias}"
        for condition, alias in zip(conditions, _COUNT_COLUMNS)
    )
    return F.struct(
        F.expr(f"'{name}' AS column_name"),
        F.expr(f"struct({counts}) AS counts"),
        distinct_sketch(name).alias("sketch"),
    )

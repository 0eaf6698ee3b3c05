"""Silver upserts that are independent of the arrival order and batching of bronze rows.

Merging loads sequentially takes a key's insert-only columns from its earliest load and the others
from its latest. A stream may deliver loads out of order, or split one across batches. So each row
also stores the highest-priority raw record of its latest load, as ``dwh_last``, and that of its
earliest, as ``dwh_first``, if the two loads differ. Both are ``max`` aggregates, which can be
combined in any order, so late rows are never dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.common import all_not_null
from tallyhouse.plans.silver import SilverModel
from tallyhouse.sources.merge import MergeResult, merge_into
from tallyhouse.sources.warehouse import Transaction

#: Sort key that is larger for earlier loads, so ``max`` selects the earliest.
_REVERSE_INGESTION_ORDER_SQL = (
    "(TIMESTAMP_NTZ '1970-01-01' - dwh_last.ingestion_timestamp)"
)


def state_schema(model: SilverModel, bronze_df: DataFrame) -> StructType:
    """Return the schema of the state table that :func:`upsert_bronze_batch` maintains for ``bronze_df``."""
    return _resolve_silver_rows(
        model,
        _build_candidates(model, bronze_df).withColumn(
            "dwh_first", F.expr(_first_candidate_sql(model))
        ),
    ).schema


def upsert_bronze_batch(
    txn: Transaction, table: str, model: SilverModel, bronze_df: DataFrame
) -> MergeResult:
    """Upsert a bronze batch into ``table``, which has the silver columns plus ``dwh_first`` and ``dwh_last``."""
    if table not in txn.tables:
        txn.create(table, state_schema(model, bronze_df))
    source_df = _build_candidates(model, bronze_df)
    merge_fn = partial(_select_first_and_last, model)
    return merge_into(
        txn,
        table,
        source_df,
        model.keys,
        merge_fn,
        model.cluster_by(),
        model.related_by,
        reread_source=True,
    )


def _build_candidates(model: SilverModel, bronze_df: DataFrame) -> DataFrame:
    """Pack each raw row into a ``dwh_last`` candidate, alongside the cleaned columns used to match stored rows."""
    priority_columns = model.priority()
    return bronze_df.withColumns(priority_columns).select(
        *[
            model.rules.get(name, F.col(name)).alias(name)
            for name in (*model.keys, *model.related_by)
        ],
        F.struct(
            "ingestion_timestamp",
            *priority_columns,
            "file_source",
            *_raw_columns(model),
        ).alias("dwh_last"),
    )


def _first_candidate_sql(model: SilverModel) -> str:
    """Return the SQL expression that converts ``dwh_last`` into a ``dwh_first`` candidate."""
    raw_columns = _raw_columns(model)
    # Columns after the last insert-only one only break ties between rows with equal insert-only values.
    prefix_length = max(
        (
            index + 1
            for index, name in enumerate(raw_columns)
            if name in model.insert_only
        ),
        default=0,
    )
    fields_sql = ", ".join(
        f"dwh_last.{name} AS {name}"
        for name in (*model.priority(), "file_source", *raw_columns[:prefix_length])
    )
    return f"struct({_REVERSE_INGESTION_ORDER_SQL} AS earliness, {fields_sql})"


def _select_first_and_last(
    model: SilverModel, stored: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Select ``dwh_first`` and ``dwh_last`` per key. Rows with a null key column never match and skip the shuffle."""
    has_complete_key = all_not_null(model.keys)
    first_sql = _first_candidate_sql(model)
    combined_df = stored.selectExpr(*model.keys, "dwh_first", "dwh_last").union(
        candidates.selectExpr(*model.keys, "NULL", "dwh_last")
    )
    first_agg = F.expr(f"max(coalesce(dwh_first, {first_sql})) AS dwh_first")
    last_agg = F.expr("max(dwh_last) AS dwh_last")
    first_last_df = (
        combined_df.filter(has_complete_key)
        .groupBy(*model.keys)
        .agg(first_agg, last_agg)
    )
    return model.relate(
        _resolve_silver_rows(
            model, first_last_df.union(combined_df.filter(~has_complete_key))
        )
    )


def _resolve_silver_rows(model: SilverModel, first_last_df: DataFrame) -> DataFrame:
    """Reconstruct each raw row from ``dwh_first`` and ``dwh_last``, then apply the cleaning rules."""

    def build_column_sql(name: str) -> str:
        if name in model.insert_only:
            return f"if(dwh_first IS NULL, dwh_last.{name}, dwh_first.{name}) AS {name}"
        return f"dwh_last.{name}" if name in _raw_columns(model) else name

    raw_df = first_last_df.selectExpr(
        *map(build_column_sql, model.feed.columns),
        "dwh_last.ingestion_timestamp AS dwh_create_date",
        f"if(dwh_first.earliness > {_REVERSE_INGESTION_ORDER_SQL}, dwh_first, NULL) AS dwh_first",
        "dwh_last",
    )
    return model.clean(raw_df, "dwh_create_date", "dwh_first", "dwh_last")


def _raw_columns(model: SilverModel) -> list[str]:
    """Return the feed's columns, excluding key columns that have no cleaning rule."""
    return [
        name
        for name in model.feed.columns
        if name not in model.keys or name in model.rules
    ]

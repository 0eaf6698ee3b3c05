"""Audits of the cleaning and merge rules: changed values, unmapped codes and ignored corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import (
    CUSTOMERS,
    DATE,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    TEXT,
)
from tallyhouse.functions.cleaning import UNKNOWN
from tallyhouse.functions.common import all_not_null
from tallyhouse.layers import Layers, open_layers
from tallyhouse.operators.dedup import deduplicate_by_precedence
from tallyhouse.operators.tallies import build_scorecard, union_all
from tallyhouse.plans.silver import SilverModel
from tallyhouse.quality.checks import MAX_COUNTRY_CODE_LENGTH
from tallyhouse.schemas import silver_schema
from tallyhouse.sources.watermarks import read_bronze_delta

#: The raw columns holding codes that the cleaning rules map to labels.
CODED_COLUMNS = {
    CUSTOMERS: ("cst_material_status", "cst_gndr"),
    PRODUCTS: ("prd_line",),
    DEMOGRAPHICS: ("gen",),
    LOCATIONS: ("cntry",),
}


def audit_cleaning_rules(spark: SparkSession, location: str) -> DataFrame:
    """Count the raw values that each feed column's cleaning rule empties, fills or alters.

    A value is emptied if it was populated and becomes null or ``n/a``, and filled in the reverse
    case. Date parsing does not count as an alteration. A spike in these counts is an early sign that
    a source has changed its format. The product end date is excluded, as it is derived from other
    rows rather than cleaned. Each bronze table is scanned once, without shuffling its rows.
    """
    layers = open_layers(spark, location)
    models = [model for model in map(layers.model, FEEDS) if model.rules]
    return union_all(
        _count_rule_effects(model, layers.bronze(model.feed)) for model in models
    )


def audit_unmapped_codes(spark: SparkSession, location: str) -> DataFrame:
    """List unmapped source codes with their row counts and when they were first and last seen.

    Unmapped codes become ``n/a``, except country codes, which pass through. Frequent ones are
    candidates for the code mappings. Blank values are ignored. A country value counts as a code if
    it has at most ``MAX_COUNTRY_CODE_LENGTH`` characters, excluding spaces, tabs and no-break spaces.
    """
    layers = open_layers(spark, location)
    code_length = F.length(F.translate("code", " \t\N{NO-BREAK SPACE}", ""))

    def unpivot_codes(model: SilverModel) -> DataFrame:
        mappings = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.trim(name).alias("code"),
                model.rules[name].alias("label"),
            )
            for name in CODED_COLUMNS[model.feed]
        ]
        table_name = F.lit(model.feed.bronze_table).alias("table_name")
        return layers.bronze(model.feed).select(
            table_name, "ingestion_timestamp", F.inline(F.array(*mappings))
        )

    return (
        union_all(unpivot_codes(layers.model(feed)) for feed in CODED_COLUMNS)
        .filter(f"code NOT IN ('', '{UNKNOWN}')")
        .filter(
            (F.col("label") == UNKNOWN)
            | (F.expr("label = code") & (code_length <= MAX_COUNTRY_CODE_LENGTH))
        )
        .groupBy("table_name", "column_name", "code")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(ingestion_timestamp) AS first_seen_at"),
            F.expr("max(ingestion_timestamp) AS last_seen_at"),
        )
    )


def audit_ignored_corrections(spark: SparkSession, location: str) -> DataFrame:
    """List the corrections that a merge ignores because they affect insert-only columns.

    These columns are the sales dates, the customer creation date, and the key and start date of a
    product version. Returns one row per record and column where silver differs from the latest load
    it has processed. For an export, this uses silver as of the next merge. Rebuilding silver applies
    the corrections, unless a customer record is superseded by one with a later creation date.
    """
    layers = open_layers(spark, location)
    models = [model for model in map(layers.model, FEEDS) if model.insert_only]
    return union_all(_find_ignored_corrections(layers, model) for model in models)


def _count_rule_effects(model: SilverModel, bronze: DataFrame) -> DataFrame:
    feed = model.feed
    schema = silver_schema(model.feed)
    audited_cols = [
        name
        for name in feed.columns
        if name in model.rules and name not in model.derived
    ]

    def build_metrics(name: str) -> dict[str, Column]:
        raw, cleaned = name, f"cleaned_{name}"
        if schema[name].dataType == TEXT:
            raw = f"nullif({raw}, '{UNKNOWN}')"
            cleaned = f"nullif({cleaned}, '{UNKNOWN}')"
        is_altered = f"{raw} != {cleaned}" if schema[name].dataType != DATE else "false"
        return {
            "emptied_rows": F.expr(
                f"count_if({raw} IS NOT NULL AND {cleaned} IS NULL)"
            ),
            "filled_rows": F.expr(f"count_if({raw} IS NULL AND {cleaned} IS NOT NULL)"),
            "altered_rows": F.expr(f"count_if({is_altered})"),
        }

    comparison = bronze.withColumns(
        {f"cleaned_{name}": model.rules[name] for name in audited_cols}
    )
    counts = build_scorecard(
        comparison, {name: build_metrics(name) for name in audited_cols}
    ).withColumnRenamed("check_name", "column_name")
    return counts.selectExpr(f"'{feed.bronze_table}' AS table_name", "*")


def _find_ignored_corrections(layers: Layers, model: SilverModel) -> DataFrame:
    silver, watermark = layers.merged(model.feed)
    bronze = read_bronze_delta(layers.snapshot, model.feed, None, watermark).filter(
        all_not_null(model.keys)
    )
    priority = model.priority()
    latest = deduplicate_by_precedence(
        bronze.withColumns(priority),
        model.keys,
        ["ingestion_timestamp", *priority, "file_source"],
    )
    stack_args = ", ".join(
        f"'{name}', string(kept.{name}), string(last.{name})"
        for name in model.insert_only
    )
    return (
        silver.alias("kept")
        .join(
            model.clean(latest, "ingestion_timestamp").alias("last"), list(model.keys)
        )
        .selectExpr(
            f"'{model.feed.silver_table}' AS table_name",
            f"concat_ws(' / ', {', '.join(model.keys)}) AS business_key",
            f"stack({len(model.insert_only)}, {stack_args}) AS (column_name, kept_value, ignored_value)",
            "last.ingestion_timestamp AS resent_at",
        )
        .filter("kept_value IS DISTINCT FROM ignored_value")
    )

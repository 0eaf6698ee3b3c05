"""Merge audits: the source file lineage of each silver record, and restatements of published sales."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, SALES, Feed
from tallyhouse.functions.common import (
    all_not_null,
    truncate_to_month,
    timestamp,
    total,
)
from tallyhouse.layers import Layers
from tallyhouse.operators.joins import Lookup, broadcast_if_small, look_up
from tallyhouse.operators.key_filter import flag_bloom_matches
from tallyhouse.operators.tallies import union_all
from tallyhouse.plans.gold import sales_lines
from tallyhouse.plans.silver import MODELS, Sales
from tallyhouse.plans.star import LiveStar
from tallyhouse.schemas import LINEAGE_COLUMNS
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.export import Export
from tallyhouse.sources.watermarks import read_bronze_delta, read_watermarks

_RESTATEMENT_GRAIN = ["order_month", "country", "category"]


def audit_record_lineage(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the files that inserted and last wrote each silver record with a non-null key, after the next merge.

    Silver stores neither, so both are derived from bronze, along with the number of raw rows and files
    that contain the key. Each bronze table is scanned once, reading only its key and lineage columns.
    """
    export = Export(spark, export_dir)
    watermarks = read_watermarks(export)

    def build_feed_lineage(feed: Feed) -> DataFrame:
        model = MODELS[feed]()
        watermark = watermarks[feed.silver_table]
        sort_key = F.struct(*model.priority().values(), *LINEAGE_COLUMNS)
        is_stored = F.col("ingestion_timestamp") <= timestamp(watermark)
        df = read_bronze_delta(
            export, feed, None, max(watermark, export.run_time)
        ).filter(all_not_null(model.keys))
        tagged = df.withColumns(
            {
                "stored": F.when(is_stored, sort_key),
                "merged": F.when(~is_stored, sort_key),
            }
        )
        max_aggs = [F.max(column).alias(column) for column in ("stored", "merged")]
        by_file = model.clean(tagged, "stored", "merged", "file_source").groupBy(
            *model.keys, "file_source"
        )
        by_key = by_file.agg(*max_aggs, F.expr("count(*) AS rows")).groupBy(*model.keys)
        record_key, line_key, *_ = [*model.keys, "NULL"]
        return by_key.agg(
            *max_aggs,
            F.expr("sum(rows) AS bronze_rows"),
            F.expr("count(*) AS file_count"),
        ).selectExpr(
            f"'{feed.silver_table}' AS table_name",
            f"string({record_key}) AS record_key",
            f"string({line_key}) AS line_key",
            "nvl(stored, merged).file_source AS inserted_file",
            "nvl(stored, merged).ingestion_timestamp AS inserted_load",
            "nvl(merged, stored).file_source AS written_file",
            "nvl(merged, stored).ingestion_timestamp AS written_load",
            "bronze_rows",
            "file_count",
        )

    return union_all(map(build_feed_lineage, FEEDS))


def compute_restatements(before: Layers, after: Layers) -> DataFrame:
    """Compute how the silver loads between two warehouse snapshots restate sales by month, country and category.

    ``sales_after`` is ``sales_before`` plus three changes: existing lines reclassified by customer and
    product updates, corrections to existing lines, and new lines. Only the lines upserted by the loads
    are joined to their previous versions.
    """
    old_sales = before.underlying(SALES)
    watermark = timestamp(read_watermarks(before.snapshot)[SALES.silver_table])
    upserts = after.underlying(SALES).filter(F.col("dwh_create_date") > watermark)
    keys = list(Sales.keys)
    has_keys = all_not_null(Sales.keys)
    key_hash = F.xxhash64(*keys)
    candidates = flag_bloom_matches(
        old_sales.filter(has_keys),
        key_hash,
        upserts.select(key_hash),
        upserts.count(),
        "_likely",
    ).filter("_likely")
    replaced = materialize(candidates.join(upserts, keys, "left_semi"))
    replaced_keys = broadcast_if_small(replaced.select(keys), replaced.count())
    corrected = upserts.filter(has_keys).join(replaced_keys, keys, "left_semi")

    parts = {
        "moved": old_sales,
        "replaced": replaced,
        "corrected": corrected,
        "written": upserts,
    }
    sums = [
        total(F.when(F.col("part") == part, F.col("sales_amount"))).alias(part)
        for part in ("old", *parts)
    ]
    return (
        _attribute_sales_to_grain(before, after, parts)
        .groupBy(_RESTATEMENT_GRAIN)
        .agg(*sums)
        .selectExpr(
            *_RESTATEMENT_GRAIN,
            "old AS sales_before",
            "moved - old AS master_data_change",
            "corrected - replaced AS correction_change",
            "written - corrected AS new_lines_change",
            "moved - replaced + written AS sales_after",
        )
    )


def _attribute_sales_to_grain(
    before: Layers, after: Layers, parts: dict[str, DataFrame]
) -> DataFrame:
    """Attribute the sales of each ``part`` to a month, country and category using the ``after`` dimensions.

    The ``moved`` lines are also attributed using the ``before`` dimensions, as part ``old``.
    The lookup tables cover both snapshots, so each line is looked up only once.
    """
    stars = LiveStar(before), LiveStar(after)
    lookups = run_concurrently(
        after.spark,
        partial(_build_category_lookup, *stars),
        partial(_build_country_lookup, *stars),
    )
    lines = union_all(
        sales_lines(df).withColumn("part", F.lit(part)) for part, df in parts.items()
    )
    month = truncate_to_month("order_date").alias("order_month")
    lines = lines.select("part", "customer_id", "product_number", month, "sales_amount")
    for lookup in lookups:
        lines = look_up(lines, lookup.key, lookup, sales_lines(after.underlying(SALES)))
    grouped = lines.groupBy(
        "part",
        "order_month",
        "old_country",
        "new_country",
        "category",
        "old_copies",
        "new_copies",
    )
    unpivot = """stack(2, 'old', old_country, if(part = 'moved', coalesce(old_copies, 1), 0),
                         part, new_country, coalesce(new_copies, 1)) AS (part, country, copies)"""
    totals = grouped.agg(F.expr("sum(sales_amount) AS amount")).selectExpr(
        "order_month", "category", "amount", unpivot
    )
    return totals.filter("copies > 0").selectExpr(
        "part", *_RESTATEMENT_GRAIN, "amount * copies AS sales_amount"
    )


def _build_country_lookup(before: LiveStar, after: LiveStar) -> Lookup:
    """Build a lookup of each customer's ``old_country`` and ``new_country``."""

    def get_countries(star: LiveStar, alias: str) -> DataFrame:
        return (
            star.customers("customer_id", "country")
            .filter("customer_id IS NOT NULL")
            .toDF("customer_id", alias)
        )

    old, new = run_concurrently(
        after.spark,
        partial(get_countries, before, "old_country"),
        partial(get_countries, after, "new_country"),
    )
    lookup_df = materialize(old.join(new, "customer_id", "full"))
    return Lookup(lookup_df, "customer_id", lookup_df.count())


def _build_category_lookup(before: LiveStar, after: LiveStar) -> Lookup:
    """Build a lookup of the join fan-out (``old_copies``, ``new_copies``) per product number and category.

    The fan-out is the number of fact rows per sales line. If a snapshot lacks the product number,
    the line counts once, with a null category.
    """
    products = union_all(
        star.products("product_number", "category").withColumn(
            "is_old", F.lit(star is before)
        )
        for star in (before, after)
    ).filter("product_number IS NOT NULL")
    counts = F.expr("count_if(is_old) AS old_copies"), F.expr(
        "count_if(NOT is_old) AS new_copies"
    )
    in_one_snapshot = (
        products.groupBy("product_number")
        .agg(*counts)
        .filter("old_copies = 0 OR new_copies = 0")
    )
    unmatched = in_one_snapshot.selectExpr(
        "product_number",
        "bigint(old_copies = 0) AS old_copies",
        "bigint(new_copies = 0) AS new_copies",
    )
    lookup_df = materialize(
        union_all(
            [products.groupBy("product_number", "category").agg(*counts), unmatched]
        )
    )
    return Lookup(lookup_df, "product_number", lookup_df.count())

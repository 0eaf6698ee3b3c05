"""Incremental load of the sales fact with stable surrogate keys.

Since customer and product keys never change, a load only has to merge the lines that are new or
updated in silver, and the existing lines with a late-arriving customer or product.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import BIGINT, CUSTOMERS, SALES, TEXT
from tallyhouse.functions.common import truncate_to_month, timestamp
from tallyhouse.loads.gold import check_grain
from tallyhouse.loads.key_map import (
    CUSTOMER_KEY_MAP,
    PRODUCT_KEY_MAP,
    extend_customer_keys,
    extend_product_keys,
)
from tallyhouse.loads.silver import get_rewrite_marker
from tallyhouse.operators.joins import Lookup, look_up
from tallyhouse.plans.gold import sales_lines
from tallyhouse.schemas import FACT_SALES, SCHEMAS, extend_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.merge import merge_into
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.sources.watermarks import read_watermarks

STABLE_FACT = "gold.stable_fact_sales"

_SCHEMA = extend_schema(
    SCHEMAS[FACT_SALES],
    product_number=TEXT,
    customer_id=BIGINT,
    dwh_change=TEXT,
    dwh_load=BIGINT,
)
_LINE_KEYS = ["order_number", "product_number"]
#: Key under which the load progress is stored in the transaction notes.
_PROGRESS_KEY = "stable fact has taken in"


class _LoadProgress(NamedTuple):
    """The highest assigned surrogate keys, and the watermark and last rewrite marker of silver sales."""

    customers: int
    products: int
    sales: str | None
    rewrite: str | None


def load_stable_fact(warehouse: Warehouse) -> DataFrame:
    """Extend both key maps and merge silver changes into the fact table in a single commit.

    Returns the stored fact, with the ``change`` that this load made to each row: ``inserted``,
    ``updated``, ``rekeyed`` or ``kept``. If silver sales were rebuilt or repaired since the last
    load, lines may have been deleted, so the fact is fully rebuilt with the same surrogate keys.
    """
    with warehouse.change() as txn:
        watermarks = read_watermarks(txn)
        max_customer_key, max_product_key = run_concurrently(
            txn.spark,
            lambda: extend_customer_keys(txn, watermarks[CUSTOMERS.silver_table]),
            lambda: extend_product_keys(txn),
        )
        current = _LoadProgress(
            max_customer_key,
            max_product_key,
            watermarks[SALES.silver_table].isoformat(),
            get_rewrite_marker(txn, SALES),
        )
        previous = (
            _LoadProgress(*txn.notes[_PROGRESS_KEY])
            if _PROGRESS_KEY in txn.notes
            else None
        )
        if previous != current:
            if previous is None or previous.rewrite != current.rewrite:
                txn.create(STABLE_FACT, _SCHEMA)
                previous = current._replace(sales=None)
            _merge_stable_fact(txn, previous, current)
            txn.notes[_PROGRESS_KEY] = list(current)
    change_expr = f"if(dwh_load = {txn.version}, dwh_change, 'kept') AS change"
    return txn.read(STABLE_FACT).selectExpr(*SCHEMAS[FACT_SALES].names, change_expr)


def _merge_stable_fact(
    txn: Transaction, previous: _LoadProgress, current: _LoadProgress
) -> None:
    silver = txn.read(SALES.silver_table)
    if previous.sales:
        silver = silver.filter(
            F.col("dwh_create_date") > timestamp(datetime.fromisoformat(previous.sales))
        )
    incoming = sales_lines(silver)
    customers = txn.read(CUSTOMER_KEY_MAP).select("customer_id", "customer_key")
    products = txn.read(PRODUCT_KEY_MAP).select("product_number", "product_key")

    def backfill_keys(df: DataFrame) -> DataFrame:
        return _backfill_late_arriving_keys(
            df, customers, products, previous, current, txn.version
        )

    def merge_lines(existing: DataFrame, _: DataFrame) -> DataFrame:
        existing_keys = existing.selectExpr(
            *_LINE_KEYS, "'updated' AS dwh_change"
        ).distinct()
        lines = incoming.dropna(subset=_LINE_KEYS).join(
            existing_keys, _LINE_KEYS, "left"
        )
        lines = lines.unionByName(
            incoming.filter("order_number IS NULL OR product_number IS NULL"), True
        )
        lines = look_up(
            lines,
            "product_number",
            Lookup(products, "product_number", current.products),
            incoming,
        )
        lines = look_up(
            lines,
            "customer_id",
            Lookup(customers, "customer_id", current.customers),
            incoming,
        )
        upserts = lines.fillna({"dwh_change": "inserted"}).withColumn(
            "dwh_load", F.lit(txn.version)
        )
        return (
            backfill_keys(existing)
            .join(incoming, _LINE_KEYS, "left_anti")
            .unionByName(upserts)
        )

    backfilled = backfill_keys(txn.read(STABLE_FACT)).filter(
        F.col("dwh_load") == txn.version
    )
    affected_keys = incoming.select(_LINE_KEYS).union(backfilled.select(_LINE_KEYS))
    check_grain(
        merge_into(
            txn,
            STABLE_FACT,
            affected_keys,
            _LINE_KEYS,
            merge_lines,
            truncate_to_month("order_date"),
            _LINE_KEYS,
        ).added
    )


def _backfill_late_arriving_keys(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    previous: _LoadProgress,
    current: _LoadProgress,
    load_version: int,
) -> DataFrame:
    """Backfill existing fact rows with the surrogate keys assigned since ``previous``.

    A sales line has one row per product with its product number. Rows for newly added products
    are exploded from the row with the lowest product key, or from the row with a null product key.
    """
    added_keys = F.expr(
        f"collect_list(product_key) FILTER (WHERE product_key > {previous.products}) AS added_keys"
    )
    late_products = products.groupBy("product_number").agg(
        F.expr("min(product_key) AS first_key"), added_keys
    )
    late_customers = customers.filter(f"customer_key > {previous.customers}").toDF(
        "customer_id", "late_key"
    )
    lookups = [
        Lookup(
            late_products.filter("size(added_keys) > 0"),
            "product_number",
            current.products - previous.products,
        ),
        Lookup(late_customers, "customer_id", current.customers - previous.customers),
    ]
    joined = fact
    for lookup in lookups:
        joined = look_up(joined, lookup.key, lookup, similar_rows=fact)
    keys = """CASE WHEN product_key IS NULL THEN added_keys
                   WHEN product_key = first_key THEN array(product_key) || added_keys
                   ELSE array(product_key) END"""
    is_late = f"late_key IS NOT NULL OR product_key > {previous.products}"
    updates = {
        "customer_key": F.coalesce("late_key", "customer_key"),
        "dwh_change": F.expr(f"if({is_late}, 'rekeyed', dwh_change)"),
        "dwh_load": F.expr(f"if({is_late}, {load_version}, dwh_load)"),
    }
    return (
        joined.withColumn("product_key", F.explode_outer(F.expr(keys)))
        .withColumns(updates)
        .select(fact.columns)
    )

"""Key maps for downstream systems that store surrogate keys, which every gold load reassigns.

Consumers can either use stable keys or track the key changes between two loads.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import BIGINT, CUSTOMERS, PRODUCTS, TEXT, TIMESTAMP, build_schema
from tallyhouse.functions.common import timestamp
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans.star import Star
from tallyhouse.session import map_concurrently
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.sources.watermarks import read_bronze_delta

CUSTOMER_KEY_MAP = "gold.customer_key_map"
PRODUCT_KEY_MAP = "gold.product_key_map"


def load_customer_keys(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Run :func:`extend_customer_keys` in a transaction and return the updated key map."""
    with warehouse.change() as txn:
        extend_customer_keys(txn, run_time)
    return txn.read(CUSTOMER_KEY_MAP)


def extend_customer_keys(txn: Transaction, run_time: datetime) -> int:
    """Assign sequential keys, in id order, to new customers ingested by ``run_time``, and return the last key.

    The map is append-only. Its latest timestamp serves as the watermark for reading bronze.
    """
    txn.ensure(
        CUSTOMER_KEY_MAP,
        build_schema(
            customer_id=BIGINT, customer_key=BIGINT, dwh_create_date=TIMESTAMP
        ),
    )
    key_map_df = txn.read(CUSTOMER_KEY_MAP)
    last_key, watermark = key_map_df.agg(
        F.max("customer_key"), F.max("dwh_create_date")
    ).first()
    delta_df = read_bronze_delta(txn, CUSTOMERS, watermark, run_time).selectExpr(
        "cst_id AS customer_id"
    )
    new_customers_df = (
        delta_df.filter("customer_id IS NOT NULL")
        .distinct()
        .join(key_map_df, "customer_id", "left_anti")
    )
    new_keys_df = number_rows(
        new_customers_df, ["customer_id"], "customer_key"
    ).withColumn("dwh_create_date", timestamp(run_time))
    return _append_keys(txn, CUSTOMER_KEY_MAP, new_keys_df, last_key or 0)


def extend_product_keys(txn: Transaction) -> int:
    """Assign sequential keys to new silver products, ordered by latest start date, and return the last key.

    The natural key is (product number, category), so the surrogate key is stable across product versions.
    """
    natural_key = ["product_number", "category_id"]
    txn.ensure(
        PRODUCT_KEY_MAP,
        build_schema(product_number=TEXT, category_id=TEXT, product_key=BIGINT),
    )
    key_map_df = txn.read(PRODUCT_KEY_MAP)
    versions_df = (
        txn.read(PRODUCTS.silver_table)
        .select("prd_key", "cat_id", "prd_start_dt")
        .toDF(*natural_key, "start")
    )
    products_df = (
        versions_df.dropna(subset=natural_key)
        .groupBy(natural_key)
        .agg(F.expr("max(start) AS start"))
    )
    new_products_df = products_df.join(key_map_df, natural_key, "left_anti")
    new_keys_df = number_rows(
        new_products_df, [F.asc_nulls_last("start"), *natural_key], "product_key"
    )
    return _append_keys(txn, PRODUCT_KEY_MAP, new_keys_df, key_map_df.count())


def _append_keys(
    txn: Transaction, table: str, new_keys_df: DataFrame, last_key: int
) -> int:
    """Offset the 1-based keys in the first column by ``last_key``, append the rows and return the new last key."""
    key_col = new_keys_df.columns[0]
    if row_count := new_keys_df.count():
        txn.append(table, new_keys_df.withColumn(key_col, F.col(key_col) + last_key))
    return last_key + row_count


def find_key_changes(before: Star, after: Star) -> DataFrame:
    """Return the customer and product ids whose surrogate key differs between two star schema snapshots.

    ``old_key`` is null for a new id, and ``new_key`` is null for a version that is no longer current.
    """

    def get_dimension_keys(star: Star) -> DataFrame:
        customers_df, products_df = star.dimensions(
            ["customer_id", "customer_key"], ["product_id", "product_key"]
        )
        keys_df = customers_df.selectExpr("'customer'", "*").union(
            products_df.selectExpr("'product'", "*")
        )
        return keys_df.toDF("dimension", "source_id", "key").filter(
            "source_id IS NOT NULL"
        )

    old_keys_df, new_keys_df = map_concurrently(
        after.spark, get_dimension_keys, [before, after]
    )
    return (
        old_keys_df.withColumnRenamed("key", "old_key")
        .join(
            new_keys_df.withColumnRenamed("key", "new_key"),
            ["dimension", "source_id"],
            "full",
        )
        .filter("old_key IS DISTINCT FROM new_key")
    )

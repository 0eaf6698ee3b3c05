"""Query plan checks on how much expensive steps shuffle, sort and materialize. All test data is synthetic."""

import random
import re
from functools import partial

import pytest
from pyspark.sql import DataFrame

from tallyhouse import Warehouse, load_silver, open_layers
from tallyhouse.feeds import PRODUCTS, SALES
from tallyhouse.learning import anomalies
from tallyhouse.operators.key_ranges import build_range_filter
from tallyhouse.operators.upsert import upsert
from tallyhouse.plans.silver import Sales
from tallyhouse.quality.checks import quality_fact_grain
from tallyhouse.session import MAX_BROADCAST_BYTES, materialize
from tallyhouse.sources.merge import MergeResult, merge_into
from tallyhouse.streaming.state import upsert_bronze_batch
from tests.support import DAY_1, DAY_2, add_bronze, to_multiset, settings, write_export

#: The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


class RecordingWarehouse(Warehouse):
    """A warehouse that treats every table as large and records the optimized plan of each table's latest write."""

    def __init__(self, spark, root):
        super().__init__(spark, root, small_table_bytes=0, named=False)
        self.plans = {}

    def write_part(self, table, df):
        self.plans[table] = get_optimized_plan(df)
        return super().write_part(table, df)


@pytest.fixture
def large(spark, tmp_path) -> RecordingWarehouse:
    return RecordingWarehouse(spark, str(tmp_path / "warehouse"))


def get_optimized_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def merge_two_corrections(warehouse: Warehouse) -> MergeResult:
    items = warehouse.spark.range(100).selectExpr("'item ' || id AS name", "0 AS value")
    corrections = warehouse.spark.createDataFrame(
        [("item 7", 1), ("item 70", 1)], "name string, value int"
    )
    with warehouse.change() as change:
        change.append("live.items", items)
        return merge_into(
            change, "live.items", corrections, ["name"], partial(upsert, keys=["name"])
        )


def load_sales_for_duplicate_and_unique_products(warehouse: Warehouse) -> None:
    keys = ["AA-AA-P1", "BB-BB-P1", "AA-AA-P2"]
    add_bronze(
        warehouse,
        PRODUCTS,
        DAY_1,
        *[(i, key, "Tent", 1, "R", DAY_1, None) for i, key in enumerate(keys)],
    )
    lines = [("O1", "P1"), ("O2", "P2"), (None, "P1")]
    add_bronze(
        warehouse,
        SALES,
        DAY_1,
        *[(*line, 5, 20240101, 20240102, 20240103, 2, 1, 2) for line in lines],
    )
    load_silver(warehouse, DAY_1, [PRODUCTS, SALES])


def count_shuffled_rows(df: DataFrame) -> list[float]:
    """Execute the query and return the row count of each shuffle since the last checkpoint."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    ]


def test_merge_key_range_filter_is_not_applied_to_copied_or_joined_rows(large):
    removed = merge_two_corrections(large).removed
    assert to_multiset(removed) == to_multiset([("item 7", 0), ("item 70", 0)])
    assert "item 70" not in large.plans["live.items"]
    assert "item 70" not in get_optimized_plan(
        removed.join(large.read("live.items"), "name")
    )


def test_merge_copies_unchanged_rows_without_sorting(large):
    merge_two_corrections(large)
    assert to_multiset(large.read("live.items")) == to_multiset(
        (f"item {i}", int(i in (7, 70))) for i in range(100)
    )
    assert "Sort" not in large.plans["live.items"]


def test_range_filter_covers_all_keys_within_jit_method_size_limit(
    spark, tmp_path, capsys
):
    spark.range(5000).selectExpr("'order ' || id AS name").write.parquet(
        orders_path := str(tmp_path / "orders")
    )
    orders = spark.read.parquet(orders_path)
    filtered = orders.filter(build_range_filter(orders, "name"))
    filtered.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_COMPILED_METHOD_BYTES
    )
    assert filtered.count() == 5000


def test_grain_check_avoids_hash_aggregation_of_fact_rows(spark, hostile_export):
    assert "Aggregate [order_number" not in get_optimized_plan(
        quality_fact_grain(spark, hostile_export)
    )


def test_micro_batch_is_merged_without_being_materialized(large, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        "tallyhouse.sources.merge.materialize",
        lambda df: materialized.append(df) or materialize(df),
    )
    for day, orders in ((DAY_1, range(1)), (DAY_2, range(50))):
        before = large.snapshot()
        add_bronze(
            large,
            SALES,
            day,
            *[
                (f"O{order}", "P1", 5, 20240101, 0, 0, 0, day.day, 1)
                for order in orders
            ],
        )
        with large.change() as change:
            upsert_bronze_batch(
                change,
                "live.lines",
                Sales(),
                change.appended_since(before, SALES.bronze_table),
            )
    assert to_multiset(large.read("live.lines").select("sls_quantity")) == to_multiset(
        [(2,)] * 50
    )
    assert sum(df.count() for df in materialized if "dwh_last" in df.columns) == 1


def test_anomaly_scores_for_small_accounts_skip_buyer_join_and_match_large_account_path(
    spark, monkeypatch
):
    lines = spark.range(300).selectExpr(
        "'O' || id div 3 AS order_number",
        "nullif(id div 3 % 7, 0) AS customer_id",
        "DATE '2024-01-01' + int(id div 3) AS order_date",
        "'P' || id % 11 AS product_number",
        "'C' || id % 11 % 4 AS category_id",
        "1 + id % 5 AS quantity",
        "10 + id % 13 AS price",
        "20L AS sales_amount",
    )
    plans = []
    monkeypatch.setattr(
        anomalies,
        "materialize",
        lambda df: plans.append(get_optimized_plan(df)) or materialize(df),
    )
    scores_without_join = to_multiset(anomalies.rank_anomalous_orders(lines))
    assert not re.search(r"Join Inner.*buyer", "".join(plans))
    monkeypatch.setattr(anomalies, "_FEW_LINES", 0)
    assert to_multiset(anomalies.rank_anomalous_orders(lines)) == scores_without_join
    assert re.search(r"Join Inner.*buyer", "".join(plans))


def test_small_dimension_is_broadcast_despite_duplicate_source_rows(spark, tmp_path):
    product = (1, "AA-AA-P1", "Tent", 1, "R", DAY_1, None, DAY_1, "drop.csv")
    line = ("O1", "P1", 5, 20240101, 0, 0, 2, 1, 2, DAY_1, "drop.csv")
    export = write_export(
        tmp_path, {PRODUCTS.name: [product] * 100, SALES.name: [line]}
    )
    with settings(spark, {MAX_BROADCAST_BYTES: 1000}):
        sales = open_layers(spark, export).star.sales("order_number", "product_key")
    assert "_salt" not in get_optimized_plan(sales)
    assert to_multiset(sales) == to_multiset([("O1", 1)])

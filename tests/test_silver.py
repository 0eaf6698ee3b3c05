"""Tests for incremental silver loads across multiple batches."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from tallyhouse import (
    Export,
    Warehouse,
    adopt_export,
    load_silver,
    open_layers,
    reload_silver,
)
from tallyhouse.feeds import CUSTOMERS, DEMOGRAPHICS, FEEDS, LOCATIONS, PRODUCTS, SALES
from tallyhouse.loads.silver import reset_silver
from tallyhouse.quality.reconciliation import watermark_status
from tallyhouse.rehearsals.stage import FailingWarehouse, InjectedWriteError
from tallyhouse.schemas import WATERMARKS
from tallyhouse.sources.export import DEFAULT_RUN_TIME
from tallyhouse.sources.watermarks import (
    NEVER_LOADED,
    read_bronze_delta,
    read_watermarks,
)
from tallyhouse.sql_definitions import sql_for
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    add_bronze,
    to_multiset,
    connect_duckdb,
    settings,
)


@pytest.fixture(params=["rewritten whole", "rewritten by file"])
def warehouse(request, warehouse):
    warehouse.small_table_bytes = 0 if request.param == "rewritten by file" else 2**30
    return warehouse


def load(warehouse, feed, run_time, *rows):
    add_bronze(warehouse, feed, run_time, *rows)
    load_silver(warehouse, run_time, [feed])
    return open_layers(warehouse.spark, warehouse.root).silver(feed)


def customer(customer_id, first_name, create_date):
    return customer_id, "K", first_name, "Li", "S", "F", create_date


def version(version_id, start_year, product_key="AA-BB-P1"):
    return (
        version_id,
        product_key,
        "Tent",
        5,
        "R",
        datetime(start_year, 7, 1),
        datetime(2001, 1, 1),
    )


def make_sales_line(order_number, day=20230101, price=10):
    return order_number, "P1", 1, day, day, day, 20, 2, price


def test_deduplication_prefers_null_create_date_and_upsert_preserves_stored_date(
    warehouse,
):
    first_batch = [
        customer(1, "old", date(2020, 1, 1)),
        customer(1, "undated", None),
        customer(2, "new", date(2022, 1, 1)),
    ]
    load(
        warehouse,
        CUSTOMERS,
        DAY_1,
        *first_batch,
        customer(None, "a", None),
        customer(None, "b", None),
    )
    merged_df = load(
        warehouse,
        CUSTOMERS,
        DAY_2,
        customer(2, "resent", date(2019, 1, 1)),
        customer(None, "c", None),
    )
    assert to_multiset(
        merged_df.select("cst_id", "cst_firstname", "cst_create_date")
    ) == to_multiset(
        [
            (1, "undated", None),
            (2, "resent", date(2022, 1, 1)),
            (None, "b", None),
            (None, "c", None),
        ]
    )


def test_new_and_late_versions_expire_predecessors_and_resent_version_stays_expired(
    warehouse,
):
    load(warehouse, PRODUCTS, DAY_1, version(1, 2011), version(8, 2011, "AA-BB-P2"))
    load(warehouse, PRODUCTS, DAY_2, version(3, 2013), version(9, 2015, "AA-BB-P2"))
    merged_df = load(
        warehouse, PRODUCTS, DAY_3, version(2, 2012), version(1, 2030, "CC-DD-P7")
    )
    expected_end_dates = {
        1: date(2012, 6, 30),
        2: date(2013, 6, 30),
        3: None,
        8: date(2015, 6, 30),
        9: None,
    }
    assert (
        dict(merged_df.select("prd_id", "prd_end_dt").collect()) == expected_end_dates
    )


def test_sales_upsert_preserves_dates_and_applies_null_updates(warehouse):
    load(warehouse, SALES, DAY_1, make_sales_line("O1"))
    merged_df = load(
        warehouse, SALES, DAY_2, make_sales_line("O1", day=20240505, price=None)
    )
    assert merged_df.collect() == [
        ("O1", "P1", 1, *[date(2023, 1, 1)] * 3, 20, 2, None)
    ]


def test_deduplicates_customer_numbers_with_and_without_erp_prefix(warehouse):
    merged_df = load(
        warehouse,
        DEMOGRAPHICS,
        DAY_1,
        ("NASC1", date(1980, 1, 1), "f"),
        ("C1", date(1990, 1, 1), "m"),
    )
    assert merged_df.collect() == [("C1", date(1980, 1, 1), "Female")]


def test_incremental_load_is_bounded_by_run_time_and_idempotent(spark, warehouse):
    add_bronze(warehouse, LOCATIONS, DAY_2, (None, "US"))
    assert load(warehouse, LOCATIONS, DAY_1, (None, "DE")).collect() == [
        (None, "Germany")
    ]
    status = (
        watermark_status(spark, warehouse.root).filter("pending_rows > 0").collect()
    )
    assert status == [(LOCATIONS.silver_table, DAY_1, 1, 1, DAY_2, DAY_2)]

    committed_version = warehouse.snapshot().version
    for run_time in (DAY_1, DAY_1 - timedelta(days=1)):
        load_silver(warehouse, run_time, [LOCATIONS])
    assert warehouse.snapshot().version == committed_version
    assert (
        len(
            read_bronze_delta(
                warehouse.snapshot(), LOCATIONS, DAY_1, DAY_3
            ).inputFiles()
        )
        == 1
    )


def test_failed_load_commits_nothing_and_retry_inserts_null_key_rows_once(warehouse):
    add_bronze(warehouse, LOCATIONS, DAY_1, (None, "DE"))
    with pytest.raises(InjectedWriteError):
        load_silver(FailingWarehouse(warehouse, [WATERMARKS]), DAY_1)
    assert warehouse.read(LOCATIONS.silver_table).isEmpty()
    load_silver(warehouse, DAY_1)
    assert warehouse.read(LOCATIONS.silver_table).collect() == [
        (None, "Germany", DAY_1)
    ]
    assert read_watermarks(warehouse.snapshot()) == {
        feed.silver_table: DAY_1 for feed in FEEDS
    }


def test_reset_and_reload_reprocess_rows_without_duplicates(warehouse):
    load(warehouse, LOCATIONS, DAY_2, (None, "DE"))
    with warehouse.change() as txn:
        reset_silver(txn, [LOCATIONS], DAY_2)
    assert warehouse.read(LOCATIONS.silver_table).isEmpty()
    assert read_watermarks(warehouse.snapshot()) == {
        LOCATIONS.silver_table: NEVER_LOADED
    }
    reload_silver(warehouse, DAY_1, [LOCATIONS])
    load_silver(warehouse, DAY_3, [LOCATIONS])
    assert warehouse.read(LOCATIONS.silver_table).count() == 1


def test_invalid_date_fails_load_in_strict_mode(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    add_bronze(warehouse, SALES, DAY_1, make_sales_line("O1", day=20230230))
    with pytest.raises(PySparkException):
        load_silver(warehouse, DAY_1, strict_dates=True)
    assert read_watermarks(warehouse.snapshot()) == {}


def test_merge_into_large_table_rewrites_only_affected_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), small_table_bytes=0)
    old_files = set(
        load(
            warehouse, SALES, DAY_1, make_sales_line("O1"), make_sales_line(None)
        ).inputFiles()
    )
    recent_files = (
        set(
            load(
                warehouse, SALES, DAY_2, make_sales_line("O2", day=20240101)
            ).inputFiles()
        )
        - old_files
    )
    merged_df = load(
        warehouse, SALES, DAY_3, make_sales_line("O2", price=11), make_sales_line(None)
    )
    assert old_files <= set(merged_df.inputFiles()) and not recent_files & set(
        merged_df.inputFiles()
    )
    assert to_multiset(merged_df.select("sls_ord_num", "sls_price")) == to_multiset(
        [("O1", 10), ("O2", 11), (None, 10), (None, 10)]
    )


def test_file_level_merge_matches_reference_sql(spark, tmp_path, hostile_export):
    warehouse = Warehouse(spark, str(tmp_path), small_table_bytes=0)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 4}):
        adopt_export(warehouse, Export(spark, hostile_export), DEFAULT_RUN_TIME.date())
    load_silver(warehouse, DEFAULT_RUN_TIME)
    names = [
        "customers",
        "products",
        "sales",
        "demographics",
        "locations",
        "categories",
    ]
    for feed, name in zip(FEEDS, names, strict=True):
        expected = (
            connect_duckdb(hostile_export).execute(sql_for(f"merge_{name}")).fetchall()
        )
        assert to_multiset(warehouse.read(feed.silver_table)) == to_multiset(
            expected
        ), name

"""Tests for end-to-end runs, gold loads, commits and querying tables by name."""

import re
import shutil
from datetime import date, datetime

import pytest

from tallyhouse import (
    Export,
    Warehouse,
    adopt_export,
    create_tables,
    load_warehouse,
    open_layers,
    publish_all,
)
from tallyhouse.cli import main
from tallyhouse.feeds import CATEGORIES, CUSTOMERS, FEEDS, LOCATIONS, PRODUCTS, SALES
from tallyhouse.loads.key_map import load_customer_keys
from tallyhouse.rehearsals.gold import gold_dim_products, run_warehouse
from tallyhouse.rehearsals.names import gold_live_views, run_live_layers
from tallyhouse.rehearsals.stage import FailingWarehouse, InjectedWriteError
from tallyhouse.schemas import DIM_PRODUCTS, FACT_SALES, FILE_LOG, SCHEMAS, WATERMARKS
from tallyhouse.sources import export as exports
from tallyhouse.sources.export import DEFAULT_RUN_TIME
from tallyhouse.sources.warehouse import ConcurrentLoadError
from tallyhouse.sources.watermarks import NEVER_LOADED, read_watermarks
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    add_bronze,
    to_multiset,
    write_landing_file,
    write_export,
)

BUYERS_QUERY = """SELECT order_number, customer_key, customer_id
            FROM gold.fact_sales LEFT JOIN gold.dim_customers USING (customer_key)"""


@pytest.fixture
def landing(landing):
    write_landing_file(landing, CUSTOMERS, "_1", "5,K5,Ann,Li,S,F,2020-01-01")
    write_landing_file(landing, LOCATIONS, "_1", "K-5,DE")
    write_landing_file(landing, PRODUCTS, "_1", "1,AA-BB-P1,Tent,4,R ,2020-01-01,")
    write_landing_file(landing, CATEGORIES, "_1", "AA_BB,Camp,Tents,No")
    write_landing_file(
        landing,
        SALES,
        "_1",
        "O1,P1,5,20230105,20230106,20230110,,2,10",
        ",P1,99,0,0,0,7,1,7",
    )
    return landing


def test_load_recovers_from_write_failure_at_each_step(spark, warehouse, landing):
    for table in (
        SALES.bronze_table,
        FILE_LOG,
        LOCATIONS.silver_table,
        WATERMARKS,
        DIM_PRODUCTS,
        FACT_SALES,
    ):
        with pytest.raises(InjectedWriteError):
            load_warehouse(FailingWarehouse(warehouse, [table]), str(landing), DAY_1)
    load_warehouse(warehouse, str(landing), DAY_1)
    assert to_multiset(spark.sql(BUYERS_QUERY)) == to_multiset(
        [("O1", 1, 5), (None, None, None)]
    )
    assert warehouse.read(FILE_LOG).count() == 5


def test_dry_run_views_reflect_each_successive_load(spark, tmp_path):
    first_run_time = datetime(2025, 3, 15)
    lineage = (DAY_1, "old.csv")
    tables = {
        CUSTOMERS.name: [(5, "K5", "Ann", "Li", "S", "F", None, *lineage)],
        PRODUCTS.name: [(1, "AA-BB-P1", "Tent", 4, "R", None, None, *lineage)],
        LOCATIONS.name: [("K5", "DE", *lineage)],
        SALES.name: [("O1", "P1", 5, 0, 0, 0, 20, 2, 10, *lineage)],
        "etl_watermark": [
            (feed.silver_table, DAY_1, DAY_1) for feed in (CUSTOMERS, PRODUCTS, SALES)
        ],
        "landing_files": [
            (
                "source_crm/sales_details_2.csv",
                DAY_2,
                "h\nO2,P1,5,0,0,0,7,1,7\nO3,P1,6,0,0,0,1,1,1\n",
            ),
            ("source_erp/LOC_A101_2.csv", first_run_time, "h\nK5,US\n"),
        ],
    }
    export = write_export(tmp_path, tables)
    expected_sales = [
        ("start", None, 1, 20, 2),
        ("first", "Germany", 2, 27, 3),
        ("second", "United States", 2, 27, 3),
    ]
    assert to_multiset(
        gold_live_views(spark, export).drop("category", "subcategory")
    ) == to_multiset(expected_sales)
    metrics_df = run_live_layers(spark, export)
    expected_locations = [
        ("start", 1, 0, 0, NEVER_LOADED),
        ("first", 1, 1, 0, first_run_time),
        ("second", 2, 1, 1, DEFAULT_RUN_TIME),
    ]
    assert to_multiset(
        metrics_df.filter(f"feed = '{LOCATIONS.name}'").drop("feed")
    ) == to_multiset(expected_locations)
    assert metrics_df.count() == 18


def test_dry_run_on_export_matches_next_load(spark, warehouse, landing, tmp_path):
    load_warehouse(warehouse, str(landing), DAY_1)
    write_landing_file(
        landing, SALES, " 2+%", "O1,P1,5,0,0,0,,3,10\r", 'é,"P1",5,20230107,0,0,4,,'
    )
    write_landing_file(landing, SALES, "_empty").write_bytes(b"")
    export = exports.write_export(
        warehouse.snapshot(), str(landing), str(tmp_path / "export [1]"), DAY_2
    )
    files = {
        str(path.relative_to(landing)): path.read_bytes().decode()
        for path in landing.glob("*/*")
    }
    assert dict(export.landing_files().drop("modified_at").collect()) == files
    assert export.run_time == DAY_2

    dry_run_rows = to_multiset(run_warehouse(spark, export.folder))
    load_warehouse(warehouse, str(landing), DAY_2)
    assert dry_run_rows == to_multiset(warehouse.read(FACT_SALES))
    assert dry_run_rows.total() == 3


def test_every_table_is_readable_by_name(spark, warehouse, landing, hostile_export):
    adopt_export(
        warehouse, Export(spark, hostile_export), DAY_1.date(), silver=[LOCATIONS]
    )
    for ingested_at in (DAY_1, DAY_2):
        add_bronze(warehouse, LOCATIONS, ingested_at, ("K1", "DE"))
    publish_all(warehouse)
    for table in SCHEMAS:
        assert spark.table(table).dtypes == warehouse.read(table).dtypes
        assert spark.table(table).count() == warehouse.read(table).count()
    with pytest.raises(FileExistsError):
        adopt_export(warehouse, Export(spark, hostile_export), DAY_1.date())


def test_gold_queries_use_column_pruning_and_predicate_pushdown(
    spark, warehouse, landing, capsys
):
    load_warehouse(warehouse, str(landing), DAY_1)
    spark.sql("SELECT sum(price) FROM gold.fact_sales WHERE quantity > 1").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<quantity:int,price:int>"]
    assert "GreaterThan(quantity,1)" in plan

    open_layers(spark, warehouse.root).star.sales("country", "quantity").filter(
        "quantity > 1"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<customer_key:bigint,quantity:int>" in plan
    assert "GreaterThan(quantity,1)" in plan


def test_creating_tables_seeds_watermarks_once(warehouse):
    for now in (DAY_1, DAY_2):
        create_tables(warehouse, now)
    snapshot = warehouse.snapshot()
    assert (snapshot.version, snapshot.tables.keys()) == (1, SCHEMAS.keys())
    assert read_watermarks(snapshot) == {
        feed.silver_table: NEVER_LOADED for feed in FEEDS
    }


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.change() as outer_txn:
        outer_txn.append("gold.one", spark.range(1))
        with warehouse.change() as inner_txn:
            inner_txn.append("gold.other", spark.range(2))
    with pytest.raises(ConcurrentLoadError), warehouse.change() as outer_txn:
        outer_txn.append("gold.one", spark.range(10))
        with warehouse.change() as inner_txn:
            inner_txn.append("gold.one", spark.range(3))
    assert (
        warehouse.read("gold.one").count(),
        warehouse.read("gold.other").count(),
    ) == (4, 2)


def test_snapshot_resolves_latest_version_and_supports_time_travel(warehouse):
    for version in range(1, 20):
        with warehouse.change() as txn:
            txn.notes["number"] = version
        assert warehouse.snapshot().version == version
    assert warehouse.snapshot(7).notes == {"number": 7}


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    add_bronze(warehouse, LOCATIONS, DAY_1, ("K1", "DE"))
    copy = Warehouse(
        spark,
        str(shutil.copytree(warehouse.root.removeprefix("file:"), tmp_path / "copy")),
    )
    assert [
        path.startswith(copy.root)
        for path in copy.snapshot().paths(LOCATIONS.bronze_table)
    ] == [True]
    assert to_multiset(copy.read(LOCATIONS.bronze_table)) == to_multiset(
        warehouse.read(LOCATIONS.bronze_table)
    )


def test_customer_surrogate_keys_are_stable_across_loads(warehouse):
    def load_key_map(run_time, *customer_ids):
        add_bronze(
            warehouse,
            CUSTOMERS,
            run_time,
            *[(customer_id, *[None] * 6) for customer_id in customer_ids],
        )
        return dict(
            load_customer_keys(warehouse, run_time)
            .select("customer_id", "customer_key")
            .collect()
        )

    assert load_key_map(DAY_1, 9, 5, 5, None) == {5: 1, 9: 2}
    assert (
        load_key_map(DAY_2, 9, 7, 1)
        == load_key_map(DAY_3, 1)
        == {5: 1, 9: 2, 1: 3, 7: 4}
    )
    assert load_customer_keys(warehouse, DAY_2).count() == 4


def test_cli_runs_each_command_and_rejects_invalid_arguments(
    spark, landing, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("tallyhouse.cli.build_session", lambda: spark)
    source_root, export, target_root = (
        str(tmp_path / name) for name in ("first", "export", "second")
    )
    with pytest.raises(SystemExit, match="holds no warehouse"):
        main(["silver", source_root])
    commands = [
        ["bronze", source_root, str(landing)],
        ["export", source_root, str(landing), export],
        ["adopt", target_root, export],
    ]
    commands += [
        [name, target_root]
        for name in ("silver", "rebuild", "gold", "keys", "fact", "compact", "obsolete")
    ]
    commands += [
        ["watch", source_root, str(landing)],
        ["gold", source_root, "--quarantine"],
        ["views", source_root, "--stored"],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert Warehouse(spark, target_root).read(FACT_SALES).count() == 2

    capsys.readouterr()
    assert (
        main(
            [
                "job",
                "learn_demand_forecast",
                target_root,
                "--set",
                "first_month=2023-02-01",
                "--set",
                "months=1",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("|2023-") == 1
    with pytest.raises(SystemExit, match="it has top"):
        main(["job", "report_top_products", target_root, "--set", "best=3"])

"""Tests that streams produce the same tables regardless of arrival order and recover from interruptions."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Warehouse
from tallyhouse.cli import main
from tallyhouse.feeds import CUSTOMERS, DEMOGRAPHICS, FEEDS, LOCATIONS, PRODUCTS, SALES
from tallyhouse.rehearsals.stage import FailingWarehouse, InjectedWriteError
from tallyhouse.schemas import DIM_CUSTOMERS, FILE_LOG
from tallyhouse.streaming.arrivals import load_on_arrival
from tallyhouse.streaming.customers import (
    LIVE_CUSTOMERS,
    maintain_customer_waits,
    maintain_customers,
)
from tallyhouse.streaming.inbox import LIVE_TABLES
from tallyhouse.streaming.sales import (
    DAILY_SALES,
    LOAD_MONITOR,
    maintain_daily_sales,
    maintain_load_monitor,
)
from tests import hostile
from tests.support import (
    DAY_1,
    DAY_2,
    add_bronze,
    to_multiset,
    connect_duckdb,
    write_landing_file,
    run_cases_concurrently,
    write_table,
)

DELIVERIES = 4


def uncommit_last_batch(root: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit markers to simulate a crash just after its tables were committed."""
    markers = list(root.glob(f"_streams/*/commits/*{batch_id}*"))
    assert markers
    for marker in markers:
        marker.unlink()


@pytest.mark.parametrize(("run_time", "winner"), [(None, "Later"), (DAY_1, "Newer")])
def test_new_files_load_to_gold_exactly_once_despite_failures(
    spark, tmp_path, landing, run_time, winner
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_landing_file(landing, CUSTOMERS, " 1%", "1,K1,Newer,Li,S,F,2024-01-01")
    write_landing_file(landing, CUSTOMERS, "_invalid", "1;K1")
    write_landing_file(landing, LOCATIONS, "_empty").write_bytes(b"")
    for table, expected_error in (
        (FILE_LOG, StreamingQueryException),
        (DIM_CUSTOMERS, InjectedWriteError),
    ):
        with pytest.raises(expected_error):
            load_on_arrival(
                FailingWarehouse(warehouse, [table]), str(landing), run_time=run_time
            ).awaitTermination()

    late_file = write_landing_file(
        landing, CUSTOMERS, "_2", "1,K1,Later,Li,S,F,2020-01-01"
    )
    os.utime(late_file, (10**9, 10**9))
    rejected_df = load_on_arrival(
        warehouse, str(landing), run_time=run_time
    ).awaitTermination()

    assert [row.file_path for row in rejected_df.collect()] == [
        "source_crm/cust_info_invalid.csv"
    ]
    logged_files = to_multiset(
        warehouse.read(FILE_LOG).select("file_name", "rows_loaded")
    )
    assert logged_files == to_multiset(
        [("cust_info 1%.csv", 1), ("cust_info_2.csv", 1), ("LOC_A101_empty.csv", 0)]
    )
    assert warehouse.read(CUSTOMERS.bronze_table).count() == 2
    assert [row.first_name for row in warehouse.read(DIM_CUSTOMERS).collect()] == [
        winner
    ]


def test_multi_batch_backlog_builds_silver_and_gold_once(spark, tmp_path, landing):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for customer_id in range(3):
        write_landing_file(
            landing, CUSTOMERS, f"_{customer_id}", f"{customer_id},K,Ann,Li,S,F,"
        )
    load_on_arrival(warehouse, str(landing), max_files=1).awaitTermination()
    folders = ("bronze/crm_cust_info", "silver/crm_cust_info", "gold/fact_sales")
    assert [
        len(list(tmp_path.glob(f"warehouse/{folder}/*"))) for folder in folders
    ] == [3, 1, 1]
    assert warehouse.read(DIM_CUSTOMERS).count() == 3


def test_loads_pending_rows_and_empty_files_without_new_data(spark, tmp_path, landing):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    add_bronze(warehouse, CUSTOMERS, DAY_1, (5, *[None] * 6))
    write_landing_file(landing, LOCATIONS, "_empty").write_bytes(b"")
    load_on_arrival(warehouse, str(landing), run_time=DAY_2).awaitTermination()
    assert (
        warehouse.read(DIM_CUSTOMERS).count(),
        warehouse.read(FILE_LOG).count(),
    ) == (1, 1)


def test_long_running_stream_refreshes_gold_at_configured_interval(
    spark, tmp_path, landing
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_landing_file(landing, CUSTOMERS, "_1", "1,K,Ann,Li,S,F,")
    stream = load_on_arrival(
        warehouse, str(landing), every="1 second", refresh_every=timedelta(seconds=2)
    )
    with ThreadPoolExecutor(1) as pool:
        termination_future = pool.submit(stream.awaitTermination)
        deadline = time.monotonic() + 120
        while (
            not (customer_count := warehouse.read(DIM_CUSTOMERS).count())
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        stream.stop()
    assert customer_count and termination_future.result().isEmpty()


def test_cli_follow_populates_every_live_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.cli.build_session", lambda: spark)
    root = str(tmp_path / "warehouse")
    inbox = tmp_path / "inbox"
    tables = hostile.tables(seed=1)
    for feed in FEEDS:
        write_table(inbox / feed.name / "rows.parquet", feed.name, tables[feed.name])
    futures = run_cases_concurrently(
        lambda table: main(["follow", root, str(inbox), table]), LIVE_TABLES
    )
    for table in LIVE_TABLES:
        assert futures[table].result() == 0
        assert not Warehouse(spark, root).read(table).isEmpty()

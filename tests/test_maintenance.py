"""Tests for table compaction and obsolete file detection."""

from datetime import timedelta
from pathlib import Path

import pytest

from tallyhouse import compact_table, load_silver, obsolete_files
from tallyhouse.feeds import LOCATIONS, SALES
from tallyhouse.sources.files import estimate_size_bytes
from tallyhouse.sources.watermarks import read_bronze_delta
from tests.support import DAY_1, DAY_2, DAY_3, add_bronze, to_multiset


def test_bronze_compaction_preserves_rows_and_incremental_reads(warehouse):
    for load_time in (DAY_1, DAY_2):
        add_bronze(warehouse, LOCATIONS, load_time, ("K1", "DE"), (None, None))
    before = to_multiset(warehouse.read(LOCATIONS.bronze_table))
    assert compact_table(warehouse, LOCATIONS.bronze_table, small_file_bytes=1) == 0
    assert compact_table(warehouse, LOCATIONS.bronze_table) == 2
    assert compact_table(warehouse, LOCATIONS.bronze_table) == 0

    snapshot = warehouse.snapshot()
    assert to_multiset(snapshot.read(LOCATIONS.bronze_table)) == before
    assert read_bronze_delta(snapshot, LOCATIONS, DAY_1, DAY_3).count() == 2
    assert read_bronze_delta(snapshot, LOCATIONS, DAY_2, DAY_3).inputFiles() == []


def test_compaction_splits_large_single_key_load_into_target_size_files(warehouse):
    for _ in range(2):
        add_bronze(
            warehouse, LOCATIONS, DAY_1, *[("K1", f"Land {i}") for i in range(6000)]
        )
    target_file_bytes = (
        estimate_size_bytes(warehouse.read(LOCATIONS.bronze_table)) // 4 + 1
    )
    assert (
        compact_table(warehouse, LOCATIONS.bronze_table, file_bytes=target_file_bytes)
        == 2
    )
    rows_per_file = (
        warehouse.read(LOCATIONS.bronze_table)
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )
    assert [row_count for _, row_count in rows_per_file] == pytest.approx(
        [3000] * 4, rel=0.3
    )


def test_compaction_is_noop_for_table_without_files(warehouse):
    assert compact_table(warehouse, SALES.silver_table) == 0


def test_deleting_obsolete_files_preserves_retained_commits(warehouse):
    warehouse.small_table_bytes = 0
    for load_time, orders in (
        (DAY_1, ["O1", "O2"]),
        (DAY_2, ["O2", "O3"]),
        (DAY_3, ["O4"]),
    ):
        add_bronze(
            warehouse,
            SALES,
            load_time,
            *[
                (order, "P1", 1, 20230101, 0, 0, 20, load_time.day, 10)
                for order in orders
            ],
        )
        load_silver(warehouse, load_time, [SALES])
    before_compaction = warehouse.snapshot()
    assert compact_table(warehouse, SALES.silver_table) >= 3
    assert obsolete_files(warehouse, keep_commits=1).isEmpty()

    for keep_commits, snapshot in ((2, before_compaction), (1, warehouse.snapshot())):
        obsolete = obsolete_files(
            warehouse, keep_commits, min_age=timedelta(0)
        ).collect()
        assert obsolete
        for file in obsolete:
            Path(file.path.removeprefix("file:")).unlink()
        quantities = dict(
            snapshot.read(SALES.silver_table)
            .select("sls_ord_num", "sls_quantity")
            .collect()
        )
        assert quantities == {"O1": 1, "O2": 2, "O3": 2, "O4": 3}
        assert snapshot.read(SALES.bronze_table).count() == 5

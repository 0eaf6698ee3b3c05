"""Tests for retracting files from the bronze and silver layers."""

from datetime import date

import pytest

from tallyhouse import Export, Warehouse, adopt_export, open_layers, reload_silver
from tallyhouse.feeds import CUSTOMERS, FEEDS, PRODUCTS, SALES
from tallyhouse.loads.retract import retract_files
from tallyhouse.plans.silver import MODELS
from tallyhouse.quality.cleaning_effects import audit_ignored_corrections
from tallyhouse.quality.files import audit_log_reconciliation
from tallyhouse.rehearsals.silver import retract_duplicate_drops
from tallyhouse.sources.export import DEFAULT_RUN_TIME
from tests.support import DAY_1, DAY_2, DAY_3, to_multiset, settings, write_export


@pytest.mark.parametrize("small_table_bytes", [0, 2**30])
def test_retraction_matches_full_reload_except_insert_only_and_derived_columns(
    spark, tmp_path, hostile_export, small_table_bytes
):
    warehouse = Warehouse(spark, str(tmp_path), small_table_bytes, named=False)
    adopt_export(
        warehouse, Export(spark, hostile_export), DEFAULT_RUN_TIME.date(), silver=()
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 20}):
        reload_silver(warehouse, DEFAULT_RUN_TIME)
    files = [(feed.bronze_table, f"{feed.file_prefix}_3.csv") for feed in FEEDS]
    retract_files(
        warehouse,
        spark.createDataFrame(files, "table_name string, file_name string"),
        DEFAULT_RUN_TIME,
    )
    repaired_layers = open_layers(spark, warehouse.root)
    reload_silver(warehouse, DEFAULT_RUN_TIME)
    for feed in FEEDS:
        remaining_df = (
            Export(spark, hostile_export)
            .read(feed.bronze_table)
            .filter("NOT endswith(file_source, '_3.csv')")
        )
        assert to_multiset(repaired_layers.bronze(feed)) == to_multiset(remaining_df)
        model = MODELS[feed]()
        reloaded_df = open_layers(spark, warehouse.root).silver(feed)
        excluded_columns = [*model.insert_only, *model.derived]
        assert to_multiset(
            repaired_layers.silver(feed).drop(*excluded_columns)
        ) == to_multiset(reloaded_df.drop(*excluded_columns))
        immutable_columns = [*model.keys, *model.insert_only]
        assert (
            to_multiset(repaired_layers.silver(feed).select(immutable_columns)).keys()
            <= to_multiset(model.clean(remaining_df).select(immutable_columns)).keys()
        )


def test_retracting_duplicate_files_changes_only_affected_rows(spark, tmp_path):
    original_lines = [
        (order, "P1", 5, 20230110, 0, 0, 20, 2, 10) for order in ("O1", "O2", None)
    ]
    corrections = [
        ("O1", "P1", 5, 20230620, 0, 0, 30, 3, 10),
        ("O2", "P1", 5, 20230620, 0, 0, 20, 2, 10),
    ]
    batches = [
        (original_lines, DAY_1, "a.csv"),
        (corrections, DAY_2, "b.csv"),
        (original_lines, DAY_3, "a - Copy.csv"),
    ]
    rows = [(*line, *lineage) for lines, *lineage in batches for line in lines]
    export = write_export(
        tmp_path,
        {SALES.name: rows, "etl_watermark": [(SALES.silver_table, DAY_1, DAY_1)]},
    )
    changes_df = retract_duplicate_drops(spark, export).filter("rows_before > 0")
    assert changes_df.collect() == [(SALES.silver_table, 4, 3, 2, 1)]

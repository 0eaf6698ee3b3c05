"""Tests for shuffle behavior when reloading a large sales table. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrame

from tallyhouse import Warehouse
from tallyhouse.feeds import SALES
from tallyhouse.functions.common import timestamp
from tallyhouse.loads.silver import reload_silver
from tallyhouse.plans.silver import Sales
from tallyhouse.session import MAX_BROADCAST_BYTES
from tests.support import DAY_1, to_multiset, settings
from tests.test_data_movement import count_shuffled_rows

KEYS, RESENT = 5000, 200
SALES_LINE_EXPRS = [
    f"if(id % 97 > 0, 'O' || id % {KEYS} div 2, NULL) AS sls_ord_num",
    "if(id % 89 > 0, 'P' || id % 2, NULL) AS sls_prd_key",
    "id % 3 AS sls_cust_id",
    "int(20240101 + id % 1300) AS sls_order_dt",
    *(f"int(id % 7) AS {column}" for column in SALES.columns[4:]),
    "'drop.csv' AS file_source",
]


class RecordingWarehouse(Warehouse):
    """A warehouse that treats every table as large and records the last DataFrame written to each table."""

    def __init__(self, spark, root):
        super().__init__(spark, str(root), small_table_bytes=0, named=False)
        self.written = {}

    def write_part(self, table, df):
        self.written[table] = df
        return super().write_part(table, df)


def reload_lines(warehouse: Warehouse) -> DataFrame:
    lines = (
        warehouse.spark.range(KEYS + RESENT)
        .selectExpr(*SALES_LINE_EXPRS)
        .withColumn("ingestion_timestamp", timestamp(DAY_1))
    )
    with warehouse.change() as change:
        bronze = change.append(SALES.bronze_table, lines, loaded_at=DAY_1)
    reload_silver(warehouse, DAY_1, [SALES])
    return bronze


def test_reload_does_not_shuffle_lines_with_unique_keys(spark, tmp_path):
    reload_lines(warehouse := RecordingWarehouse(spark, tmp_path))
    assert max(count_shuffled_rows(warehouse.written[SALES.silver_table])) < 3 * RESENT


@pytest.mark.parametrize("limit", ["1m", "480", "0"])
def test_reload_matches_direct_build_at_any_broadcast_limit(spark, tmp_path, limit):
    with settings(spark, {MAX_BROADCAST_BYTES: limit}):
        bronze = reload_lines(warehouse := RecordingWarehouse(spark, tmp_path))
    assert to_multiset(
        warehouse.read(SALES.silver_table).drop("dwh_create_date")
    ) == to_multiset(Sales().build(bronze))

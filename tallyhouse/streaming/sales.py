"""Tables maintained incrementally from a stream of bronze sales rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.feeds import BIGINT, DATE, build_schema
from tallyhouse.functions.common import all_not_null, total
from tallyhouse.operators.upsert import replace_by_key
from tallyhouse.plans.silver import SALES_DATE_COLUMNS, Sales
from tallyhouse.session import materialize
from tallyhouse.sources.merge import merge_into
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.sink import create_table, start, start_once_per_batch
from tallyhouse.streaming.state import upsert_bronze_batch

DAILY_SALES = "live.daily_sales"
LOAD_MONITOR = "live.load_monitor"

_DAILY_SALES_LINES = "live.daily_sales_lines"


def maintain_daily_sales(
    warehouse: Warehouse, sales_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain line count, total sales and total quantity per order date in ``live.daily_sales``.

    A correction replaces the line's previous contribution. Totals are updated with the delta
    between the rows each merge added and removed, rather than recomputed from all lines.
    """
    measures = {
        "line_count": "1",
        "total_sales": "sls_sales",
        "total_quantity": "sls_quantity",
    }
    create_table(
        warehouse,
        DAILY_SALES,
        build_schema(order_date=DATE, **dict.fromkeys(measures, BIGINT)),
    )

    def select_signed_measures(lines_df: DataFrame, sign: str) -> DataFrame:
        signed_exprs = [
            f"{sign}bigint({expr}) AS {name}" for name, expr in measures.items()
        ]
        return lines_df.selectExpr("sls_order_dt AS order_date", *signed_exprs)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        merge_result = upsert_bronze_batch(txn, _DAILY_SALES_LINES, Sales(), batch_df)
        deltas_df = select_signed_measures(merge_result.added, "+").unionByName(
            select_signed_measures(merge_result.removed, "-")
        )
        grouped_by_date = (
            txn.read(DAILY_SALES).unionByName(deltas_df).groupBy("order_date")
        )
        txn.overwrite(
            DAILY_SALES,
            grouped_by_date.agg(*[total(name).alias(name) for name in measures]).filter(
                "line_count > 0"
            ),
        )

    return start_once_per_batch(
        warehouse, DAILY_SALES, sales_df, process_batch, trigger_interval
    )


def maintain_load_monitor(
    warehouse: Warehouse, sales_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain row counts and data quality metrics per ingestion date in ``live.load_monitor``.

    The state is one row per day, so the aggregation needs no event-time watermark and drops no late data.
    """
    model = Sales()
    cleaned_df = model.clean(
        sales_df.withColumn("stated_sales", F.col("sls_sales")),
        "stated_sales",
        "ingestion_timestamp",
    )
    daily_metrics_df = cleaned_df.groupBy(
        F.to_date("ingestion_timestamp").alias("load_date")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.count_if(~all_not_null(model.keys)).alias("keyless_rows"),
        F.count_if(~all_not_null(SALES_DATE_COLUMNS)).alias("bad_date_rows"),
        F.expr("count_if(sls_sales IS DISTINCT FROM stated_sales) AS repaired_rows"),
    )
    create_table(warehouse, LOAD_MONITOR, daily_metrics_df.schema)

    def upsert_metrics(updates_df: DataFrame, _: int) -> None:
        with warehouse.change() as txn:
            merge_keys = ["load_date"]
            merge_into(
                txn,
                LOAD_MONITOR,
                materialize(updates_df),
                merge_keys,
                partial(replace_by_key, keys=merge_keys),
            )

    return start(
        warehouse,
        LOAD_MONITOR,
        daily_metrics_df,
        upsert_metrics,
        trigger_interval,
        output_mode="update",
    )

"""The star schema as SQL views that reference silver tables by name and reflect every load without a refresh."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from tallyhouse.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tallyhouse.functions.cleaning import UNKNOWN
from tallyhouse.functions.common import unique
from tallyhouse.plans.gold import CUSTOMER_COLUMNS, LINE_COLUMNS, PRODUCT_COLUMNS
from tallyhouse.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, SCHEMAS


@cache
def star_views() -> dict[str, str]:
    """Return the view query for each gold table. Each produces the rows that a gold load would store."""
    gender = f"coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}')"
    # Join the ERP tables together first, as Spark splits a skewed customer number only in a single join.
    customers = f"""
        SELECT {_aliased_columns_sql(CUSTOMER_COLUMNS | {"gender": gender})}
        FROM {CUSTOMERS.silver_table}
        LEFT JOIN (SELECT * FROM (SELECT cid, bdate, gen FROM {DEMOGRAPHICS.silver_table} WHERE cid IS NOT NULL)
                   FULL JOIN (SELECT cid, cntry FROM {LOCATIONS.silver_table} WHERE cid IS NOT NULL) USING (cid))
               ON cid = cst_key"""
    customer_ids = f"SELECT cst_id AS customer_id FROM {CUSTOMERS.silver_table}"
    id_ranges = [f"shiftright(customer_id, {bits})" for bits in (46, 28, 10)]

    versions = f"(SELECT * FROM {PRODUCTS.silver_table} WHERE prd_end_dt IS NULL)"
    products = f"SELECT {_aliased_columns_sql(PRODUCT_COLUMNS)} FROM {versions} LEFT JOIN {CATEGORIES.silver_table} ON id = cat_id"
    product_starts = (
        f"SELECT prd_start_dt AS start_date, prd_key AS product_number FROM {versions}"
    )
    product_order = unique("start_date", "product_number", *PRODUCT_COLUMNS)
    start_ranges = ["start_date", "left(product_number, 5)", "left(product_number, 10)"]

    return {
        DIM_CUSTOMERS: _numbered(
            customers, "customer_key", list(CUSTOMER_COLUMNS), customer_ids, id_ranges
        ),
        DIM_PRODUCTS: _numbered(
            products, "product_key", product_order, product_starts, start_ranges
        ),
        FACT_SALES: f"""
            SELECT {", ".join(SCHEMAS[FACT_SALES].names)}
            FROM (SELECT {_aliased_columns_sql(LINE_COLUMNS)} FROM {SALES.silver_table})
            LEFT JOIN {DIM_PRODUCTS} USING (product_number)
            LEFT JOIN {DIM_CUSTOMERS} USING (customer_id)""",
    }


def _aliased_columns_sql(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{source} AS {name}" for name, source in columns.items())


def _numbered(
    query: str,
    key: str,
    order_by: Sequence[str],
    sizing_query: str,
    ranges: Sequence[str],
) -> str:
    """Build SQL that prepends ``key`` to ``query`` as a 1-based row number in sort order, without a global window.

    A view cannot sample range boundaries, so the ``ranges`` expressions split the sort order into
    progressively finer partitions. A key is the row number within the finest range, offset by the
    row counts of the preceding sibling ranges at each level. Those counts come from
    ``sizing_query``, a cheaper query over the same rows.
    """
    levels = {
        f"range_{depth}": expr
        for depth, expr in enumerate([f"{order_by[0]} IS NULL", *ranges])
    }
    range_cols = list(levels)

    def build_offset_join(depth: int) -> str:
        group_by = ", ".join(range_cols[: depth + 1])
        sibling_window = f"PARTITION BY {', '.join(range_cols[:depth])} ORDER BY {range_cols[depth]} NULLS LAST"
        offsets = f"SELECT {group_by}, sum(sum(size)) OVER ({sibling_window}) - sum(size) AS earlier FROM sizes GROUP BY {group_by}"
        return f"JOIN ({offsets}) AS level_{depth} ON {build_join_condition('sizes', f'level_{depth}', depth)}"

    def build_join_condition(left: str, right: str, depth: int) -> str:
        return " AND ".join(
            f"{left}.{name} <=> {right}.{name}" for name in range_cols[: depth + 1]
        )

    depths = range(1, len(range_cols))
    null_offset = (
        f"if(sizes.range_0, (SELECT count({order_by[0]}) FROM ({sizing_query})), 0)"
    )
    range_window = f"""PARTITION BY {", ".join(f"ranged.{name}" for name in range_cols)}
                   ORDER BY {", ".join(f"{column} NULLS LAST" for column in order_by)}"""
    return f"""
        WITH sizes AS (SELECT {_aliased_columns_sql(levels)}, count(*) AS size FROM ({sizing_query}) GROUP BY ALL),
             starts AS (
                 SELECT sizes.*, {null_offset} + {" + ".join(f"level_{depth}.earlier" for depth in depths)} AS earlier
                 FROM sizes {" ".join(map(build_offset_join, depths))}),
             ranged AS (SELECT *, {_aliased_columns_sql(levels)} FROM ({query}))
        SELECT earlier + row_number() OVER ({range_window}) AS {key}, ranged.* EXCEPT ({", ".join(range_cols)})
        FROM ranged JOIN starts ON {build_join_condition("ranged", "starts", len(ranges))}"""

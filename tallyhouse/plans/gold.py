"""Transformations from silver to the star schema tables. :mod:`tallyhouse.plans.star` joins them together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cleaning import resolve_gender
from tallyhouse.functions.common import all_not_null
from tallyhouse.operators.joins import Lookup, look_up, prepare_for_skew_join
from tallyhouse.operators.ordering import number_rows

# Business names of the gold columns, in table order, mapped to their silver source columns.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_material_status",
    "gender": "gen",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance_required": "maintainance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
LINE_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_number": "sls_prd_key",
    "customer_id": "sls_cust_id",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}

FACT_GRAIN = ("order_number", "product_key")


def integrate_customers(
    customers: DataFrame,
    erp_tables: Sequence[Lookup],
    similar_rows: DataFrame | None = None,
) -> DataFrame:
    """Enrich CRM customers with ERP attributes, joining on customer number, which many customers may share.

    ``erp_tables`` are silver demographics, locations or both; an omitted table's columns are
    omitted from the result. ``similar_rows`` is passed to :func:`look_up`.
    """
    for erp in erp_tables:
        customers = look_up(customers, "cst_key", erp, similar_rows).drop(erp.key)
    if "gen" in customers.columns:
        customers = customers.withColumn("gen", resolve_gender("cst_gndr", "gen"))
    return _select_business_columns(customers, CUSTOMER_COLUMNS)


def get_current_products(
    versions: DataFrame, categories: DataFrame | None = None
) -> DataFrame:
    """Return the current version of each product, with its category if ``categories`` is given."""
    products = versions.filter("prd_end_dt IS NULL")
    if categories is not None:
        products = products.join(
            prepare_for_skew_join(categories), F.expr("cat_id = id"), "left"
        )
    return _select_business_columns(products, PRODUCT_COLUMNS)


def sales_lines(sales: DataFrame) -> DataFrame:
    """Select silver sales under their business column names, keeping the customer and product natural keys."""
    return _select_business_columns(sales, LINE_COLUMNS)


def number_customers(customers: DataFrame) -> DataFrame:
    """Assign integrated customers a surrogate ``customer_key`` from 1 to N, ordered by customer id."""
    return _with_surrogate_key(customers, "customer_key", "customer_id")


def number_products(products: DataFrame) -> DataFrame:
    """Assign current products a surrogate ``product_key`` from 1 to N, ordered by start date and product number."""
    return _with_surrogate_key(products, "product_key", "start_date", "product_number")


def find_grain_violations(fact: DataFrame) -> DataFrame:
    """Return the order and product combinations that are duplicated in the fact table, ignoring null keys."""
    return (
        fact.filter(all_not_null(FACT_GRAIN))
        .groupBy(*FACT_GRAIN)
        .count()
        .filter("count > 1")
    )


def _select_business_columns(
    df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *[
            f"{source} AS {name}"
            for name, source in column_mapping.items()
            if source in df.columns
        ]
    )


def _with_surrogate_key(
    df: DataFrame, key_column: str, *sort_columns: str
) -> DataFrame:
    """Add a surrogate key ordered by ``sort_columns``. The remaining columns break ties to keep keys deterministic."""
    order = [
        F.asc_nulls_last(column)
        for column in dict.fromkeys([*sort_columns, *df.columns])
    ]
    return number_rows(df, order, key_column)

"""Names and declared schemas of the tables in the control, bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DataType, StructType

from tallyhouse.feeds import (
    BIGINT,
    DATE,
    FEEDS,
    INT,
    PRODUCTS,
    SALES,
    TEXT,
    TIMESTAMP,
    Feed,
    build_schema,
)

FILE_LOG = "control.file_processing_log"
WATERMARKS = "control.etl_watermark"
REJECTED_FILES = "control.rejected_files"
DIM_CUSTOMERS = "gold.dim_customers"
DIM_PRODUCTS = "gold.dim_products"
FACT_SALES = "gold.fact_sales"
STAR_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)
ACCEPTED_SALES = "gold.accepted_sales"
QUARANTINED_SALES = "gold.quarantined_sales"
QUARANTINE_FLAGS = (
    "unknown_customer",
    "unknown_product",
    "no_order_number",
    "bad_measures",
    "bad_dates",
    "doubled",
)

LINEAGE_COLUMNS = ("ingestion_timestamp", "file_source")

# Silver tables use their feed's schema unless cleaning splits columns or changes their types.
_SILVER_SCHEMA_OVERRIDES = {
    PRODUCTS: build_schema(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=INT,
    ),
}


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    return StructType(schema.fields + build_schema(**columns).fields)


def bronze_schema(feed: Feed) -> StructType:
    return extend_schema(feed.schema, ingestion_timestamp=TIMESTAMP, file_source=TEXT)


def silver_schema(feed: Feed) -> StructType:
    return extend_schema(
        _SILVER_SCHEMA_OVERRIDES.get(feed, feed.schema), dwh_create_date=TIMESTAMP
    )


SCHEMAS: dict[str, StructType] = {
    FILE_LOG: build_schema(
        log_id=BIGINT,
        source_system=TEXT,
        table_name=TEXT,
        file_name=TEXT,
        status=TEXT,
        started_at=TIMESTAMP,
        completed_at=TIMESTAMP,
        rows_loaded=BIGINT,
        error_message=TEXT,
    ),
    WATERMARKS: build_schema(
        table_name=TEXT, last_loaded_timestamp=TIMESTAMP, updated_at=TIMESTAMP
    ),
    REJECTED_FILES: build_schema(
        file_path=TEXT,
        table_name=TEXT,
        records=BIGINT,
        bad_records=BIGINT,
        first_bad_line=BIGINT,
        fault=TEXT,
        first_rejected_at=TIMESTAMP,
    ),
    **{feed.bronze_table: bronze_schema(feed) for feed in FEEDS},
    **{feed.silver_table: silver_schema(feed) for feed in FEEDS},
    DIM_CUSTOMERS: build_schema(
        customer_key=BIGINT,
        customer_id=BIGINT,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        marital_status=TEXT,
        gender=TEXT,
        birthdate=DATE,
        create_date=DATE,
    ),
    DIM_PRODUCTS: build_schema(
        product_key=BIGINT,
        product_id=BIGINT,
        product_number=TEXT,
        product_name=TEXT,
        category_id=TEXT,
        category=TEXT,
        subcategory=TEXT,
        maintenance_required=TEXT,
        cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    FACT_SALES: build_schema(
        order_number=TEXT,
        product_key=BIGINT,
        customer_key=BIGINT,
        order_date=DATE,
        shipping_date=DATE,
        due_date=DATE,
        sales_amount=BIGINT,
        quantity=INT,
        price=INT,
    ),
}
SCHEMAS[ACCEPTED_SALES] = SCHEMAS[FACT_SALES]
SCHEMAS[QUARANTINED_SALES] = extend_schema(
    SCHEMAS[FACT_SALES], **dict.fromkeys(QUARANTINE_FLAGS, BooleanType())
)

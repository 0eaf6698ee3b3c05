"""Definitions of the six CSV feeds from the CRM and ERP systems."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

MAX_TEXT_LENGTH = 50
FILE_SUFFIX = ".csv"


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed: the files in a source system's landing folder whose names start with ``file_prefix``.

    Fields map to ``schema`` by position; the header is ignored. With ``multiline``, quoted fields
    may contain line breaks, but files are not splittable, so each is read by a single task.
    """

    name: str
    source_system: str
    file_prefix: str
    schema: StructType
    multiline: bool = False

    def __repr__(self) -> str:
        return f"Feed({self.name})"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def folder(self) -> str:
        """The landing folder shared by all feeds from this source system."""
        return f"source_{self.source_system.lower()}"

    @property
    def bronze_table(self) -> str:
        return f"bronze.{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver.{self.name}"


# Column names match the source systems, including their misspellings.
CUSTOMERS = Feed(
    "crm_cust_info",
    "CRM",
    "cust_info",
    build_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_material_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
)
PRODUCTS = Feed(
    "crm_prd_info",
    "CRM",
    "prd_info",
    build_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
)
SALES = Feed(
    "crm_sales_details",
    "CRM",
    "sales_details",
    build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
)
DEMOGRAPHICS = Feed(
    "erp_cust_az12", "ERP", "CUST_AZ12", build_schema(cid=TEXT, bdate=DATE, gen=TEXT)
)
LOCATIONS = Feed("erp_loc_a101", "ERP", "LOC_A101", build_schema(cid=TEXT, cntry=TEXT))
CATEGORIES = Feed(
    "erp_px_cat_g1v2",
    "ERP",
    "PX_CAT_G1V2",
    build_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintainance=TEXT),
)

FEEDS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

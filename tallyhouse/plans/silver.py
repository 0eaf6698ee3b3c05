"""How each feed's bronze rows are deduplicated, cleaned and merged into its silver table."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import feeds
from tallyhouse.feeds import Feed
from tallyhouse.functions import cleaning
from tallyhouse.functions.common import all_not_null, truncate_to_month
from tallyhouse.operators.dedup import deduplicate_by_precedence
from tallyhouse.operators.upsert import upsert
from tallyhouse.operators.validity import close_versions
from tallyhouse.schemas import LINEAGE_COLUMNS, silver_schema

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


class SilverModel:
    """Transformation rules for one silver table. Subclasses define the feed-specific behavior.

    Birthdates after ``as_of`` are treated as future dates. With ``strict_dates``, an
    invalid sales date fails the job instead of becoming null.
    """

    feed: Feed
    #: The business key, after cleaning.
    keys: tuple[str, ...]
    #: Columns that are set on insert and never updated.
    insert_only: tuple[str, ...] = ()
    #: Columns that group dependent rows: changing one row can affect the rest of its group.
    related_by: tuple[str, ...] = ()
    #: Columns computed by :meth:`relate`. Their source values are ignored.
    derived: tuple[str, ...] = ()

    def __init__(self, as_of: date = date.max, strict_dates: bool = False):
        self.as_of = as_of
        self.strict_dates = strict_dates

    @property
    def columns(self) -> list[str]:
        """The business columns of the silver table."""
        return [
            name
            for name in silver_schema(self.feed).fieldNames()
            if not name.startswith("dwh_")
        ]

    @cached_property
    def rules(self) -> dict[str, Column]:
        """Cleaning expressions over a raw row, keyed by silver column. Other columns pass through unchanged."""
        return {}

    def priority(self) -> dict[str, Column]:
        """Return the expressions that rank duplicates, ahead of ingestion time and file name."""
        return {}

    def keyless_identity(self) -> Column:
        """Return the deduplication key for delta rows with a null key column. By default all are kept.

        The ID follows the row's position in its bronze file, so it is stable across task retries.
        """
        return F.monotonically_increasing_id()

    def key_digest(self) -> Column:
        """Hash a raw row's cleaned key. Rows with different hashes are never duplicates."""
        return F.xxhash64(*[self.rules.get(key, key) for key in self.keys])

    def cluster_by(self) -> Column | None:
        """Return an optional clustering expression that co-locates rows likely to be updated together."""
        return None

    def relate(self, df: DataFrame) -> DataFrame:
        """Compute the columns that depend on other rows of the table."""
        return df

    def clean(self, raw: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Apply the row-level cleaning rules and select the silver columns plus ``passthrough_columns``."""
        return raw.withColumns(self.rules).selectExpr(
            *self.columns, *passthrough_columns
        )

    def winners(
        self, bronze: DataFrame, per: tuple[str, ...] = (), **aggregates: Column
    ) -> DataFrame:
        """Keep one raw row per cleaned key and ``per`` group, by priority, then latest load, then greatest values.

        Null keys compare equal. ``aggregates`` are computed over each group and added as columns.
        """
        priority = self.priority()
        cleaned_keys = {
            f"_{key}": self.rules[key] for key in self.keys if key in self.rules
        }
        keys = [f"_{key}" if key in self.rules else key for key in self.keys]
        candidates = bronze.withColumns(cleaned_keys | priority)
        return deduplicate_by_precedence(
            candidates, [*keys, *per], [*priority, *LINEAGE_COLUMNS], **aggregates
        )

    def deduplicate(self, delta: DataFrame) -> DataFrame:
        """Deduplicate a raw delta by key in a single scan, using :meth:`keyless_identity` for rows with null keys."""
        with_identity = delta.withColumn(
            "_keyless", F.when(~all_not_null(self.keys), self.keyless_identity())
        )
        return self.winners(with_identity, per=("_keyless",))

    def reduce(self, delta: DataFrame) -> DataFrame:
        """Deduplicate and clean a delta of bronze rows."""
        return self.clean(self.deduplicate(delta))

    def keyed(self, bronze: DataFrame) -> DataFrame:
        """Return the rows of :meth:`build` whose key columns are all non-null."""
        if self.related_by:
            return self.build(bronze).filter(all_not_null(self.keys))
        return self.clean(self.winners(bronze.filter(all_not_null(self.keys))))

    def per_load(self, bronze: DataFrame) -> DataFrame:
        """One cleaned row per complete key and ``ingestion_timestamp``."""
        deduplicated = self.winners(
            bronze.filter(all_not_null(self.keys)), per=("ingestion_timestamp",)
        )
        return self.clean(deduplicated, "ingestion_timestamp")

    def build(self, bronze: DataFrame) -> DataFrame:
        """Build the full silver table by loading all of ``bronze`` as one delta."""
        return self.relate(self.reduce(bronze))

    def merge(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Upsert the deduplicated, cleaned ``source`` rows into ``target`` and recompute derived columns."""
        return self.relate(upsert(target, source, self.keys, self.insert_only))


class Customers(SilverModel):
    feed = feeds.CUSTOMERS
    keys = ("cst_id",)
    insert_only = ("cst_create_date",)

    @cached_property
    def rules(self) -> dict[str, Column]:
        return {
            "cst_firstname": F.trim("cst_firstname"),
            "cst_lastname": F.trim("cst_lastname"),
            "cst_material_status": cleaning.map_code_to_label(
                "cst_material_status", cleaning.MARITAL_STATUSES
            ),
            "cst_gndr": cleaning.map_code_to_label("cst_gndr", cleaning.CRM_GENDERS),
        }

    def priority(self) -> dict[str, Column]:
        """Prefer the most recently created record, treating a null creation date as the latest."""
        return {
            "_undated": F.isnull("cst_create_date"),
            "_created": F.col("cst_create_date"),
        }

    def deduplicate(self, delta: DataFrame) -> DataFrame:
        """Deduplicate by customer ID, keeping at most one record with a null ID per delta."""
        return self.winners(delta)


class Products(SilverModel):
    feed = feeds.PRODUCTS
    keys = ("prd_id",)
    insert_only = ("cat_id", "prd_key", "prd_start_dt")
    related_by = ("cat_id", "prd_key")
    derived = ("prd_end_dt",)

    @cached_property
    def rules(self) -> dict[str, Column]:
        return {
            "cat_id": cleaning.category_id("prd_key"),
            "prd_key": cleaning.product_number("prd_key"),
            "prd_cost": F.zeroifnull("prd_cost"),
            "prd_line": cleaning.map_code_to_label("prd_line", cleaning.PRODUCT_LINES),
            "prd_start_dt": F.to_date("prd_start_dt"),
            "prd_end_dt": F.expr("CAST(NULL AS DATE)"),
        }

    def relate(self, df: DataFrame) -> DataFrame:
        """Derive end dates from each product's next version, across loads. The feed's end dates are unreliable."""
        tie_breakers = ["prd_id", "prd_nm", "prd_cost", "prd_line"]
        if "dwh_create_date" in df.columns:
            tie_breakers.append("dwh_create_date")
        return close_versions(
            df, self.related_by, "prd_start_dt", tie_breakers, "prd_end_dt"
        )


class Sales(SilverModel):
    feed = feeds.SALES
    keys = ("sls_ord_num", "sls_prd_key")
    insert_only = SALES_DATE_COLUMNS

    @cached_property
    def rules(self) -> dict[str, Column]:
        dates = {
            name: cleaning.parse_integer_date(name, self.strict_dates)
            for name in SALES_DATE_COLUMNS
        }
        return {
            **dates,
            "sls_sales": cleaning.repair_amount(
                "sls_sales", "sls_quantity", "sls_price"
            ),
        }

    def cluster_by(self) -> Column:
        """Cluster by order month. Corrections affect recent orders, so older files are not rewritten."""
        return truncate_to_month("sls_order_dt")


class Demographics(SilverModel):
    feed = feeds.DEMOGRAPHICS
    keys = ("cid",)

    @cached_property
    def rules(self) -> dict[str, Column]:
        return {
            "cid": cleaning.without_erp_prefix("cid"),
            "bdate": cleaning.nullify_if_after("bdate", self.as_of),
            "gen": cleaning.map_code_to_label("gen", cleaning.ERP_GENDERS),
        }

    def keyless_identity(self) -> Column:
        """Use the cleaned values as the deduplication key for records with a null customer number."""
        return F.struct(self.rules["bdate"], self.rules["gen"])


class Locations(SilverModel):
    feed = feeds.LOCATIONS
    keys = ("cid",)

    @cached_property
    def rules(self) -> dict[str, Column]:
        return {
            "cid": cleaning.without_hyphens("cid"),
            "cntry": cleaning.country_name("cntry"),
        }


class Categories(SilverModel):
    feed = feeds.CATEGORIES
    keys = ("id",)


MODELS: dict[Feed, type[SilverModel]] = {
    model.feed: model
    for model in (Customers, Products, Sales, Demographics, Locations, Categories)
}

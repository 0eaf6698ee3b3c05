"""Access to the layers of a warehouse or export for reports, checks and models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, SALES, Feed
from tallyhouse.functions.common import all_not_null
from tallyhouse.operators.joins import Lookup, look_up
from tallyhouse.plans.gold import sales_lines
from tallyhouse.plans.silver import MODELS, SilverModel
from tallyhouse.plans.star import LiveStar, Star, StoredStar
from tallyhouse.schemas import STAR_TABLES
from tallyhouse.session import materialize
from tallyhouse.sources.catalog import publish_table
from tallyhouse.sources.export import Export
from tallyhouse.sources.files import Folder
from tallyhouse.sources.warehouse import Snapshot, Warehouse
from tallyhouse.sources.watermarks import read_bronze_delta, read_watermarks


def open_layers(spark: SparkSession, location: str) -> Layers:
    """Open the layers at ``location``, either a warehouse root or an export directory."""
    warehouse = Warehouse(spark, location)
    return (
        WarehouseLayers(warehouse)
        if warehouse.exists()
        else ExportLayers(Export(spark, location))
    )


class Layers(ABC):
    """A point-in-time view of the bronze, silver and gold layers."""

    #: Reference date for calculating ages and validating birthdates.
    as_of: date

    def __init__(self, snapshot: Snapshot):
        self.spark = snapshot.spark
        self.snapshot = snapshot

    def model(self, feed: Feed) -> SilverModel:
        return MODELS[feed](self.as_of)

    def bronze(self, feed: Feed) -> DataFrame:
        return self.snapshot.read(feed.bronze_table)

    @abstractmethod
    def silver(self, feed: Feed, keyed: bool = False) -> DataFrame:
        """Return a silver table's business columns. With ``keyed``, drop rows with a null in any key column."""

    @abstractmethod
    def underlying(self, feed: Feed) -> DataFrame:
        """Return the stored data backing a silver table: cheap to scan, with similar keys and at least as many rows."""

    @abstractmethod
    def merged(self, feed: Feed) -> tuple[DataFrame, datetime]:
        """Return a silver table's post-merge rows with non-null keys, and the corresponding bronze watermark."""

    @property
    @abstractmethod
    def star(self) -> Star:
        """The gold star schema."""

    @property
    @abstractmethod
    def output(self) -> Warehouse:
        """The warehouse that stores published results."""

    def sales_lines(self, *required: str) -> DataFrame:
        """Return silver sales with business column names, dropping rows with a null in any ``required`` column."""
        lines = sales_lines(
            self.silver(
                SALES, keyed={"order_number", "product_number"} <= set(required)
            )
        )
        return lines.filter(all_not_null(required)) if required else lines

    def for_rereading(self, df: DataFrame) -> DataFrame:
        """Prepare a silver DataFrame for reuse within a job. Stored tables are simply rescanned."""
        return df

    def with_customers(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Enrich sales lines with customer ``columns`` and ``is_known_customer``, which is null when unmatched."""
        customers = self.star.customers("customer_id", *columns).withColumn(
            "is_known_customer", F.lit(True)
        )
        return self._look_up(
            lines, Lookup(customers, "customer_id", self.star.max_customers)
        )

    def with_category_id(self, lines: DataFrame) -> DataFrame:
        """Enrich sales lines with ``category_id``, using the maximum if a product has several current categories."""
        products = self.star.products("product_number", "category_id")
        categories = products.groupBy("product_number").agg(
            F.max("category_id").alias("category_id")
        )
        return self._look_up(
            lines, Lookup(categories, "product_number", self.star.max_products)
        )

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df``, register it in the catalog and return the stored rows."""
        with self.output.change() as transaction:
            stored_df = transaction.overwrite(table, df)
        publish_table(self.output, table)
        return stored_df

    def _look_up(self, lines: DataFrame, lookup: Lookup) -> DataFrame:
        return look_up(
            lines, lookup.key, lookup, similar_rows=sales_lines(self.underlying(SALES))
        )


class WarehouseLayers(Layers):
    """Layers backed by stored warehouse tables, all read at the same commit."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.snapshot())
        self._warehouse = warehouse

    @cached_property
    def as_of(self) -> date:
        """The date of the last customer load, which keeps reports reproducible until the data changes."""
        return read_watermarks(self.snapshot)[CUSTOMERS.silver_table].date()

    def silver(self, feed: Feed, keyed: bool = False) -> DataFrame:
        model = self.model(feed)
        df = self.underlying(feed).selectExpr(*model.columns)
        return df.filter(all_not_null(model.keys)) if keyed else df

    def underlying(self, feed: Feed) -> DataFrame:
        return self.snapshot.read(feed.silver_table)

    def merged(self, feed: Feed) -> tuple[DataFrame, datetime]:
        return (
            self.silver(feed, keyed=True),
            read_watermarks(self.snapshot)[feed.silver_table],
        )

    @cached_property
    def star(self) -> Star:
        return StoredStar(*map(self.snapshot.read, STAR_TABLES))

    @property
    def output(self) -> Warehouse:
        return self._warehouse


class ExportLayers(Layers):
    """Layers backed by an export, with silver and gold computed from all of bronze as a single batch.

    The export is read-only: results are published to a new warehouse in the shared directory.
    """

    def __init__(self, export: Export):
        super().__init__(export)
        self.run_time = export.run_time
        self.as_of = export.run_time.date()

    def silver(self, feed: Feed, keyed: bool = False) -> DataFrame:
        model = self.model(feed)
        bronze = self.bronze(feed)
        return model.keyed(bronze) if keyed else model.build(bronze)

    def underlying(self, feed: Feed) -> DataFrame:
        return self.bronze(feed)

    def merged(self, feed: Feed) -> tuple[DataFrame, datetime]:
        """Unlike :meth:`silver`, build the table as of its watermark, then merge in the export's next increment."""
        model = self.model(feed)
        watermark = read_watermarks(self.snapshot)[feed.silver_table]
        periods = [(None, watermark), (watermark, self.run_time)]
        target, source = (
            model.keyed(read_bronze_delta(self.snapshot, feed, *period))
            for period in periods
        )
        return model.merge(target, source), max(watermark, self.run_time)

    def for_rereading(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    @cached_property
    def star(self) -> Star:
        return LiveStar(self)

    @cached_property
    def output(self) -> Warehouse:
        return Warehouse(
            self.spark, Folder.for_application(self.spark, "warehouse"), named=False
        )

"""A common query interface for the star schema, whether stored or computed from silver on each read."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import cache, cached_property, partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from tallyhouse.functions.common import all_not_null, unique
from tallyhouse.operators.joins import Lookup, look_up
from tallyhouse.plans import gold
from tallyhouse.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, SCHEMAS
from tallyhouse.session import run_concurrently


class SilverTables(Protocol):
    """The data source for a :class:`LiveStar`."""

    spark: SparkSession

    def silver(self, feed: Feed, keyed: bool = False) -> DataFrame:
        """Return a silver table's business columns. With ``keyed``, exclude rows with a null key column."""

    def underlying(self, feed: Feed) -> DataFrame:
        """Return the stored data behind a silver table: cheap to scan, with similar keys and at least as many rows."""


class Star(ABC):
    """A star schema that computes only the joins and keys needed for the requested columns."""

    spark: SparkSession
    #: The customer identifier that is cheapest to compute. Null in ``sales`` for unmatched customers.
    customer: str
    #: The product join key that is cheapest to compute. Null in ``sales`` for unmatched products.
    product: str
    #: Upper bounds on the dimension row counts.
    max_customers: int
    max_products: int

    @abstractmethod
    def customers(self, *columns: str) -> DataFrame:
        """Select columns from ``dim_customers``."""

    @abstractmethod
    def products(self, *columns: str) -> DataFrame:
        """Select columns from ``dim_products``."""

    @abstractmethod
    def sales(self, *columns: str) -> DataFrame:
        """Select fact and dimension columns at the grain of ``fact_sales``."""

    def dimensions(
        self, customer_cols: Sequence[str], product_cols: Sequence[str]
    ) -> list[DataFrame]:
        """Build :meth:`customers` and :meth:`products` concurrently."""
        return run_concurrently(
            self.spark,
            partial(self.customers, *customer_cols),
            partial(self.products, *product_cols),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return both dimensions and the fact table with all their columns, keyed by table name."""
        customers, products = self.dimensions(
            SCHEMAS[DIM_CUSTOMERS].names, SCHEMAS[DIM_PRODUCTS].names
        )
        return {
            DIM_CUSTOMERS: customers,
            DIM_PRODUCTS: products,
            FACT_SALES: self.sales(*SCHEMAS[FACT_SALES].names),
        }

    def matched_sales(self, *columns: str) -> DataFrame:
        """Return the :meth:`sales` rows that match both a customer and a product."""
        keys = [self.customer, self.product]
        return (
            self.sales(*unique(*keys, *columns))
            .filter(all_not_null(keys))
            .select(*columns)
        )

    def product_sales(self, *columns: str) -> DataFrame:
        """Return the :meth:`sales` rows that match a product."""
        return (
            self.sales(*unique(self.product, *columns))
            .filter(F.isnotnull(self.product))
            .select(*columns)
        )

    def per_customer(
        self, columns: Sequence[str], sales_cols: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Return each customer's ``columns`` with ``aggregates`` over the ``sales_cols`` of their fact rows.

        Sales are pre-aggregated, so even the largest account contributes only one row to the join.
        For a customer without sales, the aggregates are null.
        """
        return self._with_totals(
            self.customers, self.customer, columns, sales_cols, aggregates
        )

    def per_product(
        self, columns: Sequence[str], sales_cols: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Return each product's ``columns`` with its sales ``aggregates``. See :meth:`per_customer`."""
        return self._with_totals(
            self.products, self.product, columns, sales_cols, aggregates
        )

    def _sales_naming(self, key: str, columns: Sequence[str]) -> DataFrame:
        """Return sales that yield a dimension's matching fact rows when joined to it on ``key``."""
        return self.sales(key, *columns)

    def _with_totals(
        self,
        get_dimension: Callable[..., DataFrame],
        key: str,
        columns: Sequence[str],
        sales_cols: Sequence[str],
        aggregates: Sequence[Column],
    ) -> DataFrame:
        dimension, sales = run_concurrently(
            self.spark,
            partial(get_dimension, *unique(key, *columns)),
            partial(self._sales_naming, key, sales_cols),
        )
        totals = sales.groupBy(key).agg(*aggregates)
        return dimension.join(totals, key, "left").select(*columns, *totals.columns[1:])


class StoredStar(Star):
    """The published gold tables, joined on their surrogate keys."""

    customer = "customer_key"
    product = "product_key"

    def __init__(self, customers: DataFrame, products: DataFrame, fact: DataFrame):
        self.spark = fact.sparkSession
        self._customers = customers
        self._products = products
        self._fact = fact

    @cached_property
    def max_customers(self) -> int:
        return self._customers.count()

    @cached_property
    def max_products(self) -> int:
        return self._products.count()

    def customers(self, *columns: str) -> DataFrame:
        return self._customers.select(*columns)

    def products(self, *columns: str) -> DataFrame:
        return self._products.select(*columns)

    def sales(self, *columns: str) -> DataFrame:
        lookups = []
        if dimension_cols := _filter_known_columns(columns, gold.PRODUCT_COLUMNS):
            lookups.append(
                Lookup(
                    self.products(self.product, *dimension_cols),
                    self.product,
                    self.max_products,
                )
            )
        if dimension_cols := _filter_known_columns(columns, gold.CUSTOMER_COLUMNS):
            lookups.append(
                Lookup(
                    self.customers(self.customer, *dimension_cols),
                    self.customer,
                    self.max_customers,
                )
            )
        fact_cols = _filter_known_columns(
            [*columns, *(lookup.key for lookup in lookups)], self._fact.columns
        )
        # A narrow projection has many identical rows. Add a position-based ID so salting can distribute them.
        df = self._fact.select(
            *fact_cols, F.monotonically_increasing_id().alias("_place")
        )
        for lookup in lookups:
            df = look_up(df, lookup.key, lookup, similar_rows=self._fact)
        return df.select(*columns)


class LiveStar(Star):
    """The star schema as views over silver, joined on business keys.

    Surrogate keys require sorting the dimension, so they are assigned only when requested.
    """

    customer = "customer_id"
    product = "product_number"

    #: The columns of each dimension, by its business key.
    _COLUMNS = {
        product: SCHEMAS[DIM_PRODUCTS].names,
        customer: SCHEMAS[DIM_CUSTOMERS].names,
    }
    #: Sales-side aliases of the business keys, which keep their values even without a dimension match.
    _SALES_KEYS = {customer: "ordering_customer", product: "ordered_product"}
    #: Dimension columns that require a join to another silver table.
    _ERP_COLUMNS = {DEMOGRAPHICS: {"gender", "birthdate"}, LOCATIONS: {"country"}}
    _CATEGORY_COLUMNS = {"category", "subcategory", "maintenance_required"}

    def __init__(self, source: SilverTables):
        self.spark = source.spark
        self._source = source
        self._underlying = cache(source.underlying)
        self._max_rows = cache(lambda feed: self._underlying(feed).count())
        self._numbered: dict[str, DataFrame] = {}

    @property
    def max_customers(self) -> int:
        return self._max_rows(CUSTOMERS)

    @property
    def max_products(self) -> int:
        return self._max_rows(PRODUCTS)

    def customers(self, *columns: str) -> DataFrame:
        return self._dimension(
            columns, self._integrated_customers, "customer_key", gold.number_customers
        )

    def products(self, *columns: str) -> DataFrame:
        return self._dimension(
            columns, self._current_products, "product_key", gold.number_products
        )

    def sales(self, *columns: str) -> DataFrame:
        # Always join products: a product number with multiple current versions fans out its sales lines.
        return self._lines_with(
            self._keys_behind([self.product, *columns]), columns
        ).selectExpr(*columns)

    def _sales_naming(self, key: str, columns: Sequence[str]) -> DataFrame:
        """Return sales without joining the dimension for ``key``, which the caller joins after aggregating."""
        other_keys = [
            join_key
            for join_key in self._keys_behind([self.product, *columns])
            if join_key != key
        ]
        sales_key = self._SALES_KEYS[key]
        return self._lines_with(other_keys, [sales_key, *columns]).selectExpr(
            f"{sales_key} AS {key}", *columns
        )

    def _integrated_customers(self, columns: Sequence[str]) -> DataFrame:
        def build_lookup(feed: Feed) -> Lookup:
            return Lookup(
                self._source.silver(feed, keyed=True), "cid", self._max_rows(feed)
            )

        tasks = [
            partial(build_lookup, feed)
            for feed, erp_cols in self._ERP_COLUMNS.items()
            if _filter_known_columns(columns, erp_cols)
        ]
        customers, *erp_lookups = run_concurrently(
            self.spark, partial(self._source.silver, CUSTOMERS), *tasks
        )
        return gold.integrate_customers(
            customers, erp_lookups, self._underlying(CUSTOMERS)
        )

    def _current_products(self, columns: Sequence[str]) -> DataFrame:
        categories = (
            self._source.silver(CATEGORIES, keyed=True)
            if _filter_known_columns(columns, self._CATEGORY_COLUMNS)
            else None
        )
        return gold.get_current_products(self._source.silver(PRODUCTS), categories)

    def _dimension(
        self, columns: Sequence[str], build: Callable, key: str, assign_keys: Callable
    ) -> DataFrame:
        """Select dimension columns, reusing the cached result of surrogate key assignment if it has them all."""
        df = self._numbered.get(key)
        if df is None or not set(columns) <= set(df.columns):
            df = build(columns)
            if key in columns:
                df = self._numbered[key] = assign_keys(df)
        return df.selectExpr(*columns)

    def _keys_behind(self, columns: Sequence[str]) -> list[str]:
        """Return the business keys of the dimensions that contain any of ``columns``."""
        return [
            key
            for key, dimension_cols in self._COLUMNS.items()
            if _filter_known_columns(columns, dimension_cols)
        ]

    def _lines_with(self, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Join sales lines to the dimensions for the given business keys, keeping ``columns`` from both sides."""

        def to_sales_lines(sales: DataFrame) -> DataFrame:
            return gold.sales_lines(sales).withColumnsRenamed(self._SALES_KEYS)

        lines, stored_lines, *lookups = run_concurrently(
            self.spark,
            lambda: to_sales_lines(self._source.silver(SALES)),
            lambda: to_sales_lines(self._underlying(SALES)),
            *[partial(self._lookup, key, columns) for key in keys],
        )
        lines = lines.selectExpr(
            *_filter_known_columns(
                [*columns, *map(self._SALES_KEYS.get, keys)], lines.columns
            )
        )
        for lookup in lookups:
            lines = look_up(
                lines, self._SALES_KEYS[lookup.key], lookup, similar_rows=stored_lines
            )
        return lines

    def _lookup(self, key: str, columns: Sequence[str]) -> Lookup:
        get_dimension, feed = (
            (self.products, PRODUCTS)
            if key == self.product
            else (self.customers, CUSTOMERS)
        )
        lookup_cols = _filter_known_columns([key, *columns], self._COLUMNS[key])
        if _filter_known_columns(lookup_cols, ("customer_key", "product_key")):
            # Assigning surrogate keys materializes the dimension, so an exact count is cheap.
            df = get_dimension(*lookup_cols)
            return Lookup(df, key, df.count())
        df, max_rows = run_concurrently(
            self.spark,
            partial(get_dimension, *lookup_cols),
            partial(self._max_rows, feed),
        )
        return Lookup(df, key, max_rows)


def _filter_known_columns(
    columns: Sequence[str], known_cols: Collection[str]
) -> list[str]:
    return [column for column in unique(*columns) if column in known_cols]

"""Tests for sales restatements when customer and product dimensions change. All test data is synthetic."""

from datetime import date

from tallyhouse import load_silver
from tallyhouse.feeds import CATEGORIES, CUSTOMERS, LOCATIONS, PRODUCTS, SALES
from tallyhouse.layers import WarehouseLayers
from tallyhouse.operators.joins import look_up
from tallyhouse.quality import lineage
from tests.support import DAY_1, DAY_2, add_bronze, to_multiset


def make_sales_line(order_number: str, product_number: str, amount: int) -> tuple:
    return order_number, product_number, 5, 20240101, 0, 0, amount, 1, amount


def product(product_id: int, product_key: str) -> tuple:
    return product_id, product_key, "Tent", 1, "R", DAY_1, None


def test_restatements_resolve_both_snapshots_with_one_lookup_per_dimension(
    warehouse, monkeypatch
):
    add_bronze(
        warehouse,
        CATEGORIES,
        DAY_1,
        ("AA_AA", "Camp", "Tents", "No"),
        ("AA_BB", "Camp", "Pegs", "No"),
    )
    add_bronze(warehouse, CUSTOMERS, DAY_1, (5, "K5", "Ann", "Lee", "S", "F", None))
    add_bronze(warehouse, LOCATIONS, DAY_1, ("K5", "DE"))
    add_bronze(warehouse, PRODUCTS, DAY_1, product(1, "AA-AA-P1"))
    add_bronze(
        warehouse,
        SALES,
        DAY_1,
        make_sales_line("O1", "P1", 1),
        make_sales_line("O2", "P2", 10),
        make_sales_line("O3", "P3", 100),
    )
    load_silver(warehouse, DAY_1)
    before = WarehouseLayers(warehouse)
    add_bronze(warehouse, LOCATIONS, DAY_2, ("K5", "Peru"))
    add_bronze(
        warehouse, PRODUCTS, DAY_2, product(2, "AA-BB-P1"), product(3, "AA-AA-P2")
    )
    add_bronze(
        warehouse,
        SALES,
        DAY_2,
        make_sales_line("O1", "P1", 4),
        make_sales_line("O4", "P2", 1000),
    )
    load_silver(warehouse, DAY_2)

    lookup_calls = []
    monkeypatch.setattr(
        lineage, "look_up", lambda *args: lookup_calls.append(args) or look_up(*args)
    )
    expected = [
        ("Germany", "Camp", 1, -1, 0, 0, 0),
        ("Germany", None, 110, -110, 0, 0, 0),
        ("Peru", "Camp", 0, 12, 6, 1000, 1018),
        ("Peru", None, 0, 100, 0, 0, 100),
    ]
    restatements = lineage.compute_restatements(before, WarehouseLayers(warehouse))
    assert to_multiset(restatements) == to_multiset(
        (date(2024, 1, 1), *row) for row in expected
    )
    assert len(lookup_calls) == 2

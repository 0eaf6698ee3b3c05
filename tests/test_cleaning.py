"""Unit tests that check each cleaning rule against individual input values."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tallyhouse.functions import cleaning
from tallyhouse.functions.common import isin_strings
from tests.support import settings


def apply_rule(spark, rule, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = spark.createDataFrame(rows, schema).select(rule).collect()
    return {value: result for value, (result,) in zip(inputs, results, strict=True)}


@pytest.mark.parametrize(
    ("labels", "cases"),
    [
        (
            cleaning.MARITAL_STATUSES,
            {
                " s ": "Single",
                "M": "Married",
                "Single": "n/a",
                "S\t": "n/a",
                "S\n": "n/a",
            },
        ),
        (
            cleaning.CRM_GENDERS,
            {"f": "Female", "M ": "Male", "Female": "n/a", "": "n/a", None: "n/a"},
        ),
        (
            cleaning.ERP_GENDERS,
            {
                " female ": "Female",
                "F": "Female",
                "MALE": "Male",
                "males": "n/a",
                None: "n/a",
            },
        ),
        (
            cleaning.PRODUCT_LINES,
            {
                "R ": "Road",
                "m": "Mountain",
                "S": "Other Sales",
                "T": "Touring",
                "X": "n/a",
            },
        ),
    ],
)
def test_maps_codes_to_labels(spark, labels, cases):
    assert (
        apply_rule(
            spark, cleaning.map_code_to_label("code", labels), "code string", cases
        )
        == cases
    )


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            cleaning.country_name,
            {
                " DE": "Germany",
                "US": "United States",
                "USA": "United States",
                "de": "de",
            },
        ),
        (
            cleaning.country_name,
            {"  ": "n/a", None: "n/a", "France ": "France", "USA\t": "USA\t"},
        ),
        (cleaning.category_id, {"AA-BB-X-1": "AA_BB", "AA-B": "AA_B", None: None}),
        (
            cleaning.product_number,
            {"AA-BB-X-1": "X-1", "AA-B": "", "😀😀-BB-é": "é", None: None},
        ),
        (cleaning.without_erp_prefix, {"NASC1": "C1", "NASNAS1": "NAS1", "NAS": ""}),
        (cleaning.without_erp_prefix, {"nasC1": "nasC1", " NAS1": " NAS1"}),
        (cleaning.without_hyphens, {"C-00-1": "C001", "C–1": "C–1", None: None}),
    ],
)
def test_text_rules(spark, rule, cases):
    assert apply_rule(spark, rule("text"), "text string", cases) == cases


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_integer_dates(spark, ansi):
    cases = {
        20240229: date(2024, 2, 29),
        99991231: date.max,
        15821010: date(1582, 10, 10),
    }
    cases |= dict.fromkeys(
        [0, 5489, 201302280, -2013022, -20130228, 20130230, 20131301, 20130100, None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply_rule(spark, cleaning.parse_integer_date("day"), "day int", cases)
            == cases
        )
        assert apply_rule(
            spark, cleaning.parse_integer_date("day", strict=True), "day int", [0]
        ) == {0: None}
        with pytest.raises(PySparkException):
            apply_rule(
                spark,
                cleaning.parse_integer_date("day", strict=True),
                "day int",
                [20130230],
            )


def test_nullifies_only_future_birthdates(spark):
    today = date(2025, 4, 1)
    cases = {date(2025, 4, 2): None, today: today, date(1900, 1, 1): date(1900, 1, 1)}
    assert (
        apply_rule(spark, cleaning.nullify_if_after("day", today), "day date", cases)
        == cases
    )


def test_amount_repair(spark):
    cases = {(amount, 2, 10): 20 for amount in (20, 25, 0, -5, None)}
    cases |= {(amount, 2, None): None for amount in (0, -5, None)}
    cases |= {
        (20, 2, -10): 20,
        (25, 2, None): 25,
        (25, None, 10): 25,
        (20, 2, 0): 0,
        (20, -2, 10): -20,
    }
    cases[1, 2**31 - 1, -(2**31)] = (2**31 - 1) * 2**31
    rule = cleaning.repair_amount("amount", "quantity", "price")
    assert (
        apply_rule(spark, rule, "amount int, quantity int, price int", cases) == cases
    )


def test_crm_gender_takes_precedence_over_erp_gender(spark):
    cases = {
        ("Male", "Female"): "Male",
        ("n/a", "Female"): "Female",
        (None, "Male"): "Male",
        ("n/a", None): "n/a",
    }
    assert (
        apply_rule(
            spark,
            cleaning.resolve_gender("crm", "erp"),
            "crm string, erp string",
            cases,
        )
        == cases
    )


def test_isin_strings_escapes_special_characters(spark):
    values = ["it's", "back\\slash", "${spark.app.name}", "a\nb", "50%_", "\\u0041"]
    cases = dict.fromkeys(values, True) | {"A": False, "tallyhouse": False}
    assert (
        apply_rule(spark, isin_strings("text", values), "text string", cases) == cases
    )

"""Cleaning rules that standardize raw source values for the silver layer.

Each rule takes raw column names and returns a native Spark expression that, by default, never fails on bad input.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.common import ascii_upper, create_string_map

UNKNOWN = "n/a"

# Mappings from source system codes to the labels stored in the warehouse.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Prefix on most ERP customer numbers.
ERP_ID_PREFIX = "NAS"


def map_code_to_label(code: str, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces. Unknown codes map to ``n/a``."""
    return F.coalesce(
        F.try_element_at(create_string_map(labels), ascii_upper(F.trim(code))),
        F.lit(UNKNOWN),
    )


def country_name(country: str) -> Column:
    """Map case-sensitive country codes to names. Other values are trimmed; nulls and blanks become ``n/a``."""
    trimmed = F.expr(f"nullif(trim({country}), '')")
    return F.coalesce(
        F.try_element_at(create_string_map(COUNTRIES), trimmed), trimmed, F.lit(UNKNOWN)
    )


def category_id(product_key: str) -> Column:
    """Extract the category ID from a CRM product key, formatted to match the ERP lookup table."""
    return F.replace(F.substring(product_key, 1, 5), F.lit("-"), F.lit("_"))


def product_number(product_key: str) -> Column:
    """Extract the product number, the join key to sales, from a CRM product key."""
    return F.substr(product_key, F.lit(7))


def without_erp_prefix(customer_number: str) -> Column:
    return F.regexp_replace(customer_number, rf"\A{ERP_ID_PREFIX}", "")


def without_hyphens(customer_number: str) -> Column:
    return F.replace(customer_number, F.lit("-"))


def nullify_if_after(column: str, max_date: date) -> Column:
    """Replace dates after ``max_date`` with null."""
    return F.expr(f"if({column} <= DATE '{max_date}', {column}, NULL)")


def parse_integer_date(column: str, strict: bool = False) -> Column:
    """Parse a YYYYMMDD integer as a date, returning null if it is invalid.

    With ``strict``, an invalid eight-digit date (20230230) fails the job instead. The date is computed
    as an offset from the first of the month, avoiding strings, timestamps and exception handling.
    """
    month = f"int({column} DIV 100 % 100)"
    day_of_month = f"int({column} % 100)"
    month_start = f"make_date(int({column} DIV 10000 % 10000), least(greatest({month}, 1), 12), 1)"
    is_valid_day = f"{day_of_month} > 0 AND ({day_of_month} <= 28 OR {day_of_month} <= day(last_day({month_start})))"
    on_invalid = (
        f"raise_error(concat('{column} is no real day: ', {column}))"
        if strict
        else "NULL"
    )
    parsed = f"if({month} >= 1 AND {month} <= 12 AND {is_valid_day}, date_add({month_start}, {day_of_month} - 1), {on_invalid})"
    return F.expr(f"if({column} BETWEEN 10000000 AND 99999999, {parsed}, NULL)")


def repair_amount(amount: str, quantity: str, price: str) -> Column:
    """Recompute the amount as quantity times absolute price. If either is null, use the source amount if positive."""
    return F.expr(
        f"coalesce({quantity} * abs(bigint({price})), if({amount} > 0, {amount}, NULL))"
    )


def resolve_gender(crm_gender: str, erp_gender: str) -> Column:
    """Take gender from CRM, the system of record, falling back to ERP when it is unknown."""
    return F.coalesce(F.nullif(crm_gender, F.lit(UNKNOWN)), erp_gender, F.lit(UNKNOWN))

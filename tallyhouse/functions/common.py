"""Column expression helpers shared across jobs."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def unique(*names: str) -> list[str]:
    """Deduplicate column names, preserving order."""
    return list(dict.fromkeys(names))


def timestamp(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, independent of the session and system time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def sql_text(value: str) -> str:
    """Quote and escape a Spark SQL string literal, also preventing ``${...}`` variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def isin_strings(column: str, values: Iterable[str]) -> Column:
    """Build an IN predicate for a long list of strings in one JVM call; ``isin`` makes several per value."""
    literals = ", ".join(map(sql_text, values))
    return F.expr(f"{column} IN ({literals})" if literals else "false")


def create_string_map(entries: Mapping[str, str]) -> Column:
    """Build a string-to-string map literal."""
    return F.expr(
        f"map({', '.join(sql_text(text) for entry in entries.items() for text in entry)})"
    )


def is_blank(column: Column | str) -> Column:
    """Check whether a string is empty or contains only spaces. Null input returns null."""
    return F.trim(column) == ""


def ascii_upper(column: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(column, string.ascii_lowercase, string.ascii_uppercase)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def truncate_to_month(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates or timestamps; negative if ``end`` is earlier."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def salt(*columns: Column | str, buckets: int) -> Column:
    """Hash the columns into a deterministic salt bucket, so task retries produce the same value."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))

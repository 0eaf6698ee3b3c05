"""Tests for parsing yyyyMMdd integers, using Python's datetime.date as the reference."""

from datetime import date

from tallyhouse.functions.cleaning import parse_integer_date
from tests.test_data_movement import get_optimized_plan


def real_day(date_int: int) -> date | None:
    try:
        return (
            date(date_int // 10_000, date_int // 100 % 100, date_int % 100)
            if date_int >= 10_000_000
            else None
        )
    except ValueError:
        return None


def test_parse_integer_date_handles_all_month_day_values_without_timestamp_conversion(
    spark,
):
    candidates = spark.range(10_000).selectExpr(
        "id", "explode(array(-2024, 0, 999, 1000, 1582, 1900, 2000, 9999, 10000)) y"
    )
    parsed = candidates.selectExpr("int(y * 10000 + id) AS number").select(
        "number", parse_integer_date("number").alias("day")
    )
    assert all(
        parsed_date == real_day(date_int) for date_int, parsed_date in parsed.collect()
    )
    assert "timestamp" not in get_optimized_plan(parsed)

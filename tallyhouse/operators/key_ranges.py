"""Range predicates that cover a large key set, for data skipping with Parquet statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import sql_text

#: Maximum number of ranges to collect, regardless of key count. This only affects performance: every scanned row
#: is tested against each range, and the JVM does not compile the generated code for a much longer predicate.
MAX_RANGES = 16


def build_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate on ``column`` that matches all of its values in ``keys``, including null.

    Each range covers about the same number of distinct values, so ranges are narrow where keys are
    dense, and a small set of scattered keys gets one range per key.
    """
    values = keys.select(column).distinct().repartitionByRange(MAX_RANGES, column)
    bounds = [F.expr(f"string({func}({column}))") for func in ("min", "max")]
    ranges = (
        values.groupBy(F.spark_partition_id(), F.isnull(column)).agg(*bounds).collect()
    )

    def to_literal(text: str) -> str:
        return f"CAST({sql_text(text)} AS {values.dtypes[0][1]})"

    predicates = [
        (
            f"{column} IS NULL"
            if is_null
            else f"{column} >= {to_literal(lower)} AND {column} <= {to_literal(upper)}"
        )
        for _, is_null, lower, upper in sorted(ranges)
    ]
    return F.expr(" OR ".join(predicates) or "false")

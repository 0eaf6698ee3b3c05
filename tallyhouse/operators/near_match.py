"""Fuzzy matching of records within an edit distance of one, without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import prepare_for_skew_join
from tallyhouse.operators.pairs import pairs_within
from tallyhouse.session import materialize


def match_within_one_edit(
    records: DataFrame, id_column: str, blocking_key: str, text_columns: Sequence[str]
) -> DataFrame:
    """Return id pairs ``a`` < ``b`` with the same ``blocking_key`` and edit ``distance`` 0 or 1 over ``text_columns``.

    An edit inserts, deletes or replaces one character. Matching records differ in at most one text
    column, so each record is exploded once per column and grouped into a ``family`` with the records
    that agree on all the others. Nearly all families are singletons and are dropped. The remaining
    work scales with the number of matching pairs, regardless of block size.
    """

    def build_variant(index: int) -> Column:
        other_texts = F.array(*text_columns[:index], *text_columns[index + 1 :])
        family = F.struct(
            blocking_key, F.lit(index).alias("varying"), other_texts.alias("rest")
        )
        return F.struct(
            family.alias("family"), F.col(text_columns[index]).alias("text")
        )

    variants = F.array(*map(build_variant, range(len(text_columns))))
    exploded = materialize(
        records.select(F.col(id_column).alias("id"), F.inline(variants))
    )
    families = (
        exploded.groupBy("family").agg(F.expr("count(*) AS size")).filter("size > 1")
    )
    candidates = materialize(exploded.join(prepare_for_skew_join(families), "family"))

    spellings = candidates.filter("family.varying = 0").withColumn(
        "spelling", F.struct("family", "text")
    )
    exact_matches = pairs_within(spellings, "spelling", "id", "size").selectExpr(
        "a", "b", "spelling.family", "0 AS distance"
    )
    fuzzy_matches = (
        _find_one_edit_pairs(candidates.select("family", "text").distinct())
        .join(candidates.select("family", "text", "id"), ["family", "text"])
        .join(
            candidates.selectExpr("family", "text AS other_text", "id AS other_id"),
            ["family", "other_text"],
        )
        .selectExpr(
            "least(id, other_id) AS a",
            "greatest(id, other_id) AS b",
            "family",
            "1 AS distance",
        )
    )
    return exact_matches.unionByName(fuzzy_matches).select(
        "a", "b", f"family.{blocking_key}", "distance"
    )


def _find_one_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return the pairs of strings within each family that are exactly one edit apart.

    Each string is expanded into patterns with a wildcard (``hole``) at each character and insertion point. Two
    distinct strings share a pattern if and only if they are one edit apart, so the join has no false positives.
    """
    patterns = spellings.selectExpr(
        "*", "explode(sequence(1, length(text) + 1)) AS hole"
    ).selectExpr(
        "*",
        "explode(array_distinct(array(text, overlay(text, '', hole, 1)))) AS around",
    )
    matches = patterns.join(
        patterns.withColumnRenamed("text", "other_text"), ["family", "hole", "around"]
    )
    return (
        matches.filter("text < other_text")
        .select("family", "text", "other_text")
        .distinct()
    )

"""Document quality filtering with two fixed base rules and isolation forests over text statistics.

Each feature family has its own forest, which assigns every document an anomaly score. Outliers are
not always low quality, so each family's rejection threshold, if any, is calibrated on labelled
documents. The features are ratios, so length alone never makes a document an outlier.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.isolation_forest import IsolationForest, fit_isolation_forest
from tallyhouse.llm.labelled import sample_bottom_k, deduplicate_labels
from tallyhouse.llm.rule_statistics import STATISTICS, compute_rule_statistics
from tallyhouse.llm.text import TextBatch, make_text_udf
from tallyhouse.session import materialize

Counts = Mapping[str, np.ndarray]

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Input features of each family's forest, as (numerator, denominator) pairs.
FAMILIES = {
    "symbols": (("n_symbols", "n_words"), ("n_symbols", "word_chars")),
    "spelling": (
        ("word_chars", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_marks", "word_chars"),
    ),
    "repetition": (("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines")),
}
#: Anomaly scores in [0, 1] are quantized into this many steps.
_STEPS = 500
#: Minimum gain (bad minus good documents rejected) for a threshold, since a single label may be noise.
_MIN_GAIN = 2
#: Number of documents a forest scores at a time.
_BLOCK_ROWS = 2048


class QualityRules(NamedTuple):
    """Each family's isolation forest and optional rejection threshold, as a quantized anomaly score."""

    forests: Mapping[str, IsolationForest]
    thresholds: Mapping[str, int]


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the counts from :func:`compute_rule_statistics` and ``base_failed`` for each row.

    A document fails the base rules if it has fewer than 50 words (including null text) or if more
    than half of its words are repeated. Rows are not deduplicated. Other columns are ignored.
    """

    def compute_batch_statistics(texts: TextBatch) -> pa.Array:
        return pa.record_batch(compute_rule_statistics(texts)).to_struct_array()

    counts = make_text_udf(
        compute_batch_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )("text")
    stats_df = docs.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
    return materialize(stats_df.withColumn("base_failed", _fails_base_rules(stats_df)))


def fit_quality_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    num_trees: int = 100,
    rows_per_tree: int = 256,
) -> QualityRules:
    """Fit the forests and calibrate their thresholds on all ``labels`` (``doc_id``, ``label``; 1 is good).

    The forests are fitted unsupervised on at most ``num_trees * rows_per_tree`` labelled documents
    that pass the base rules. Thresholds are then selected greedily: each round picks the family and
    threshold with the highest gain (bad minus good documents rejected) on the remaining documents.
    If no document is labelled bad, only the base rules apply. Null labels are ignored.
    """
    labelled_df = materialize(
        stats_df.filter("NOT base_failed").join(deduplicate_labels(labels), "doc_id")
    )
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("doc_id", *STATISTICS))
    sample = _extract_counts(
        sample_bottom_k(
            hashed_df, labelled_df.count(), num_trees * rows_per_tree
        ).toArrow()
    )
    forests = {
        family: fit_isolation_forest(
            _compute_ratios(sample, family), num_trees, rows_per_tree
        )
        for family in FAMILIES
    }

    steps_df = materialize(
        labelled_df.select(
            "label", _anomaly_steps_column(forests).alias("steps")
        ).select("label", "steps.*")
    )
    thresholds: dict[str, int] = {}
    while remaining_families := [
        family for family in FAMILIES if family not in thresholds
    ]:
        histogram = steps_df.unpivot(
            "label", remaining_families, "family", "step"
        ).groupBy("family", "step")
        gains = {
            family: np.zeros(_STEPS + 1, np.int64) for family in remaining_families
        }
        for family, step, step_gain in histogram.agg(
            F.expr("sum(1 - 2 * label)")
        ).collect():
            gains[family][: step + 1] += step_gain
        family = max(remaining_families, key=lambda name: gains[name].max())
        if gains[family].max() < _MIN_GAIN:
            break
        best_steps = np.flatnonzero(gains[family] == gains[family].max())
        threshold = int(best_steps[len(best_steps) // 2])
        thresholds[family] = threshold
        steps_df = steps_df.filter(F.col(family) < threshold)
    return QualityRules(forests, thresholds)


def apply_quality_rules(stats_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add a ``kept`` flag and a ``rejected_for`` reason: ``base`` (takes precedence), a family name or null."""
    reasons = [
        F.when(F.col(f"steps.{family}") >= threshold, family)
        for family, threshold in rules.thresholds.items()
    ]
    reason = F.coalesce(F.when(F.col("base_failed"), "base"), *reasons)
    scored_df = stats_df.withColumn("steps", _anomaly_steps_column(rules.forests))
    return scored_df.withColumns(
        {"kept": reason.isNull(), "rejected_for": reason}
    ).drop("steps")


def drop_low_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Filter to the rows that :func:`apply_quality_rules` keeps. Preserves all columns and does not shuffle."""
    forests, thresholds = rules

    def passes_rules(texts: TextBatch) -> pa.Array:
        counts = compute_rule_statistics(texts)
        outlier_masks = [
            _compute_anomaly_steps(counts, family, forests[family]) >= threshold
            for family, threshold in thresholds.items()
        ]
        return pa.array(
            ~np.logical_or.reduce([_fails_base_rules(counts), *outlier_masks])
        )

    return docs.filter(make_text_udf(passes_rules, "boolean")("text"))


def _fails_base_rules(counts: Counts | DataFrame) -> np.ndarray | Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _extract_counts(table: pa.Table | pa.RecordBatch) -> Counts:
    return {name: table[name].to_numpy() for name in STATISTICS}


def _compute_ratios(counts: Counts, family: str) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in FAMILIES[family]
        ]
    )


def _compute_anomaly_steps(
    counts: Counts, family: str, forest: IsolationForest
) -> np.ndarray:
    ratios = _compute_ratios(counts, family)
    scores = [
        forest.anomaly(block)
        for block in np.split(ratios, range(_BLOCK_ROWS, len(ratios), _BLOCK_ROWS))
    ]
    return (np.concatenate(scores) * _STEPS).astype(np.int32)


def _anomaly_steps_column(forests: Mapping[str, IsolationForest]) -> Column:
    def score_batch(rows: pa.Array) -> pa.Array:
        counts = _extract_counts(pa.RecordBatch.from_struct_array(rows))
        steps = {
            family: _compute_anomaly_steps(counts, family, forest)
            for family, forest in forests.items()
        }
        return pa.record_batch(steps).to_struct_array()

    return F.arrow_udf(score_batch, ", ".join(f"{family} int" for family in forests))(
        F.struct(*STATISTICS)
    )

"""Label deduplication and bounded sampling of labelled documents."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.session import materialize


class LabelledSample(NamedTuple):
    """Sampled ``rows`` (``draw``, ``label``, ``text``) and the document counts for labels 0 and 1 before sampling."""

    rows: DataFrame
    totals: tuple[int, int]


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return the highest ``label`` for each ``doc_id``, ignoring labels other than 0 and 1."""
    valid = labels.selectExpr("doc_id", "int(label) AS label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return valid.groupBy("doc_id").agg(F.expr("max(label) AS label"))


def prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to labelled documents if their ids can be broadcast. Otherwise keep all, to avoid shuffling the texts."""
    ids = labels.select("doc_id")
    return (
        docs.join(F.broadcast(ids), "doc_id", "left_semi")
        if fits_broadcast(ids, ids.count())
        else docs
    )


def sample_bottom_k(df: DataFrame, total_rows: int, k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest ``draw`` hash, prefiltering by hash to limit each task's output."""
    fraction = (1.5 * k + 100) / max(total_rows, 1)
    return df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction).orderBy("draw").limit(k)


def sample_labelled(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> LabelledSample:
    """Sample up to ``per_label`` documents for each label. The result is independent of partitioning."""
    matched = deduplicate_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    matched = materialize(matched.withColumn("draw", F.xxhash64("doc_id")))
    totals = tuple(
        matched.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    negatives, positives = (
        sample_bottom_k(matched.filter(f"label = {label}"), totals[label], per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    return LabelledSample(
        materialize(
            texts.groupBy("draw", "label").agg(F.expr("nvl(max(text), '') AS text"))
        ),
        totals,
    )

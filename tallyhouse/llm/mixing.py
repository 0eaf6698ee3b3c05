"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled with
documents whose hash is below a threshold. That threshold is found from histograms of word counts by
hash bucket, refining only the bucket that contains the cutoff, so documents are never sorted or
grouped by source. Samples are nested: increasing the budget only adds documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.text import WORD_PATTERN
from tallyhouse.operators.joins import Lookup, look_up
from tallyhouse.operators.ordering import number_rows, add_preceding_aggregates
from tallyhouse.session import materialize

#: Number of additional hash bits used to split a bucket in each refinement pass.
_BUCKET_BITS = 12
_HASH_BITS = 60
#: Wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY_EXPR = "struct(source) AS key"
_COPIES_EXPR = "epochs + int(hash < threshold)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    numbered = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.array(*[F.lit(float(value)) for value in cycle])[
        F.expr(f"int((place - 1) % {len(cycle)})")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, ``target``, words ``taken`` and ``copies``.

    ``budget`` times the total word count is allocated by ``weights`` (``source``, ``weight``). Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Documents are never split, so a source deviates from its target by at most half a document.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null
    text has size 0. Rows with the same id and text are each counted and get the same number of copies.
    """
    doc_sizes = _compute_document_sizes(docs, seed)
    planned = look_up(
        doc_sizes,
        "key",
        _compute_sampling_thresholds(doc_sizes, weights, budget, max_epochs),
    )
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * ({_COPIES_EXPR}) AS taken",
        f"{_COPIES_EXPR} AS copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row as many times as :func:`plan_mix` specifies, preserving all columns."""
    thresholds = _compute_sampling_thresholds(
        _compute_document_sizes(docs, seed), weights, budget, max_epochs
    )
    rows = docs.select(
        F.struct("*").alias("document"), F.expr(_SOURCE_KEY_EXPR), _sampling_hash(seed)
    )
    repeated = look_up(rows, "key", thresholds).selectExpr(
        "document", f"explode(array_repeat(0, {_COPIES_EXPR}))"
    )
    return repeated.select("document.*")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    ).alias("hash")


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    return materialize(
        docs.select(
            "doc_id",
            F.expr(_SOURCE_KEY_EXPR),
            word_count.alias("size"),
            _sampling_hash(seed),
        )
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size and allocate its target by water-filling.

    Sources saturate in order of cap / weight. Each prefix of that order gives a candidate level: the
    remaining words per unit of weight if only those sources were capped. The true level is the maximum.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(F.expr(_SOURCE_KEY_EXPR))
        .agg(F.expr("double(sum(weight)) AS weight"))
    )
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.expr("sum(size) AS source_size"))
        .join(source_weights, "key", "left")
    )
    sources = materialize(
        sources.withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    total_words, total_weight = sources.selectExpr(
        "nvl(sum(source_size), 0)", "nvl(sum(weight), 0)"
    ).first()
    cumulative = add_preceding_aggregates(
        sources.filter("weight > 0"),
        [],
        [F.expr("cap / weight"), "key"],
        {"capped": "cap", "capped_weight": "weight"},
    )
    uncapped_weight = F.greatest(total_weight - F.col("capped_weight"), "weight")
    level = (
        cumulative.agg(
            F.max((budget * total_words - F.col("capped")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "key",
        "source_size",
        F.least("cap", F.zeroifnull("weight") * level).alias("target"),
    )


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> Lookup:
    """Compute each source's full ``epochs`` and the hash ``threshold`` below which a document gets an extra copy."""
    targets = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    targets = targets.withColumn(
        "epochs", F.expr("int(nvl(floor(try_divide(target, source_size)), 0))")
    )
    num_sources = targets.count()
    remainders = targets.selectExpr(
        "key", "0L AS bucket", "target - epochs * source_size AS wanted"
    )
    boundaries = remainders.filter("wanted > 0")
    for shift_bits in range(_HASH_BITS, 0, -_BUCKET_BITS):
        boundaries = materialize(
            _refine_boundary_buckets(
                doc_sizes, Lookup(boundaries, "key", num_sources), shift_bits
            )
        )
        if boundaries.filter("least < greatest").isEmpty():
            break
    thresholds = boundaries.selectExpr(
        "key", "least + int(2 * wanted >= words) AS threshold"
    )
    return Lookup(
        materialize(targets.join(thresholds, "key", "left").fillna({"threshold": 0})),
        "key",
        num_sources,
    )


def _refine_boundary_buckets(
    doc_sizes: DataFrame, boundaries: Lookup, shift_bits: int
) -> DataFrame:
    """Split each source's boundary bucket and keep the sub-bucket where the running word count passes ``wanted``."""
    in_bucket = look_up(doc_sizes.drop("doc_id"), "key", boundaries).filter(
        f"shiftright(hash, {shift_bits}) = bucket"
    )
    histogram = in_bucket.groupBy(
        "key",
        "wanted",
        F.expr(f"shiftright(hash, {shift_bits - _BUCKET_BITS}) AS part"),
    ).agg(
        F.expr("sum(size) AS words"),
        F.expr("min(hash) AS least"),
        F.expr("max(hash) AS greatest"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("part")
    ) - F.col("words")
    sub_buckets = histogram.withColumn(
        "wanted", F.col("wanted") - preceding_words
    ).withColumnRenamed("part", "bucket")
    return sub_buckets.filter("wanted >= 0 AND wanted < words")

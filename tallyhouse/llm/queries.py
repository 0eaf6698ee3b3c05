"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
``toxic``; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.mixing import assign_cyclic_weights, plan_mix
from tallyhouse.llm.packing import tokenize_and_split, pack_pieces
from tallyhouse.llm.quality_classifier import score_quality, train_quality_classifier
from tallyhouse.llm.quality_rules import (
    fit_quality_rules,
    apply_quality_rules,
    measure_documents,
)
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.llm.vocabularies import get_tokenizer_path

TOXIC_FROM, GOOD_FROM = 0.7, 0.3
#: Predicates selecting the holdout sets, whose labels are excluded from training and used for evaluation.
TOXICITY_HELD_OUT = "nvl(crc32(string(doc_id)) % 3 = 1, false)"
QUALITY_HELD_OUT = "nvl(crc32(string(doc_id)) % 5 = 0, false)"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_labels(
    spark: SparkSession, folder: str, label_col: str, holdout_expr: str = "false"
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``), excluding rows that match ``holdout_expr``."""
    return (
        read_table(spark, folder, "labels")
        .selectExpr("doc_id", f"{label_col} AS label")
        .filter(f"NOT {holdout_expr}")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and links, at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(docs, read_labels(spark, folder, "toxic", TOXICITY_HELD_OUT))
    return _build_predictions(
        score_toxicity(docs, model), TOXICITY_HELD_OUT, TOXIC_FROM
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics, ``kept`` flag and rejection reason."""
    stats_df = measure_documents(read_table(spark, folder, "documents"))
    rules = fit_quality_rules(stats_df, read_labels(spark, folder, "quality"))
    return apply_quality_rules(stats_df, rules).drop("n_lines", "n_capitals", "n_marks")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good with a classifier trained on four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    classifier = train_quality_classifier(
        docs, read_labels(spark, folder, "quality", QUALITY_HELD_OUT)
    )
    return _build_predictions(
        score_quality(docs, classifier), QUALITY_HELD_OUT, GOOD_FROM
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return sequence_layout(read_table(spark, folder, "documents"))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces into sequences, replacing their token ids with a checksum."""
    pieces_df = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _build_predictions(
    scores_df: DataFrame, holdout_expr: str, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id",
        F.expr(holdout_expr).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )

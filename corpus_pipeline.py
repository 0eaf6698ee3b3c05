"""Pipeline that turns raw documents into packed training sequences.

Run as ``corpus_pipeline.py TABLES OUTPUT`` with Python or ``spark-submit``. The TABLES directory
contains ``documents.parquet`` and ``labels.parquet``. Each stage takes the Spark session, the
previous stage's output and that directory.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.labelled import prefilter_labelled
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.llm.quality_rules import (
    drop_low_quality,
    fit_quality_rules,
    measure_documents,
)
from tallyhouse.llm.toxicity import drop_toxic, train_toxicity
from tallyhouse.session import build_session, new_scratch_path
from tallyhouse.sources.files import Folder, literal_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Limit Arrow batches to 8 MB to save executor memory, unless the session already sets a limit."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, "8m"))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = queries.read_labels(spark, sf_dir, "toxic", queries.TOXICITY_HELD_OUT)
    return drop_toxic(docs, train_toxicity(docs, labels), queries.TOXIC_FROM)


@_with_small_arrow_batches
def without_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = queries.read_labels(spark, sf_dir, "quality")
    rules = fit_quality_rules(
        measure_documents(prefilter_labelled(docs, labels)), labels
    )
    return drop_low_quality(docs, rules)


@_with_small_arrow_batches
def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight. A document sampled twice appears as two identical rows."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        queries.MIX_BUDGET,
        queries.MAX_EPOCHS,
    )


@_with_small_arrow_batches
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences. Duplicate rows each get their own positions."""
    return queries.sequence_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_low_quality),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, checkpointing each stage's output as Parquet.

    Checkpoints go to ``work_dir``, which defaults to a new folder in the shared directory. Rerun
    with the same ``work_dir`` to resume an interrupted run after its last completed stage.
    """
    work_folder = Folder(spark, work_dir or new_scratch_path(spark, "corpus"))
    df = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not work_folder.holds(done_marker := f"{name}.done"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, df, sf_dir).write.parquet(f"{work_folder.path}/{attempt_dir}")
            work_folder.create_text(done_marker, attempt_dir)
        df = spark.read.parquet(
            literal_path(f"{work_folder.path}/{work_folder.read_text(done_marker)}")
        )
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a text corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="a folder for the results of the stages, from which a stopped run goes on",
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.work_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

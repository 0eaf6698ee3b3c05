"""Landing file audits: pending files, invalid records, load history and duplicate loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.functions.csv_records import findings
from tallyhouse.layers import open_layers
from tallyhouse.loads.bronze import LANDING_FOLDER
from tallyhouse.operators.joins import prepare_for_skew_join
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.tallies import union_all
from tallyhouse.schemas import FILE_LOG
from tallyhouse.session import materialize
from tallyhouse.sources.export import Export
from tallyhouse.sources.landing import (
    STATUS_SUCCESS,
    Landing,
    assign_feeds,
    classify_files,
    find_pending_files,
)
from tallyhouse.sources.warehouse import Snapshot


def ingest_discover_files(
    spark: SparkSession, location: str, landing_dir: str = ""
) -> DataFrame:
    """List each landing file with its feed and whether the next load would ingest it.

    Files are listed from ``landing_dir``. If it is omitted, an export uses its own files and
    a warehouse uses the directory it last loaded from.
    """
    snapshot = open_layers(spark, location).snapshot
    classified = classify_files(
        _read_landing_files(snapshot, landing_dir, with_content=False),
        snapshot.read(FILE_LOG),
    )
    return classified.select(
        "file_path", "file_name", "source_system", "table_name", "decision"
    )


def ingest_validate_files(
    spark: SparkSession, location: str, landing_dir: str = ""
) -> DataFrame:
    """Validate every feed file, loaded or not, and report its record counts and first error."""
    return _find_bad_records_by_file(
        _read_landing_files(open_layers(spark, location).snapshot, landing_dir)
    ).selectExpr(
        "file_path",
        "bigint(size(records)) AS records",
        "bigint(size(bad)) AS bad_records",
        "get(bad, 0).line_number AS first_bad_line",
        "get(bad, 0).finding.fault AS fault",
        "size(bad) = 0 AS is_valid",
    )


def ingest_rejected_records(
    spark: SparkSession, location: str, landing_dir: str = ""
) -> DataFrame:
    """List the invalid records that block pending files from loading, so the sender can fix them.

    Each row has the line number, the error, the offending column if any, and the raw record.
    """
    snapshot = open_layers(spark, location).snapshot
    file_paths = _read_landing_files(snapshot, landing_dir, with_content=False)
    pending = find_pending_files(file_paths, snapshot.read(FILE_LOG)).select(
        "file_path", "table_name"
    )
    validated = _find_bad_records_by_file(_read_landing_files(snapshot, landing_dir))
    # Use an outer explode: otherwise Spark adds an empty-array filter and validates each file twice.
    bad_records = validated.select("file_path", F.inline_outer("bad")).filter(
        "finding IS NOT NULL"
    )
    return bad_records.join(pending, "file_path").select(
        "table_name", "file_path", "line_number", "finding.*", "record"
    )


def audit_file_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the file log, newest first, with the duration of each load."""
    log = open_layers(spark, location).snapshot.read(FILE_LOG)
    history = number_rows(log, [F.desc("started_at"), F.desc("log_id")], "position")
    seconds = F.expr("CAST(completed_at - started_at AS DECIMAL(20, 6))")
    return history.withColumn("duration_micros", (seconds * 1_000_000).cast("bigint"))


def audit_log_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the file log with the bronze tables and return each mismatched file with the reason."""
    layers = open_layers(spark, location)
    bronze = union_all(
        layers.bronze(feed).selectExpr(
            f"'{feed.bronze_table}' AS table_name", "file_source AS file_name"
        )
        for feed in FEEDS
    )
    source_filter = " OR ".join(
        f"table_name = '{feed.bronze_table}' AND source_system = '{feed.source_system}'"
        for feed in FEEDS
    )
    finding = f"""CASE
        WHEN log_id IS NULL THEN 'not_logged'
        WHEN status != '{STATUS_SUCCESS}' THEN if(bronze_rows > 0, 'not_success', NULL)
        WHEN rows_loaded > 0 AND bronze_rows = 0 THEN 'rows_missing'
        WHEN rows_loaded != bronze_rows THEN 'count_differs'
    END AS finding"""
    return (
        bronze.groupBy("table_name", "file_name")
        .agg(F.expr("count(*) AS bronze_rows"))
        .join(
            layers.snapshot.read(FILE_LOG).filter(source_filter),
            ["table_name", "file_name"],
            "full",
        )
        .fillna(0, ["bronze_rows"])
        .selectExpr(
            "table_name",
            "file_name",
            finding,
            "bronze_rows",
            "rows_loaded AS logged_rows",
        )
        .filter("finding IS NOT NULL")
    )


def audit_duplicate_drops(spark: SparkSession, location: str) -> DataFrame:
    """Find files whose rows were already loaded under another name, which the name-based log cannot prevent.

    Files are compared by their row count and sums of 126-bit row hashes. The sums are order-independent
    and partially aggregated in each task, so only one row per file is shuffled, regardless of file size.
    """
    layers = open_layers(spark, location)
    hashed_rows = union_all(
        layers.bronze(feed).select(
            F.lit(feed.bronze_table).alias("table_name"),
            "file_source",
            "ingestion_timestamp",
            *_row_hashes(feed),
        )
        for feed in FEEDS
    )
    files = materialize(
        hashed_rows.groupBy("table_name", "file_source").agg(
            F.expr("min(ingestion_timestamp) AS loaded_at"),
            F.expr("count(*) AS row_count"),
            _fingerprint().alias("fingerprint"),
        )
    )
    content_key = ["table_name", "row_count", "fingerprint"]
    originals = (
        files.groupBy(content_key)
        .agg(
            F.expr(
                "min_by(file_source, struct(loaded_at, file_source)) AS original_file"
            ),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    duplicates = files.join(prepare_for_skew_join(originals), content_key).filter(
        "file_source != original_file"
    )
    return duplicates.select("table_name", "file_source", "original_file", "row_count")


def _read_landing_files(
    snapshot: Snapshot, landing_dir: str, with_content: bool = True
) -> DataFrame:
    """Return each landing file's ``file_path`` and, optionally, its ``file_content``."""
    if folder := landing_dir or snapshot.notes.get(LANDING_FOLDER):
        landing = Landing(snapshot.spark, folder)
        return landing.contents() if with_content else landing.files()
    if not isinstance(snapshot, Export):
        raise ValueError(
            "This warehouse has not loaded any folder yet, so landing_dir must name one."
        )
    return (
        snapshot.landing_files()
        if with_content
        else snapshot.landing_files().select("file_path")
    )


def _find_bad_records_by_file(landing_files: DataFrame) -> DataFrame:
    """Return each feed file's ``records``, with the invalid ones in ``bad``. Requires one scan and no shuffle."""
    lines = r"split(file_content, '\r?\n')"
    data_lines = r"slice(lines, 2, greatest(size(lines) - if(endswith(file_content, '\n'), 2, 1), 0))"
    feed_findings = [
        F.when(F.col("table_name") == feed.bronze_table, findings("records", feed))
        for feed in FEEDS
    ]
    # Splitting converts invalid UTF-8 bytes to replacement characters.
    has_encoding_error = (
        "NOT is_text AND contains(records[i], '\N{REPLACEMENT CHARACTER}')"
    )
    finding = f"if({has_encoding_error}, struct('encoding' AS fault, string(NULL) AS faulty_column), found) AS finding"
    numbered = f"transform(findings, (found, i) -> struct(i + 2L AS line_number, {finding}, records[i] AS record))"
    return (
        assign_feeds(landing_files)
        .filter("table_name IS NOT NULL")
        .withColumns(
            {"lines": F.expr(lines), "is_text": F.is_valid_utf8("file_content")}
        )
        .withColumn("records", F.expr(data_lines))
        .withColumn("findings", F.coalesce(*feed_findings))
        .selectExpr(
            "file_path",
            "records",
            f"filter({numbered}, line -> line.finding IS NOT NULL) AS bad",
        )
    )


def _row_hashes(feed: Feed) -> list[Column]:
    """Return two independent row hashes. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    hash_args = ", ".join(f"{column} IS NULL, {column}" for column in feed.columns)
    return [F.expr(f"xxhash64({seed}, {hash_args}) AS hash_{seed}") for seed in (1, 2)]


def _fingerprint() -> Column:
    """Sum the row hashes in 21-bit chunks to avoid overflow, even with trillions of rows."""
    chunks = [
        f"shiftright(hash_{seed}, {shift}) & {2**21 - 1}"
        for seed in (1, 2)
        for shift in (0, 21, 42)
    ]
    return F.array(*[F.sum(F.expr(chunk)) for chunk in chunks])

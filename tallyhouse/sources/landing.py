"""Landing folders: match files to feeds, find pending files and validate them."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, FILE_SUFFIX, Feed
from tallyhouse.functions.common import sql_text, unique
from tallyhouse.sources.files import (
    Folder,
    estimate_size_bytes,
    is_from_files,
    list_files_df,
    literal_path,
)

STATUS_SUCCESS = "SUCCESS"
FILE_KEY_COLUMNS = ("source_system", "table_name", "file_name")

SCAN_OPTIONS = {
    # Disable partition discovery for subfolders such as "year=2024".
    "recursiveFileLookup": "true",
    # Files on a mounted share have no checksum files, and the checksum lookup fails if the name contains a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_BYTES_PER_TASK = 128 * 2**20
# Matches everything up to the next line feed outside quotes.
_MULTILINE_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+"|")*+)\n'


def get_feed_folders(feeds: Sequence[Feed] = FEEDS) -> list[str]:
    return unique(*[feed.folder for feed in feeds])


class Landing:
    """A point-in-time listing of the feed folders under ``root``. Files that arrive later are not included."""

    def __init__(self, spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS):
        folder = Folder(spark, root)
        existing_folders = [
            literal_path(f"{folder.path}/{name}")
            for name in get_feed_folders(feeds)
            if folder.holds(name)
        ]
        if not existing_folders:
            raise FileNotFoundError(
                f"{root} holds none of the landing folders {', '.join(get_feed_folders(feeds))}"
            )
        self.spark = spark
        self.feeds = feeds
        self.root = folder.path
        self._folders = existing_folders
        self._text = spark.read.load(
            existing_folders, "text", lineSep="\n", **SCAN_OPTIONS
        )

    def files(self) -> DataFrame:
        """Return each file's ``file_path`` relative to the root, and its ``uri`` as reported by Spark scans."""
        path_expr = "url_decode(replace(uri, '+', '%2B'))"
        return list_files_df(self._text).selectExpr(
            f"substr({path_expr}, {len(self.root) + 2}) AS file_path", "uri"
        )

    def filled_files(self) -> DataFrame:
        """Return the ``uri`` of each non-empty file. Spark's scans and streams skip empty files."""
        return self.packed(self._whole_files().selectExpr("_metadata.file_path AS uri"))

    def contents(self) -> DataFrame:
        """Return each file's path, ``file_content`` and ``modified_at`` (the current time for empty files)."""
        non_empty_files = self._whole_files().selectExpr(
            "_metadata.file_path AS uri", "modificationTime", "content"
        )
        modified_at = "convert_timezone(current_timezone(), 'UTC', coalesce(modificationTime, now())) AS modified_at"
        files = self.files().join(self.packed(non_empty_files), "uri", "left")
        return files.selectExpr(
            "file_path", modified_at, "coalesce(string(content), '') AS file_content"
        )

    def packed(self, df: DataFrame) -> DataFrame:
        """Coalesce a scan of these files by size. Spark would otherwise run a task per few dozen files, however small."""
        num_full_partitions = estimate_size_bytes(self._text) // _BYTES_PER_TASK
        return df.coalesce(
            max(num_full_partitions, self.spark.sparkContext.defaultParallelism)
        )

    def lines(self, files: DataFrame, multiline: bool = False) -> DataFrame:
        """Read the lines of ``files``, without their line feeds. No other file is opened.

        Large files are read in parallel blocks. ``position`` increments within each ``block``, which
        lets :func:`validate_files` compute line numbers without sorting the lines. With
        ``multiline``, each file is one block, and a line feed within quotes does not end a line.
        """
        file_filter = is_from_files(files)
        metadata_columns = [
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block",
            "_metadata.file_size",
        ]
        if not multiline:
            return self._text.filter(file_filter).selectExpr(
                *metadata_columns,
                "monotonically_increasing_id() position",
                "value line",
            )
        files = self.spark.read.load(
            self._folders, "text", wholetext=True, **SCAN_OPTIONS
        ).filter(file_filter)
        terminated_text = r"if(endswith(value, '\n'), value, value || '\n')"
        # Regex matching would replace invalid UTF-8 bytes, so pass such files through unsplit for validation to catch.
        records = rf"""if(is_valid_utf8(value), regexp_extract_all({terminated_text}, {sql_text(_MULTILINE_RECORD_PATTERN)}),
                          array('', value))"""
        return files.selectExpr(
            *metadata_columns, f"posexplode({records}) AS (position, line)"
        )

    def _whole_files(self) -> DataFrame:
        """Read one row per file, skipping files that are archived during the scan."""
        return self.spark.read.load(
            self._folders, "binaryFile", ignoreMissingFiles=True, **SCAN_OPTIONS
        )


def assign_feeds(files: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add ``file_name``, and the ``source_system`` and ``table_name`` of the feed that matches each file."""

    def build_when_clause(feed: Feed) -> str:
        pattern = rf"\A{re.escape(f'{feed.folder}/{feed.file_prefix}')}[^/]*{re.escape(FILE_SUFFIX)}\z"
        feed_struct = f"struct('{feed.source_system}' AS source_system, '{feed.bronze_table}' AS table_name)"
        return f"WHEN file_path RLIKE {sql_text(pattern)} THEN {feed_struct}"

    files_with_feed = files.selectExpr(
        "*", f"CASE {' '.join(map(build_when_clause, feeds))} END AS feed"
    )
    return files_with_feed.selectExpr(
        *files.columns, "substring_index(file_path, '/', -1) AS file_name", "feed.*"
    )


def find_pending_files(
    files: DataFrame, file_log: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the files that match a feed and are not logged as loaded.

    Files are identified by name only, so an edited file is still skipped and a renamed copy counts as new.
    """
    loaded_files = file_log.filter(f"status = '{STATUS_SUCCESS}'")
    return (
        assign_feeds(files, feeds)
        .filter("table_name IS NOT NULL")
        .join(loaded_files, list(FILE_KEY_COLUMNS), "left_anti")
    )


def classify_files(files: DataFrame, file_log: DataFrame) -> DataFrame:
    """Add each file's feed and a ``decision``: ``ignored``, ``skipped`` or, if pending, ``retry`` or ``new``."""
    attempts = file_log.groupBy(*FILE_KEY_COLUMNS).agg(
        F.expr(f"bool_or(status = '{STATUS_SUCCESS}') AS loaded")
    )
    decision = F.expr("""CASE WHEN table_name IS NULL THEN 'ignored'
                WHEN loaded THEN 'skipped'
                WHEN NOT loaded THEN 'retry'
                ELSE 'new' END""")
    files_with_status = assign_feeds(files).join(
        attempts, list(FILE_KEY_COLUMNS), "left"
    )
    return files_with_status.withColumn("decision", decision).drop("loaded")


def validate_files(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Add validation results to each file, based on the output of ``parse_lines``. Line 1 is the header.

    The results are ``records``, ``bad_records``, ``first_bad_line``, its ``fault``, ``is_valid`` and
    ``header_position``. The lines are read once: each block's valid lines are aggregated into one
    row before the shuffle, and line numbers are computed only for invalid lines.

    The text reader does not report a trailing line feed, so it is inferred from the file size. If the
    last line ends in a carriage return with no line feed, ``bare_return`` holds its block and position.
    """
    block_window = Window.partitionBy("uri", "block")
    is_bad_record = "fault IS NOT NULL AND NOT (block = 0 AND offset = 0)"
    block_stats = (
        parsed_lines.groupBy(
            "uri",
            "file_size",
            "block",
            "fault",
            F.expr("if(fault IS NULL, NULL, position)"),
        )
        .agg(
            F.expr("min(position) AS position"),
            F.expr("count(*) AS lines"),
            F.expr("sum(bytes + 1) AS bytes"),
            F.expr("max(if(had_return, position, NULL)) AS last_return"),
        )
        .withColumn("offset", F.col("position") - F.min("position").over(block_window))
        .groupBy("uri", "file_size", "block")
        .agg(
            F.expr("min(position) AS position"),
            F.expr("sum(lines) AS lines"),
            F.expr("sum(bytes) AS bytes"),
            F.expr("max(last_return) AS last_return"),
            F.expr(f"count_if({is_bad_record}) AS bad_records"),
            F.expr(
                f"min(struct(offset, fault)) FILTER (WHERE {is_bad_record}) AS first_bad"
            ),
        )
    )
    first_line = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("block")
    ) - F.expr("lines - 1")
    trailing_cr_location = "if(last_return = position + lines - 1, struct(block, last_return AS position), NULL)"
    # Allow for a three-byte byte-order mark, which the reader strips.
    is_unterminated = "max(file_size) - (sum(bytes) - 1) IN (0, 3)"
    file_stats = (
        block_stats.withColumn("first_bad_line", first_line + F.col("first_bad.offset"))
        .groupBy("uri")
        .agg(
            F.expr("sum(lines) - 1 AS records"),
            F.expr("sum(bad_records) AS bad_records"),
            F.expr("min(first_bad_line) AS first_bad_line"),
            F.expr("min_by(first_bad.fault, first_bad_line) AS fault"),
            F.expr("min_by(position, block) AS header_position"),
            F.expr(
                f"if({is_unterminated}, max_by({trailing_cr_location}, block), NULL) AS bare_return"
            ),
        )
    )
    files_with_stats = files.join(file_stats, "uri", "left").fillna(
        0, ["records", "bad_records"]
    )
    return files_with_stats.withColumn("is_valid", F.expr("bad_records = 0"))

"""File system operations that the DataFrame API does not cover, using Spark's Hadoop client."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import new_scratch_path


def literal_path(path: str) -> str:
    """Escape a path for Spark's readers, which treat paths as glob patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def list_file_uris(df: DataFrame) -> list[str]:
    """The files behind a scan, empty ones included, spelt as ``_metadata.file_path`` spells them."""
    # Concatenate in the JVM: iterating over a Java array takes one Py4J call per element.
    listing = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles()
    )
    return [uri.replace(":///", ":/", 1) for uri in listing.split("\n") if uri]


def list_files_df(df: DataFrame) -> DataFrame:
    """Like :func:`list_file_uris`, but return a ``uri`` DataFrame without copying the listing into Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    listing = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        listing, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(uris, spark).selectExpr(
        "regexp_replace(value, '^([^/]*):///', '$1:/') AS uri"
    )


def is_from_files(files: DataFrame) -> Column:
    """Build a predicate that restricts a scan to the files whose ``uri`` is in ``files``.

    Spark prunes its file listing using a hash set of the URIs, which never leave the JVM.
    """
    string_encoder = files.sparkSession._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = getattr(files.select("uri")._jdf, "as")(string_encoder).collectAsList()
    return Column(F.col("_metadata.file_path")._jc.isInCollection(uris))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, based on its input files. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def path_of(uri: str) -> str:
    """Decode a percent-encoded file URI into a plain path."""
    return unquote(uri)


class Folder:
    """A folder on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(self._to_path(path)).toString()

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.holds(name) and self._fs.rename(temp_path, self._child(name))
        if not created:
            self._fs.delete(temp_path, False)
        return created

    @classmethod
    def for_application(cls, spark: SparkSession, purpose: str) -> str:
        """Create a shared scratch folder for results that are read later. It is deleted on application exit."""
        folder = cls(spark, new_scratch_path(spark, purpose))
        folder._fs.mkdirs(hadoop_path := folder._to_path(folder.path))
        folder._fs.deleteOnExit(hadoop_path)
        return folder.path

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession, purpose: str) -> Iterator[str]:
        """Yield a new path in the shared scratch folder, and delete it when the context exits."""
        folder = cls(spark, new_scratch_path(spark, purpose))
        try:
            yield folder.path
        finally:
            folder._fs.delete(folder._to_path(folder.path), True)

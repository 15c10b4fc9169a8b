"""Folders of text files (plain or gzip) read as lines.

Spark's text reader ends lines at LF, CR or CRLF, decompresses ``.gz`` files
by suffix, decodes UTF-8 and drops a byte-order mark at the very start of a
file. Folders are read recursively, so corpora may be split into batch
sub-folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_list(paths: str | list[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row ``(line)`` per line of every file under the given files or folders.

    A path that does not exist raises an error.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(_as_list(paths))
        .select(F.col("value").alias("line"))
    )


def decoded_file_name() -> Column:
    """Base name of the file a row was read from, as it is written on disk.

    The file-name metadata column is percent-encoded (``a b.txt`` reads as
    ``a%20b.txt``). It is decoded with ``+`` protected, since a literal plus is
    not encoded and must not become a space.
    """
    encoded = F.col("_metadata.file_name")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def scan_file_name(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row ``(file_name, line)`` per line, tagged with its file's base name."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(_as_list(paths))
        .select(decoded_file_name().alias("file_name"), F.col("value").alias("line"))
    )


def lines_per_file_name(tagged: DataFrame) -> DataFrame:
    """(file_name, n_lines): lines read per base name, over all folders."""
    return tagged.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))

"""Stopword lists: one word per line, anything after the first tab ignored.

Nothing is trimmed or case-folded, so ``"and "`` and ``"And"`` are entries of
their own, and a blank line, a line of only tabs or a line starting with a tab
all name the empty word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.functions.text import stopword_entry


def stopwords_from_lines(lines: DataFrame, line_col: str = "line", unique: bool = True) -> DataFrame:
    """Stopwords named by a column of list lines; null lines name nothing.

    ``unique=False`` skips removing repeated entries, which a hash probe does
    not need.
    """
    words = lines.where(F.col(line_col).isNotNull()).select(stopword_entry(line_col).alias("word"))
    return words.distinct() if unique else words


def stopword_list(stopword_lines: DataFrame, list_name: str | None, unique: bool = False) -> DataFrame:
    """The stopwords of one named list of a (list_name, line) table.

    ``None`` selects no list and gives an empty set. Repeated entries are
    kept unless ``unique``; removing a stopword is the same either way.
    """
    if list_name is None:
        return stopword_lines.where(F.lit(False)).select(F.col("line").alias("word"))
    return stopwords_from_lines(stopword_lines.where(F.col("list_name") == list_name), unique=unique)


def all_stopword_lists(stopword_lines: DataFrame) -> DataFrame:
    """(list_name, word) for every list, each word once per list."""
    return (
        stopword_lines.where(F.col("line").isNotNull())
        .select("list_name", stopword_entry("line").alias("word"))
        .distinct()
    )


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a stopword file (UTF-8, one entry per line) as distinct words."""
    return stopwords_from_lines(spark.read.text(path), "value")


def fixed_stopwords(spark: SparkSession, words: list[str]) -> DataFrame:
    """A stopword set given in code (a handful of words, de-duplicated here)."""
    return spark.createDataFrame([(w,) for w in sorted(set(words))], "word string")

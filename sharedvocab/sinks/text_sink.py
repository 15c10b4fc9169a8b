"""Ranked results as tab-separated text: no header, no quoting, LF line ends, UTF-8.

Spark's text writer is used rather than the CSV writer, which would quote
empty words and words holding quotes. A bounded result goes to exactly one
part file; a full ranking is range-partitioned by rank, so its part files,
concatenated in name order, are in rank order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.operators.ranking import sort_by_count
from sharedvocab.session import path_exists

COUNT_WORD = ("cnt", "word")
WORD_COUNT = ("word", "cnt")


def ranked_lines(ranked: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """(rnk, value): each ranked row as one tab-separated line of ``fields``."""
    return ranked.select("rnk", F.concat_ws("\t", *[F.col(f).cast("string") for f in fields]).alias("value"))


def write_ranked_text(ranked: DataFrame, path: str, fields: tuple[str, ...] = COUNT_WORD,
                      single_file: bool = True) -> None:
    """Write a ranked (rnk, word, cnt) result into a new folder.

    Fails before any work if ``path`` exists, and leaves it untouched.
    """
    spark = ranked.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    lines = ranked_lines(ranked, fields)
    if single_file:
        out = lines.repartition(1).sortWithinPartitions("rnk")
    else:
        out = lines.orderBy("rnk")
    out.select("value").write.mode("errorifexists").text(path)


def read_ranked_text(spark: SparkSession, path: str, fields: tuple[str, ...] = COUNT_WORD) -> DataFrame:
    """(rnk, word, cnt) from a folder that ``write_ranked_text`` wrote; the words decide ties as they did there."""
    value = F.col("value")
    if fields == COUNT_WORD:
        count, word = F.substring_index(value, "\t", 1), F.expr("substring(value, instr(value, '\t') + 1)")
    else:
        count, word = F.substring_index(value, "\t", -1), F.expr("substring(value, 1, char_length(value) - char_length(substring_index(value, '\t', -1)) - 1)")
    return sort_by_count(spark.read.text(path).select(word.alias("word"), count.cast("long").alias("cnt")))


def write_count_word(ranked: DataFrame, path: str, single_file: bool = True) -> None:
    """``count<TAB>word`` lines, as the total-score variant writes them."""
    write_ranked_text(ranked, path, COUNT_WORD, single_file)


def write_word_count(ranked: DataFrame, path: str, single_file: bool = True) -> None:
    """``word<TAB>count`` lines, as the left-score variant writes them."""
    write_ranked_text(ranked, path, WORD_COUNT, single_file)

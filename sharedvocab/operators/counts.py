"""Word counting: occurrences, per-side counts and merging stored partial counts.

All counts are BIGINT and use Spark's partial (map-side) aggregation, which
absorbs the heavy skew of word frequencies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_count(tokens: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(*keys, word, cnt): occurrences of each word, optionally per group key."""
    keys = list(keys or [])
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("cnt"))


def side_counts(side_tokens: DataFrame) -> DataFrame:
    """(word, c_left, c_right): occurrences per side of every word, in one aggregation."""
    side = F.col("side")
    return side_tokens.groupBy("word").agg(
        F.count_if(side == 1).alias("c_left"), F.count_if(side == 2).alias("c_right")
    )


def shared_side_counts(side_tokens: DataFrame) -> DataFrame:
    """(word, c_left, c_right, cnt) for words occurring on both sides; cnt = c_left + c_right."""
    return (
        side_counts(side_tokens)
        .where("c_left > 0 AND c_right > 0")
        .withColumn("cnt", F.col("c_left") + F.col("c_right"))
    )


def merge_partial_counts(partial: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(*keys, word, cnt): sum already-aggregated counts, once per delivered ``count_id``.

    Repeated deliveries are exact copies, so they are dropped by id first
    (a shuffle on the unique id, free of skew); the sum then aggregates
    partially before its own, much smaller, shuffle.
    """
    keys = list(keys or [])
    once = partial.select("count_id", *keys, "word", "cnt").dropDuplicates(["count_id"])
    return once.groupBy(*keys, "word").agg(F.sum("cnt").cast("long").alias("cnt"))

"""Set operations over side-tagged tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sharedvocab.operators.joins import semi_join_both, shared_vocabulary


def intersect_vocabulary(side_tokens: DataFrame) -> DataFrame:
    """Distinct words present on both sides (one shuffle, not intersect's two)."""
    return shared_vocabulary(side_tokens)


def union_all_tokens(side_tokens: DataFrame) -> DataFrame:
    """The matched tokens of both sides as one bag of words, duplicates kept."""
    return semi_join_both(side_tokens).select("word")


def distinct_vocabulary(side_tokens: DataFrame) -> DataFrame:
    """(side, word): the distinct words of each side."""
    return side_tokens.select("side", "word").distinct()

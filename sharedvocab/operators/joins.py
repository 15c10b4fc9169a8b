"""Word-keyed joins: stopword removal and the two ways of matching shared words.

Every broadcast is preceded by a size check. Stopword lists are small by
nature. A matching vocabulary (distinct words) is far smaller than the token
stream it filters, so it is materialized once and broadcast when it has at
most ``VOCABULARY_BROADCAST_ROWS`` words (or the session setting
``sharedvocab.broadcast.vocabularyRows``): the token stream is then filtered
where it is, without a shuffle. A larger vocabulary falls back to a shuffle
join, where adaptive execution splits the partitions of frequent words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.session import checkpoint_root

# Distinct words a matching vocabulary may hold and still be broadcast; a session
# can override it with the setting ``sharedvocab.broadcast.vocabularyRows``.
VOCABULARY_BROADCAST_ROWS = 5_000_000


def vocabulary_limit(df: DataFrame) -> int:
    """Largest matching vocabulary (in words) that may be broadcast in this session."""
    value = df.sparkSession.conf.get("sharedvocab.broadcast.vocabularyRows", None)
    return int(value) if value else VOCABULARY_BROADCAST_ROWS


def anti_join_stopwords(tokens: DataFrame, stopwords: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop every token equal to a stopword; other occurrences stay, duplicates included.

    Stopword lists are small, so the list is broadcast after a size check and
    each token is a hash probe with no shuffle.
    """
    stop = broadcast_if_bounded(stopwords.select(F.col("word").alias(word_col)))
    return tokens.join(stop, word_col, "left_anti")


def semi_join_left(left_tokens: DataFrame, right_tokens: DataFrame, word_col: str = "word") -> DataFrame:
    """Every left token whose word also occurs on the right (second variant's matching).

    The right vocabulary is materialized (checkpointed) when this is called.
    """
    checkpoint_root(left_tokens.sparkSession)
    right_vocab = right_tokens.select(word_col).distinct().checkpoint(eager=True)
    return left_tokens.join(broadcast_if_bounded(right_vocab, vocabulary_limit(right_vocab)), word_col, "left_semi")


def shared_vocabulary(side_tokens: DataFrame, word_col: str = "word", side_col: str = "side") -> DataFrame:
    """Distinct words that occur with side 1 and with side 2, in one aggregation."""
    side = F.col(side_col)
    return (
        side_tokens.groupBy(word_col)
        .agg(F.max((side == 1).cast("int")).alias("_l"), F.max((side == 2).cast("int")).alias("_r"))
        .where("_l = 1 AND _r = 1")
        .select(word_col)
    )


def semi_join_both(side_tokens: DataFrame, word_col: str = "word", side_col: str = "side") -> DataFrame:
    """Every token, of either side, whose word is in the shared vocabulary (first variant).

    The shared vocabulary is materialized (checkpointed) when this is called.
    """
    checkpoint_root(side_tokens.sparkSession)
    shared = shared_vocabulary(side_tokens, word_col, side_col).checkpoint(eager=True)
    return side_tokens.join(broadcast_if_bounded(shared, vocabulary_limit(shared)), word_col, "left_semi")

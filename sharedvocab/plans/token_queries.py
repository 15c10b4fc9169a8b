"""Building-block queries over the line tables: each exposes one operator's result.

They read the same tables as the ranked queries and return the intermediate
an operator produces (tokens, stopword removal, matching, vocabularies,
counts and rankings), so each step can be checked and reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.functions.text import split_tokens, whitespace_tokens
from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.operators.counts import merge_partial_counts as merge_counts
from sharedvocab.operators.counts import word_count as count_words
from sharedvocab.operators.joins import anti_join_stopwords as drop_stopwords
from sharedvocab.operators.joins import semi_join_both as match_both
from sharedvocab.operators.joins import semi_join_left as match_left
from sharedvocab.operators.ranking import sort_by_count as rank_all
from sharedvocab.operators.ranking import top_n as first_n
from sharedvocab.operators.ranking import top_n_per_group
from sharedvocab.operators.routing import route_corpus as route_lines
from sharedvocab.operators.sets import distinct_vocabulary as side_vocabulary
from sharedvocab.operators.sets import intersect_vocabulary as both_vocabulary
from sharedvocab.operators.sets import union_all_tokens as matched_bag
from sharedvocab.operators.tokenize import tokenize
from sharedvocab.plans import duckdb_sql as q
from sharedvocab.sources.stopwords import stopword_list
from sharedvocab.sources.tables import all_lines, read_table, side_lines, unique_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_lines(read_table(spark, data_dir, "corpus_lines"))


def _stop(spark: SparkSession, data_dir: str, name: str = "default", unique: bool = False) -> DataFrame:
    return stopword_list(read_table(spark, data_dir, "stopword_lines"), name, unique)


def _sides(spark: SparkSession, data_dir: str, left: str = "alpha", right: str = "beta") -> DataFrame:
    return side_lines(read_table(spark, data_dir, "corpus_lines"),
                      read_table(spark, data_dir, "corpus_files"), left, right)


def _kept_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of every line with the default stopwords removed."""
    return drop_stopwords(tokenize(_lines(spark, data_dir), "whitespace", keep=[]), _stop(spark, data_dir))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, pos, word): whitespace tokens of every line, numbered within the line."""
    return tokenize(_lines(spark, data_dir), "whitespace", keep=["line_id"], with_pos=True)


def tokenize_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, pos, word): split tokens of every line, numbered within the line."""
    return tokenize(_lines(spark, data_dir), "split", keep=["line_id"], with_pos=True)


def anti_join_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, pos, word): every whitespace token that is not a stopword."""
    tokens = tokenize(_lines(spark, data_dir), "whitespace", keep=["line_id"], with_pos=True)
    return drop_stopwords(tokens, _stop(spark, data_dir)).select("line_id", "pos", "word")


def semi_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, pos, word): kept left split tokens whose word also occurs on the right."""
    kept = drop_stopwords(
        tokenize(_sides(spark, data_dir), "split", keep=["side", "line_id"], with_pos=True),
        _stop(spark, data_dir))
    left = kept.where("side = 1")
    right = kept.where("side = 2")
    return match_left(left, right).select("line_id", "pos", "word")


def _kept_sides(spark: SparkSession, data_dir: str, with_pos: bool = False) -> DataFrame:
    keep = ["side", "line_id"] if with_pos else ["side"]
    tokens = tokenize(_sides(spark, data_dir), "whitespace", keep=keep, with_pos=with_pos)
    return drop_stopwords(tokens, _stop(spark, data_dir))


def semi_join_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, line_id, pos, word): kept tokens of either side whose word both sides hold."""
    return match_both(_kept_sides(spark, data_dir, with_pos=True)).select("side", "line_id", "pos", "word")


def intersect_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word): distinct kept words present on both sides."""
    return both_vocabulary(_kept_sides(spark, data_dir))


def union_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word): the matched tokens of both sides as one bag, duplicates kept."""
    return matched_bag(_kept_sides(spark, data_dir))


def distinct_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, word): the distinct kept words of each side."""
    return side_vocabulary(_kept_sides(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, cnt): kept-token occurrences over every line of every file."""
    return count_words(_kept_all(spark, data_dir))


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rnk, word, cnt): the whole word count in ranking order."""
    return rank_all(count_words(_kept_all(spark, data_dir)))


def top_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """(rnk, word, cnt): the first ``n`` words of the word count."""
    return first_n(count_words(_kept_all(spark, data_dir)), n)


def top_n_per_shard(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """(file_id, rnk, word, cnt): each file's ``n`` most frequent kept words."""
    tokens = tokenize(_lines(spark, data_dir), "whitespace", keep=["file_id"])
    counts = count_words(drop_stopwords(tokens, _stop(spark, data_dir)), ["file_id"])
    return top_n_per_group(counts, ["file_id"], n)


def dedup_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line once per line_id, all columns unchanged."""
    return unique_lines(read_table(spark, data_dir, "corpus_lines"))


def route_corpus(spark: SparkSession, data_dir: str, left: str = "dump.txt",
                 right: str = "notes 01.txt") -> DataFrame:
    """(side, line_id, line): lines of files named exactly ``left`` (1) or ``right`` (2)."""
    return route_lines(read_table(spark, data_dir, "corpus_lines"),
                       read_table(spark, data_dir, "corpus_files"), left, right)


def scan_stopwords(spark: SparkSession, data_dir: str, name: str = "default") -> DataFrame:
    """(word): the distinct entries of one stopword list."""
    return _stop(spark, data_dir, name, unique=True)


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, cnt): stored per-shard counts summed per word, each delivery once."""
    return merge_counts(read_table(spark, data_dir, "partial_counts"))


def merged_counts_top_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """(rnk, word, cnt): the ``n`` most frequent words of the merged partial counts."""
    return first_n(merge_counts(read_table(spark, data_dir, "partial_counts")), n)


def tokenizer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, n_a, n_b): lines whose whitespace and split tokens differ."""
    lines = _lines(spark, data_dir)
    a = whitespace_tokens("line")
    b = split_tokens("line")
    return lines.where(a != b).select(
        "line_id", F.size(a).cast("int").alias("n_a"), F.size(b).cast("int").alias("n_b"))


def stopword_hits(spark: SparkSession, data_dir: str, left: str = "alpha", right: str = "beta",
                  name: str = "default") -> DataFrame:
    """(word, left_hits, right_hits): tokens each stopword removes from each side."""
    stop = broadcast_if_bounded(_stop(spark, data_dir, name, unique=True))
    tokens = tokenize(_sides(spark, data_dir, left, right), "whitespace", keep=["side"])
    hits = tokens.join(stop, "word").groupBy("word").agg(
        F.count_if(F.col("side") == 1).alias("left_hits"),
        F.count_if(F.col("side") == 2).alias("right_hits"))
    return stop.join(hits, "word", "left").select(
        "word", F.coalesce("left_hits", F.lit(0)).alias("left_hits"),
        F.coalesce("right_hits", F.lit(0)).alias("right_hits"))


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL, used by the tests.

_ALL_LINES = f"SELECT line_id, file_id, line FROM ({q.LINES_ONCE}) WHERE line IS NOT NULL"


def _all_tokens(tokenizer: str) -> str:
    fn = q.a_tokens if tokenizer == "a" else q.b_tokens
    return (
        "SELECT line_id, file_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word "
        f"FROM (SELECT line_id, file_id, {fn('line')} AS t FROM ({_ALL_LINES}))"
    )


_STOP = q.stop_of("default")
_KEPT_ALL = f"SELECT * FROM ({_all_tokens('a')}) WHERE word NOT IN (SELECT word FROM ({_STOP}))"
_WORD_COUNT = f"SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM ({_KEPT_ALL}) GROUP BY word"
_KEPT_A = q.kept_side_tokens("alpha", "beta", "a")
_KEPT_B = q.kept_side_tokens("alpha", "beta", "b")
_SHARED_A = f"SELECT word FROM ({_KEPT_A}) GROUP BY word HAVING min(side) = 1 AND max(side) = 2"

TOKENIZE_WHITESPACE_SQL = f"SELECT line_id, pos, word FROM ({_all_tokens('a')})"
TOKENIZE_SPLIT_SQL = f"SELECT line_id, pos, word FROM ({_all_tokens('b')})"
ANTI_JOIN_STOPWORDS_SQL = f"SELECT line_id, pos, word FROM ({_KEPT_ALL})"
SEMI_JOIN_LEFT_SQL = (
    f"SELECT line_id, pos, word FROM ({_KEPT_B}) WHERE side = 1 "
    f"AND word IN (SELECT word FROM ({_KEPT_B}) WHERE side = 2)"
)
SEMI_JOIN_BOTH_SQL = (
    f"SELECT CAST(side AS INTEGER) AS side, line_id, pos, word FROM ({_KEPT_A}) "
    f"WHERE word IN ({_SHARED_A})"
)
INTERSECT_VOCABULARY_SQL = _SHARED_A
UNION_ALL_TOKENS_SQL = f"SELECT word FROM ({_KEPT_A}) WHERE word IN ({_SHARED_A})"
DISTINCT_VOCABULARY_SQL = f"SELECT DISTINCT CAST(side AS INTEGER) AS side, word FROM ({_KEPT_A})"
WORD_COUNT_SQL = _WORD_COUNT
SORT_BY_COUNT_SQL = q.ranked(_WORD_COUNT, None)
TOP_N_SQL = q.ranked(_WORD_COUNT, 20)
TOP_N_PER_SHARD_SQL = (
    "SELECT file_id, rnk, word, cnt FROM (SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id "
    f"ORDER BY cnt DESC, {q.utf16('word')}) AS BIGINT) AS rnk, word, cnt FROM ("
    f"SELECT file_id, word, CAST(count(*) AS BIGINT) AS cnt FROM ({_KEPT_ALL}) GROUP BY file_id, word)) "
    "WHERE rnk <= 20"
)
DEDUP_CORPUS_LINES_SQL = (
    "SELECT DISTINCT line_id, file_id, line_no, line, timezone('UTC', landed_at) AS landed_at FROM corpus_lines"
)
ROUTE_CORPUS_SQL = (
    "SELECT CAST(CASE WHEN f.file_name = 'dump.txt' THEN 1 ELSE 2 END AS INTEGER) AS side, l.line_id, l.line "
    "FROM (SELECT DISTINCT line_id, file_id, line FROM corpus_lines) l JOIN corpus_files f "
    "ON l.file_id = f.file_id WHERE f.file_name IN ('dump.txt', 'notes 01.txt')"
)
SCAN_STOPWORDS_SQL = _STOP
_MERGED = (
    "SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM "
    "(SELECT DISTINCT count_id, shard, word, cnt FROM partial_counts) GROUP BY word"
)
MERGE_PARTIAL_COUNTS_SQL = _MERGED
MERGED_COUNTS_TOP_N_SQL = q.ranked(_MERGED, 20)
TOKENIZER_DISAGREEMENT_SQL = (
    f"SELECT line_id, CAST(len(a) AS INTEGER) AS n_a, CAST(len(b) AS INTEGER) AS n_b FROM ("
    f"SELECT line_id, {q.a_tokens('line')} AS a, {q.b_tokens('line')} AS b FROM ({_ALL_LINES})) WHERE a <> b"
)
STOPWORD_HITS_SQL = (
    "SELECT s.word, CAST(count(t.word) FILTER (WHERE t.side = 1) AS BIGINT) AS left_hits, "
    "CAST(count(t.word) FILTER (WHERE t.side = 2) AS BIGINT) AS right_hits "
    f"FROM ({_STOP}) s LEFT JOIN ({q.side_tokens('alpha', 'beta', 'a')}) t ON s.word = t.word GROUP BY s.word"
)

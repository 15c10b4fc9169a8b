"""Word lists made from the corpora themselves: what sets each corpus apart, and what is common everywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.functions.text import strip_bom
from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.operators.ranking import top_n_per_group
from sharedvocab.operators.tokenize import tokenize
from sharedvocab.plans import duckdb_sql as q
from sharedvocab.plans.corpora import corpus_word_counts
from sharedvocab.session import checkpoint_root, path_exists, scratch_path
from sharedvocab.sources.stopwords import stopword_list
from sharedvocab.sources.tables import all_lines, read_table


def keywords(counts: DataFrame, n: int = 20) -> DataFrame:
    """(corpus, rnk, word, cnt, cnt_others, score): each corpus's ``n`` words most over-represented against all others.

    ``counts`` has one (corpus, word, cnt) row per key. The score is the log-likelihood ratio of the
    word's counts inside and outside the corpus; words no more frequent inside than outside do not
    count. A corpus without any others has no keywords.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()  # read three times
    sizes = counts.groupBy("corpus").agg(F.sum("cnt").alias("_own"))
    everything = counts.agg(F.sum("cnt")).first()[0] or 0
    totals = counts.groupBy("word").agg(F.sum("cnt").alias("_all"))
    rows = counts.join(totals, "word").join(broadcast_if_bounded(sizes), "corpus").select(
        "corpus", "word", "cnt", (F.col("_all") - F.col("cnt")).alias("cnt_others"), "_own", (F.lit(everything) - F.col("_own")).alias("_rest"))

    def exact(column: str) -> Column:
        return F.col(column).cast("decimal(19,0)")  # products of two counts exceed 64 bits

    over = rows.where(exact("cnt") * exact("_rest") > exact("cnt_others") * exact("_own"))
    a, b, c, d = (F.col(k).cast("double") for k in ("cnt", "cnt_others", "_own", "_rest"))
    share = (a + b) / (c + d)
    outside = F.when(b > 0, b * F.ln(b / (d * share))).otherwise(0.0)
    scored = over.select("corpus", "word", "cnt", "cnt_others", (2 * (a * F.ln(a / (c * share)) + outside)).alias("score"))
    return top_n_per_group(scored, ["corpus"], n, "score")


def corpus_keywords(spark: SparkSession, data_dir: str, stop: str = "default", n: int = 20) -> DataFrame:
    """What sets each corpus apart: its ``n`` highest-scoring keywords, stopwords left out."""
    stopwords = stopword_list(read_table(spark, data_dir, "stopword_lines"), stop)
    counts = corpus_word_counts(read_table(spark, data_dir, "corpus_lines"), read_table(spark, data_dir, "corpus_files"), stopwords)
    return keywords(counts, n)


def words_in_most_files(lines: DataFrame, least_share: float = 0.5) -> DataFrame:
    """(word, n_files): the words that at least this share of all files with any word hold."""
    tokens = tokenize(all_lines(lines), "whitespace", keep=["file_id"], with_pos=False)
    # Repeated deliveries of a line name no new file, so files are counted without removing them.
    files = lines.where(strip_bom("line").rlike(r"[^ \t\n\r\f]")).agg(F.count_distinct("file_id")).first()[0]
    held = tokens.select("file_id", "word").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    return held.where(F.col("n_files") >= F.lit(least_share * files))


def write_stopword_list(words: DataFrame, path: str) -> None:
    """Write (word, n_files) as one text file of ``word<TAB>n_files`` lines in a new folder; a comparison can read it as its stopwords."""
    if path_exists(words.sparkSession, path):
        raise FileExistsError(f"output folder already exists: {path}")
    words.select(F.concat_ws("\t", "word", F.col("n_files").cast("string"))).repartition(1).write.text(path)


def build_stopword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stopword list made from all landed lines, written to the shared folder and read back."""
    path = scratch_path(spark, "stopwords")
    write_stopword_list(words_in_most_files(read_table(spark, data_dir, "corpus_lines")), path)
    fields = F.split("value", "\t")
    return spark.read.text(path).select(fields[0].alias("word"), fields[1].cast("long").alias("n_files"))


# Equivalent DuckDB SQL, used by the tests.
BUILD_STOPWORD_LIST_SQL = (
    f"WITH t AS (SELECT DISTINCT file_id, unnest({q.a_tokens('line')}) AS word FROM ({q.LINES_ONCE}) WHERE line IS NOT NULL) "
    "SELECT word, CAST(count(*) AS BIGINT) AS n_files FROM t GROUP BY word "
    "HAVING 2 * count(*) >= (SELECT count(DISTINCT file_id) FROM t)"
)
_COUNTS = (
    f"SELECT corpus, word, count(*) AS a FROM (SELECT f.corpus, unnest({q.a_tokens('l.line')}) AS word "
    f"FROM (SELECT DISTINCT line_id, file_id, line FROM ({q.LINES_ONCE})) l JOIN corpus_files f ON l.file_id = f.file_id "
    f"WHERE f.corpus IS NOT NULL AND l.line IS NOT NULL) WHERE word NOT IN ({q.stop_of('default')}) GROUP BY corpus, word"
)
CORPUS_KEYWORDS_SQL = (
    f"WITH counts AS ({_COUNTS}), n AS (SELECT corpus, word, a::DOUBLE AS a, (sum(a) OVER (PARTITION BY word) - a)::DOUBLE AS b, "
    "(sum(a) OVER (PARTITION BY corpus))::DOUBLE AS c, (sum(a) OVER ())::DOUBLE AS s FROM counts), "
    "scored AS (SELECT *, 2 * (a * ln(a * s / (c * (a + b))) + CASE WHEN b > 0 THEN b * ln(b * s / ((s - c) * (a + b))) ELSE 0 END) AS score "
    "FROM n WHERE a * (s - c) > b * c) "
    f"SELECT corpus, rnk, word, a::BIGINT AS cnt, b::BIGINT AS cnt_others, score FROM (SELECT *, row_number() OVER (PARTITION BY corpus "
    f"ORDER BY round(score, 6) DESC, {q.utf16('word')}) AS rnk FROM scored) WHERE rnk <= 20"
)

"""Shared words of two corpora, ranked: the library's central query and its variants.

Two ranking variants exist:

* ``total``: whitespace tokens; a shared word scores its left plus right
  occurrences (symmetric in the two corpora).
* ``left``: split tokens; a shared word scores its left occurrences only.

Both are written in a fused form: one scan of the side-tagged lines, stopwords
removed by a broadcast hash probe, and a single aggregation by word that
counts both sides at once (partial counts before the shuffle absorb the skew
of frequent words). The rank is an ordered limit, or a distributed numbering
for full rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.operators.counts import side_counts
from sharedvocab.operators.joins import anti_join_stopwords, semi_join_left
from sharedvocab.operators.ranking import top_n, top_n_per_group
from sharedvocab.operators.tokenize import tokenize
from sharedvocab.plans import duckdb_sql as q
from sharedvocab.session import scratch_path
from sharedvocab.sinks.text_sink import COUNT_WORD, WORD_COUNT, read_ranked_text, write_ranked_text
from sharedvocab.sources.documents import document_side_lines
from sharedvocab.sources.stopwords import fixed_stopwords, stopword_list
from sharedvocab.sources.tables import read_table, side_lines

VARIANT_TOKENIZER = {"total": "whitespace", "left": "split"}

# Stopwords used when the shared documents table is compared with itself.
DOCUMENT_STOPWORDS = (
    "the of and to in a is that for it on was with be as de la der en die".split()
)


def score(variant: str):
    """Score column of a shared word from its side counts ``c_left`` and ``c_right``."""
    if variant == "total":
        return F.col("c_left") + F.col("c_right")
    if variant == "left":
        return F.col("c_left")
    raise ValueError(f"unknown variant {variant!r}; use 'total' or 'left'")


def kept_side_tokens(side_lines_df: DataFrame, stopwords: DataFrame, tokenizer: str) -> DataFrame:
    """(side, word) tokens of side-tagged lines with stopwords removed."""
    tokens = tokenize(side_lines_df, tokenizer, keep=["side"])
    return anti_join_stopwords(tokens, stopwords)


def shared_word_scores(kept: DataFrame, variant: str = "total") -> DataFrame:
    """(word, cnt) for every word on both sides, scored by the variant."""
    return (
        side_counts(kept)
        .where("c_left > 0 AND c_right > 0")
        .select("word", score(variant).alias("cnt"))
    )


def shared_words(kept: DataFrame, variant: str = "total", n: int = 20) -> DataFrame:
    """(rnk, word, cnt): the first ``n`` shared words; ``n <= 0`` ranks them all."""
    return top_n(shared_word_scores(kept, variant), n)


def compare_corpora(
    lines: DataFrame,
    files: DataFrame,
    stopwords: DataFrame,
    left: str,
    right: str,
    variant: str = "total",
    n: int = 20,
    label_col: str = "corpus",
) -> DataFrame:
    """Rank the shared words of the files labelled ``left`` and ``right``."""
    sides = side_lines(lines, files, left, right, label_col)
    return shared_words(kept_side_tokens(sides, stopwords, VARIANT_TOKENIZER[variant]), variant, n)


def _corpus_inputs(spark: SparkSession, data_dir: str, stop: str):
    lines = read_table(spark, data_dir, "corpus_lines")
    files = read_table(spark, data_dir, "corpus_files")
    stopwords = stopword_list(read_table(spark, data_dir, "stopword_lines"), stop)
    return lines, files, stopwords


def shared_words_total(spark: SparkSession, data_dir: str, left: str = "alpha", right: str = "beta",
                       stop: str = "default", n: int = 20) -> DataFrame:
    """Top ``n`` words found in both corpora, scored by left plus right occurrences."""
    lines, files, stopwords = _corpus_inputs(spark, data_dir, stop)
    return compare_corpora(lines, files, stopwords, left, right, "total", n)


def shared_words_left(spark: SparkSession, data_dir: str, left: str = "alpha", right: str = "beta",
                      stop: str = "default", n: int = 20) -> DataFrame:
    """Top ``n`` left-corpus words also found on the right, scored by left occurrences."""
    lines, files, stopwords = _corpus_inputs(spark, data_dir, stop)
    return compare_corpora(lines, files, stopwords, left, right, "left", n)


def _through_text(ranked: DataFrame, fields: tuple[str, str]) -> DataFrame:
    """The ranking as its text files in the shared folder state it, in rank order."""
    path = scratch_path(ranked.sparkSession, "ranking")
    write_ranked_text(ranked, path, fields, single_file=False)
    return read_ranked_text(ranked.sparkSession, path, fields)


def shared_words_total_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shared word with its total count, fully ranked; written as ``count<TAB>word`` text and read from it."""
    return _through_text(shared_words_total(spark, data_dir, n=0), COUNT_WORD)


def shared_words_left_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every left word also found on the right with its left count, fully ranked; as ``word<TAB>count`` text."""
    return _through_text(shared_words_left(spark, data_dir, n=0), WORD_COUNT)


def shared_words_named_files(spark: SparkSession, data_dir: str, left: str = "dump.txt",
                             right: str = "notes 01.txt", stop: str = "default", n: int = 20) -> DataFrame:
    """Sides chosen by exact base file name, then the top ``n`` shared words by total."""
    lines, files, stopwords = _corpus_inputs(spark, data_dir, stop)
    return compare_corpora(lines, files, stopwords, left, right, "total", n, label_col="file_name")


def shared_word_side_counts(spark: SparkSession, data_dir: str, left: str = "alpha", right: str = "beta",
                            stop: str = "default") -> DataFrame:
    """(word, c_left, c_right, cnt) for every shared word, unranked."""
    lines, files, stopwords = _corpus_inputs(spark, data_dir, stop)
    kept = kept_side_tokens(side_lines(lines, files, left, right), stopwords, "whitespace")
    return (
        side_counts(kept)
        .where("c_left > 0 AND c_right > 0")
        .select("word", "c_left", "c_right", (F.col("c_left") + F.col("c_right")).alias("cnt"))
    )


def variant_rank_comparison(spark: SparkSession, data_dir: str, left: str = "alpha", right: str = "beta",
                            stop: str = "default", n: int = 20) -> DataFrame:
    """Both variants' top ``n`` side by side, one row per word in either."""
    lines, files, stopwords = _corpus_inputs(spark, data_dir, stop)
    total = compare_corpora(lines, files, stopwords, left, right, "total", n).select(
        "word", F.col("rnk").alias("rnk_total"), F.col("cnt").alias("cnt_total"))
    only_left = compare_corpora(lines, files, stopwords, left, right, "left", n).select(
        "word", F.col("rnk").alias("rnk_left"), F.col("cnt").alias("cnt_left"))
    return total.join(only_left, "word", "full_outer").select(
        "word", "rnk_total", "cnt_total", "rnk_left", "cnt_left")


def shard_top_n_merged(spark: SparkSession, data_dir: str, left: str = "alpha", right: str = "beta",
                       stop: str = "default", n: int = 20) -> DataFrame:
    """The lossy combine of per-file top ``n`` lists, merged and ranked again.

    Left tokens whose word occurs on the right are counted per file; each file
    keeps only its top ``n`` (what a per-spill combiner would emit), and the
    survivors are summed by word and ranked. Counts cut from a file are lost,
    so the result can differ from the exact ranking.
    """
    lines, files, stopwords = _corpus_inputs(spark, data_dir, stop)
    sides = side_lines(lines, files, left, right, with_file=True)
    kept = anti_join_stopwords(tokenize(sides, "split", keep=["side", "file_id"]), stopwords)
    left_counts = kept.where("side = 1").groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("cnt"))
    per_file = semi_join_left(left_counts, kept.where("side = 2"))
    survivors = top_n_per_group(per_file, ["file_id"], n)
    merged = survivors.groupBy("word").agg(F.sum("cnt").cast("long").alias("cnt"))
    return top_n(merged, n)


def compare_clean_corpora(clean_lines: DataFrame, stopwords: DataFrame, left: str, right: str,
                          variant: str = "total", n: int = 20) -> DataFrame:
    """Rank shared words over an ingested clean lines table (corpus, line_id, line, ...).

    The table already holds each line once with its corpus label, so no
    de-duplication shuffle is needed, and when it is partitioned by corpus the
    label filter prunes whole partitions at the scan.
    """
    label = F.col("corpus")
    picked = clean_lines.where(label.isin(left, right) & F.col("line").isNotNull())
    sides = picked.select(
        F.explode(F.array_compact(F.array(F.when(label == left, F.lit(1)), F.when(label == right, F.lit(2)))))
        .alias("side"), "line")
    return shared_words(kept_side_tokens(sides, stopwords, VARIANT_TOKENIZER[variant]), variant, n)


def clean_table_shared_words_total(spark: SparkSession, data_dir: str, left: str = "alpha",
                                   right: str = "beta", stop: str = "default", n: int = 20) -> DataFrame:
    """The flagship over the clean lines table that the streaming ingest writes.

    Every landed line is ingested once (exactly-once, partitioned by corpus)
    into a fresh table, which the batch ranking then reads with partition
    pruning and without de-duplicating again.
    """
    from sharedvocab.session import scratch_path
    from sharedvocab.streaming.common import line_stream, run_available, table_source
    from sharedvocab.streaming.ingest import read_clean_lines, start_ingest

    root = scratch_path(spark, "clean-table")
    files = read_table(spark, data_dir, "corpus_files")
    run_available(start_ingest(line_stream(spark, table_source(data_dir, "corpus_lines")), files,
                               root + "/table", root + "/checkpoint"))
    stopwords = stopword_list(read_table(spark, data_dir, "stopword_lines"), stop)
    return compare_clean_corpora(read_clean_lines(spark, root + "/table"), stopwords, left, right, "total", n)


def documents_shared_words(spark: SparkSession, data_dir: str, variant: str, n: int = 20) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    kept = kept_side_tokens(
        document_side_lines(docs), fixed_stopwords(spark, DOCUMENT_STOPWORDS), VARIANT_TOKENIZER[variant]
    )
    return shared_words(kept, variant, n)


def documents_shared_words_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 words found in both halves (even and odd ids) of a documents table, by total."""
    return documents_shared_words(spark, data_dir, "total")


def documents_shared_words_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 even-id words also found in odd-id documents, by even-id count."""
    return documents_shared_words(spark, data_dir, "left")


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL (tables registered as views under their own names), used by the tests.


def _shared_sql(left: str, right: str, tokenizer: str, variant: str, stop: str = "default",
                label: str = "corpus") -> str:
    cnt = "sum(side = 1) + sum(side = 2)" if variant == "total" else "sum(side = 1)"
    return (
        f"SELECT word, {cnt} AS cnt FROM ({q.kept_side_tokens(left, right, tokenizer, stop, label)}) "
        "GROUP BY word HAVING sum(side = 1) > 0 AND sum(side = 2) > 0"
    )


SHARED_WORDS_TOTAL_SQL = q.ranked(_shared_sql("alpha", "beta", "a", "total"), 20)
SHARED_WORDS_LEFT_SQL = q.ranked(_shared_sql("alpha", "beta", "b", "left"), 20)
SHARED_WORDS_TOTAL_ALL_SQL = q.ranked(_shared_sql("alpha", "beta", "a", "total"), None)
SHARED_WORDS_LEFT_ALL_SQL = q.ranked(_shared_sql("alpha", "beta", "b", "left"), None)
SHARED_WORDS_NAMED_FILES_SQL = q.ranked(
    _shared_sql("dump.txt", "notes 01.txt", "a", "total", label="file_name"), 20)

SHARED_WORD_SIDE_COUNTS_SQL = (
    "SELECT word, CAST(sum(side = 1) AS BIGINT) AS c_left, CAST(sum(side = 2) AS BIGINT) AS c_right, "
    "CAST(count(*) AS BIGINT) AS cnt "
    f"FROM ({q.kept_side_tokens('alpha', 'beta', 'a')}) GROUP BY word "
    "HAVING sum(side = 1) > 0 AND sum(side = 2) > 0"
)

VARIANT_RANK_COMPARISON_SQL = (
    f"SELECT coalesce(t.word, l.word) AS word, t.rnk AS rnk_total, t.cnt AS cnt_total, "
    f"l.rnk AS rnk_left, l.cnt AS cnt_left FROM ({SHARED_WORDS_TOTAL_SQL}) t "
    f"FULL OUTER JOIN ({SHARED_WORDS_LEFT_SQL}) l ON t.word = l.word"
)

SHARD_TOP_N_MERGED_SQL = q.ranked(
    "SELECT word, sum(cnt) AS cnt FROM ("
    f"SELECT file_id, word, cnt, row_number() OVER (PARTITION BY file_id ORDER BY cnt DESC, {q.utf16('word')}) AS r "
    f"FROM (SELECT file_id, word, count(*) AS cnt FROM ({q.kept_side_tokens('alpha', 'beta', 'b')}) k "
    "WHERE side = 1 AND word IN (SELECT word FROM "
    f"({q.kept_side_tokens('alpha', 'beta', 'b')}) WHERE side = 2) GROUP BY file_id, word)"
    ") WHERE r <= 20 GROUP BY word",
    20,
)

_DOC_STOP = ", ".join(f"'{w}'" for w in DOCUMENT_STOPWORDS)


def _documents_sql(tokenizer: str, variant: str) -> str:
    fn = q.a_tokens if tokenizer == "a" else q.b_tokens
    cnt = "sum(side = 1) + sum(side = 2)" if variant == "total" else "sum(side = 1)"
    tokens = (
        "SELECT side, unnest(" + fn("line") + ") AS word FROM ("
        "SELECT CASE WHEN doc_id % 2 = 0 THEN 1 ELSE 2 END AS side, "
        "unnest(string_split_regex(text, '\\r\\n|\\r|\\n')) AS line FROM documents WHERE text IS NOT NULL)"
    )
    return q.ranked(
        f"SELECT word, {cnt} AS cnt FROM ({tokens}) WHERE word NOT IN ({_DOC_STOP}) GROUP BY word "
        "HAVING sum(side = 1) > 0 AND sum(side = 2) > 0",
        20,
    )


DOCUMENTS_SHARED_WORDS_TOTAL_SQL = _documents_sql("a", "total")
DOCUMENTS_SHARED_WORDS_LEFT_SQL = _documents_sql("b", "left")

"""A per-corpus word-count table kept current by merging each landed batch into it.

Streaming state holds the running count of every (corpus, word); each
micro-batch emits the keys it changed with their new totals, and those rows
are merged into the table as the batch's own epoch partition. A key's current
count is its value in the newest epoch that touched it, which, since counts
only grow, is its maximum. A replayed batch rewrites its own epoch with the
same rows, so replays change nothing; ``compact`` folds the epochs into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.functions.text import strip_bom, whitespace_tokens
from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.operators.counts import word_count
from sharedvocab.operators.tokenize import tokenize
from sharedvocab.session import path_exists, scratch_path
from sharedvocab.sources.tables import corpus_lines, read_table
from sharedvocab.streaming.common import latest_epoch, table_source, line_stream, run_available, write_epoch


def streaming_corpus_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Streaming (corpus, word, cnt) over lines of labelled files, each line once."""
    labels = broadcast_if_bounded(files.where(F.col("corpus").isNotNull()).select("file_id", "corpus"))
    once = lines.join(labels, "file_id").dropDuplicates(["line_id"])
    tokens = once.select("corpus", F.explode(whitespace_tokens(strip_bom("line"))).alias("word"))
    return tokens.groupBy("corpus", "word").agg(F.count(F.lit(1)).alias("cnt"))


def _versions(spark: SparkSession, table: str) -> DataFrame:
    """All stored versions of the count table; each has one row per (corpus, word)."""
    return spark.read.schema("corpus STRING, word STRING, cnt BIGINT, epoch BIGINT").parquet(table)


def start_upserts(lines: DataFrame, files: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    def merge(changed: DataFrame, epoch_id: int) -> None:
        spark = changed.sparkSession
        if path_exists(spark, table):
            kept = latest_epoch(_versions(spark, table), before=epoch_id).select("corpus", "word", "cnt")
            changed = kept.unionByName(changed).groupBy("corpus", "word").agg(F.max("cnt").alias("cnt"))
        write_epoch(changed, table, epoch_id)

    writer = (streaming_corpus_counts(lines, files).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """(corpus, word, cnt): the newest version of the table, one row per key."""
    return latest_epoch(_versions(spark, table)).select("corpus", "word", "cnt")


def compact(spark: SparkSession, table: str, target: str) -> None:
    """Write the current counts as a single epoch into a new table at ``target``."""
    write_epoch(read_word_counts(spark, table), target, 0)


def corpus_word_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every landed line into the per-corpus count table and return its current rows."""
    root = scratch_path(spark, "word-counts")
    files = read_table(spark, data_dir, "corpus_files")
    query = start_upserts(line_stream(spark, table_source(data_dir, "corpus_lines")), files,
                          root + "/table", root + "/checkpoint")
    run_available(query)
    return read_word_counts(spark, root + "/table")


def recount(lines: DataFrame, files: DataFrame) -> DataFrame:
    """(corpus, word, cnt) counted anew from all landed lines."""
    return word_count(tokenize(corpus_lines(lines, files), "whitespace", keep=["corpus"], with_pos=False), ["corpus"])


def check_counts(table: DataFrame, expected: DataFrame) -> None:
    """Fail if two tables of (corpus, word, cnt) differ in any row or hold one twice."""
    sides = [df.select("corpus", "word", "cnt", F.lit(s).alias("side")) for df, s in ((table, 1), (expected, -1))]
    rows = sides[0].unionByName(sides[1]).groupBy("corpus", "word", "cnt").agg(F.sum("side").alias("more"), F.count(F.lit(1)).alias("n"))
    wrong = rows.where("more <> 0 or n <> 2").select("corpus", "word", "cnt", "more").take(5)
    if wrong:
        raise ValueError(f"the count table differs from a recount of its lines, for instance in {wrong}")


def compacted_word_counts(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Land all lines in several batches, fold the count table they leave into one version, and check it against a recount.

    The folded table is written whole to a new folder, so readers of the old one never see half of it.
    """
    root = scratch_path(spark, "folded-counts")
    lines, files = (read_table(spark, data_dir, name) for name in ("corpus_lines", "corpus_files"))
    for batch in range(batches):
        landed = lines.where(F.pmod(F.xxhash64("line_id", "landed_at"), F.lit(batches)) == batch)
        landed.write.mode("append").parquet(root + "/landed")
        run_available(start_upserts(line_stream(spark, root + "/landed"), files, root + "/table", root + "/checkpoint"))
    compact(spark, root + "/table", root + "/folded")
    folded = _versions(spark, root + "/folded").select("corpus", "word", "cnt")
    check_counts(folded, recount(lines, files))
    return folded


# Equivalent DuckDB SQL, used by the tests: the table after every line has landed.
CORPUS_WORD_COUNTS_SQL = (
    "SELECT corpus, word, CAST(count(*) AS BIGINT) AS cnt FROM (SELECT f.corpus, "
    "unnest(regexp_extract_all(regexp_replace(l.line, '^\\x{FEFF}', ''), '[^ \\t\\n\\r\\f]+')) AS word "
    "FROM (SELECT DISTINCT line_id, file_id, line FROM corpus_lines) l JOIN corpus_files f "
    "ON l.file_id = f.file_id WHERE f.corpus IS NOT NULL AND l.line IS NOT NULL) GROUP BY corpus, word"
)

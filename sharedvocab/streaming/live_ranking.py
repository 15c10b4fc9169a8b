"""Keep the top shared words of two corpora current as lines land.

The stream is de-duplicated by line, tokenized, stripped of stopwords and
counted per word and side in streaming state. Each micro-batch emits only the
words whose counts changed (update mode). Since counts only grow, the new
top ``n`` is the top ``n`` of the changed shared words together with the
previously published top ``n``; it is written as a new epoch of a small
results table. Publishing is idempotent, so a batch replayed after a restart
rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.functions.text import strip_bom
from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.operators.joins import anti_join_stopwords
from sharedvocab.operators.ranking import top_n
from sharedvocab.operators.tokenize import token_array
from sharedvocab.plans.shared_words import VARIANT_TOKENIZER, score
from sharedvocab.session import path_exists, scratch_path
from sharedvocab.sources.stopwords import stopword_list
from sharedvocab.sources.tables import file_sides, read_table
from sharedvocab.streaming.common import table_source, latest_epoch, line_stream, run_available, write_epoch


def streaming_side_counts(lines: DataFrame, files: DataFrame, stopwords: DataFrame,
                          left: str, right: str, variant: str) -> DataFrame:
    """Streaming (word, c_left, c_right) of two corpora, each line counted once."""
    sides = broadcast_if_bounded(file_sides(files, "corpus", left, right))
    once = lines.join(sides, "file_id").dropDuplicates(["line_id", "side"])
    tokens = once.select("side", F.explode(token_array(VARIANT_TOKENIZER[variant], strip_bom("line"))).alias("word"))
    kept = anti_join_stopwords(tokens, stopwords)
    side = F.col("side")
    return kept.groupBy("word").agg(F.count_if(side == 1).alias("c_left"), F.count_if(side == 2).alias("c_right"))


RESULT_SCHEMA = "rnk BIGINT, word STRING, cnt BIGINT, epoch BIGINT"


def _results(spark: SparkSession, results: str) -> DataFrame:
    """The results table; it has no files while the corpora share no word."""
    return spark.read.schema(RESULT_SCHEMA).parquet(results)


def publisher(results: str, variant: str, n: int):
    """foreachBatch function publishing the current top ``n`` as epoch ``epoch_id``."""
    def publish(changed: DataFrame, epoch_id: int) -> None:
        spark = changed.sparkSession
        fresh = changed.where("c_left > 0 AND c_right > 0").select("word", score(variant).alias("cnt"))
        if path_exists(spark, results):
            previous = latest_epoch(_results(spark, results), before=epoch_id).select("word", "cnt")
            fresh = fresh.unionByName(previous).groupBy("word").agg(F.max("cnt").alias("cnt"))
        write_epoch(top_n(fresh, n), results, epoch_id)

    return publish


def start_live_ranking(lines: DataFrame, files: DataFrame, stopwords: DataFrame, results: str,
                       checkpoint: str, left: str = "alpha", right: str = "beta", variant: str = "total",
                       n: int = 20, available_now: bool = True):
    counts = streaming_side_counts(lines, files, stopwords, left, right, variant)
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publisher(results, variant, n)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def published_ranking(spark: SparkSession, results: str) -> DataFrame:
    """(rnk, word, cnt): the latest published ranking."""
    return latest_epoch(_results(spark, results)).select("rnk", "word", "cnt")


def _run(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    root = scratch_path(spark, f"live-{variant}")
    files = read_table(spark, data_dir, "corpus_files")
    stopwords = stopword_list(read_table(spark, data_dir, "stopword_lines"), "default")
    query = start_live_ranking(line_stream(spark, table_source(data_dir, "corpus_lines")), files,
                               stopwords, root + "/results", root + "/checkpoint", variant=variant)
    run_available(query)
    return published_ranking(spark, root + "/results")


def stream_shared_words_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live top 20 shared words by total count, after consuming every landed line."""
    return _run(spark, data_dir, "total")


def stream_shared_words_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live top 20 left words also found on the right by left count, after every landed line."""
    return _run(spark, data_dir, "left")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Keep a ranking current: ``SOURCE LISTING STOPWORD_LINES RESULTS CHECKPOINT [options]``.

    SOURCE is where Parquet files of landed lines arrive, LISTING the Parquet
    file listing, STOPWORD_LINES the Parquet stopword lists, RESULTS the table
    of published rankings (one epoch per batch) and CHECKPOINT the query's
    checkpoint folder. Options: ``--left``, ``--right`` (corpus labels),
    ``--variant total|left``, ``--stopword-list``, ``--top-n``,
    ``--files-per-batch`` and ``--once``. Returns 0 on success, 1 on failure.
    """
    import argparse
    import sys

    from sharedvocab.session import build_session

    parser = argparse.ArgumentParser(prog="sharedvocab.streaming.live_ranking", description="Live shared words.")
    for name in ("source", "listing", "stopword_lines", "results", "checkpoint"):
        parser.add_argument(name)
    parser.add_argument("--left", default="alpha")
    parser.add_argument("--right", default="beta")
    parser.add_argument("--variant", default="total", choices=sorted(VARIANT_TOKENIZER))
    parser.add_argument("--stopword-list", default="default")
    parser.add_argument("--top-n", type=int, default=20)
    parser.add_argument("--files-per-batch", type=int, default=None)
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    try:
        args = parser.parse_args(sys.argv[1:] if argv is None else argv)
    except SystemExit:
        return 1
    try:
        session = spark or build_session("sharedvocab-live-ranking")
        stopwords = stopword_list(session.read.parquet(args.stopword_lines), args.stopword_list)
        query = start_live_ranking(line_stream(session, args.source, args.files_per_batch),
                                   session.read.parquet(args.listing), stopwords, args.results, args.checkpoint,
                                   args.left, args.right, args.variant, args.top_n, available_now=args.once)
        run_available(query)
    except Exception as exc:
        print(f"sharedvocab.streaming.live_ranking failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())

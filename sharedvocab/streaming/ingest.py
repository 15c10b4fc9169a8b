"""Streaming ingest of landed lines into a clean lines table, each line exactly once.

Landed lines are joined to the static file listing (lines of unlisted files
are dropped), repeated deliveries are removed by ``line_id`` and the rest is
appended to a Parquet table partitioned by corpus. The file sink's commit log
and the checkpoint make the append exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharedvocab.functions.text import strip_bom
from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.session import scratch_path
from sharedvocab.sources.tables import read_table
from sharedvocab.streaming.common import table_source, line_stream, run_available

CLEAN_COLUMNS = ["line_id", "corpus", "file_name", "line_no", "line", "landed_at"]
# Read with an explicit schema so corpus labels come back from the partition
# folders exactly as written (no type inference of values like "2026").
CLEAN_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP, corpus STRING"


def clean_line_stream(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Landed lines of listed files, once per line_id, with one leading U+FEFF dropped."""
    listing = broadcast_if_bounded(files.select("file_id", "corpus", "file_name"))
    return (
        lines.join(listing, "file_id")
        .dropDuplicates(["line_id"])
        .select("line_id", "corpus", "file_name", "line_no", strip_bom("line").alias("line"), "landed_at")
    )


def start_ingest(lines: DataFrame, files: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start appending clean lines to ``target`` (partitioned by corpus)."""
    writer = (
        clean_line_stream(lines, files).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).partitionBy("corpus").outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target)


def read_clean_lines(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of a clean lines table, in their column order."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(target).select(*CLEAN_COLUMNS)


def ingest_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed line of a data folder and return the clean table."""
    root = scratch_path(spark, "ingest")
    files = read_table(spark, data_dir, "corpus_files")
    query = start_ingest(line_stream(spark, table_source(data_dir, "corpus_lines")), files,
                         root + "/table", root + "/checkpoint")
    run_available(query)
    return read_clean_lines(spark, root + "/table")


# Equivalent DuckDB SQL, used by the tests: the clean table after every line has landed.
INGEST_LANDED_LINES_SQL = (
    "SELECT l.line_id, f.corpus, f.file_name, l.line_no, regexp_replace(l.line, '^\\x{FEFF}', '') AS line, "
    "timezone('UTC', l.landed_at) AS landed_at "
    "FROM (SELECT DISTINCT line_id, file_id, line_no, line, landed_at FROM corpus_lines) l "
    "JOIN corpus_files f ON l.file_id = f.file_id"
)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the ingest: ``SOURCE LISTING TARGET CHECKPOINT [--once] [--files-per-batch N]``.

    SOURCE is a folder (or glob) where Parquet files of landed lines arrive,
    LISTING the Parquet file listing, TARGET the clean table and CHECKPOINT
    the query's checkpoint folder (both on shared storage). Without
    ``--once`` the query keeps running and picks up new files as they land.
    Returns 0 on success and 1 on failure.
    """
    import argparse
    import sys

    from sharedvocab.session import build_session

    parser = argparse.ArgumentParser(prog="sharedvocab.streaming.ingest", description="Ingest landed lines.")
    parser.add_argument("source")
    parser.add_argument("listing")
    parser.add_argument("target")
    parser.add_argument("checkpoint")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--files-per-batch", type=int, default=None)
    try:
        args = parser.parse_args(sys.argv[1:] if argv is None else argv)
    except SystemExit:
        return 1
    try:
        session = spark or build_session("sharedvocab-ingest")
        lines = line_stream(session, args.source, args.files_per_batch)
        query = start_ingest(lines, session.read.parquet(args.listing), args.target, args.checkpoint,
                             available_now=args.once)
        run_available(query)
    except Exception as exc:
        print(f"sharedvocab.streaming.ingest failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())

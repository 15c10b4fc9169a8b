"""Shared pieces of the streaming jobs: the line source and run helpers.

Lines arrive in any order and may be delivered more than once, at any later
time, as exact copies. Each job therefore removes repeats with streaming
de-duplication keyed by ``line_id`` (state kept in the checkpoint, ideally in
the RocksDB state store) after the static file listing has dropped the lines
it does not need, so the state holds only wanted lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LINE_SCHEMA = "line_id BIGINT, file_id BIGINT, line_no BIGINT, line STRING, landed_at TIMESTAMP"


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of landed lines under ``source`` (a file, folder or glob)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_source(data_dir: str, name: str) -> str:
    """Stream source path for the single Parquet file ``<data_dir>/<name>.parquet``.

    The file source needs a folder or a glob; a one-character class turns the
    file path into a glob matching just that file.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return f"{path[:-1]}[{path[-1]}]"


def latest_epoch(table: DataFrame, before: int | None = None) -> DataFrame:
    """Rows of the newest ``epoch`` of a table written one epoch partition per batch."""
    scoped = table if before is None else table.where(F.col("epoch") < before)
    newest = scoped.select(F.max("epoch")).scalar()
    return scoped.where(F.col("epoch") == newest)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Replace exactly one epoch partition of a table; replaying a batch rewrites the same rows."""
    (df.withColumn("epoch", F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

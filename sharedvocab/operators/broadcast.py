"""Broadcast a join side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Rows a lookup side may have and still be broadcast; a session can override it
# with the setting ``sharedvocab.broadcast.maxRows``.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Bytes it may hold, likewise (``sharedvocab.broadcast.maxBytes``).
DEFAULT_BROADCAST_BYTES = 256 << 20


def broadcast_limit(df: DataFrame) -> int:
    """Largest lookup table (in rows) that may be broadcast in this session."""
    value = df.sparkSession.conf.get("sharedvocab.broadcast.maxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: its texts and binaries, and 16 for each column."""
    size = F.lit(16 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    return size


def broadcast_if_bounded(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast when ``df`` is at most ``max_rows`` rows and the allowed bytes, else leave it to the planner.

    The check reads at most ``max_rows + 1`` rows. A side over the bound is
    joined by shuffle, where adaptive execution splits skewed keys.
    """
    limit = max_rows if max_rows is not None else broadcast_limit(df)
    most_bytes = int(df.sparkSession.conf.get("sharedvocab.broadcast.maxBytes", None) or DEFAULT_BROADCAST_BYTES)
    found = df.limit(limit + 1).agg(F.count("*").alias("rows"), F.sum(_row_bytes(df)).alias("bytes")).first()
    return F.broadcast(df) if found.rows <= limit and (found.bytes or 0) <= most_bytes else df

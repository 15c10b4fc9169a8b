"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.session import checkpoint_root

#: White space that separates words: space and the controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
HEX_PARTS = 64
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder, so that a lost executor costs no recomputation.

    Shuffle files behind the rows are removed at once where Spark can do that (4.1 on). Otherwise they stay until
    the driver collects garbage, and a search in many rounds fills the disk with them.
    """
    conf = df.sparkSession.conf
    checkpoint_root(df.sparkSession)
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # a plan of its own: the caller's may run again and needs its files
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def narrow(ids: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Rows of a few numbers, marked for broadcast if they are at most ``most_rows``; else Spark joins by shuffle."""
    return F.broadcast(ids) if ids.limit(most_rows + 1).count() <= most_rows else ids


def whole_groups(batches: Iterator[pd.DataFrame], key: str, least: int = 10_000) -> Iterator[pd.DataFrame]:
    """Rows that come sorted by ``key``, in frames of about ``least`` rows that split no group."""
    held: list[pd.DataFrame] = []
    for rows in batches:
        if not len(rows):
            continue
        held.append(rows)
        last = rows[key].iloc[-1]
        if sum(map(len, held)) >= least and held[0][key].iloc[0] != last:
            frame = pd.concat(held, ignore_index=True)
            begun = frame[key] == last
            yield frame[~begun]
            held = [frame[begun]]
    if held:
        yield pd.concat(held, ignore_index=True)


def salted_join(rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner",
                salts: int = HEX_PARTS) -> DataFrame:
    """Join many rows with a lookup table that has one row per key, however frequent a key is.

    Rows of one key are dealt over ``salts`` partitions and the lookup's row is
    repeated for each, so a key that holds a third of all rows fills no single task.
    """
    lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*[c for c in rows.columns]), F.lit(salts)).cast("int"))
    return rows.join(lookup, [*keys, "_salt"], how).drop("_salt")

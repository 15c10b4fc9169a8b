"""Rankings: count descending, then word by UTF-16 code units, with a 1-based rank.

* ``top_n`` with a positive ``n`` is Spark's ordered limit
  (``TakeOrderedAndProject``): each task keeps its best ``n`` rows.
* ``top_n_per_group`` uses ``row_number() <= n``, which Spark turns into a
  group limit applied before the shuffle as well as after it.
* A full ranking (``n <= 0``) never moves all rows into one task: rows are
  range-partitioned and sorted, every partition is numbered locally, and the
  offsets of earlier partitions (a table with one row per partition) are
  added. The numbered rows are checkpointed to the shared checkpoint folder,
  so the partition layout the offsets describe is fixed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharedvocab.functions.text import rank_order
from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.session import checkpoint_root

# Spark limits groups before the shuffle up to this many rows (``spark.sql.window.group.limit.threshold``).
MAX_GROUP_LIMIT = 1000
# Above this many rows a bounded top-n is ranked like a full ranking.
MAX_ORDERED_LIMIT = 100_000


def number_rows(
    df: DataFrame,
    order: list[Column],
    group_cols: list[str] | None = None,
    rank_col: str = "rnk",
) -> DataFrame:
    """Add a BIGINT 1-based position in ``order`` (within each group) without a single-task step."""
    group_cols = list(group_cols or [])
    checkpoint_root(df.sparkSession)
    # Range partitioning samples its input in a separate pass; caching the
    # input for the duration of the numbering keeps that pass from
    # recomputing it.
    cached = df.storageLevel != StorageLevel.NONE
    source = df if cached else df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = (
        source.orderBy(*[F.col(c).asc() for c in group_cols], *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # The eager checkpoint counts the rows and then writes them; the short-lived
    # cache lets the write reuse the first pass instead of sorting again.
    numbered = tagged.checkpoint(eager=True)
    tagged.unpersist()
    if not cached:
        source.unpersist()
    extents = numbered.groupBy("_part", *group_cols).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    extents = extents.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    offsets = broadcast_if_bounded(extents.select("_part", *group_cols, "_first", "_before"))
    joined = numbered.join(offsets, ["_part", *group_cols])
    rank = (F.col("_before") + (F.col("_seq") - F.col("_first")) + 1).cast("long").alias(rank_col)
    return joined.select(rank, *df.columns)


def sort_by_count(counts: DataFrame, count_col: str = "cnt", word_col: str = "word") -> DataFrame:
    """Every row with ``rnk``: count descending, then word by UTF-16 code units."""
    ranked = number_rows(counts, rank_order(count_col, word_col))
    return ranked.select("rnk", *[c for c in counts.columns])


def top_n(counts: DataFrame, n: int = 20, count_col: str = "cnt", word_col: str = "word") -> DataFrame:
    """The first ``n`` rows of the ranking with ``rnk``; ``n <= 0`` returns every row.

    Ties at the cut are not extended.
    """
    order = rank_order(count_col, word_col)
    if n is None:
        n = 20
    if n <= 0:
        return sort_by_count(counts, count_col, word_col)
    if n > MAX_ORDERED_LIMIT:
        return sort_by_count(counts, count_col, word_col).where(F.col("rnk") <= n)
    best = counts.orderBy(*order).limit(n)
    ranked = best.withColumn("rnk", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rnk", *counts.columns)


def top_n_per_group(
    counts: DataFrame,
    group_cols: list[str],
    n: int = 20,
    count_col: str = "cnt",
    word_col: str = "word",
) -> DataFrame:
    """The first ``n`` rows of each group with a per-group ``rnk``; ``n <= 0`` keeps all."""
    order = rank_order(count_col, word_col)
    if n is not None and 0 < n <= MAX_GROUP_LIMIT:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        ranked = counts.withColumn("rnk", F.row_number().over(w).cast("long")).where(F.col("rnk") <= n)
    else:
        ranked = number_rows(counts, order, group_cols)
        if n is not None and n > 0:
            ranked = ranked.where(F.col("rnk") <= n)
    rest = [c for c in counts.columns if c not in group_cols]
    return ranked.select(*group_cols, "rnk", *rest)

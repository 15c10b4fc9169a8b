"""Input parallelism for small, unsplittable scans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan over more tasks when it arrives in too few partitions.

    Tokenizing is CPU-bound. A Parquet file with one row group is read by one
    task, so a scan with fewer partitions than the cluster's default
    parallelism is spread out first. Large inputs already have enough splits
    and pass through without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)

"""Rows kept in the checkpoint folder leave no shuffle files behind."""

import re
import time

from pyspark.sql import functions as F

from sharedvocab.llm.common import SHUFFLE_CLEANUP, durable


def _shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return set(re.findall(r"shuffle_\w+\.data", disk.getAllFiles().mkString(" ")))


def test_durable_rows_leave_no_shuffle_files(spark):
    setting, before = spark.conf.get(SHUFFLE_CLEANUP), _shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    expected = {(k, len(range(k, 1000, 7))) for k in range(7)}
    assert {tuple(r) for r in counts.collect()} == expected
    own = _shuffle_files(spark) - before
    assert own
    again = counts.where("k < 7")
    kept = durable(again)
    for _ in range(100):
        if not _shuffle_files(spark) - before - own:
            break
        time.sleep(.1)
    assert not _shuffle_files(spark) - before - own
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in again.collect()} == expected
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting

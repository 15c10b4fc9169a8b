"""Size-checked broadcasts, input spreading, routing and request validation on made rows."""

from pyspark.sql import functions as F

from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.operators.partitioning import spread
from sharedvocab.operators.routing import route_corpus
from sharedvocab.plans.requests import request_problems, run_requests


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_bound(spark):
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = big.join(broadcast_if_bounded(small, max_rows=10), "k")
        assert "BroadcastHashJoin" in _plan(joined)
        joined = big.join(broadcast_if_bounded(small, max_rows=9), "k")
        assert "BroadcastHashJoin" not in _plan(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_only_when_too_few_partitions(spark):
    one = spark.range(0, 100, numPartitions=1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(0, 100, numPartitions=6)
    assert spread(many, 4).rdd.getNumPartitions() == 6


def test_route_by_exact_name_keeps_text(spark):
    # File names and lines are made up for the test.
    files = spark.createDataFrame(
        [(1, "dump.txt"), (2, "notes 01.txt"), (3, "notes%2001.txt"), (4, "Dump.txt")],
        "file_id long, file_name string")
    lines = spark.createDataFrame(
        [(10, 1, "﻿a"), (10, 1, "﻿a"), (11, 2, None), (12, 3, "x"), (13, 4, "y"), (14, 9, "z")],
        "line_id long, file_id long, line string")
    got = sorted(tuple(r) for r in route_corpus(lines, files, "dump.txt", "notes 01.txt").collect())
    assert got == [(1, 10, "﻿a"), (2, 11, None)]


def _tables(spark):
    # Corpus labels, lists and requests are made up for the test.
    files = spark.createDataFrame(
        [(1, "alpha"), (2, "beta"), (3, "Alpha"), (4, "beta "), (5, None)], "file_id long, corpus string")
    stop = spark.createDataFrame([("default", "the"), ("default", "x\tignored"), ("blank", "")],
                                 "list_name string, line string")
    requests = spark.createDataFrame(
        [(1, "alpha", "beta", "default", None, "total"),
         (2, "alpha", "omega", None, 5, "left"),
         (3, "Alpha", "beta ", "missing", 0, "total"),
         (4, "alpha", "alpha", "blank", -1, "left"),
         (5, "gamma", "delta", None, 1, "median"),
         (6, "alpha", "beta", "default", None, "total")],
        "request_id long, left_corpus string, right_corpus string, stopword_list string, top_n int, variant string")
    lines = spark.createDataFrame(
        [(100, 1, "the x y y"), (101, 1, " z"), (102, 2, "y x x the"), (103, 2, ""), (104, 3, "y"),
         (105, 4, "y y"), (105, 4, "y y"), (106, 5, "y")],
        "line_id long, file_id long, line string")
    return files, stop, requests, lines


def test_validation_reports_problems_in_order(spark):
    files, stop, requests, _ = _tables(spark)
    got = {r.request_id: (r.valid, r.problems) for r in request_problems(requests, files, stop).collect()}
    assert got == {
        1: (True, []),
        2: (False, ["right_corpus_unknown"]),
        3: (False, ["stopword_list_unknown"]),
        4: (True, []),
        5: (False, ["left_corpus_unknown", "right_corpus_unknown", "variant_unknown"]),
        6: (True, []),
    }


def test_requests_rank_each_valid_comparison(spark):
    files, stop, requests, lines = _tables(spark)
    got = sorted(tuple(r) for r in run_requests(requests, lines, files, stop).collect())
    # 1 and 6: alpha vs beta, whitespace tokens, "the" and "x" removed: y 2 + 1.
    # 4: alpha vs alpha, split tokens, list removes "": z 1, the 1, x 1, y 2 each side, left count only.
    assert got == [
        (1, 1, "y", 3),
        (4, 1, "y", 2), (4, 2, "the", 1), (4, 3, "x", 1), (4, 4, "z", 1),
        (6, 1, "y", 3),
    ]
    assert run_requests(requests.where(F.col("request_id") == 2), lines, files, stop).count() == 0


def test_vocabulary_join_falls_back_to_shuffle_over_the_bound(spark):
    from sharedvocab.operators.joins import semi_join_both

    rows = [(1, "a"), (1, "b"), (2, "a"), (2, "c"), (1, "a")]
    tokens = spark.createDataFrame(rows, "side int, word string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        spark.conf.set("sharedvocab.broadcast.vocabularyRows", "0")
        over = semi_join_both(tokens)
        assert "BroadcastHashJoin" not in _plan(over)
        spark.conf.set("sharedvocab.broadcast.vocabularyRows", "10")
        under = semi_join_both(tokens)
        assert "BroadcastHashJoin" in _plan(under)
        for df in (over, under):
            assert sorted((r.side, r.word) for r in df.collect()) == [(1, "a"), (1, "a"), (2, "a")]
    finally:
        for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold",
                    "sharedvocab.broadcast.vocabularyRows"):
            spark.conf.unset(key)


def test_label_pairs_follow_utf16_order(spark):
    from sharedvocab.plans.corpora import label_pairs_of, overlap_sizes, vocabulary_sizes, word_sets

    # Labels made up for the test: U+1F600 sorts before U+FF5E in UTF-16 but after it by code point.
    labels = spark.createDataFrame([("～",), ("\U0001F600",), ("b",), ("B",)], "corpus string")
    pairs = sorted(tuple(r) for r in label_pairs_of(labels).collect())
    assert ("\U0001F600", "～") in pairs and ("～", "\U0001F600") not in pairs
    assert ("B", "b") in pairs and len(pairs) == 6
    kept = spark.createDataFrame(
        [("～", "x"), ("～", "y"), ("\U0001F600", "x"), ("b", "y"), ("b", "x"), ("b", "x")],
        "corpus string, word string")
    sets = word_sets(kept)
    assert {tuple(r) for r in vocabulary_sizes(sets).collect()} == {("～", 2), ("\U0001F600", 1), ("b", 2)}
    assert {tuple(r) for r in overlap_sizes(sets).collect()} == {
        ("\U0001F600", "～", 1), ("b", "～", 2), ("b", "\U0001F600", 1)}


def test_broadcast_is_bounded_in_bytes(spark):
    rows = spark.createDataFrame([("x" * 1000,)] * 20, "word string")
    spark.conf.set("sharedvocab.broadcast.maxBytes", "10000")
    try:
        assert broadcast_if_bounded(rows) is rows
        assert broadcast_if_bounded(rows.limit(5)) is not rows
    finally:
        spark.conf.unset("sharedvocab.broadcast.maxBytes")

"""Sketch-based estimates against exact answers computed from the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from corpus_frames import lines_df
from sharedvocab.operators.sketches import approximate_shared_top, frequent_words
from sharedvocab.operators.tokenize import tokenize
from sharedvocab.plans import corpora as co
from sharedvocab.plans import token_queries as tq
from sharedvocab.plans import shared_words as sw
from sharedvocab.plans.shared_words import shared_word_side_counts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_vocabulary_size_within_five_percent(spark, data_dir):
    est = {r.corpus: r.est_words for r in co.approx_vocabulary_size(spark, data_dir).collect()}
    exact = {r.corpus: r.n_words for r in co.corpus_token_stats(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for corpus, words in exact.items():
        if words == 0:
            assert est[corpus] == 0
        else:
            assert abs(est[corpus] - words) <= 0.05 * words


def test_similarity_within_three_hundredths(spark, data_dir):
    est = {(r.corpus_a, r.corpus_b): r.est_jaccard for r in co.approx_corpus_similarity(spark, data_dir).collect()}
    exact = {(r.corpus_a, r.corpus_b): r.jaccard for r in co.corpus_overlap_all_pairs(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for pair, value in exact.items():
        if value is None:
            assert est[pair] is None
        else:
            assert abs(est[pair] - value) <= 0.03


def test_frequent_words_bounds(spark, data_dir):
    counts = {r.word: r.cnt for r in tq.word_count(spark, data_dir).collect()}
    total = sum(counts.values())
    est = {r.word: r.est_cnt for r in co.approx_frequent_words(spark, data_dir).collect()}
    for word, cnt in counts.items():
        if cnt >= 0.001 * total:
            assert word in est
        if cnt < 0.0009 * total:
            assert word not in est
    for word, value in est.items():
        assert abs(value - counts[word]) <= 0.0001 * total


@pytest.mark.parametrize("variant", ["total", "left"])
def test_approx_shared_top_bounds(spark, data_dir, variant):
    if variant == "total":
        exact = {r.word: r.cnt for r in shared_word_side_counts(spark, data_dir).collect()}
        rows = co.approx_shared_words_total(spark, data_dir).collect()
    else:
        exact = {r.word: r.cnt for r in sw.shared_words_left(spark, data_dir, n=0).collect()}
        rows = co.approx_shared_words_left(spark, data_dir).collect()
    scores = sorted(exact.values(), reverse=True)
    assert len(rows) == min(20, len(scores))
    s20 = scores[19]
    got = {r.word: r.est_cnt for r in rows}
    for word, value in got.items():
        assert word in exact
        assert abs(value - exact[word]) <= 0.01 * exact[word]
    for word, cnt in exact.items():
        if cnt >= 1.02 * s20:
            assert word in got
        if cnt < 0.98 * s20:
            assert word not in got
    ranks = sorted(rows, key=lambda r: r.rnk)
    assert [r.rnk for r in ranks] == list(range(1, len(rows) + 1))
    assert all(a.est_cnt >= b.est_cnt for a, b in zip(ranks, ranks[1:]))


def test_frequent_words_on_made_rows_is_exact_for_heavy_words(spark):
    rows = ["a"] * 500 + ["b"] * 300 + [f"w{i}" for i in range(200)]
    df = spark.createDataFrame([(w,) for w in rows], "word string").repartition(4)
    est = {r.word: r.est_cnt for r in frequent_words(df, min_share=0.01, error=0.001).collect()}
    assert est == {"a": 500.0, "b": 300.0}


def test_approx_shared_top_on_made_rows(spark):
    left = ["x x x y y z", "q q q q", "solo"]
    right = ["x y z z", "q", "other"]
    tokens = tokenize(lines_df(spark, left, right), "whitespace", keep=["side"]).repartition(3)
    got = [(r.rnk, r.word, r.est_cnt) for r in approximate_shared_top(tokens, 3).orderBy("rnk").collect()]
    assert got == [(1, "q", 5.0), (2, "x", 4.0), (3, "y", 3.0)]
    got = [(r.rnk, r.word, r.est_cnt)
           for r in approximate_shared_top(tokens, 3, variant="left").orderBy("rnk").collect()]
    assert got == [(1, "q", 4.0), (2, "x", 3.0), (3, "y", 2.0)]
    assert approximate_shared_top(tokens.where(F.col("side") == 1), 3).count() == 0

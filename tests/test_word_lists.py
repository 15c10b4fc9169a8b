"""Keywords and stopword lists made from corpora, and the check of folded counts."""

import os
from math import log

import pytest

from oracle import duck
from sharedvocab.plans import word_lists as wl
from sharedvocab.streaming.word_counts import check_counts

COUNTS = "corpus string, word string, cnt long"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keywords_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = duck(data_dir).sql(wl.CORPUS_KEYWORDS_SQL).fetchall()
    found = {(r.corpus, r.rnk): r for r in wl.corpus_keywords(spark, data_dir).collect()}
    assert len(found) == len(rows) > 0
    for corpus, rnk, word, cnt, others, score in rows:
        own = found[corpus, rnk]
        assert (own.word, own.cnt, own.cnt_others) == (word, cnt, others) and own.score == pytest.approx(score, rel=1e-9)


def test_keyword_scores(spark):
    counts = [("a", "x", 6), ("a", "y", 4), ("b", "y", 10), ("b", "z", 2**40)]
    found = {(r.corpus, r.word): r.score for r in wl.keywords(spark.createDataFrame(counts, COUNTS)).collect()}
    share = 6 / (20 + 2**40)
    assert found["a", "x"] == pytest.approx(2 * 6 * log(6 / (10 * share))) and set(found) == {("a", "x"), ("a", "y"), ("b", "z")}
    assert wl.keywords(spark.createDataFrame(counts[:2], COUNTS)).count() == 0  # there is nothing to compare with


def test_counts_that_differ_are_refused(spark):
    good = spark.createDataFrame([("a", "x", 6), ("a", "y", 4)], COUNTS)
    check_counts(good, good)
    for wrong in (good.limit(1), good.union(good), good.selectExpr("corpus", "word", "cnt + 1 as cnt")):
        with pytest.raises(ValueError, match="differs"):
            check_counts(wrong, good)

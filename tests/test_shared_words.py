"""Hand-derived end-to-end cases of both ranking variants."""

from pyspark.sql import functions as F

from corpus_frames import lines_df, stop_df
from sharedvocab.operators.counts import shared_side_counts
from sharedvocab.operators.joins import anti_join_stopwords, semi_join_both, semi_join_left
from sharedvocab.operators.ranking import top_n, top_n_per_group
from sharedvocab.operators.counts import word_count
from sharedvocab.operators.sets import intersect_vocabulary, union_all_tokens
from sharedvocab.operators.tokenize import tokenize
from sharedvocab.plans.shared_words import kept_side_tokens, shared_words

# Two tiny corpora and a stopword file, made up for the test.
LEFT = ["the cat sat on the mat", "cat cat dog Dog", "bird, bird fish"]
RIGHT = ["the dog dog dog dog", "cat bird fish fish", "on Dog owl"]
STOP = "the\t100\non\n"


def ranked(spark, left, right, stop, variant, n):
    tokenizer = "whitespace" if variant == "total" else "split"
    kept = kept_side_tokens(lines_df(spark, left, right), stop_df(spark, stop), tokenizer)
    return [(r.rnk, r.word, r.cnt) for r in shared_words(kept, variant, n).orderBy("rnk").collect()]


def test_total_variant(spark):
    expected = [(1, "dog", 5), (2, "cat", 4), (3, "fish", 3), (4, "Dog", 2), (5, "bird", 2)]
    assert ranked(spark, LEFT, RIGHT, STOP, "total", 20) == expected
    assert ranked(spark, LEFT, RIGHT, STOP, "total", 0) == expected
    assert ranked(spark, LEFT, RIGHT, STOP, "total", -3) == expected
    assert ranked(spark, LEFT, RIGHT, STOP, "total", 4) == expected[:4]


def test_left_variant(spark):
    expected = [(1, "cat", 3), (2, "Dog", 1), (3, "bird", 1), (4, "dog", 1), (5, "fish", 1)]
    assert ranked(spark, LEFT, RIGHT, STOP, "left", 20) == expected


def test_total_is_symmetric_and_left_is_not(spark):
    swap = [(r, w, c) for r, w, c in ranked(spark, RIGHT, LEFT, STOP, "total", 20)]
    assert swap == ranked(spark, LEFT, RIGHT, STOP, "total", 20)
    assert ranked(spark, RIGHT, LEFT, STOP, "left", 20) != ranked(spark, LEFT, RIGHT, STOP, "left", 20)


def test_empty_token_counts_unless_listed(spark):
    left, right = [" x", "", "x"], ["", "y x"]
    assert [(w, c) for _, w, c in ranked(spark, left, right, "the\n", "total", 20)] == [("x", 3)]
    assert [(w, c) for _, w, c in ranked(spark, left, right, "the\n", "left", 20)] == [("", 2), ("x", 2)]
    assert [(w, c) for _, w, c in ranked(spark, left, right, "the\n\n", "left", 20)] == [("x", 2)]


def test_empty_results_keep_schema(spark):
    cases = [([], RIGHT), (["a b"], ["c d"]), (["a b"], ["a b"])]
    for left, right in cases:
        stop = "a\nb\n" if left == right else "zzz\n"
        kept = kept_side_tokens(lines_df(spark, left, right), stop_df(spark, stop), "whitespace")
        for n in (20, 0):
            out = shared_words(kept, "total", n)
            assert out.count() == 0
            assert out.columns == ["rnk", "word", "cnt"]


def test_repeated_stopwords_change_nothing(spark):
    assert ranked(spark, LEFT, RIGHT, "the\nthe\non\ton\n", "total", 20) == ranked(spark, LEFT, RIGHT, STOP, "total", 20)


def test_fused_equals_composed(spark):
    sides = lines_df(spark, LEFT, RIGHT)
    tokens = tokenize(sides, "whitespace", keep=["side"])
    kept = anti_join_stopwords(tokens, stop_df(spark, STOP))
    common = {r.word for r in intersect_vocabulary(kept).collect()}
    bag = union_all_tokens(kept)
    composed = {(r.word, r.cnt) for r in word_count(bag).collect()}
    fused = {(r.word, r.cnt) for r in shared_side_counts(kept).collect()}
    assert {w for w, _ in composed} == common
    assert composed == fused
    both = semi_join_both(kept)
    assert both.count() == bag.count()
    left = semi_join_left(kept.where("side = 1"), kept.where("side = 2"))
    assert left.count() == sum(1 for r in kept.where("side = 1").collect() if r.word in common)


def test_total_equals_left_both_ways(spark):
    # With one tokenizer and no limit, total(L, R) = left(L, R) + left(R, L) per word.
    tokens_lr = anti_join_stopwords(tokenize(lines_df(spark, LEFT, RIGHT), "whitespace", keep=["side"]),
                                    stop_df(spark, STOP))
    tokens_rl = tokens_lr.select((3 - F.col("side")).alias("side"), "word")
    total = dict((r.word, r.cnt) for r in shared_words(tokens_lr, "total", 0).collect())
    left = dict((r.word, r.cnt) for r in shared_words(tokens_lr, "left", 0).collect())
    right = dict((r.word, r.cnt) for r in shared_words(tokens_rl, "left", 0).collect())
    assert total == {w: left[w] + right[w] for w in total}


def test_per_shard_truncation_loses_the_winner(spark):
    counts = spark.createDataFrame([("s1", "a", 3), ("s1", "c", 2), ("s2", "b", 3), ("s2", "c", 2)],
                                   "shard string, word string, cnt long")
    merged = counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert [(r.word, r.cnt) for r in top_n(merged, 1).collect()] == [("c", 4)]
    per_shard = top_n_per_group(counts, ["shard"], 1)
    assert sorted((r.shard, r.word, r.cnt) for r in per_shard.collect()) == [("s1", "a", 3), ("s2", "b", 3)]
    lossy = per_shard.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert [(r.word, r.cnt) for r in top_n(lossy, 1).collect()] == [("a", 3)]


def test_repartitioning_changes_nothing(spark):
    base = ranked(spark, LEFT, RIGHT, STOP, "total", 0)
    sides = lines_df(spark, LEFT, RIGHT)
    for parts in (1, 3, 7):
        kept = kept_side_tokens(sides.repartition(parts), stop_df(spark, STOP), "whitespace")
        got = [(r.rnk, r.word, r.cnt) for r in shared_words(kept, "total", 0).orderBy("rnk").collect()]
        assert got == base

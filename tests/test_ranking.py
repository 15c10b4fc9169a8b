"""Distributed rankings against a brute-force sort, and plan shape of the flagship."""

import os
import random

from pyspark.sql import functions as F

from sharedvocab.operators.ranking import number_rows, sort_by_count, top_n, top_n_per_group
from sharedvocab.functions.text import rank_order
from sharedvocab.plans import shared_words as sw


def _brute(rows):
    return sorted(rows, key=lambda r: (-r[1], r[0].encode("utf-16-be")))


def test_full_ranking_matches_brute_force(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", "Z", "é", "\U0001F600", "～", "", " "]
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 4))) for _ in range(3000)}
    rows = [(w, rng.randint(1, 6)) for w in sorted(words)]
    df = spark.createDataFrame(rows, "word string, cnt long").repartition(13)
    got = [(r.rnk, r.word, r.cnt) for r in sort_by_count(df).collect()]
    expected = [(i + 1, w, c) for i, (w, c) in enumerate(_brute(rows))]
    assert sorted(got) == expected
    first = [(r.rnk, r.word, r.cnt) for r in top_n(df, 25).orderBy("rnk").collect()]
    assert first == expected[:25]
    assert sorted((r.rnk, r.word, r.cnt) for r in top_n(df, 0).collect()) == expected


def test_top_n_is_a_prefix_of_top_n_plus_one(spark):
    rows = [(f"w{i}", i % 5) for i in range(100)]
    df = spark.createDataFrame(rows, "word string, cnt long")
    for n in (1, 5, 20):
        a = [r.word for r in top_n(df, n).orderBy("rnk").collect()]
        b = [r.word for r in top_n(df, n + 1).orderBy("rnk").collect()]
        assert a == b[:n]


def test_grouped_numbering_matches_per_group_sort(spark):
    rng = random.Random(3)
    rows = [(g, f"w{i}", rng.randint(1, 4)) for g in ("g1", "g2", "g3") for i in range(rng.randint(50, 400))]
    df = spark.createDataFrame(rows, "grp string, word string, cnt long").repartition(9)
    got = {(r.grp, r.word): r.rnk for r in number_rows(df, rank_order(), ["grp"]).collect()}
    for g in ("g1", "g2", "g3"):
        ordered = _brute([(w, c) for gg, w, c in rows if gg == g])
        assert [got[(g, w)] for w, _ in ordered] == list(range(1, len(ordered) + 1))
    limited = top_n_per_group(df, ["grp"], 0)
    assert limited.count() == len(rows)
    assert top_n_per_group(df, ["grp"], 7).count() == 21


def test_flagship_plan_has_one_word_shuffle_and_no_python(spark, data_root):
    plan = sw.shared_words_total(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("hashpartitioning(word") == 1, plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "ReadSchema: struct<line_id:bigint,file_id:bigint,line:string>" in plan
    assert "In(corpus, [alpha,beta])" in plan
    assert spark.range(1).select(F.lit(1)).count() == 1


def test_pair_top_shared_matches_brute_force_when_top_words_are_not_shared(spark):
    from itertools import combinations

    from sharedvocab.plans.corpora import pair_top_shared

    rng = random.Random(11)
    rows = []
    for corpus in ("a", "b", "c", "d"):
        # Frequent words private to each corpus push the shared ones down the ranking.
        rows += [(corpus, f"{corpus}-own{i}", 1000 + i) for i in range(30)]
        rows += [(corpus, f"w{i}", rng.randint(1, 50)) for i in range(60) if rng.random() < 0.7]
    counts = spark.createDataFrame(rows, "corpus string, word string, cnt long")
    labels = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "corpus string")
    got = sorted(tuple(r) for r in pair_top_shared(counts, labels, n=5, first_k=2).collect())
    by_corpus = {}
    for corpus, word, cnt in rows:
        by_corpus.setdefault(corpus, {})[word] = cnt
    expected = []
    for a, b in combinations(sorted(by_corpus), 2):
        shared = [(w, by_corpus[a][w] + by_corpus[b][w]) for w in by_corpus[a] if w in by_corpus[b]]
        shared.sort(key=lambda x: (-x[1], x[0].encode("utf-16-be")))
        expected += [(a, b, i + 1, w, c) for i, (w, c) in enumerate(shared[:5])]
    assert got == sorted(expected)


def test_per_group_limits_and_sketches_plan_as_intended(spark, data_root):
    from sharedvocab.plans import corpora as co

    tiny = os.path.join(data_root, "sf0.001")
    top = co.top_words_per_corpus(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in top and "Partial" in top
    sizes = co.approx_vocabulary_size(spark, tiny)
    sizes.collect()
    plan = sizes._jdf.queryExecution().executedPlan().toString()
    # Distinct words are estimated per corpus without shuffling the vocabulary.
    assert "hashpartitioning(corpus" in plan
    assert "hashpartitioning(word" not in plan and "hashpartitioning(corpus, word" not in plan


def test_lines_of_a_large_file_leave_its_task(spark):
    """With the listing too large to broadcast, de-duplication deals lines out by line, not by file."""
    from sharedvocab.sources.tables import side_lines

    lines = spark.createDataFrame([(i, 1, f"w{i}") for i in range(50)], "line_id long, file_id long, line string")
    files = spark.createDataFrame([(1, "alpha"), (2, "beta")], "file_id long, corpus string")
    spark.conf.set("sharedvocab.broadcast.maxRows", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = side_lines(lines, files, "alpha", "beta")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("sharedvocab.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning(side" in plan and "line_id" in plan.split("Exchange hashpartitioning(side")[1][:40]

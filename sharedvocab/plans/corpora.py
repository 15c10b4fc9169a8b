"""Analytics over every corpus of the file listing at once.

Corpora are the distinct non-null labels of the listing, compared exactly.
Counting happens once per (corpus, word); pairwise results are derived from
that table without joining the vocabulary with itself:

* overlap sizes group words by the set of corpora holding them, then expand
  each distinct set into its corpus pairs;
* per-pair top words use a threshold algorithm over each corpus's ranked
  words, recounting only candidates, and match whole vocabularies only for
  pairs whose result is not proven exact that way.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.operators.counts import word_count
from sharedvocab.operators.joins import anti_join_stopwords
from sharedvocab.operators.pairs import later, ordered_pairs
from sharedvocab.operators.ranking import top_n_per_group
from sharedvocab.operators.sketches import (
    approximate_shared_top,
    estimated_jaccard,
    frequent_words,
    theta_sketches,
    vocabulary_size,
)
from sharedvocab.operators.tokenize import tokenize
from sharedvocab.plans import duckdb_sql as q
from sharedvocab.session import checkpoint_root
from sharedvocab.sources.stopwords import stopword_list
from sharedvocab.sources.tables import all_lines, corpus_lines, read_table


def _inputs(spark: SparkSession, data_dir: str, stop: str = "default"):
    lines = read_table(spark, data_dir, "corpus_lines")
    files = read_table(spark, data_dir, "corpus_files")
    stopwords = stopword_list(read_table(spark, data_dir, "stopword_lines"), stop)
    return lines, files, stopwords


def corpus_labels(files: DataFrame) -> DataFrame:
    """(corpus): the distinct non-null labels of a file listing."""
    return files.where(F.col("corpus").isNotNull()).select("corpus").distinct()


def label_pairs(files: DataFrame) -> DataFrame:
    """(corpus_a, corpus_b): every unordered pair of distinct labels, a before b.

    No join is needed: the list of labels has one entry per corpus.
    """
    return label_pairs_of(corpus_labels(files))


def kept_corpus_tokens(lines: DataFrame, files: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(corpus, word): whitespace tokens of every labelled corpus, stopwords removed."""
    return anti_join_stopwords(tokenize(corpus_lines(lines, files), "whitespace", keep=["corpus"]), stopwords)


def corpus_word_counts(lines: DataFrame, files: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(corpus, word, cnt): kept-token occurrences per corpus."""
    return word_count(kept_corpus_tokens(lines, files, stopwords), ["corpus"])


def corpus_token_stats(spark: SparkSession, data_dir: str, stop: str = "default") -> DataFrame:
    """Per corpus: files, lines, null lines, tokens, tokens kept and distinct kept words."""
    lines, files, stopwords = _inputs(spark, data_dir, stop)
    n_files = files.where(F.col("corpus").isNotNull()).groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_files"))
    labelled = corpus_lines(lines, files, keep_null=True)
    line_stats = labelled.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line").isNull()).alias("n_null_lines"))
    # Each line is tokenized once; stopwords are flagged, not dropped, so one
    # aggregation gives all tokens, kept tokens and distinct kept words.
    flags = broadcast_if_bounded(stopwords.select("word", F.lit(True).alias("_stop")).distinct())
    tokens = tokenize(labelled, "whitespace", keep=["corpus"]).join(flags, "word", "left")
    per_word = tokens.groupBy("corpus", "word").agg(
        F.count(F.lit(1)).alias("cnt"), F.max(F.col("_stop").isNotNull()).alias("_stop"))
    word_stats = per_word.groupBy("corpus").agg(
        F.sum("cnt").alias("n_tokens"),
        F.sum(F.when(~F.col("_stop"), F.col("cnt")).otherwise(F.lit(0))).alias("n_kept"),
        F.count_if(~F.col("_stop")).alias("n_words"))
    out = n_files.join(line_stats, "corpus", "left").join(word_stats, "corpus", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "corpus", F.col("n_files").cast("long").alias("n_files"),
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
          for c in ["n_lines", "n_null_lines", "n_tokens", "n_kept", "n_words"]])


def top_words_per_corpus(spark: SparkSession, data_dir: str, stop: str = "default", n: int = 20) -> DataFrame:
    """(corpus, rnk, word, cnt): each corpus's ``n`` most frequent kept words."""
    counts = corpus_word_counts(*_inputs(spark, data_dir, stop))
    return top_n_per_group(counts, ["corpus"], n)


def word_sets(kept: DataFrame) -> DataFrame:
    """(corpora, n_words): how many distinct words each exact set of corpora holds.

    Words are grouped by the sorted set of corpora holding them (at most one
    entry per corpus, gathered partially before the shuffle); the sets are then
    counted. The result has one row per distinct set, however large the
    vocabulary.
    """
    signatures = kept.groupBy("word").agg(F.array_sort(F.collect_set("corpus")).alias("corpora"))
    return signatures.groupBy("corpora").agg(F.count(F.lit(1)).alias("n_words"))


def overlap_sizes(sets: DataFrame) -> DataFrame:
    """(corpus_a, corpus_b, shared) from word sets: each set expanded into its pairs."""
    expanded = sets.where(F.size("corpora") >= 2).select(
        F.explode(ordered_pairs(F.col("corpora"))).alias("p"), "n_words")
    return expanded.groupBy(F.col("p.a").alias("corpus_a"), F.col("p.b").alias("corpus_b")).agg(
        F.sum("n_words").cast("long").alias("shared"))


def vocabulary_sizes(sets: DataFrame) -> DataFrame:
    """(corpus, vocab) from word sets: a corpus holds every word of each set it belongs to."""
    return sets.select(F.explode("corpora").alias("corpus"), "n_words").groupBy("corpus").agg(
        F.sum("n_words").cast("long").alias("vocab"))


def corpus_overlap_all_pairs(spark: SparkSession, data_dir: str, stop: str = "default") -> DataFrame:
    """Vocabulary sizes, shared words and Jaccard similarity for every pair of corpora."""
    lines, files, stopwords = _inputs(spark, data_dir, stop)
    sets = word_sets(kept_corpus_tokens(lines, files, stopwords)).checkpoint(eager=True)
    sizes = broadcast_if_bounded(vocabulary_sizes(sets))
    shared = overlap_sizes(sets)
    out = (
        label_pairs(files)
        .join(shared, ["corpus_a", "corpus_b"], "left")
        .join(sizes.select(F.col("corpus").alias("corpus_a"), F.col("vocab").alias("vocab_a")),
              "corpus_a", "left")
        .join(sizes.select(F.col("corpus").alias("corpus_b"), F.col("vocab").alias("vocab_b")),
              "corpus_b", "left")
    )
    zero = F.lit(0).cast("long")
    va, vb, sh = (F.coalesce(F.col(c), zero) for c in ("vocab_a", "vocab_b", "shared"))
    union = va + vb - sh
    return out.select(
        "corpus_a", "corpus_b", va.alias("vocab_a"), vb.alias("vocab_b"), sh.alias("shared"),
        F.when(union > 0, sh.cast("double") / union.cast("double")).alias("jaccard"))


def pair_top_shared(counts: DataFrame, labels: DataFrame, n: int = 20, first_k: int = 256) -> DataFrame:
    """(corpus_a, corpus_b, rnk, word, cnt): exact top ``n`` shared words of every label pair.

    Most pairs are settled without expanding a word into all the pairs of
    corpora holding it:

    1. Each corpus's top ``k`` words are taken with a per-group limit that
       Spark applies before the shuffle as well as after it.
    2. For every pair (a, b), the candidates are the top ``k`` words of a and
       of b; their exact counts on both sides are looked up with a
       size-checked broadcast of the candidates, and the shared ones scored.
    3. A word outside both top-``k`` lists scores at most
       ``kth(a) + kth(b)``. If the ``n``-th candidate score is above that, the
       candidates' top ``n`` is exact; if either corpus has at most ``k``
       words, every shared word was a candidate.
    4. For the pairs left, such as those that share fewer than ``n`` words,
       the smaller vocabulary is matched with the other's in one join.
    """
    pair = ["corpus_a", "corpus_b"]
    counts = counts.select("corpus", "word", "cnt").checkpoint(eager=True)
    sizes = counts.groupBy("corpus").agg(F.count(F.lit(1)).alias("vocab"))
    pairs = label_pairs_of(labels).join(
        sizes.select(F.col("corpus").alias("corpus_a"), F.col("vocab").alias("va")), "corpus_a"
    ).join(sizes.select(F.col("corpus").alias("corpus_b"), F.col("vocab").alias("vb")), "corpus_b")
    pairs = pairs.select(*pair, "va", "vb").checkpoint(eager=True)
    k = max(first_k, n)
    wanted = broadcast_if_bounded(pairs)
    top = top_n_per_group(counts, ["corpus"], k).persist(StorageLevel.MEMORY_AND_DISK)
    # Candidate (pair, word) rows: the top-k words of either corpus of the pair.
    from_a = top.join(wanted, top["corpus"] == wanted["corpus_a"]).select(*pair, "word")
    from_b = top.join(wanted, top["corpus"] == wanted["corpus_b"]).select(*pair, "word")
    listed = from_a.unionByName(from_b).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    candidates = broadcast_if_bounded(listed)
    # Exact counts of the candidates on both sides, from the full count table.
    ca = counts.join(candidates.withColumnRenamed("corpus_a", "corpus"), ["corpus", "word"]).select(
        F.col("corpus").alias("corpus_a"), "corpus_b", "word", F.col("cnt").alias("c_a"))
    cb = counts.join(candidates.withColumnRenamed("corpus_b", "corpus"), ["corpus", "word"]).select(
        "corpus_a", F.col("corpus").alias("corpus_b"), "word", F.col("cnt").alias("c_b"))
    scored = ca.join(cb, [*pair, "word"]).select(*pair, "word", (F.col("c_a") + F.col("c_b")).alias("cnt"))
    best = top_n_per_group(scored, pair, n).checkpoint(eager=True)
    # The k-th count of each corpus bounds every word outside its top k.
    kth = top.where(F.col("rnk") == k).select("corpus", F.col("cnt").alias("kth"))
    nth = best.where(F.col("rnk") == n).select(*pair, F.col("cnt").alias("nth"))
    status = (
        pairs.join(nth, pair, "left")
        .join(kth.select(F.col("corpus").alias("corpus_a"), F.col("kth").alias("ka")), "corpus_a", "left")
        .join(kth.select(F.col("corpus").alias("corpus_b"), F.col("kth").alias("kb")), "corpus_b", "left")
        .withColumn("settled", (F.col("va") <= k) | (F.col("vb") <= k)
                    | F.coalesce(F.col("nth") > F.col("ka") + F.col("kb"), F.lit(False)))
        .checkpoint(eager=True)
    )
    top.unpersist()
    listed.unpersist()
    settled = best.join(broadcast_if_bounded(status.where("settled").select(*pair)), pair, "left_semi")

    a_first = F.col("va") <= F.col("vb")
    rest = broadcast_if_bounded(status.where("NOT settled").select(
        *pair, F.when(a_first, F.col("corpus_a")).otherwise(F.col("corpus_b")).alias("corpus"),
        F.when(a_first, F.col("corpus_b")).otherwise(F.col("corpus_a")).alias("other")))
    others = counts.select(F.col("corpus").alias("other"), "word", F.col("cnt").alias("c_other"))
    matched = counts.join(rest, "corpus").join(others, ["other", "word"]).select(
        *pair, "word", (F.col("cnt") + F.col("c_other")).alias("cnt"))
    return settled.unionByName(top_n_per_group(matched, pair, n)).select(*pair, "rnk", "word", "cnt")


def label_pairs_of(labels: DataFrame) -> DataFrame:
    """(corpus_a, corpus_b) for every unordered pair of a (corpus) label table.

    Each label is dealt out with the list of all, and paired with those after it.
    """
    every = labels.agg(F.collect_list("corpus").alias("labels"))
    firsts = every.select(F.explode("labels").alias("corpus_a"), "labels").repartition("corpus_a")
    return firsts.select("corpus_a", F.explode(later(F.col("labels"), F.col("corpus_a"))).alias("corpus_b"))


def all_pairs_shared_words(spark: SparkSession, data_dir: str, stop: str = "default", n: int = 20) -> DataFrame:
    """(corpus_a, corpus_b, rnk, word, cnt): top ``n`` shared words of every pair by a plus b."""
    lines, files, stopwords = _inputs(spark, data_dir, stop)
    counts = corpus_word_counts(lines, files, stopwords)
    return pair_top_shared(counts, corpus_labels(files), n)


def approx_vocabulary_size(spark: SparkSession, data_dir: str, stop: str = "default") -> DataFrame:
    """(corpus, est_words): estimated distinct kept words per corpus (HyperLogLog)."""
    lines, files, stopwords = _inputs(spark, data_dir, stop)
    est = vocabulary_size(kept_corpus_tokens(lines, files, stopwords), ["corpus"])
    return corpus_labels(files).join(est, "corpus", "left").select(
        "corpus", F.coalesce("est_words", F.lit(0.0)).alias("est_words"))


def approx_corpus_similarity(spark: SparkSession, data_dir: str, stop: str = "default") -> DataFrame:
    """(corpus_a, corpus_b, est_jaccard): estimated vocabulary Jaccard of every pair (Theta sketches)."""
    lines, files, stopwords = _inputs(spark, data_dir, stop)
    checkpoint_root(spark)
    sketches = theta_sketches(kept_corpus_tokens(lines, files, stopwords), ["corpus"]).checkpoint(eager=True)
    sketches = broadcast_if_bounded(sketches)
    pairs = (
        label_pairs(files)
        .join(sketches.select(F.col("corpus").alias("corpus_a"), F.col("sketch").alias("sa")), "corpus_a", "left")
        .join(sketches.select(F.col("corpus").alias("corpus_b"), F.col("sketch").alias("sb")), "corpus_b", "left")
    )
    return pairs.select("corpus_a", "corpus_b", estimated_jaccard(F.col("sa"), F.col("sb")).alias("est_jaccard"))


def approx_frequent_words(spark: SparkSession, data_dir: str, stop: str = "default",
                          min_share: float = 1e-3) -> DataFrame:
    """(word, est_cnt): kept words holding at least ``min_share`` of all kept tokens."""
    lines = read_table(spark, data_dir, "corpus_lines")
    stopwords = stopword_list(read_table(spark, data_dir, "stopword_lines"), stop)
    kept = anti_join_stopwords(tokenize(all_lines(lines), "whitespace", keep=[]), stopwords)
    return frequent_words(kept, min_share)


def approx_shared_words_total(spark: SparkSession, data_dir: str, left: str = "alpha", right: str = "beta",
                              stop: str = "default", n: int = 20) -> DataFrame:
    """(rnk, word, est_cnt): top ``n`` shared words by total, from task-local frequent-word estimates."""
    from sharedvocab.plans.shared_words import kept_side_tokens
    from sharedvocab.sources.tables import side_lines

    lines, files, stopwords = _inputs(spark, data_dir, stop)
    kept = kept_side_tokens(side_lines(lines, files, left, right), stopwords, "whitespace")
    return approximate_shared_top(kept, n, variant="total")


def approx_shared_words_left(spark: SparkSession, data_dir: str, left: str = "alpha", right: str = "beta",
                             stop: str = "default", n: int = 20) -> DataFrame:
    """(rnk, word, est_cnt): top ``n`` left words also found on the right, by left count (split tokens)."""
    from sharedvocab.plans.shared_words import kept_side_tokens
    from sharedvocab.sources.tables import side_lines

    lines, files, stopwords = _inputs(spark, data_dir, stop)
    kept = kept_side_tokens(side_lines(lines, files, left, right), stopwords, "split")
    return approximate_shared_top(kept, n, variant="left")


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL, used by the tests.

_CORPUS_LINES = (
    f"SELECT f.corpus, l.line_id, l.line FROM ({q.LINES_ONCE}) l JOIN corpus_files f ON l.file_id = f.file_id "
    "WHERE f.corpus IS NOT NULL"
)
_CORPUS_TOKENS = (
    f"SELECT corpus, unnest({q.a_tokens('line')}) AS word FROM ({_CORPUS_LINES}) WHERE line IS NOT NULL"
)
_CORPUS_KEPT = (
    f"SELECT corpus, word FROM ({_CORPUS_TOKENS}) WHERE word NOT IN (SELECT word FROM ({q.stop_of('default')}))"
)
_CORPUS_COUNTS = f"SELECT corpus, word, count(*) AS cnt FROM ({_CORPUS_KEPT}) GROUP BY corpus, word"
_LABELS = "SELECT DISTINCT corpus FROM corpus_files WHERE corpus IS NOT NULL"
_PAIRS = (
    f"SELECT a.corpus AS corpus_a, b.corpus AS corpus_b FROM ({_LABELS}) a, ({_LABELS}) b "
    f"WHERE {q.utf16('a.corpus')} < {q.utf16('b.corpus')}"
)

CORPUS_TOKEN_STATS_SQL = (
    "SELECT f.corpus, CAST(f.n_files AS BIGINT) AS n_files, CAST(coalesce(l.n_lines, 0) AS BIGINT) AS n_lines, "
    "CAST(coalesce(l.n_null_lines, 0) AS BIGINT) AS n_null_lines, CAST(coalesce(l.n_tokens, 0) AS BIGINT) AS n_tokens, "
    "CAST(coalesce(w.n_kept, 0) AS BIGINT) AS n_kept, CAST(coalesce(w.n_words, 0) AS BIGINT) AS n_words "
    "FROM (SELECT corpus, count(*) AS n_files FROM corpus_files WHERE corpus IS NOT NULL GROUP BY corpus) f "
    "LEFT JOIN (SELECT corpus, count(*) AS n_lines, count(*) FILTER (WHERE line IS NULL) AS n_null_lines, "
    f"sum(coalesce(len({q.a_tokens('line')}), 0)) AS n_tokens FROM ({_CORPUS_LINES}) GROUP BY corpus) l "
    "ON f.corpus = l.corpus "
    f"LEFT JOIN (SELECT corpus, sum(cnt) AS n_kept, count(*) AS n_words FROM ({_CORPUS_COUNTS}) GROUP BY corpus) w "
    "ON f.corpus = w.corpus"
)

TOP_WORDS_PER_CORPUS_SQL = (
    "SELECT corpus, rnk, word, cnt FROM (SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus "
    f"ORDER BY cnt DESC, {q.utf16('word')}) AS BIGINT) AS rnk, word, CAST(cnt AS BIGINT) AS cnt "
    f"FROM ({_CORPUS_COUNTS})) WHERE rnk <= 20"
)

_VOCAB = f"SELECT corpus, count(*) AS vocab FROM ({_CORPUS_COUNTS}) GROUP BY corpus"
_SHARED = (
    f"SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, count(*) AS shared FROM ({_CORPUS_COUNTS}) a "
    f"JOIN ({_CORPUS_COUNTS}) b ON a.word = b.word AND {q.utf16('a.corpus')} < {q.utf16('b.corpus')} "
    "GROUP BY a.corpus, b.corpus"
)
CORPUS_OVERLAP_ALL_PAIRS_SQL = (
    "SELECT p.corpus_a, p.corpus_b, CAST(coalesce(va.vocab, 0) AS BIGINT) AS vocab_a, "
    "CAST(coalesce(vb.vocab, 0) AS BIGINT) AS vocab_b, CAST(coalesce(s.shared, 0) AS BIGINT) AS shared, "
    "CASE WHEN coalesce(va.vocab, 0) + coalesce(vb.vocab, 0) - coalesce(s.shared, 0) > 0 "
    "THEN CAST(coalesce(s.shared, 0) AS DOUBLE) / CAST(coalesce(va.vocab, 0) + coalesce(vb.vocab, 0) "
    "- coalesce(s.shared, 0) AS DOUBLE) END AS jaccard "
    f"FROM ({_PAIRS}) p LEFT JOIN ({_SHARED}) s ON p.corpus_a = s.corpus_a AND p.corpus_b = s.corpus_b "
    f"LEFT JOIN ({_VOCAB}) va ON p.corpus_a = va.corpus LEFT JOIN ({_VOCAB}) vb ON p.corpus_b = vb.corpus"
)

ALL_PAIRS_SHARED_WORDS_SQL = (
    "SELECT corpus_a, corpus_b, rnk, word, cnt FROM (SELECT corpus_a, corpus_b, CAST(row_number() OVER "
    f"(PARTITION BY corpus_a, corpus_b ORDER BY cnt DESC, {q.utf16('word')}) AS BIGINT) AS rnk, word, cnt FROM ("
    "SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, a.word, CAST(a.cnt + b.cnt AS BIGINT) AS cnt "
    f"FROM ({_CORPUS_COUNTS}) a JOIN ({_CORPUS_COUNTS}) b ON a.word = b.word "
    f"AND {q.utf16('a.corpus')} < {q.utf16('b.corpus')})) WHERE rnk <= 20"
)

"""Batches of comparison requests: validation, then every valid comparison in one job.

A request names a left and a right corpus, a stopword list (or none), a
variant (``total`` or ``left``) and a row limit (null means 20, zero or below
means every shared word). Instead of running one job per request, the batch:

1. tokenizes each corpus once per tokenizer some request needs and counts
   words per (variant, corpus);
2. gathers each word's counts into a map with one entry per corpus and
   expands it into the corpus pairs that some comparison needs (no join of
   count tables), then removes each comparison's stopwords; requests
   repeated under new ids share one comparison;
3. ranks every comparison with a distributed numbering and hands each request
   its first rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharedvocab.functions.text import rank_order, split_tokens, strip_bom, whitespace_tokens
from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.operators.ranking import MAX_GROUP_LIMIT, number_rows, top_n_per_group
from sharedvocab.plans import duckdb_sql as q
from sharedvocab.plans.corpora import corpus_labels
from sharedvocab.session import scratch_path
from sharedvocab.sources.stopwords import all_stopword_lists
from sharedvocab.sources.tables import read_table, unique_lines

VARIANTS = ("total", "left")
SPEC_COLS = ["left_corpus", "right_corpus", "stopword_list", "variant"]


def request_problems(requests: DataFrame, files: DataFrame, stopword_lines: DataFrame) -> DataFrame:
    """All request columns plus ``valid`` and ``problems`` (the checks that failed, in order)."""
    labels = broadcast_if_bounded(corpus_labels(files))
    lists = broadcast_if_bounded(stopword_lines.select("list_name").distinct())
    checked = (
        requests
        .join(labels.select(F.col("corpus").alias("left_corpus"), F.lit(True).alias("_left_ok")),
              "left_corpus", "left")
        .join(labels.select(F.col("corpus").alias("right_corpus"), F.lit(True).alias("_right_ok")),
              "right_corpus", "left")
        .join(lists.select(F.col("list_name").alias("stopword_list"), F.lit(True).alias("_list_ok")),
              "stopword_list", "left")
    )
    problems = F.array_compact(F.array(
        F.when(F.col("_left_ok").isNull(), F.lit("left_corpus_unknown")),
        F.when(F.col("_right_ok").isNull(), F.lit("right_corpus_unknown")),
        F.when(F.col("stopword_list").isNotNull() & F.col("_list_ok").isNull(), F.lit("stopword_list_unknown")),
        F.when(~F.coalesce(F.col("variant").isin(*VARIANTS), F.lit(False)), F.lit("variant_unknown")),
    ))
    return checked.select(*requests.columns, (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, valid, problems) for every comparison request."""
    checked = request_problems(read_table(spark, data_dir, "compare_requests"),
                               read_table(spark, data_dir, "corpus_files"),
                               read_table(spark, data_dir, "stopword_lines"))
    return checked.select("request_id", "valid", "problems")


def run_requests(requests: DataFrame, lines: DataFrame, files: DataFrame, stopword_lines: DataFrame) -> DataFrame:
    """(request_id, rnk, word, cnt) for every valid request.

    The request tables are small; they are checkpointed once so the size
    checks and joins that use them do not recompute the validation.
    """
    checked = request_problems(requests, files, stopword_lines).checkpoint(eager=True)
    valid = checked.where("valid")
    order = [F.col(c).asc_nulls_first() for c in SPEC_COLS]
    specs = (valid.select(*SPEC_COLS).distinct()
             .withColumn("spec_id", F.row_number().over(Window.orderBy(*order)))
             .checkpoint(eager=True))
    specs_b = broadcast_if_bounded(specs)

    # Files of every (variant, corpus) some comparison needs: each needed corpus
    # is read once and tokenized once per variant that uses it.
    uses = broadcast_if_bounded(
        specs.select("variant", F.explode(F.array("left_corpus", "right_corpus")).alias("corpus")).distinct())
    listing = broadcast_if_bounded(files.join(uses.select("corpus").distinct(), "corpus").select("file_id", "corpus"))
    tagged = lines.where(F.col("line").isNotNull()).join(listing, "file_id").select("corpus", "line_id", "line")
    # Lines are de-duplicated once, then fanned out to the variants that use their corpus.
    needed = unique_lines(tagged, ["corpus", "line_id", "line"]).join(uses, "corpus").select(
        "variant", "corpus", strip_bom("line").alias("line"))
    tokens = needed.select(
        "variant", "corpus",
        F.explode(F.when(F.col("variant") == "total", whitespace_tokens("line"))
                  .otherwise(split_tokens("line"))).alias("word"))
    counts = tokens.groupBy("variant", "corpus", "word").agg(F.count(F.lit(1)).alias("cnt"))

    # Each word's counts per corpus, as a map with one entry per corpus holding it.
    held = counts.groupBy("variant", "word").agg(
        F.map_from_entries(F.collect_list(F.struct("corpus", "cnt"))).alias("held"))
    # The (left, right) corpus pairs each variant needs: a few rows, one per variant.
    wanted_pairs = broadcast_if_bounded(
        specs.select("variant", "left_corpus", "right_corpus").distinct()
        .groupBy("variant").agg(F.collect_list(F.struct("left_corpus", "right_corpus")).alias("pairs")))
    both_sides = held.join(wanted_pairs, "variant").select(
        "variant", "word", "held",
        F.explode(F.filter("pairs", lambda p: F.col("held")[p["left_corpus"]].isNotNull()
                           & F.col("held")[p["right_corpus"]].isNotNull())).alias("p"))
    paired = both_sides.select(
        "variant", "word",
        F.col("p.left_corpus").alias("left_corpus"), F.col("p.right_corpus").alias("right_corpus"),
        F.col("held")[F.col("p.left_corpus")].alias("c_left"),
        F.col("held")[F.col("p.right_corpus")].alias("c_right"))

    # One row per comparison and shared word, minus the comparison's stopwords.
    per_spec = paired.join(specs_b.select("spec_id", "variant", "left_corpus", "right_corpus", "stopword_list"),
                           ["variant", "left_corpus", "right_corpus"])
    stop = broadcast_if_bounded(all_stopword_lists(stopword_lines))
    kept = per_spec.join(
        stop, (per_spec["stopword_list"] == stop["list_name"]) & (per_spec["word"] == stop["word"]), "left_anti")
    scored = kept.select(
        "spec_id", "word",
        F.when(F.col("variant") == "total", F.col("c_left") + F.col("c_right"))
        .otherwise(F.col("c_left")).alias("cnt"))
    scored = scored.checkpoint(eager=True)
    wanted = valid.join(specs, [valid[c].eqNullSafe(specs[c]) for c in SPEC_COLS]).select(
        "request_id", "spec_id", F.coalesce(F.col("top_n"), F.lit(20)).alias("_limit")).checkpoint(eager=True)

    # Comparisons that only limited requests ask for keep their best rows; the rest are numbered whole.
    limits = wanted.groupBy("spec_id").agg(F.min("_limit").alias("least"), F.max("_limit").alias("most"))
    limited = (F.col("least") > 0) & (F.col("most") <= MAX_GROUP_LIMIT)
    most = limits.where(limited).agg(F.max("most")).first()[0]
    short, whole = (scored.join(broadcast_if_bounded(limits.where(c).select("spec_id")), "spec_id") for c in (limited, ~limited))
    ranked = top_n_per_group(short, ["spec_id"], most or 1).unionByName(number_rows(whole, rank_order(), ["spec_id"]))
    wanted = broadcast_if_bounded(wanted)
    picked = ranked.join(wanted, "spec_id").where((F.col("_limit") <= 0) | (F.col("rnk") <= F.col("_limit")))
    return picked.select("request_id", "rnk", "word", "cnt")


def requested_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, rnk, word, cnt): the ranked shared words of every valid request, from the table they are written to.

    The table in the shared folder has a partition for each ``request_id``.
    """
    results = run_requests(*(read_table(spark, data_dir, t) for t in ("compare_requests", "corpus_lines", "corpus_files", "stopword_lines")))
    path = scratch_path(spark, "requests")
    results.write.partitionBy("request_id").parquet(path)
    return spark.read.schema(results.schema).parquet(path).select(results.columns)


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL, used by the tests.

_LABELS = "SELECT corpus FROM corpus_files WHERE corpus IS NOT NULL"
_LISTS = "SELECT list_name FROM stopword_lines"

VALIDATE_REQUESTS_SQL = (
    "SELECT request_id, len(problems) = 0 AS valid, problems FROM (SELECT request_id, list_filter(["
    f"CASE WHEN left_corpus NOT IN ({_LABELS}) THEN 'left_corpus_unknown' END, "
    f"CASE WHEN right_corpus NOT IN ({_LABELS}) THEN 'right_corpus_unknown' END, "
    f"CASE WHEN stopword_list IS NOT NULL AND stopword_list NOT IN ({_LISTS}) THEN 'stopword_list_unknown' END, "
    "CASE WHEN variant NOT IN ('total', 'left') THEN 'variant_unknown' END], lambda x: x IS NOT NULL) AS problems "
    "FROM compare_requests)"
)

_CORPUS_LINES = (
    f"SELECT f.corpus, l.line FROM ({q.LINES_ONCE}) l JOIN corpus_files f ON l.file_id = f.file_id "
    "WHERE f.corpus IS NOT NULL AND l.line IS NOT NULL"
)

REQUESTED_COMPARISONS_SQL = (
    "WITH req AS (SELECT request_id, left_corpus, right_corpus, stopword_list, variant, "
    f"coalesce(top_n, 20) AS lim FROM compare_requests WHERE left_corpus IN ({_LABELS}) "
    f"AND right_corpus IN ({_LABELS}) AND (stopword_list IS NULL OR stopword_list IN ({_LISTS})) "
    "AND variant IN ('total', 'left')), "
    f"cl AS ({_CORPUS_LINES}), "
    f"toks AS (SELECT 'total' AS v, corpus, unnest({q.a_tokens('line')}) AS word FROM cl "
    f"UNION ALL SELECT 'left' AS v, corpus, unnest({q.b_tokens('line')}) AS word FROM cl), "
    "cnts AS (SELECT v, corpus, word, count(*) AS cnt FROM toks GROUP BY v, corpus, word), "
    "stops AS (SELECT DISTINCT list_name, split_part(line, chr(9), 1) AS word FROM stopword_lines "
    "WHERE line IS NOT NULL), "
    "pairs AS (SELECT r.request_id, r.lim, r.variant, l.word, l.cnt AS c_left, rr.cnt AS c_right FROM req r "
    "JOIN cnts l ON l.v = r.variant AND l.corpus = r.left_corpus "
    "JOIN cnts rr ON rr.v = r.variant AND rr.corpus = r.right_corpus AND rr.word = l.word "
    "WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.list_name = r.stopword_list AND s.word = l.word)), "
    "scored AS (SELECT request_id, lim, word, CASE WHEN variant = 'total' THEN c_left + c_right ELSE c_left END "
    "AS cnt FROM pairs) "
    "SELECT request_id, rnk, word, cnt FROM (SELECT request_id, lim, word, CAST(cnt AS BIGINT) AS cnt, "
    f"CAST(row_number() OVER (PARTITION BY request_id ORDER BY cnt DESC, {q.utf16('word')}) AS BIGINT) AS rnk "
    "FROM scored) WHERE lim <= 0 OR rnk <= lim"
)

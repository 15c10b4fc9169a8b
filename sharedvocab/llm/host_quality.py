"""Judge documents by simple text rules, and whole hosts by how often their documents fail them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.llm.common import durable, let, read, salted_join, words

LEAST_WORDS = 20
MOST_REPEATED = 30
WINDOW = 8
#: A host goes when more than this share of its documents fails, after shrinkage.
MOST_FAILED = 0.5


def repeated_words(all_words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that occur at least twice, the first occurrence included."""
    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - p, F.lit(window))))
        return F.aggregate(reach, F.lit(0), lambda n, x: n + x)

    def twice(runs: Column) -> Column:
        same = F.filter(runs, lambda r, i: (r["h"] == F.get(runs, i - 1)["h"]) | (r["h"] == F.get(runs, i + 1)["h"]))
        return let(F.sort_array(F.transform(same, lambda r: r["i"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), twice))

    def hashed(codes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(codes) - (window - 1))
        return let(F.transform(starts, lambda i: F.xxhash64(F.slice(codes, i, window))), count)

    return F.when(F.size(all_words) > window, let(F.transform(all_words, lambda w: F.xxhash64(w)), hashed)).otherwise(0)


def text_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words); a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"))

    return docs.select("doc_id", "source", let(words(F.col("text")), measures).alias("m")).select("doc_id", "source", "m.*")


def host_verdicts(judged: DataFrame) -> DataFrame:
    """(source, n, failed, rate, rejected) for each host, from rows with ``source`` and ``base_failed``.

    Rates are shrunk towards the share of all documents that fail, by a beta prior. Its strength is fitted to the
    spread of the hosts' rates, weighted by size, beyond what chance alone gives hosts of their sizes. Shrinkage
    spares hosts with few documents; it rejects none of which at most half fails.
    """
    hosts = judged.where("source is not null").groupBy("source").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    raw = F.col("failed") / F.col("n")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("docs"), (F.sum("failed") / F.sum("n")).alias("mean"),
                     F.sum(F.col("failed") * raw).alias("squares"))
    mean = F.col("mean")
    chance = mean * (1 - mean)  # variance of one document; a host's rate has an n-th of it by chance
    between = F.col("squares") / F.col("docs") - mean * mean - chance * F.col("hosts") / F.col("docs")
    # The share of the variance that lies between hosts is 1 / (strength + 1).
    share = F.when(chance > 0, F.least(F.greatest(between / chance, F.lit(0.0)), F.lit(1.0))).otherwise(0.5)
    rate = (share * F.col("failed") + (1 - share) * mean) / (share * F.col("n") + 1 - share)
    return hosts.crossJoin(F.broadcast(sums)).select(  # one row
        "source", "n", "failed", rate.alias("rate"), ((rate > MOST_FAILED) & (raw > MOST_FAILED)).alias("rejected"))


def judge(docs: DataFrame) -> DataFrame:
    """Measures of each document, whether it fails by itself (``base_failed``) and whether it is kept.

    A document is dropped if it has under 20 words, if repeated 8-word runs cover more than 30 % of
    its words, or if its host is rejected. Documents without a host answer for themselves only.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = durable(text_measures(docs).withColumn("base_failed", failed))
    rejected = host_verdicts(judged).where("rejected").select("source", "rejected")
    joined = salted_join(judged, rejected, ["source"], "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rejected").isNull()).alias("kept"), "source")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document, by its own text and its host's record."""
    return judge(read(spark, data_dir, "documents"))

"""Find secrets by patterns, and by how little their characters resemble ordinary identifiers.

Two Markov models give the chance of each character after the one before it: one is trained on
the strings that the patterns find, one on all other strings of the corpus. A word that the first explains much
better than the second looks random and is reported.
"""

from __future__ import annotations

import string
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.llm.common import durable, let, read
from sharedvocab.llm.spans import SPAN, find, known_kinds, listed, of_kind

#: Character classes of the models; a character outside them is the last class.
ALPHABET = string.ascii_letters + string.digits + "+/_=.-"
STATES = len(ALPHABET) + 1
#: Weight, in characters, of a character's overall share in its chance after another one.
PRIOR = 20
#: A string is reported from this share of the log-likelihood ratio that known secrets have for each character, and of this length on.
LEAST_SHARE = 0.4
LEAST_LENGTH = 20

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_TOKEN = rf"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{{{LEAST_LENGTH},}}+"


#: Strings that hold a secret of a fixed form.
KNOWN = r"AKIA[A-Z0-9]{12}|[0-9a-f]{32}|(?i:password|passwd|secret|token|api_?key)="


def known_secrets(text: Column) -> Column:
    """Spans of assigned passwords and tokens, access keys and long hexadecimal strings, by start, then kind in that order."""
    assign = F.filter(find(text, _ASSIGN, "assign", F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))),
                      lambda s: F.char_length(F.regexp_extract(s["value"], _ASSIGN, 1)) >= 8)
    access = find(text, "AKIA[A-Z0-9]{12,}+", "access", F.contains(text, F.lit("AKIA")))
    digits = find(text, "(?<![0-9a-f])[0-9a-f]{32,}+", "hex", text.rlike("[0-9a-f]{32}"))
    return by_start(F.concat(assign, access, digits))


def judged(word: Column) -> Column:
    """Whether a string is long and mixed enough to be a secret."""
    return (F.char_length(word) >= LEAST_LENGTH) & word.rlike("[0-9]") & word.rlike("[A-Za-z]")


def by_start(spans: Column) -> Column:
    """Spans by start, then kind: assign, access, hex, random."""
    rank = F.array(*map(F.lit, ("assign", "access", "hex", "random")))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), F.array_position(rank, s["kind"]).alias("b"), s.alias("s")))
    return F.when(F.size(spans) > 1, F.transform(F.array_sort(keyed), lambda k: k["s"])).otherwise(spans)


def _steps(word: Column) -> Column:
    """The pair of classes of each two neighbouring characters, as one number."""
    def state(i: Column) -> Column:
        at = F.instr(F.lit(ALPHABET), F.substring(word, i, F.lit(1)))
        return F.when(at > 0, at - 1).otherwise(STATES - 1)

    return F.transform(F.sequence(F.lit(1), F.char_length(word) - 1), lambda i: state(i) * STATES + state(i + 1))


def log_ratios(samples: DataFrame) -> tuple[list[float], float]:
    """log P(next | previous, random) - log P(next | previous, ordinary) for each pair, from (word, random, n).

    Rare characters borrow from how often each character follows any other. The result has one number for each pair of classes, however many samples there are, and the mean over the random samples.
    """
    pairs = samples.where(F.char_length("word") > 1).select("random", "n", F.explode(_steps(F.col("word"))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.sum(F.when(F.col("random"), F.col("n")).otherwise(0)).alias("yes"), F.sum(F.when(F.col("random"), 0).otherwise(F.col("n"))).alias("no"))
    yes, no = [0] * STATES**2, [0] * STATES**2
    for r in counts.collect():  # STATES squared rows at most
        yes[r.pair], no[r.pair] = r.yes, r.no

    def chances(seen: list[int]) -> list[float]:
        rows = [seen[i: i + STATES] for i in range(0, STATES**2, STATES)]
        after_any = [sum(column) + 0.5 for column in zip(*rows)]
        share = [n / sum(after_any) for n in after_any]
        return [(n + PRIOR * p) / (sum(row) + PRIOR) for row in rows for n, p in zip(row, share)]

    ratios = [log(y / n) for y, n in zip(chances(yes), chances(no))]
    return ratios, sum(n * r for n, r in zip(yes, ratios)) / max(sum(yes), 1)


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans): what the patterns find, and that with the random-looking strings besides.

    A null text has none. Without any known secret to learn from, only patterns count.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = F.filter(find(text, _TOKEN, "random", text.rlike(rf"[A-Za-z0-9+/_.=-]{{{LEAST_LENGTH}}}")),
                      lambda s: judged(s["value"]))

    def apart(base: Column, tokens: Column) -> Column:
        return let(known_kinds(tokens, base), lambda kinds: F.filter(tokens, lambda t, i: F.get(kinds, i).isNull()))

    rows = docs.select("doc_id", let(known_secrets(text), lambda b: F.struct(
        b.alias("base"), let(tokens, lambda t: apart(b, t)).alias("tokens"))).alias("m"))
    found = durable(rows.select("doc_id", "m.*"))
    value = F.col("s.value")
    secret = F.when(F.col("s.kind") == "assign", F.regexp_extract(value, _ASSIGN, 1)).otherwise(value)
    random = found.select(F.explode("base").alias("s")).select(secret.alias("word")).groupBy("word").agg(F.lit(True).alias("random"), F.lit(1).cast("long").alias("n"))
    # Every string of the corpus is ordinary but known secrets and those still to be judged; each different one is taken apart once.
    seen = docs.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_.=-]{4,}+"), F.lit(0))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    ordinary = seen.join(random.select("word"), "word", "left_anti").where(~F.col("word").rlike(KNOWN) & ~judged(F.col("word"))).select(
        "word", F.lit(False).alias("random"), (1 + F.floor(F.log2("n"))).cast("long").alias("n"))
    if random.isEmpty():
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    ratios, usual = log_ratios(random.union(ordinary))
    table = F.array(*map(F.lit, ratios))

    def looks_random(s: Column) -> Column:
        total = F.aggregate(_steps(s["value"]), F.lit(0.0), lambda n, p: n + F.get(table, p))
        return total >= LEAST_SHARE * usual * (F.char_length(s["value"]) - 1)

    more = F.when(F.size("tokens") > 0, F.filter("tokens", looks_random)).otherwise(F.array().cast(SPAN))
    return found.select("doc_id", "base", by_start(F.concat("base", more)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in each document."""
    counts = [F.size(of_kind("base", k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return secret_spans(read(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

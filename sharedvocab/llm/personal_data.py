"""Find personal data by patterns, and more of it by the company it keeps.

Matches of fixed patterns are seeds. A seed's context, the word before it and the shape of the
text itself, becomes a pattern of its own. Groups of digits that spaces, brackets or hyphens join
are one instance. Patterns and instances then score each other: a pattern by how many of its
instances are known or vouched for, an instance by its best trusted pattern. What only trusted
patterns point to is reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.llm.common import durable, let, narrow, read, salted_join
from sharedvocab.llm.spans import SPAN, find, known_kinds, listed, of_kind, replaced

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: A pattern is trusted if this share of its instances is known or found by another trusted one, and at least so many different seeds have it.
LEAST_TRUST = 0.8
LEAST_SEEDS = 5
#: Fewest and most characters of an instance.
LENGTHS = 6, 64

_LOCAL = "A-Za-z0-9._%+-"
# The same matches as [local]+@host(.host)+, d.d.d.d, and d([ -]?d)+ of 13 digits or more, written so that long runs are read once.
_EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?:[ -][0-9]++)*+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LEADING = r"^[^\s0-9@]++\s++"
_IN_CONTEXT = r"(?<!\S)[^\s0-9@]++\s++(?=[^\s0-9@]*+[0-9@])\S++(?:(?<=[0-9)])\x20\(?[0-9][0-9().-]*+(?!\w))*+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double, less 9 above 9."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def seeds(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, payment cards and phone numbers, by kind, then start."""
    digit = text.rlike(r"[0-9][0-9. ()-]{5}")

    def length(s: Column) -> Column:
        return F.char_length(_digits(s["value"]))

    return F.concat(
        find(text, _EMAIL, "email", F.contains(text, F.lit("@"))),
        F.filter(find(text, _IP, "ip", digit), lambda s: s["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        F.filter(find(text, _CARD, "card", digit), lambda s: F.when(length(s) <= 19, _luhn(_digits(s["value"]))).otherwise(False)),
        F.filter(find(text, _PHONE, "phone", F.contains(text, F.lit("+"))), lambda s: length(s).between(9, 15)))


def _shape(instance: Column) -> Column:
    """Letters as a, digits as 9; of numbers only the last two groups, so that prefixes and separators may differ."""
    digits = F.regexp_replace(F.regexp_replace(instance, "[0-9]", "9"), "[^9]+", "-")
    return F.when(instance.rlike(r"[\p{L}@]"), F.regexp_replace(F.regexp_replace(instance, r"\p{L}+", "a"), "[0-9]", "9")).otherwise(
        F.regexp_extract(digits, "9+(?:-9+)?$", 0))


def _candidates(text: Column, known: Column) -> Column:
    """Identifiers with a digit or @ that follow an ordinary word: place, pattern, and the kind if they are known."""
    def one(s: Column) -> Column:
        return let(F.regexp_extract(s["value"], _LEADING, 0), lambda before: let(
            F.substring(s["value"], F.char_length(before) + 1, F.char_length(s["value"])), lambda rest: let(
                F.regexp_replace(rest, r"^[^\p{L}\p{N}+(]+|[^\p{L}\p{N}]+$", ""), lambda own: placed(
                    s["start"] + F.char_length(before) + F.instr(rest, own) - 1, before, own))))

    def placed(start: Column, before: Column, own: Column) -> Column:
        return F.struct(start.alias("start"), (start + F.char_length(own)).alias("end"), own.alias("instance"),
                        F.concat(F.lower(F.trim(before)), F.lit(" "), _shape(own)).alias("pattern"))

    def labelled(found: Column) -> Column:
        return F.zip_with(found, known_kinds(found, known), lambda c, kind: F.struct(
            c["start"].alias("start"), c["end"].alias("end"), c["instance"].alias("instance"), c["pattern"].alias("pattern"), kind.alias("kind")))

    found = F.transform(find(text, _IN_CONTEXT, "", text.rlike("[0-9@]")), one)
    return let(F.filter(found, lambda c: F.char_length(c["instance"]).between(*LENGTHS)), labelled)


def _discovered(marked: DataFrame) -> DataFrame:
    """(row, extra) with the spans that trusted patterns add to each row."""
    seen = durable(marked.select("row", F.explode("candidates").alias("c")).select("row", "c.*"))
    graph = seen.groupBy("pattern", "instance").agg(F.max("kind").alias("kind"))
    score = F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)
    graph = durable(graph.withColumn("score", score))
    for _ in range(ROUNDS):
        patterns = graph.groupBy("pattern").agg(
            F.avg("score").alias("trust"), F.count("kind").alias("seeds"), F.mode("kind", True).alias("as_kind")).where(
            (F.col("seeds") >= LEAST_SEEDS) & (F.col("trust") >= LEAST_TRUST))
        scored = salted_join(graph, patterns, ["pattern"], "left")
        instances = scored.groupBy("instance").agg(F.max("trust").alias("best"))
        graph = durable(salted_join(graph.drop("score"), instances, ["instance"], "left").select(
            "pattern", "instance", "kind", F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))
    trusted = patterns.select("pattern", "as_kind")
    span = F.struct(F.col("as_kind").alias("kind"), "start", "end", F.col("instance").alias("value"))
    return salted_join(seen.where("kind is null"), trusted, ["pattern"]).groupBy("row").agg(F.collect_list(span).alias("extra"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but the text, with ``base`` (matches of the patterns) and ``spans`` (all).

    Both are arrays of (kind, start, end, value) by kind, then start. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("others"), let(seeds(text), lambda b: F.struct(
        b.alias("base"), _candidates(text, b).alias("candidates"))).alias("m"))
    marked = durable(rows.select("others", "m.*")).withColumn("row", F.monotonically_increasing_id())
    joined = marked.join(_discovered(marked), "row", "left")
    every = F.concat("base", F.coalesce("extra", F.array().cast(SPAN)))
    ordered = F.flatten(F.array(*[F.array_sort(of_kind(every, k)) for k in KINDS]))
    return joined.select("others.*", "base", F.when(F.col("extra").isNull(), F.col("base")).otherwise(ordered).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The same documents with each piece of personal data replaced by its kind, as in ``<EMAIL>``; ``n_chars`` follows."""
    key = F.xxhash64("doc_id", "text")  # rows that agree in both have the same spans
    spans = durable(personal_spans(docs.select(key.alias("_key"), "text")).where(F.size("spans") > 0).select("_key", "spans").dropDuplicates(["_key"]))
    keyed, ids = docs.withColumn("_key", key), narrow(spans.select("_key"))
    text = replaced(F.col("text"), F.col("spans"))
    changed = keyed.join(ids, "_key", "left_semi").join(spans, "_key").withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
    return changed.select(docs.columns).unionByName(keyed.join(ids, "_key", "left_anti").select(docs.columns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in each document."""
    found = personal_spans(read(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(of_kind("base", k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

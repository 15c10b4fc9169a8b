"""Places of matches against Python's own, also for texts with very many; and strings that are no secrets. All strings are made up for the tests."""

import random
import re
import string

from pyspark.sql import functions as F

from sharedvocab.llm.secret_scan import secret_spans
from sharedvocab.llm.personal_data import personal_spans, redact
from sharedvocab.llm.spans import find, known_kinds, replaced


def test_places_of_many_matches(spark):
    texts = ["", "none", "é1 22 333", "7", "12 " * 255, "12 " * 256, "x9" * 257, "é5 " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = docs.select("id", F.transform(find(F.col("text"), "[0-9]+", "n", F.lit(True)), lambda s: F.struct(s["start"], s["end"])).alias("s")).collect()
    for r in rows:
        assert [tuple(s) for s in r.s] == [m.span() for m in re.finditer("[0-9]+", texts[r.id])]


def test_spans_that_meet_known_ones_and_their_replacement(spark):
    rng = random.Random(9)
    rows = []
    for i in range(40):
        cuts = sorted(rng.sample(range(1500), 2 * rng.choice([0, 1, 5, 300])))
        known = [(rng.choice("xy"), a, a + rng.randrange(1, 9), "") for a in (rng.randrange(1490) for _ in range(rng.choice([0, 1, 4, 600])))]
        rows.append((i, "".join(rng.choice("abé") for _ in range(1500)), [("s", a, b, "") for a, b in zip(cuts[::2], cuts[1::2])], known))
    span = "array<struct<kind:string,start:int,end:int,value:string>>"
    docs = spark.createDataFrame(rows, f"id int, text string, spans {span}, known {span}")
    for r in docs.select("*", known_kinds(F.col("spans"), F.col("known")).alias("kinds"), replaced(F.col("text"), F.col("known")).alias("clean")).collect():
        assert len(r.kinds) == len(r.spans)
        for s, kind in zip(r.spans, r.kinds):
            met = {k.kind for k in r.known if k.start < s.end and k.end > s.start}
            assert kind in met if met else kind is None
        out, at = [], 0
        for k in sorted(r.known, key=lambda k: (k.start, -k.end, k.kind)):
            if k.start >= at:
                out += [r.text[at:k.start], f"<{k.kind.upper()}>"]
                at = k.end
        assert r.clean == "".join([*out, r.text[at:]])


def test_a_text_with_very_many_addresses(spark):
    docs = spark.createDataFrame([(1, "at 10.0.0.1 and " * 20_000, 0)], "doc_id long, text string, n_chars long")
    assert redact(docs).first().text == "at <IP> and " * 20_000


def test_numbers_written_with_spaces_are_learned_whole(spark):
    rng = random.Random(3)  # invented numbers; those without a country code match no fixed pattern

    def number():
        return f"({rng.randrange(200, 999)}) 555-{rng.randrange(10_000):04}"

    rows = [f"Please call +1 {number()}, or write" for _ in range(200)] + [f"please call {number()} today" for _ in range(20)]
    rows += [f"about {rng.randrange(100, 999)} {rng.randrange(1000, 9999)} units" for _ in range(50)] + [f"room {number()}" for _ in range(20)]
    found = {r.doc_id: r for r in personal_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert all(len(found[i].base) == len(found[i].spans) == 1 for i in range(200))
    for i in range(200, 220):
        assert [(s.kind, rows[i][s.start:s.end]) for s in found[i].spans] == [("phone", rows[i][12:26])]
    assert not any(found[i].spans for i in range(220, 290))


def test_ordinary_names_are_no_secrets(spark):
    rng = random.Random(7)

    def token(n):
        return "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(n))

    ordinary = ["annual-report-march-2024", "www.example.com/news/2024/item", "quarterly_sales_summary_2023.csv", "build-tools-version-34.0.1"]
    usual = "The report of march 2024 is at www.example.com/news or in sales_2023.csv with build-tools 34.0.1 and version-2.1 on 2023-12-31 "
    rows = [f"{usual} annual summary quarterly item {i}" for i in range(200)] + [f"api_key = {token(32)}" for _ in range(200)]
    rows += [f"see {name} here" for name in ordinary] + [f"see {token(40)} here" for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id for r in secret_spans(docs).collect() if any(s.kind == "random" for s in r.spans)}
    assert not found & set(range(404)) and len(found) >= 45
    assert secret_spans(docs.limit(0)).count() == 0

"""Rules, spans, templates and models on small made-up rows, odd ones included."""

import os
import random
from collections import Counter

import pytest

from sharedvocab.llm import decontamination, host_quality, packing, personal_data, secret_scan, toxicity

ODD = [(1001, None, "h", 0), (1002, "", None, 0), (1003, " \n ", "h", 0), (1003, " \n ", "h", 0)]
SCHEMA = "doc_id long, text string, source string, n_chars long"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "h", len(t)) for i, t in enumerate(texts)] + ODD, SCHEMA)


def test_repeated_words_against_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ab" if i % 2 else "abcdefghij") for _ in range(rng.randrange(60))) for i in range(80)]
    texts.append(" ".join(map(str, range(10_000))) + " " + " ".join(map(str, range(500, 520))))
    got = {r.doc_id: r.n_repeat_words for r in host_quality.text_measures(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = Counter(runs)
        assert got[i] == len({k + j for k, r in enumerate(runs) if seen[r] > 1 for j in range(8)})
    assert got[1001] == got[1002] == 0


def test_documents_of_a_failing_host_go(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "short", "bad", 5) for i in range(40)] + [(100 + i, good, "bad", 9) for i in range(3)]
    rows += [(200 + 10 * h + i, good, f"host{h}", 9) for h in range(8) for i in range(10)] + [(400, good, None, 9)]
    kept = {r.doc_id: r.kept for r in host_quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(kept[i] for i in [*range(40), 100, 101, 102]) and all(kept[i] for i in kept if i >= 200)


def test_small_hosts_are_judged_by_the_others(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "short" if i % 10 == 0 else good, f"host{i}", 9) for i in range(300)]
    rows += [(1000 + i, text, "small", 9) for i, text in enumerate(["short", "short", good])]
    rows += [(2000 + i, "short" if i else good, "bad", 9) for i in range(100)]
    kept = {r.doc_id: r.kept for r in host_quality.judge(spark.createDataFrame(rows[:303], SCHEMA)).collect()}
    assert kept[1002] and sum(kept.values()) == 271
    assert not any(r.kept for r in host_quality.judge(spark.createDataFrame(rows, SCHEMA)).where("source = 'bad'").collect())


def test_personal_data_found_and_redacted(spark):
    # Invented addresses and numbers.
    texts = ["Write to ann.b@mail.example.com, now", "é 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 ok", "+1 (555) 010-9999.", "5" * 30_000]
    found = {r.doc_id: [(s.kind, s.value) for s in r.base] for r in personal_data.personal_spans(_docs(spark, texts)).collect()}
    assert found[0] == [("email", "ann.b@mail.example.com")] and found[1] == [("ip", "10.0.0.255")]
    assert found[2] == [("card", "4111 1111 1111 1111")] and found[3] == [("phone", "+1 (555) 010-9999")] and found[4] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(_docs(spark, texts)).collect()}
    assert clean[0] == "Write to <EMAIL>, now" and clean[1] == "é <IP> and 10.0.0.256" and clean[1001] is None


def test_context_reveals_what_patterns_miss(spark):
    # Invented card numbers: all valid but the last, whose check digit is wrong.
    texts = [f"card 411111111111{n}" for n in (1111, 1129, 1137, 1145, 1152, 1160, 1178, 1186, 1194, 1202)] + ["card 4111111111111112"]
    rows = {r.doc_id: r for r in personal_data.personal_spans(_docs(spark, texts)).collect()}
    assert rows[10].base == [] and [s.kind for s in rows[10].spans] == ["card"]


def test_random_strings_look_like_secrets(spark):
    rng = random.Random(5)  # invented tokens
    token = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(n))
    texts = [f'api_key = "{token(32)}" is set' for _ in range(80)] + ["some ordinary words in every line here"] * 40
    texts += [f"see {token(30)}7a", "see someordinarywordsinlinehere1"]
    rows = {r.doc_id: r for r in secret_scan.secret_spans(_docs(spark, texts)).collect()}
    assert [s.kind for s in rows[0].base] == ["assign"]
    assert [s.kind for s in rows[120].spans] == ["random"] and rows[121].spans == [] and rows[1001].spans == []


def test_exchanged_slots_are_caught_if_consistent(spark):
    item = "Then Tom has 5 apples and gives 3 of them to his friend Ann while Tom keeps 2 for later in the day"
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    texts = ["Look: " + item, item.replace("Tom", "Bob").replace("5", "17").replace("Ann", "Eve"), "Then nothing of this kind is said here at all by anyone"]
    found = decontamination.contaminated(_docs(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 7)]


def test_each_occurrence_of_an_item_counts_by_itself(spark):
    plain = "Then Tom has 5 apples and gives 3 of them to his friend Ann while Tom keeps 2 for later in the day"
    phrased = "Bob has 12 red pens and Ann has 15 red pens and Joe has 18 red pens and all of them write well"
    items = spark.createDataFrame([(7, plain), (8, phrased)], "item_id long, text string")
    variant = plain.replace("Tom", "Bob").replace("5", "17").replace("Ann", "Eve").replace("3", "9").replace("2", "8")
    longer = plain.replace("them to", "them quite gladly to")
    found = decontamination.contaminated(_docs(spark, [f"{plain}. {variant}.", phrased, f"{variant}. {longer}.", " and so on ".join([plain] * 300)]), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 7), (1, 8), (2, 7), (3, 7)]
    item = "Tom and I see that Tom or we think Tom but they say Tom while you hear Tom"
    other = "Tom and I see that Bob or we think Eve but they say Joe while you hear Ann"
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.contaminated(_docs(spark, [other, item]), items).collect()] == [1]


def test_names_that_begin_sentences_or_lines_are_exchanged(spark):
    first = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have now?"
    wrapped = "In the end the farmer gives\nTom all of his  Gala apples and then\nAnn eats one"
    items = spark.createDataFrame([(7, first), (8, wrapped)], "item_id long, text string")
    texts = [first.replace("Tom", "Anna"), wrapped.replace("Tom", "Bob").replace("Gala", "Fuji").replace("Ann", "Eve"), "Problem 5\n" + first,
             " ".join(wrapped.split()), "I ask How The Tom does it. " + first, "Tom has 5 apples. Tom buys 3 more apples. How many apples does he"]
    found = decontamination.contaminated(_docs(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 8), (2, 7), (3, 8), (4, 7), (5, 7)]  # the last holds 9 of 12 windows


def test_toxic_words_are_learned(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(30)]
        bad = i % 5 == 0
        rows.append((i, " ".join(words + ["nasty", "vile"] * bad), "h", 0))
        labels.append((i, 1, int(bad)))
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    chain = toxicity.toxicity_model(docs, spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int"))
    scored = {r.doc_id: r.p_toxic for r in toxicity.score(docs, chain, toxicity.CATEGORIES).collect()}
    assert sum((scored[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)) >= 195 and scored[1001] < 0.5


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_packing_fills_sequences_without_gaps(spark):
    texts = ["word " * n for n in range(1, 60)] + ["it's  odd\t" * 9, "x " * 900, "日本 " * 70]
    rows = packing.pack(_docs(spark, texts), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 64).collect()
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in by.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 64
    total = sum(r.length for r in rows)
    assert len(by) <= -(-total // 64) + 1 and len({r.doc_id for r in rows}) == len(texts) + 3

"""Benchmark items in documents: windows against a plain search, and odd tables. All items are made up for the tests."""

import random

from sharedvocab.llm.decontamination import contaminated

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string"


def test_verbatim_items_against_plain_search(spark):
    rng = random.Random(8)
    words = [f"w{c}" for c in "abcdefghijklmnop"]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(5, 30)))) for i in range(30)]
    docs = []
    for i in range(120):
        own = [rng.choice(words + ["other"]) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.5:
            part = rng.choice(items)[1].split()
            own[5:5] = part[: rng.randint(len(part) // 2, len(part))]
        docs.append((i, " ".join(own)))

    def windows(text):
        own = text.split()
        return {tuple(own[i: i + 5]) for i in range(len(own) - 4)}

    expected = {(d, i): len(windows(t) & windows(x)) / len(windows(x)) for d, t in docs for i, x in items if 4 * len(windows(t) & windows(x)) >= 3 * len(windows(x))}
    found = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert {(r.doc_id, r.item_id): r.held for r in found.collect()} == expected and expected


def test_many_sentences_that_begin_with_names(spark):
    item = "Tom ran. Ann sat. Joe ate. So Tom and Ann and Joe all slept very well that night in the old house"
    docs = [(1, item.replace("Tom", "Bob").replace("Ann", "Eve").replace("Joe", "Max")), (2, "Nobody ran or sat or ate")]
    found = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, item)], ITEMS)).collect()
    assert [(r.doc_id, r.held) for r in found] == [(1, 1.0)]


def test_items_that_share_an_id(spark):
    texts = ["one two three four five six seven", "red green blue black white grey pink"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], DOCS)
    found = contaminated(docs, spark.createDataFrame([(5, texts[0]), (5, texts[1]), (5, texts[1]), (None, texts[1])], ITEMS))
    assert sorted((r.doc_id, r.item_id or 0) for r in found.collect()) == [(0, 5), (1, 0), (1, 5)]


def test_empty_tables_and_clashing_columns(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, 2, 3, "x", 4)], DOCS + ", item_id long, window long, item_text string, item long")
    items = spark.createDataFrame([(7, text, 1, 2)], ITEMS + ", doc_id long, windows long")
    assert [(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()] == [(1, 7)]
    assert contaminated(docs.limit(0), items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0

"""Removal of repeated passages against a plain search through all windows."""

import random

import pytest

from sharedvocab.llm import repeated_passages
from sharedvocab.llm.repeated_passages import COVER, PERIOD, remove_passages

SCHEMA = "doc_id long, text string"


def _expected(rows, length):
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - length + 1):
            key = tuple(words[i: i + length])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, words in texts:
        gone = {j for i in range(len(words) - length + 1) if first[tuple(words[i: i + length])] < doc_id for j in range(i, i + length)}
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out)


def _found(spark, rows, length=13):
    return sorted(map(tuple, remove_passages(spark.createDataFrame(rows, SCHEMA), length).collect()))


def test_cover_reaches_equal_steps():
    for a in range(PERIOD):
        for b in range(PERIOD):
            assert any((a + k) % PERIOD in COVER and (b + k) % PERIOD in COVER for k in range(PERIOD))


@pytest.mark.parametrize("length", [8, 13])
@pytest.mark.parametrize("stretch", [1, 4 << 20], ids=["texts apart", "texts together"])
def test_equals_plain_search(spark, monkeypatch, length, stretch):
    monkeypatch.setattr(repeated_passages, "STRETCH", stretch)
    rng = random.Random(length)
    shared = [[rng.choice(["a", "b", "ä", "A"]) for _ in range(rng.randint(5, 40))] for _ in range(6)]
    rows = []
    for doc_id in range(80):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [f"w{rng.randint(0, 10**9)}" for _ in range(rng.randint(0, 9))] + rng.choice(shared)[rng.randint(0, 3):]
        rows.append((doc_id, rng.choice([" ", "\n", " \t\x0b"]).join(words)))
    expected = _expected(rows, length)
    assert _found(spark, rows, length) == expected
    assert 0 < sum(r[2] for r in expected) < sum(r[1] for r in expected)


def test_odd_rows(spark):
    long = " ".join(f"n{i}" for i in range(60_000))
    rows = [(0, None), (1, ""), (2, " \n "), (3, "a " * 40), (4, "a " * 13), (5, "a " * 12), (6, long), (7, long + " end"), (8, "a b " * 20)]
    assert _found(spark, rows) == _expected(rows, 13)
    assert _found(spark, []) == []


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(20)))
    found = _found(spark, [(1, text), (1, text), (2, text), (None, text)][:3])
    assert [(r[0], r[2]) for r in found] == [(1, 0), (1, 0), (2, 20)]
    rows = remove_passages(spark.createDataFrame([(None, text), (1, text)], SCHEMA)).collect()
    assert {(r.doc_id, r.n_removed) for r in rows} == {(None, 0), (1, 0)}


def test_other_columns_are_ignored(spark):
    docs = spark.createDataFrame([(1, "x", 3, [1])], "doc_id long, text string, part int, places array<int>")
    assert remove_passages(docs).first().kept == "x"

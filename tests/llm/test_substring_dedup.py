import random
from collections import defaultdict

import numpy as np
import pytest

from sharedvocab.llm.substring_dedup import remove_repeats, sort_suffixes


def _expected(texts, length):
    """Brute force: every string of the length by its places."""
    places = defaultdict(list)
    raw = {k: (t or "").encode() for k, t in texts.items()}
    for k, b in raw.items():
        for i in range(len(b) - length + 1):
            places[b[i:i + length]].append((k, i))
    gone = {k: np.zeros(len(b), dtype=bool) for k, b in raw.items()}
    for found in places.values():
        if len(found) > 1:
            for k, i in found:
                gone[k][i:i + length] = True
    return {k: bytes(np.frombuffer(b, np.uint8)[~gone[k]]) for k, b in raw.items()}


def test_sort_suffixes_orders_like_python():
    rng = np.random.default_rng(3)
    rows = rng.integers(97, 99, (300, 40), dtype=np.uint8)
    rows[100:200, :35] = rows[0, :35]
    order, shared = sort_suffixes(rows)
    texts = [r.tobytes() for r in rows[order]]
    assert texts == sorted(texts)
    for i in range(1, len(texts)):
        n = next((k for k in range(40) if texts[i][k] != texts[i - 1][k]), 40)
        assert shared[i] == n


@pytest.mark.parametrize("seed", range(3))
def test_against_every_string_compared(spark, seed):
    rng = random.Random(seed)
    text = lambda n, letters="abcdefgh é": "".join(rng.choice(letters) for _ in range(n))
    shared = [text(n) for n in (90, 100, 101, 140, 300, 500)]
    texts = {}
    for i in range(60):
        parts = [text(rng.randrange(80))]
        for _ in range(rng.randrange(4)):
            piece = rng.choice(shared)
            a = rng.randrange(40)
            parts += [piece[a:len(piece) - rng.randrange(40)], text(rng.choice([0, 1, 2, 60]))]
        texts[i] = "".join(parts)
    texts |= {100: None, 101: "", 102: "x" * 700, 103: "ab" * 300, 104: texts[1], 105: texts[1], 106: "x" * 99}
    docs = spark.createDataFrame([(k, t, "more") for k, t in texts.items()], "doc_id long, text string, at string")
    rows = remove_repeats(docs, 100).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == _expected(texts, 100)
    for r in rows:
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []

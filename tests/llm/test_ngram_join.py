import random
import re

import numpy as np
import pytest

from sharedvocab.llm import ngram_join
from sharedvocab.llm.components import connected
from sharedvocab.llm.ngram_join import GROUPS, CountTree, near_duplicate_groups


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def _expected(texts):
    sets = {k: _shingles(t) for k, t in texts.items()}
    part = {k: k for k in texts}

    def root(k):
        while part[k] != k:
            k = part[k]
        return k

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                part[max(root(a), root(b))] = min(root(a), root(b))
    return {k: (len(sets[k]), root(k)) for k in texts}


@pytest.mark.parametrize("seed", range(2))
def test_against_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["É", "é", "a,b", "x y"]
    bases = [[rng.choice(words) for _ in range(rng.choice([3, 6, 12, 40, 150]))] for _ in range(12)]
    texts = {}
    for i in range(250):
        own = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts[i * 3] = rng.choice([" ", "\n", "\t "]).join(w.upper() if rng.random() < .1 and w[0] == "w" else w for w in own)
    texts |= {1: None, 2: "", 4: " \n ", 5: "one", 7: "ONE ", 8: "one two", 10: "word " * 5000, 11: "word " * 9}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, id int")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == _expected(texts)


def test_no_documents_and_repeated_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (5, "a b c")], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicate_groups(docs).collect()) == [(3, 1, 3), (3, 1, 3), (5, 1, 3)]


def test_tree_keeps_every_pair_within_the_bound():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 3, (700, GROUPS)).astype(np.int32)
    points[350:] = np.maximum(points[:350] + rng.integers(-1, 2, (350, GROUPS)) * (rng.random((350, GROUPS)) < .1), 0)
    sizes = points.sum(axis=1)
    tree = CountTree(points, sizes)
    for i in range(0, 700, 50):
        bound = np.minimum(points, points[i]).sum(axis=1)
        fits = (bound * 175 >= 75 * (sizes + sizes[i])) & (sizes * 100 >= 75 * sizes[i]) & (sizes * 75 <= 100 * sizes[i])
        asking, found = tree.near(points[i: i + 1], sizes[i: i + 1])
        assert not asking.any() and sorted(found) == np.flatnonzero(fits).tolist()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3)]
    rng = random.Random(2)
    rng.shuffle(links)
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_only_outsiders_of_a_large_group_ask(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 100)
    size = 2001
    shared = spark.range(size).selectExpr("7L as key", "id", f"{size}L as size", "if(id = 5, 5L, 0L) as component")
    rows = ngram_join._blocks(shared).collect()
    assert sum(r.side == 1 for r in rows) == size  # every member answers in one block
    asking = [r for r in rows if r.side == 2]
    assert {r.id for r in asking} == {5} and {r.block for r in asking} == {r.block for r in rows} and len(asking) == 21


def test_large_group_with_an_outsider(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = {0: " ".join(base[:44] + [f"x{i}" for i in range(10)])}  # linked with some of the others, at best
    for i in range(1, 150):
        own = base[:rng.randint(50, 60)]
        texts[i] = " ".join(own + [f"y{rng.randint(0, 99)}"])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == _expected(texts)

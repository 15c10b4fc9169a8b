"""The tree of hashes against a plain one built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sharedvocab.llm.hash_tree import folded, hash_tree, leaf_hash, path_hash

SCHEMA = "doc_id long, lang string, text string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(hashes):
    """(root, path of each leaf) with runs of eight."""
    level, paths = [(h, [i]) for i, h in enumerate(hashes)], [[] for _ in hashes]
    while len(level) > 1:
        above = []
        for a in range(0, len(level), 8):
            run = level[a: a + 8]
            for k, (_, under) in enumerate(run):
                for i in under:
                    paths[i].append("".join(h for h, _ in run[:k] + run[k + 1:]))
            above.append((_h(*[h for h, _ in run]), [i for _, under in run for i in under]))
        level = above
    return level[0][0], paths


def _expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[lang] = own, *_tree([_leaf(r) for r in own])
    root, tops = _tree([trees[lang][1] for lang in langs])
    return sorted((repr(r[0]), _leaf(r), sub, root, _h(*path, *top)) for (own, sub, paths), top in zip(trees.values(), tops) for r, path in zip(own, paths))


def _found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.select("*", leaf_hash(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"))
    return hash_tree(leaves)


@pytest.mark.parametrize("rows", [
    [(1, "en", "alone")],
    [(i, "en", f"text {i}") for i in range(9)],  # the last run has one leaf
    [(i, ["en", "de", None, "", "é"][i % 5], None if i % 7 == 0 else "x" * i) for i in range(150)],
    [(None, None, None), (3, "en", "same"), (3, "en", "same"), (3, "en", "other"), (-1, "en", "")],
    [(i, "en" if i % 10 else f"l{i}", "t") for i in range(4600)],  # more leaves than a window holds
], ids=["one", "nine", "mixed", "repeated", "large"])
def test_equals_plain_tree(spark, rows):
    found = _found(spark, rows).withColumn("proof", path_hash(F.col("path"))).collect()
    assert sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == _expected(rows)


def test_changed_rows_do_not_lead_to_the_root(spark):
    rows = [(i, "en" if i % 3 else "fr", f"Text {i}") for i in range(30)]
    received = F.when(F.col("doc_id") == 7, leaf_hash(F.lit("forged"))).otherwise(F.col("leaf"))
    checked = _found(spark, rows).select("doc_id", (folded(received, F.col("path")) == F.col("root")).alias("ok")).collect()
    assert [r.doc_id for r in checked if not r.ok] == [7] and len(checked) == 30


def test_empty_table_and_other_columns(spark):
    assert _found(spark, []).count() == 0
    leaves = spark.createDataFrame([(1, "en", "a", "kept", 5)], "doc_id long, lang string, leaf string, tree string, count long")
    row = hash_tree(leaves).first()
    assert (row.tree, row["count"], row.root, row.path) == ("kept", 5, "a", [])

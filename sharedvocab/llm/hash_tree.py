"""Digest a table of documents as a tree of hashes, so that each row can be checked against one root.

The leaves of a language are numbered by document and stand in windows of whole runs. On each
level, lag and lead columns of fixed offsets hold the nodes beside a node, masked by its slot and
the length of its run, and the first node of a run hashes them all into their parent. A window
holds ``FANOUT ** LEVELS`` nodes and yields one for the next window table, so neither a large
language nor a large corpus meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.operators.ranking import number_rows

#: Nodes that one parent hashes, and levels that are built within one window.
FANOUT, LEVELS = 8, 4
BLOCK = FANOUT**LEVELS
#: Languages whose subroots (under 4 kB each, with their siblings) are broadcast to the leaves; more are joined by shuffle.
MOST_BROADCAST = 10_000


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its UTF-8 length, a colon and its value, a null one as ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _risen(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, at, count, hash, ...) with ``block``, its digest ``top`` after ``LEVELS`` levels, and their ``path`` up to it.

    ``at`` numbers the ``count`` nodes of a tree from 0. A path has (before, after) for each level
    with more than one node: the digests beside the node on the way up, joined.
    """
    window = Window.partitionBy("tree", "block").orderBy("at")
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).withColumn("_h0", F.col("hash"))
    for level in range(LEVELS):
        step, node = FANOUT**level, F.col(f"_h{level}")
        place, size = F.floor(F.col("at") / step), F.ceil(F.col("count") / step)
        slot = place % FANOUT
        run = F.least(F.lit(FANOUT), size - place + slot)
        before = [F.when(slot >= k, F.lag(node, k * step).over(window)).otherwise("") for k in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead(node, k * step).over(window)).otherwise("") for k in range(1, FANOUT)]
        beside = F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after"))
        nodes = nodes.withColumn(f"_s{level}", F.when((F.col("at") % step == 0) & (size > 1), beside))
        parent = F.when(size > 1, F.sha2(F.concat(node, F.col(f"_s{level}.after")), 256)).otherwise(node)
        nodes = nodes.withColumn(f"_h{level + 1}", F.when(F.col("at") % (step * FANOUT) == 0, parent))
    # The last first child so far is the one that leads to a node's own ancestor.
    path = F.array(F.col("_s0"), *[F.last(f"_s{k}", ignorenulls=True).over(so_far) for k in range(1, LEVELS)])
    own = [F.filter(path, lambda p: p.isNotNull()).alias("path"), F.first(f"_h{LEVELS}").over(so_far).alias("top")]
    return nodes.select(*[c for c in nodes.columns if not c.startswith("_")], *own)


def _rooted(nodes: DataFrame, most: int) -> DataFrame:
    """Nodes of trees of at most ``most`` nodes each, with the ``path`` to the root of their tree and this root as ``top``."""
    risen = _risen(nodes)
    if most <= BLOCK:
        return risen.drop("block")
    firsts = risen.where(F.col("at") % BLOCK == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("count") / BLOCK).alias("count"), F.col("top").alias("hash"))
    above = _rooted(firsts, -(-most // BLOCK)).select("tree", F.col("at").alias("block"), F.col("path").alias("_above"), F.col("top").alias("_root"))
    joined = risen.join(above, ["tree", "block"])
    return joined.select(*[c for c in nodes.columns], F.concat("path", "_above").alias("path"), F.col("_root").alias("top"))


def hash_tree(leaves: DataFrame) -> DataFrame:
    """Leaves (doc_id, lang, leaf, ...) with ``subroot``, ``root`` and the ``path`` of digests beside them on the way to the root.

    Within a language leaves ascend by ``doc_id`` (nulls first), then by ``leaf``, and every
    ``FANOUT`` neighbours become their hash until one is left, the language's subroot. Subroots, by
    language (null first, then bytewise), become the root in the same way. Rows that repeat stay
    separate leaves. An empty table has no root and gives no rows. Other columns come along
    unchanged; they must not be named like those this function adds.
    """
    others = [c for c in leaves.columns if c != "lang"]
    keyed = leaves.select(F.struct(*leaves.columns).alias("row"), F.col("leaf").alias("hash"), "doc_id",
                          F.coalesce(F.concat(F.lit("1"), "lang"), F.lit("0")).alias("tree"))  # nulls would not join
    numbered = number_rows(keyed, [F.col("doc_id").asc_nulls_first(), F.col("hash").asc()], ["tree"], "nth")
    sizes = numbered.groupBy("tree").agg(F.count("*").alias("count"))
    most = sizes.agg(F.max("count")).first()[0] or 0
    nodes = numbered.join(broadcast_if_bounded(sizes, MOST_BROADCAST), "tree").select("row", "tree", (F.col("nth") - 1).alias("at"), "count", "hash")
    placed = _rooted(nodes, most)

    trees = _rooted(nodes.drop("row"), most).where("at = 0").select("tree", F.col("top").alias("hash"))
    ranked = number_rows(trees, [F.col("tree").asc()], rank_col="nth")
    n = ranked.count()
    tops = _rooted(ranked.select(F.lit("").alias("tree"), F.col("tree").alias("lang_tree"), (F.col("nth") - 1).alias("at"), F.lit(n).alias("count"), "hash"), n)
    tops = tops.select(F.col("lang_tree").alias("tree"), F.col("path").alias("_above"), F.col("top").alias("root"))
    return placed.join(F.broadcast(tops) if n <= MOST_BROADCAST else tops, "tree").select(
        "row.lang", *[F.col(f"row.`{c}`") for c in others], F.col("top").alias("subroot"), "root", F.concat("path", "_above").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 of all digests of a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), ""), 256)

"""Find documents whose sets of word shingles overlap, and the groups they form.

Documents with equal sets are joined first. Of the rest, pairs of minimum hashes deal
documents into buckets, so that two documents at the threshold miss each other with a
chance under one in ten billion. Within a bucket, the shingles of each document are hashed
into groups and their counts are a point of an R-tree. Sets overlap in no more shingles
than the smaller count of each group, added up, so a node whose largest counts fall short is
skipped with all below it. What survives is held against counts of finer groups, and then compared
shingle by shingle. In a bucket whose members mostly belong together already, only the others ask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.llm.byte_arrays import StretchHash, mixed, text_chunks
from sharedvocab.llm.common import durable, narrow, read, salted_join, whole_groups
from sharedvocab.llm.components import connected

SHINGLE = 5
PERCENT = 75
BUCKETS = 28
GROUPS = 128
#: Groups of the counts that a pair is held against before its shingles are compared.
FINE_GROUPS = 1024
_MOST = 65535
FANOUT = 16
#: Pairs of a set and a node that are compared in one step.
PAIRS = 20_000
#: Members of one bucket that a task compares with as many others at once.
BLOCK = 4096

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (2, 2 * BUCKETS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(offsets: np.ndarray, data: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text of a chunk, one text after another, and how many each has.

    A text with fewer than ``size`` words has its whole sequence as one shingle; one without words has none.
    """
    data = _LOWER[data]
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # where a word may not go on
    edge[offsets] = True
    starts = np.flatnonzero(~space & (edge[:-1] | np.append(True, space[:-1])[: len(data)]))
    ends = np.flatnonzero(~space & (edge[1:] | np.append(space[1:], True)[: len(data)])) + 1
    hashes = mixed(StretchHash(data)(starts, ends) + (ends - starts).astype(np.uint64))
    first = np.searchsorted(starts, offsets)
    counts = np.zeros(len(offsets) - 1, dtype=np.int64)
    factors = _FACTORS[0, :size]
    sets = []
    n = max(len(hashes) - size + 1, 0)
    grams = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        grams += hashes[k: k + n] * factors[k]
    grams = mixed(grams)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= size:
            sets.append(np.unique(grams[a: b - size + 1]))
        elif b > a:
            sets.append(mixed((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            continue
        counts[i] = len(sets[-1])
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), counts


def _signatures(docs: DataFrame) -> DataFrame:
    """(id, n, set1, set2, keys): the size and identity of each document's set, and its buckets."""
    names = ["id", "n", "set1", "set2", "keys"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, offsets, data in text_chunks(batch, "text"):
                grams, n = shingle_sets(offsets, data)
                full = n > 0
                rows, starts = int(full.sum()), (np.cumsum(n) - n)[full]
                keys = np.zeros((rows, BUCKETS), dtype=np.uint64)
                sums = np.zeros((2, rows), dtype=np.uint64)
                if rows:
                    for k in range(BUCKETS):
                        one, two = (np.minimum.reduceat((grams ^ _FACTORS[0, j]) * _FACTORS[1, j], starts) for j in (2 * k, 2 * k + 1))
                        keys[:, k] = mixed(mixed(one + np.uint64(k)) + two)
                    sums = np.stack([np.add.reduceat(grams, starts), np.add.reduceat(mixed(grams), starts)])

                def spread(values: pa.Array) -> pa.Array:
                    at = np.where(full, np.cumsum(full) - 1, 0)
                    return values.take(pa.array(at, mask=~full))

                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, after - first), pa.array(n),
                    spread(pa.array(sums[0].view(np.int64))), spread(pa.array(sums[1].view(np.int64))),
                    spread(pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * BUCKETS, keys.ravel().view(np.int64)))],
                    names=names)

    return docs.mapInArrow(run, "id long, n long, set1 long, set2 long, keys array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """(id, grams, counts, fine) for each document: its shingles, and how many of them each group and each finer group has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, offsets, data in text_chunks(batch, "text"):
                grams, n = shingle_sets(offsets, data)
                ends = np.append(0, np.cumsum(n)).astype(np.int32)
                group = np.repeat(np.arange(len(n)), n) * GROUPS + (grams % np.uint64(GROUPS)).astype(np.int64)
                points = np.bincount(group, minlength=len(n) * GROUPS).reshape(-1, GROUPS).astype(np.int32)
                fine = [np.minimum(np.bincount(own.astype(np.int64), minlength=FINE_GROUPS), _MOST).astype(np.uint16)
                        for own in np.split(grams % np.uint64(FINE_GROUPS), ends[1:-1])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, after - first), pa.ListArray.from_arrays(ends, grams.view(np.int64)),
                    pa.array([p.tobytes() for p in points], pa.binary()), pa.array([f.tobytes() for f in fine], pa.binary())],
                    names=["id", "grams", "counts", "fine"])

    return docs.mapInArrow(run, "id long, grams array<long>, counts binary, fine binary")


class CountTree:
    """R-tree of count vectors: each node keeps the largest count of each group below it."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points.argmax(axis=1), sizes))
        self.levels = [(points[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > 4 * FANOUT:
            top, least, most = self.levels[-1]
            cuts = np.arange(0, len(top), FANOUT)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts)))

    def near(self, points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(asking, found): rows whose set may overlap an asking one enough to be linked, by sizes and counts."""
        asking, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        top = len(self.levels) - 1
        todo = [(top, *(x.ravel() for x in np.indices((len(points), len(self.levels[top][0])))))]
        while todo:
            depth, ask, node = todo.pop()
            if len(ask) > PAIRS:
                todo += [(depth, ask[i: i + PAIRS], node[i: i + PAIRS]) for i in range(0, len(ask), PAIRS)]
                continue
            largest, least, most = self.levels[depth]
            size = sizes[ask]
            fits = (most[node] * 100 >= PERCENT * size) & (least[node] * PERCENT <= 100 * size)
            ask, node, size = ask[fits], node[fits], size[fits]
            bound = np.minimum(largest[node], points[ask]).sum(axis=1)
            fits = bound * (100 + PERCENT) >= PERCENT * (size + least[node])
            ask, node = ask[fits], node[fits]
            if not depth:
                asking.append(ask)
                found.append(self.order[node])
            elif len(ask):
                ask, node = np.repeat(ask, FANOUT), (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = node < len(self.levels[depth - 1][0])
                todo.append((depth - 1, ask[real], node[real]))
        return np.concatenate(asking), np.concatenate(found)


def _near_pairs(key: int, points: np.ndarray, size: np.ndarray, part: np.ndarray, ids: np.ndarray, side: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Pairs of one bucket's members, of different components, that pass the bound; ``side`` 2 asks side 1.

    A pair that shares several buckets comes from the first of them.
    """
    held, asks = np.flatnonzero(side == 1), np.flatnonzero(side == 2)
    if not len(held) or not len(asks):
        return np.zeros((2, 0), np.int64)
    one, two = CountTree(points[held], size[held]).near(points[asks], size[asks])
    one, two = asks[one], held[two]
    pairs = part[one] != part[two]
    one, two = one[pairs], two[pairs]
    common = keys[one] == keys[two]
    here = keys[one, common.argmax(axis=1)] == key
    return np.sort(np.stack([ids[one[here]], ids[two[here]]]), axis=0)


def _pairs_by_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near pairs of all blocks of a task; rows come sorted by ``block``."""
    for rows in whole_groups(batches, "block"):
        block, own = rows["block"].to_numpy(), rows["key"].to_numpy()
        columns = [np.frombuffer(b"".join(rows["counts"]), dtype=np.int32).reshape(len(rows), GROUPS),
                   *(rows[c].to_numpy() for c in ("n", "component", "id", "side")), np.stack(rows["keys"].to_numpy())]
        cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(rows)]
        found = [_near_pairs(own[a], *(c[a:b] for c in columns)) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
        pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        yield pd.DataFrame({"a": pairs[0], "b": pairs[1]})


def _within_bound(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those whose counts of finer groups allow enough overlap."""
    one, two = (sets.select(F.col("id").alias(k), F.size("grams").alias(f"n_{k}"), F.col("fine").alias(f"fine_{k}")) for k in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = [np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, FINE_GROUPS) for c in ("fine_a", "fine_b")]
            sizes = batch.column("n_a").to_numpy().astype(np.int64) + batch.column("n_b").to_numpy()
            least = np.minimum(*counts)
            fits = ((100 + PERCENT) * least.sum(axis=1, dtype=np.int64) >= PERCENT * sizes) | (least == _MOST).any(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    return pairs.join(one, "a").join(two, "b").select("a", "b", "n_a", "n_b", "fine_a", "fine_b").mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those whose sets overlap enough."""
    pairs = durable(_within_bound(pairs, sets))
    ids = narrow(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = sets.select("id", "grams").join(ids, "id", "left_semi")
    one, two = (sets.select(F.col("id").alias(k), F.col("grams").alias(f"grams_{k}")) for k in "ab")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    both = pairs.join(one, "a").join(two, "b")
    return both.where((100 + PERCENT) * common >= PERCENT * (F.size("grams_a") + F.size("grams_b"))).select("a", "b")


def _blocks(shared: DataFrame) -> DataFrame:
    """(key, block, id, component, side) of the members of buckets (key, id, size, component) that are still apart.

    Members outside a bucket's largest component, on side 2, ask all members, on side 1. Both are dealt into blocks
    of about ``BLOCK``, so a bucket of any size with few outsiders takes about one row for each member.
    """
    parts = shared.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    rows = salted_join(shared.select("key", "id", "size", "component"), main.select("key", "main"), ["key"])
    asking, held = (F.ceil(n / BLOCK).cast("int") for n in (F.col("size") - F.col("main.n"), F.col("size")))

    def placed(ask: Column, hold: Column) -> Column:
        return F.xxhash64("key", ask, hold).alias("block")

    mine = F.xxhash64("id")
    answers = rows.select("*", F.explode(F.sequence(F.lit(0), asking - 1)).alias("ask")).select(
        "key", placed(F.col("ask"), F.pmod(mine, held).cast("int")), "id", "component", F.lit(1).alias("side"))
    asks = rows.where(F.col("component") != F.col("main.component")).select("*", F.explode(F.sequence(F.lit(0), held - 1)).alias("hold")).select(
        "key", placed(F.pmod(mine, asking).cast("int"), F.col("hold")), "id", "component", F.lit(2).alias("side"))
    return answers.unionByName(asks)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document; other columns are not used.

    Two documents are linked when they share 75 % of their distinct 5-word shingles. A component
    is named by its smallest ``doc_id``. A document without words is alone. Rows that repeat a
    ``doc_id`` count as one document in links, and each gets its row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    found = durable(_signatures(docs))
    classes = durable(found.where("n > 0").groupBy("set1", "set2").agg(F.min("id").alias("id")))
    members = found.join(classes.select("id"), "id", "left_semi").where("n > 0").dropDuplicates(["id"])
    rows = members.select("id", F.explode("keys").alias("key"))
    buckets = rows.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1")
    shared = durable(salted_join(rows, buckets, ["key"]))

    # Most members of a bucket are like its first one: link each document with the first that it meets most often.
    firsts = shared.where("id > first").groupBy("id", "first").agg(F.count("*").alias("times"))
    pairs = firsts.groupBy("id").agg(F.max(F.struct("times", -F.col("first"))).alias("best")).select(
        F.col("id").alias("b"), (-F.col("best.col2")).alias("a"))
    sets = durable(_sets(docs.join(narrow(shared.select("id").distinct()), "id", "left_semi").select("id", "text")).dropDuplicates(["id"]))
    links = durable(_linked(pairs, sets))

    # What is still apart within a bucket is compared through the tree.
    parts = connected(links)
    shared = shared.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_ = _blocks(shared).join(sets.select("id", F.size("grams").alias("n"), "counts"), "id").join(members.select("id", "keys"), "id")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    more = open_.repartition(n, "block").sortWithinPartitions("block").mapInPandas(_pairs_by_block, "a long, b long").distinct()
    links = links.union(_linked(more, sets))

    parts = connected(links).withColumnRenamed("node", "id")
    classes = classes.join(parts, "id", "left").select("set1", "set2", F.coalesce("component", "id").alias("component"))
    grouped = salted_join(found.select("id", "n", "set1", "set2"), classes, ["set1", "set2"], "left")
    return grouped.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))

"""Remove long byte strings that occur more than once in a corpus, by sorting suffixes.

Sorting every suffix of a large corpus would move the text hundreds of times over, so
only sampled suffixes are sorted. In each stretch of ``length`` bytes the smallest hash
of ``GRAM`` bytes picks an anchor; equal stretches pick the same one. Suffixes at anchors
that occur once need no sorting. The others are sorted deep-shallow: multikey quicksort on
eight bytes at a time down to a shallow depth, then blind tries order the groups that still
agree. Sorted suffixes are then extended to the left a byte at a time, which keeps them
sorted, and neighbours that agree on ``length`` bytes mark the bytes to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.llm.byte_arrays import StretchHash, mixed, text_chunks
from sharedvocab.llm.common import durable, narrow, read, whole_groups

GRAM = 64
SHALLOW = 16
#: Stands for what lies beyond a document; UTF-8 has no such byte.
_OUTSIDE = 0xFF


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest of every ``width`` neighbouring hashes, the first of equal ones; all ascending."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, dtype=np.int64)
    low = np.uint64((1 << 32) - 1)
    keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    keys[:n] = (hashes & ~low) | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(after[: n - width + 1], before[width - 1: n])
    return (least[np.append(True, least[1:] != least[:-1])] & low).astype(np.int64)


def document_anchors(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, at, gram, around, before, after) for each anchor of each document.

    ``around`` hashes the bytes that repeats through this anchor can cover, and where among
    them it stands: ``before`` bytes are in front of it and ``after`` from it on.
    """
    reach = length - GRAM
    names = ["doc_id", "at", "gram", "around", "before", "after"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, after, offsets, data in text_chunks(batch, "text"):
                if len(data) < length:
                    continue
                stretch = StretchHash(data)
                grams = mixed(stretch(slice(0, len(data) - GRAM + 1), slice(GRAM, None)))
                at = anchors(grams, reach + 1)
                doc = np.searchsorted(offsets, at, side="right") - 1
                begin, end = offsets[doc], offsets[doc + 1]
                inside = (at + GRAM <= end) & (end - begin >= length)
                at, doc, begin, end = at[inside], doc[inside], begin[inside], end[inside]
                left, right = np.maximum(at - reach, begin), np.minimum(at + length, end)
                columns = [doc_ids[first:after][doc], (at - begin), grams[at].view(np.int64),
                           mixed(stretch(left, right) + (at - left).astype(np.uint64)).view(np.int64), at - left, right - at]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return docs.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def sort_suffixes(suffixes: np.ndarray, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and how many bytes each shares with the row before it in that order."""
    n, width = suffixes.shape
    order, shared = np.arange(n), np.zeros(n, dtype=np.int64)
    group = np.zeros(n, dtype=np.int64)
    padded = np.pad(suffixes[:, :shallow], ((0, 0), (0, -min(shallow, width) % 8)))
    for depth in range(0, padded.shape[1], 8):  # multikey quicksort, every group at once
        part = np.ascontiguousarray(padded[order, depth: depth + 8]).view(">u8").ravel().astype(np.uint64)
        again = np.lexsort((part, group))
        order, part, group = order[again], part[again], group[again]
        group = np.cumsum(np.append(False, (group[1:] != group[:-1]) | (part[1:] != part[:-1])))
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    ends = np.append(starts[1:], n)
    for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
        order[a:b] = order[a:b][_blind_trie_order(suffixes[order[a:b]], min(shallow, width))]
    differs = suffixes[order[1:]] != suffixes[order[:-1]]
    shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), width) if n > 1 else 0
    return order, shared


def _blind_trie_order(rows: np.ndarray, depth: int) -> np.ndarray:
    """Order of rows that agree up to ``depth``: a node keeps the place of the first difference and a branch for each byte there."""
    out, todo = [], [(np.arange(len(rows)), depth)]
    while todo:
        own, depth = todo.pop()
        differs = (rows[own, depth:] != rows[own[0], depth:]).any(axis=0) if len(own) > 1 else np.zeros(1, dtype=bool)
        if not differs.any():
            out.append(own)
            continue
        depth += int(differs.argmax())
        branch = rows[own, depth]
        own = own[np.argsort(branch, kind="stable")]
        cuts = np.flatnonzero(np.diff(np.sort(branch))) + 1
        todo.extend((part, depth + 1) for part in reversed(np.split(own, cuts)))
    return np.concatenate(out)


def repeated_reach(around: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far in front of and behind its anchor each row is covered by stretches that another row has too.

    A row holds the bytes around its anchor, which stands at column ``length - GRAM``; bytes
    outside the document are ``_OUTSIDE``. Rows are different. Returns zeros where nothing repeats.
    """
    middle, n = length - GRAM, len(around)
    front, behind = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    order, shared = sort_suffixes(around[:, middle:])
    inside = (around[:, middle:] != _OUTSIDE).sum(axis=1)
    shared[1:] = np.minimum(shared[1:], np.minimum(inside[order[1:]], inside[order[:-1]]))
    group = np.cumsum(shared < GRAM)
    for step in range(middle + 1):
        if step:  # the sorted suffixes, each with one more byte in front
            byte = around[order, middle - step].astype(np.int64)
            key = np.where(byte == _OUTSIDE, -1, group * 256 + byte)
            again = np.argsort(key, kind="stable")
            again = again[np.searchsorted(key[again], 0):]
            key = key[again]
            mate = np.append(False, key[1:] == key[:-1])
            alone = ~(mate | np.append(mate[1:], False))
            if alone.all():
                break
            new = np.zeros(len(again), dtype=np.int64)
            second = np.flatnonzero(mate)
            spans = np.stack([again[second - 1] + 1, again[second] + 1], axis=1).ravel()
            new[second] = np.minimum.reduceat(np.append(shared, 0), spans)[::2] + 1
            keep = ~alone
            order, shared, group = order[again][keep], new[keep], group[again][keep]
        equal = shared >= length
        equal |= np.append(equal[1:], False)
        rows = order[equal]
        front[rows] = step
        behind[rows] = np.maximum(behind[rows], length - step)
    return front, behind


def repeated_stretches(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, at, before, after) for each anchor whose surroundings are covered by repeated strings of ``length`` bytes.

    The covered bytes are ``before`` in front of byte ``at`` of the document and ``after`` from it on.
    ``doc_id`` must be unique.
    """
    found = durable(document_anchors(docs, length))
    kinds = found.groupBy("gram", "around", "before", "after").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "at")).alias("one"))
    grams = found.groupBy("gram").agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
    mixed_grams = grams.where("least < most").select("gram")
    # Anchors whose surroundings all agree need no sorting: everything around them repeats.
    kinds = durable(kinds.join(mixed_grams.withColumn("sorted", F.lit(True)), "gram", "left").where("copies > 1 or sorted"))
    places = kinds.where("sorted").groupBy("one.doc_id").agg(
        F.collect_list(F.struct(F.col("one.at").alias("at"), "gram", "around", "copies")).alias("places"))
    middle = length - GRAM

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column(0), batch.column(1)):
                raw = np.frombuffer(text.as_py().encode("utf-8"), dtype=np.uint8)
                padded = np.concatenate([np.full(middle, _OUTSIDE, np.uint8), raw, np.full(length, _OUTSIDE, np.uint8)])
                own = places.values
                at = own.field("at").to_numpy()
                for some in np.array_split(np.arange(len(at)), len(at) // 2000 + 1):
                    rows = padded[at[some][:, None] + np.arange(middle + length)]
                    yield pa.RecordBatch.from_arrays(
                        [own.field("gram").take(pa.array(some)), own.field("around").take(pa.array(some)),
                         pa.array([r.tobytes() for r in rows], pa.binary())], names=["gram", "around", "bytes"])

    held = docs.join(narrow(places.select("doc_id")), "doc_id", "left_semi")
    contexts = held.join(places, "doc_id").select("text", "places").mapInArrow(cut, "gram long, around long, bytes binary")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(reach, whole_groups(batches, "gram"))

    def reach(rows: pd.DataFrame) -> pd.DataFrame:
        around = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8).reshape(len(rows), middle + length)
        front, behind = repeated_reach(around, length)
        return pd.DataFrame({"gram": rows["gram"], "around": rows["around"], "front": front, "behind": behind})

    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    reached = contexts.repartition(n, "gram").sortWithinPartitions("gram").mapInPandas(
        compare, "gram long, around long, front long, behind long")
    copied = F.col("copies") > 1
    whole = copied & (F.col("before") + F.col("after") >= length)
    kinds = kinds.join(reached, ["gram", "around"], "left").select(
        "gram", "around", F.when(whole, F.col("before")).otherwise(F.coalesce("front", F.lit(0))).alias("front"),
        F.when(whole, F.col("after")).otherwise(F.coalesce("behind", F.lit(0))).alias("behind")).where("behind > 0")
    return found.join(kinds, ["gram", "around"]).select(
        "doc_id", "at", F.col("front").alias("before"), F.col("behind").alias("after"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, kept, spans) for each document: the bytes left over, and (start, end) of the runs removed.

    Every byte goes that is covered by a string of ``length`` bytes which also starts elsewhere in
    the corpus, in the same document or another one. A null text is empty and loses nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spans = repeated_stretches(docs, length).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct((F.col("at") - F.col("before")).alias("start"),
                                             (F.col("at") + F.col("after")).alias("end")))).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, runs = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                raw, own, at, left = (text or "").encode("utf-8"), [], 0, []
                for s in spans or ():
                    if own and s["start"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], s["end"])
                    else:
                        own.append(dict(s))
                for s in own:
                    left.append(raw[at: s["start"]])
                    at = s["end"]
                kept.append(b"".join([*left, raw[at:]]))
                runs.append(own)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(runs, kind)],
                                             names=["doc_id", "kept", "spans"])

    return docs.join(spans, "doc_id", "left").mapInArrow(
        keep, "doc_id long, kept binary, spans array<struct<start: long, end: long>>")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes takes from each document, and a digest of what stays."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), (F.size("spans") > 0).alias("has_repeats"))

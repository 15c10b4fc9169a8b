"""Remove passages of words that an earlier document holds already, found by difference-cover anchors.

A difference cover is a set of positions modulo a period such that any two places in any two texts
reach covered positions by the same small step. So only windows at covered positions are hashed,
and still any two equal passages have an equal window at the same place within them: their anchor.
Where an anchor occurs in several documents, it is extended: the passages around it are hashed
whole and compared. Both comparisons settle what they can within a stretch of texts and send one
document's places of each key on, so a passage that most documents share floods no task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.llm.byte_arrays import StretchHash, mixed, text_chunks
from sharedvocab.llm.common import durable, narrow, read, salted_join

#: Any two places reach positions 0, 1 or 3 (modulo 7) by the same step of at most 6 words.
PERIOD, COVER = 7, (0, 1, 3)
#: Bytes of text whose passages are compared at once, before anything is shuffled.
STRETCH = 4 << 20
#: Parts of a shuffle partition that are compared one after another.
PARTS = 2

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTORS = np.random.default_rng(13).integers(1, 1 << 63, (2, 4096), dtype=np.uint64) | np.uint64(1)

_BLOCK = "part int, keys binary, checks binary, docs binary, places binary, settled boolean"


def _packed(values: np.ndarray) -> bytes:
    """64-bit values by byte plane: planes of high bytes are nearly constant, and the shuffle compresses them away."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(raw: list[bytes]) -> np.ndarray:
    planes = [np.frombuffer(r, dtype=np.uint8).reshape(8, -1) for r in raw]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).view("<i8").ravel()


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk of texts, and the number of the first word of each text (one entry more than texts)."""
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # where a word may not go on
    edge[offsets] = True
    before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    starts = np.flatnonzero(~space & (edge[:-1] | before))
    ends = np.flatnonzero(~space & (edge[1:] | after)) + 1
    return mixed(StretchHash(data)(starts, ends) + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def _sequence_hash(words: np.ndarray, at: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total += words[at + k] * _FACTORS[which, k]
    return mixed(total).view(np.int64)


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which rows of equal keys are neighbours, and the group of each row in that order; the last key varies fastest."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    for k in keys[:-1]:
        new[1:] |= k[order[1:]] != k[order[:-1]]
    return order, np.cumsum(new)


def _blocks(keys: np.ndarray, checks: np.ndarray, docs: np.ndarray, places: np.ndarray, parts: int, settled: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Entries of a stretch, dealt into parts by key, and a row of (docs, places) that need no comparison any more."""
    own = ((keys.view(np.uint64) >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
    cuts = np.searchsorted(own, np.arange(parts + 1)) if len(own) else np.zeros(parts + 1, np.int64)
    used = np.flatnonzero(np.diff(cuts)).tolist()
    columns = [[_packed(c[cuts[p]: cuts[p + 1]]) for p in used] for c in (keys, checks, docs, places)]
    some = int(settled[1].sum() % parts) if len(settled[1]) else 0
    last = [b"", b"", *map(_packed, settled)]
    return pa.RecordBatch.from_arrays([pa.array([*used, some], pa.int32()), *(pa.array([*c, x], pa.binary()) for c, x in zip(columns, last)),
                                       pa.array([False] * len(used) + [True])], names=["part", "keys", "checks", "docs", "places", "settled"])


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows that come sorted by ``part``, a part at a time."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["part"] != row["part"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _compared(blocks: DataFrame, n: int, answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(doc_id, places) of the entries that ``answer`` picks from each part, and of all settled ones: a row for each document."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for rows in _by_part(batches):
            found += [(_unpacked([r["docs"]]), _unpacked([r["places"]])) for r in rows if r["settled"]]
            if rows := [r for r in rows if not r["settled"]]:
                keys, checks, docs, places = (_unpacked([r[c] for r in rows]) for c in ("keys", "checks", "docs", "places"))
                picked = answer(keys, checks, docs) & (places >= 0)
                found.append((docs[picked], places[picked]))
        docs, places = map(np.concatenate, zip(*found))
        own = (mixed(docs.view(np.uint64)) % np.uint64(n)).astype(np.int64)
        order = np.lexsort((places, docs, own))
        docs, places, cuts = docs[order], places[order], np.searchsorted(own[order], np.arange(n + 1))
        used = np.flatnonzero(np.diff(cuts)).tolist()
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array([_packed(c[cuts[p]: cuts[p + 1]]) for p in used], pa.binary())
                                                                        for c in (docs, places))], names=["part", "docs", "places"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_part(batches):
            docs, places = (_unpacked([r[c] for r in rows]) for c in ("docs", "places"))
            order = np.lexsort((places, docs))
            docs, places = docs[order], places[order]
            new = np.append(True, (docs[1:] != docs[:-1]) | (places[1:] != places[:-1]))
            docs, places = docs[new], places[new]
            cuts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
            lists = pa.ListArray.from_arrays(np.append(cuts, len(docs)).astype(np.int32), places.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(docs[cuts]), lists], names=["doc_id", "places"])

    found = blocks.repartition(n, "part").sortWithinPartitions("part").mapInArrow(compare, "part int, docs binary, places binary")
    return found.repartition(n, "part").sortWithinPartitions("part").mapInArrow(gather, "doc_id long, places array<int>")


def _in_several(keys: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries have a key that another document has too."""
    order, group = _groups(keys, docs)
    docs, picked = docs[order], np.zeros(len(keys), dtype=bool)
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(keys) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(keys)) - 1
    picked[order] = (docs[starts] != docs[ends])[group] if len(keys) else False
    return picked


def _in_earlier(keys: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries have a key that a smaller document has too."""
    order, group = _groups(keys, checks, docs)
    docs, picked = docs[order], np.zeros(len(keys), dtype=bool)
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(keys) else np.zeros(0, np.int64)
    picked[order] = docs > docs[starts][group] if len(keys) else False
    return picked


def _anchors(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """Anchors of all documents that hold ``length`` words, as blocks.

    An anchor that several documents of a stretch hold is settled there and sent on once, without a place.
    """
    size = length - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, after, offsets, data in text_chunks(batch, "text", STRETCH):
                words, begin = word_hashes(offsets, data)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(begin))
                place = np.arange(len(words)) - begin[doc]
                count = np.diff(begin)[doc]
                at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (place + size <= count) & (count >= length))
                keys, own, place = _sequence_hash(words, at, size), ids[first:after][doc[at]], place[at]
                several = _in_several(keys, keys, own)
                once = several.copy()
                once[several] = np.isin(np.arange(several.sum()), np.unique(keys[several], return_index=True)[1])
                sent = ~several | once
                keys, own_, place_ = keys[sent], own[sent], np.where(several, -1, place)[sent]
                order = np.argsort(keys.view(np.uint64), kind="stable")
                yield _blocks(keys[order], keys[:0], own_[order], place_[order], parts, (own[several], place[several]))

    return docs.mapInArrow(run, _BLOCK)


def _passages(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """Passages of ``length`` words around the anchors at ``places`` of each document, as blocks.

    Of a passage that several documents of a stretch hold, the smallest document's places are sent on and the others are settled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(2)
            for first, after, offsets, data in text_chunks(batch, "text", STRETCH):
                words, begin = word_hashes(offsets, data)
                own = lists.slice(first, after - first)
                anchor = own.flatten().to_numpy() + np.repeat(begin[:-1], own.value_lengths().to_numpy())
                near = np.zeros(len(words) + 1, dtype=np.int64)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(begin))
                np.add.at(near, np.maximum(anchor - (PERIOD - 1), begin[doc[anchor]]), 1)
                np.add.at(near, anchor + 1, -1)
                at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (np.arange(len(words)) + length <= begin[doc + 1]))
                keys, checks = (_sequence_hash(words, at, length, which) for which in (0, 1))
                checks &= 0xFFFFFFFF
                owner, place = ids[first:after][doc[at]], at - begin[doc[at]]
                known = _in_earlier(keys, checks, owner)
                order = np.flatnonzero(~known)[np.argsort(keys[~known].view(np.uint64), kind="stable")]
                yield _blocks(keys[order], checks[order], owner[order], place[order], parts, (owner[known], place[known]))

    return docs.mapInArrow(run, _BLOCK)


def repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """(doc_id, places) of the passages of ``length`` words (8 at least) that a document with a smaller id holds too.

    ``places`` are the numbers, from 0, of the words they start with, ascending; documents without any have no row.
    """
    if length <= PERIOD:
        raise ValueError(f"passages need more than {PERIOD} words")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = durable(_compared(_anchors(docs, length, n * PARTS), n, _in_several))
    held = docs.join(narrow(anchors.select("doc_id")), "doc_id", "left_semi").join(anchors, "doc_id").select("doc_id", "text", "places")
    return _compared(_passages(held, length, n * PARTS), n, _in_earlier)


def _later_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, own) of the texts that a smaller ``doc_id`` has as a whole."""
    rows = durable(docs.select("doc_id", "own", F.md5("text").alias("same")))
    firsts = rows.groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return durable(salted_join(rows, firsts.drop("last"), ["same"]).where("doc_id > first").select("doc_id", "own").distinct())


def remove_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each document: ``kept`` are the words left over, joined by single spaces.

    Words are what ASCII white space separates, and compare exactly. Every word goes that lies in a
    passage of ``length`` words which a document with a smaller ``doc_id`` holds too, whether or not
    that one loses it as well. A null text has no words. Rows that repeat a ``doc_id`` take nothing
    from each other, and each loses what any of them would lose at the same place. Rows without a
    ``doc_id`` lose nothing. Other columns are not used.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("own", F.xxhash64("text"))
    # A later copy of a whole text loses all of its passages, so only the first one is compared.
    copies = narrow(_later_copies(docs.where("doc_id is not null")).withColumn("copy", F.lit(True)))
    docs = docs.join(copies, ["doc_id", "own"], "left").drop("own")
    found = durable(repeated_passages(docs.where("doc_id is not null and copy is null"), length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, copy, starts in zip(batch.column("text").to_pylist(), batch.column("copy").to_pylist(), batch.column("places")):
                words = text.encode("utf-8").split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if copy and len(words) >= length:
                    gone[0] = 1
                elif starts.is_valid:
                    at = starts.values.to_numpy()
                    at = at[at + length <= len(words)]
                    gone[at] += 1
                    gone[at + length] -= 1
                stays = np.cumsum(gone)[:-1] == 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], stays, [False]]).astype(np.int8))).tolist()
                kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    ids = narrow(found.select("doc_id"))
    held = docs.join(ids, "doc_id", "left_semi").join(found, "doc_id")
    others = docs.join(ids, "doc_id", "left_anti").withColumn("places", F.lit(None).cast("array<int>"))
    return held.unionByName(others).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 13-word passages of earlier documents takes from each document, and a digest of what stays."""
    return remove_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), (F.col("n_removed") > 0).alias("has_passages"))

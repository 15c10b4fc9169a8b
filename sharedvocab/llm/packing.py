"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized on the executors. What remains of each after full-length
pieces are cut off is an item to pack, and items of one length are alike, so the
packing problem is a table of counts by length: at most ``capacity`` rows, however
large the corpus. The best-fit plan is the incumbent. Bin completion searches for one with fewer
sequences: it completes the longest item left with undominated fillings, repeats each
as often as the counts allow, and turns back once more is wasted than a better plan
can. Spark then deals the sequences out to the pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharedvocab.llm.byte_arrays import text_chunks
from sharedvocab.llm.common import durable, read

_CLASS = np.full(256, 1, dtype=np.uint8)  # letters, and all bytes of non-ASCII letters
_CLASS[33:127] = 3
_CLASS[[*range(48, 58)]] = 2
_CLASS[[*range(65, 91), *range(97, 123)]] = 1
_CLASS[32], _CLASS[10] = 4, 5
#: Second bytes of Latin letters after the first bytes 0xC2 and 0xC3.
_LATIN = np.zeros((2, 256), dtype=bool)
_LATIN[0, [0xAA, 0xB5, 0xBA]] = True
_LATIN[1, 0x80:0xC0] = True
_LATIN[1, [0x97, 0xB7]] = False
_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[[10, *range(32, 39), *range(40, 127), *range(0x80, 0xC0), 0xC2, 0xC3]] = True
#: Steps of one search for a plan with fewer sequences. The problem has no fast exact answer; without one in time, the best plan so far stays.
STEPS = 3_000
#: Pre-tokens that a worker remembers before it starts anew.
_MOST_CACHED = 400_000
#: Bytes of text that a worker tokenizes at once: new pre-tokens of a larger stretch take more memory than the texts.
_CHUNK = 1 << 20


def simple_texts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Which texts have pre-tokens that follow from byte classes alone.

    They hold Latin letters, digits, ASCII punctuation without apostrophes, and single spaces or line feeds.
    """
    odd = ~_PLAIN[data]
    first = np.flatnonzero(data >= 0xC2)
    first = first[first + 1 < len(data)]
    odd[first] |= ~_LATIN[(data[first] == 0xC3).astype(np.int8), data[first + 1]]
    space = _CLASS[data] >= 4
    double = np.flatnonzero(space[1:] & space[:-1]) + 1
    begun = np.zeros(len(data) + 1, dtype=bool)
    begun[offsets] = True
    out = np.ones(len(offsets) - 1, dtype=bool)
    out[np.searchsorted(offsets, np.concatenate([np.flatnonzero(odd), double[~begun[double]]]), side="right") - 1] = False
    return out


class PieceCache:
    """Token ids of pre-tokens, by a byte-level tokenizer file; ids of whole texts on top of it."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        """Start anew with no pieces; the n-th known piece has the ids flat[starts[n]:starts[n + 1]]."""
        self.known: dict[str, int] = {}
        self.flat, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def places(self, pieces: list[str]) -> np.ndarray:
        """Numbers of the pieces, of which new ones are tokenized and remembered."""
        if len(self.known) > _MOST_CACHED:
            self.forget()
        if missing := [p for p in pieces if p not in self.known]:
            self.known.update(zip(missing, range(len(self.known), len(self.known) + len(missing))))
            new = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
            ids = [e.ids for e in new]
            sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), dtype=np.uint32)])
        return np.fromiter(map(self.known.__getitem__, pieces), dtype=np.int64, count=len(pieces))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def chunk_ids(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk, one after another, and how many each text has."""
        raw, n = data.tobytes(), len(offsets) - 1
        bounds = offsets.tolist()
        simple = simple_texts(offsets, data)
        if any(s in raw for s in self.special):
            simple &= np.fromiter((not any(s in raw[a:b] for s in self.special) for a, b in zip(bounds, bounds[1:])), dtype=bool, count=n)
        kind = _CLASS[data]
        starts = np.ones(len(data), dtype=bool)
        starts[1:] = (kind[1:] >= 4) | ((kind[1:] != kind[:-1]) & (kind[:-1] != 4))
        starts[offsets[:-1][offsets[:-1] < len(data)]] = True
        at = np.flatnonzero(starts & np.repeat(simple, np.diff(offsets)))
        text_of = np.searchsorted(offsets, at, side="right") - 1
        ends = np.append(at[1:], len(data))
        ends = np.minimum(ends, offsets[text_of + 1])
        parts = _slices(data, at, ends).dictionary_encode()
        which = self.places(parts.dictionary.to_numpy(zero_copy_only=False).tolist())[parts.indices.to_numpy()]
        sizes = self.starts[which + 1] - self.starts[which]
        ids = _gather(self.flat, self.starts[which], sizes)
        counts = np.bincount(text_of, weights=sizes, minlength=n).astype(np.int64)
        if simple.all():
            return ids, counts
        own = np.split(ids, np.cumsum(counts)[:-1])
        others = np.flatnonzero(~simple)
        for i, e in zip(others.tolist(), self.encode([raw[bounds[i]: bounds[i + 1]].decode("utf-8") for i in others.tolist()])):
            own[i], counts[i] = e, len(e)
        return np.concatenate(own), counts


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Strings at the given places; what lies between them is left out."""
    sizes = ends - starts
    if int(sizes.sum()) != len(data):
        data = _gather(data, starts, sizes)
    offsets = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[start : start + size] for each start, one after another."""
    total = int(sizes.sum())
    return values[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(total)]


@lru_cache(maxsize=2)
def _pieces_of(path: str) -> PieceCache:
    return PieceCache(path)


PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, task, nth) for each piece of each document.

    A document is its token ids and ``end_id``; a null text is empty. One longer than
    ``capacity`` is cut into full pieces, of which the first may be shorter. ``nth`` counts
    the pieces of one length within a task from 0. Rows with repeated ids stay separate.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, task = _pieces_of(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64).tolist()
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, after, offsets, data in text_chunks(batch, "text", _CHUNK):
                ids, counts = cache.chunk_ids(offsets, data)
                out: list[tuple] = []
                at = 0
                for doc_id, n in zip(doc_ids[first:after], counts.tolist()):
                    own = np.concatenate([ids[at: at + n], end])
                    at += n
                    cut = (n + 1) % capacity or capacity
                    begin = 0
                    for piece in range(-(-(n + 1) // capacity)):
                        size = cut if piece == 0 else capacity
                        out.append((doc_id, piece, begin, size, zlib.crc32(own[begin: begin + size]), task, seen[size]))
                        seen[size] += 1
                        begin += size
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


Run = tuple[int, int, int, int, int, int]


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> tuple[int, list[Run]]:
    """Number of sequences and runs when each item, from the longest on, goes where it leaves least space."""
    spaces: dict[int, list[tuple[int, int]]] = {}  # space left: (first sequence, sequences)
    runs, n = [], 0
    for size in sorted(counts, reverse=True):
        done, todo = 0, counts[size]
        for space in sorted(s for s in spaces if s >= size):
            own, each = spaces.pop(space), space // size
            while own and todo:
                first, m = own.pop()
                times = min(m, todo // each) or 1
                used = min(each, todo)
                runs.append((size, done, times * used, first, used, capacity - space))
                spaces.setdefault(space - used * size, []).append((first, times))
                done, todo = done + times * used, todo - times * used
                if times < m:
                    own.append((first + times, m - times))
            if own:
                spaces.setdefault(space, []).extend(own)
            if not todo:
                break
        each = capacity // size
        for times, used in ((todo // each, each), (1, todo % each)):
            if times and used:
                runs.append((size, done, times * used, n, used, 0))
                spaces.setdefault(capacity - used * size, []).append((n, times))
                done, n = done + times * used, n + times
    return n, runs


def fillings(space: int, counts: dict[int, int], most_waste: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated ways to fill ``space`` with items at hand, those that waste least first, of these the longest items first.

    Sums that the shorter items can reach are known for each length, so no branch is entered whose
    waste must exceed what is asked for. A filling is dominated if one item left over could take
    the place of two of its own; None stands for it, as finding it took time too.
    """
    lengths = [k for k in sorted(counts) if k <= space and counts[k]]
    reach, mask = [1], (1 << (space + 1)) - 1
    for k in lengths:
        sums, left, part = reach[-1], min(counts[k], space // k), 1
        while left:
            part = min(part, left)
            sums |= (sums << (k * part)) & mask
            left, part = left - part, part * 2
        reach.append(sums)

    def exact(total: int, i: int, taken: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        if not total:
            yield taken
            return
        for j in range(bisect_right(lengths, total, 0, i), 0, -1):
            k = lengths[j - 1]
            for times in range(min(counts[k], total // k), 0, -1):
                if reach[j - 1] >> (total - k * times) & 1:
                    yield from exact(total - k * times, j - 1, taken + (k,) * times)

    def dominated(taken: tuple[int, ...], waste: int) -> bool:
        free = {k for k in lengths if counts[k] > taken.count(k)}
        own = Counter(taken)
        pairs = {a + b for a in own for b in own if a < b or a == b and own[a] > 1}
        return any(s + w in free for s in pairs for w in range(waste + 1))

    for waste in range(min(most_waste, space) + 1):
        if reach[-1] >> (space - waste) & 1:
            yield from (None if dominated(f, waste) else f for f in exact(space - waste, len(lengths), ()))


def complete_bins(counts: dict[int, int], capacity: int, most: int, steps: int = STEPS) -> tuple[int, list[Run]] | None:
    """A plan of at most ``most`` sequences, if the search finds one within so many ``steps``.

    Each sequence is built around the longest item left, and a filling is repeated while its items
    last. A branch ends when its sequences waste more than ``most`` of them can.
    """
    spare = most * capacity - sum(k * n for k, n in counts.items())
    if spare < 0:
        return None
    counts, done, wasted, n = dict(counts), dict.fromkeys(counts, 0), 0, 0
    path: list[tuple[int, Iterator, tuple | None]] = []

    def options() -> tuple[int, Iterator, None]:
        largest = max(k for k in counts if counts[k])
        others = dict(counts)
        others[largest] -= 1
        return largest, fillings(capacity - largest, others, spare - wasted), None

    path.append(options())
    for _ in range(steps):
        largest, ways, _ = path[-1]
        filling = next(ways, False)
        if filling is None:
            continue
        if filling is False:  # take back the sequences before
            path.pop()
            if not path:
                return None
            largest, ways, (uses, times, waste) = path[-1]
            for k, m in uses.items():
                counts[k] += times * m
            wasted, n = wasted - times * waste, n - times
            path[-1] = largest, ways, None
            continue
        uses = Counter((largest, *filling))
        waste = capacity - largest - sum(filling)
        times = min(counts[k] // m for k, m in uses.items())
        if waste:
            times = min(times, (spare - wasted) // waste)
        for k, m in uses.items():
            counts[k] -= times * m
        wasted, n = wasted + times * waste, n + times
        path[-1] = largest, ways, (uses, times, waste)
        if not any(counts.values()):
            break
        path.append(options())
    else:
        return None
    runs, sequence = [], 0
    for _, _, (uses, times, _) in path:
        offset = 0
        for size, m in uses.items():
            runs.append((size, done[size], times * m, sequence, m, offset))
            done[size] += times * m
            offset += size * m
        sequence += times
    return sequence, runs


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """(length, first item, items, sequence, items in each sequence, offset) of runs of items of one length.

    ``counts`` maps lengths from 1 to ``capacity`` to numbers of items. Items of a length are
    numbered from 0; a run's items fill consecutive sequences from ``sequence`` on. The best-fit
    plan is the incumbent: bin completion looks for one with fewer sequences, down to the least
    number that could hold all tokens, or all items longer than half a sequence.
    """
    counts = {k: n for k, n in counts.items() if n}
    best, runs = best_fit_decreasing(counts, capacity)
    least = max(-(-sum(k * n for k, n in counts.items()) // capacity), sum(n for k, n in counts.items() if 2 * k > capacity))
    while best > least and (found := complete_bins(counts, capacity, best - 1)):
        best, runs = found
    return sorted(runs)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every piece of every document with its place: (..., sequence_id, offset).

    Offsets are gapless from 0 within a sequence. An empty table gives no rows.
    """
    pieces = durable(tokenized_pieces(docs, tokenizer, capacity, end_id))
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    totals = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # capacity rows at most
    runs = plan_sequences(totals, capacity)
    by_length = {k: np.array([r[1:] for r in runs if r[0] == k], dtype=np.int64) for k in totals}
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, nth = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "nth"))
            sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for k in np.unique(size).tolist():
                own, mine = by_length[k], np.flatnonzero(size == k)
                run = own[np.searchsorted(own[:, 0], nth[mine], side="right") - 1]
                row, slot = np.divmod(nth[mine] - run[:, 0], run[:, 3])
                sequence[mine], offset[mine] = run[:, 2] + row, run[:, 4] + slot * k
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], schema=schema)

    numbered = pieces.join(tasks.drop("n"), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("nth"))
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; the tokenizer file lies in the folder TOKENIZER_DIR names."""
    return pack(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

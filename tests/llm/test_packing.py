"""Packing plans against best-fit decreasing and exhaustive search, and token ids against the tokenizer."""

import os
import random
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest

from sharedvocab.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _sequences(counts, capacity):
    """Number of sequences of the plan, which must place each item once and without gaps."""
    places, seen = {}, Counter()
    for size, first, items, sequence, each, offset in packing.plan_sequences(counts, capacity):
        assert first == seen[size] and items % each == 0
        seen[size] += items
        for i in range(items // each):
            places.setdefault(sequence + i, []).append((offset, each * size))
    assert seen == Counter(counts) and sorted(places) == list(range(len(places)))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def _best_fit(items, capacity):
    left = []
    for size in sorted(items, reverse=True):
        fits = [i for i, space in enumerate(left) if space >= size]
        if fits:
            left[min(fits, key=left.__getitem__)] -= size
        else:
            left.append(capacity - size)
    return len(left)


def _fewest(items, capacity):
    @lru_cache(None)
    def least(todo, space):
        if not todo:
            return 0
        ways = [least(todo[:i] + todo[i + 1:], space - k) for i, k in enumerate(todo) if k <= space]
        return min([*ways, 1 + least(todo[1:], capacity - todo[0])])
    return least(tuple(sorted(items, reverse=True)), 0)


@pytest.mark.parametrize("seed", range(30))
def test_never_more_sequences_than_best_fit(seed):
    rng = random.Random(seed)
    items = [rng.randint(1, rng.choice([30, 60, 100])) for _ in range(rng.randint(1, 400))]
    assert _sequences(dict(Counter(items)), 100) <= _best_fit(items, 100)


@pytest.mark.parametrize("seed", range(20))
def test_small_problems_take_the_fewest_sequences(seed):
    rng = random.Random(seed)
    items = [rng.randint(10, 55) for _ in range(9)]
    assert _sequences(dict(Counter(items)), 100) == _fewest(items, 100)


def test_search_improves_on_best_fit():
    items = [510, 459, 357, 357, 357, 306, 255, 255, 204]
    assert _best_fit(items, 1024) == 4 and _sequences(dict(Counter(items)), 1024) == 3
    assert len(packing.plan_sequences({400: 10**9, 300: 5}, 1024)) < 10 and _sequences({400: 10**4, 300: 5}, 1024) == 5002 and packing.plan_sequences({}, 8) == []


def test_ids_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = ["Plain words, 123 (and 4,5)!\nNext  line", "it's we'll I'M", "é à ü ß × ÷ ª µ ¿qué?", "“quoted” — dash", "日本 語", " lead", "trail ", "\n\n", "a\tb",
             "x" * 3000, "end<|endoftext|>of", "A1b2_C3-d4", "€5", None, ""] + ["word joined", "\r\n", "Ünï cödé ÀÖØöøÿ"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "7 as nth", "'x' as length")
    rows = packing.pack(docs, TOKENIZER, 64).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start: r.start + r.length].tobytes()) for r in own]
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0

"""Conversation repair against a shortest-path search over whole conversations. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from sharedvocab.llm.conversation_repair import cheapest_edits, chained, conversation_edits, repaired_turns, transcript_hashes

SCHEMA = "conv_id long, turn long, role string, text string"
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
LEGAL = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}


def _repair(turns):
    """(cost, edits, repaired) of (role, text, fault), by cost, then edits."""
    todo, seen = [(0, "", 0, "", ())], set()
    while todo:
        cost, edits, i, last, out = heapq.heappop(todo)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits, out
        new = NEXT[last]
        heapq.heappush(todo, (cost + 5, edits + "I", i, new[0], (*out, (new, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            more = 5 if fault == "truncated" else 0
            heapq.heappush(todo, (cost + 2, edits + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(todo, (cost + 1 + more, edits + "R", i + 1, new[0], (*out, (new, text))))
                if (last, role[:1]) in LEGAL:
                    heapq.heappush(todo, (cost + more, edits + "K", i + 1, role[0], (*out, (role, text))))


def _expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
        numbers = {t for t, _, _ in own if t is not None}
        seen, turns = set(), []
        for _, role, text in own:
            left = re.sub(r"[\x20\x09-\x0D]+", "", text)
            fault = "blank" if not left else "duplicate" if (role, text) in seen else "" if left[-1] in ".!?" else "truncated"
            seen.add((role, text))
            turns.append((role, text, fault))
        pairs = zip([r[:1] for r, _, _ in turns], [r[:1] for r, _, _ in turns[1:]])
        cost, edits, repaired = _repair(turns)
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                     *[sum(f == fault for _, _, f in turns) for fault in ("blank", "duplicate", "truncated")],
                     sum(p not in (("s", "u"), ("u", "a"), ("a", "u")) for p in pairs), cost, edits,
                     hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest() if repaired else None)
    return out


def _found(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    edits = conversation_edits(turns)
    hashes = {r.conv_id: r.sha256 for r in transcript_hashes(repaired_turns(turns, edits)).collect()}
    return {r.conv_id: (*r[1:], hashes.get(r.conv_id)) for r in edits.collect()}


def _conversation(rng, conv, turns):
    roles = ["system", *["user", "assistant"] * turns][:turns]
    return [(conv, None if rng.random() < 0.03 else i, rng.choice(["user", "tool", None, ""]) if rng.random() < 0.15 else role,
             rng.choice(["", " \n", "Yes.", "Well", None]) if rng.random() < 0.2 else f"Turn {i}.") for i, role in enumerate(roles) if rng.random() > 0.1]


def test_equals_shortest_path(spark):
    rng = random.Random(5)
    rows = [r for conv in range(60) for r in _conversation(rng, conv, rng.randint(1, 12))]
    rows += [r for conv in range(100, 104) for r in _conversation(rng, conv, 250)]  # longer than a segment
    assert _found(spark, rows) == _expected(rows)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, 3, "user", "Same."), (2, 3, "user", "Same."), (2, 9, "user", "Same."), (3, 0, "assistant", "Hello" * 50_000)]
    rows += [(4, 1, "user", "Copied.")] * 100
    assert _found(spark, rows) == _expected(rows)
    assert _found(spark, []) == {}


def test_missing_conversation_and_other_columns(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hi.", "x", 7)], "conv_id long, turn int, role string, text string, edits string, part int")
    edits = conversation_edits(turns)
    assert [(r.conv_id, r.audit) for r in edits.collect()] == [(None, "D")]
    assert repaired_turns(turns, edits).count() == 0


@pytest.mark.parametrize("turns", ["", "u", "ua", "sua", "aoUxsAuu", "xxxx", "sss", "uuaaSoxa"])
def test_segments_chain_to_the_same_edits(turns):
    whole = cheapest_edits(turns)
    for size in (1, 3):
        cuts = [turns[i: i + size] for i in range(0, len(turns), size)]
        tables = [{(a, b): found for a in range(4) for b in range(4) if (found := cheapest_edits(own, a, b))} for own in cuts]
        assert chained(tables) == whole

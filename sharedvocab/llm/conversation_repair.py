"""Repair conversations whose turns are blank, repeated, cut off or out of order, with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and assistant turns by
turns. Iterative-deepening A* finds the edits: a depth-first search tries them in alphabetical order
under a cost bound, skips states that failed with as much to spend, and starts again with the next
larger bound, so the first path that ends well is the cheapest and of equal ones the least. Long
conversations are cut into segments. Each is searched from and to every state, wherever it lies, and
the results are chained.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharedvocab.llm.common import durable

#: What the repaired turns so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or renamed turn takes after each of them.
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of edits; a turn that is cut off costs more unless it is deleted.
KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: Turns that are searched at once.
SEGMENT = 32

# A turn is its role's initial (o: any other role), in upper case if it is cut off, or x if it has to go.
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_LEAST = {"x": DELETE, "o": RENAME} | dict.fromkeys("SUAO", DELETE)


def cheapest_edits(turns: str, entry: int = START, exit: int | None = None) -> tuple[int, str] | None:
    """(cost, edits) that lead from the state ``entry`` to ``exit``, or to a complete conversation; None if nothing does.

    Edits are the initials of delete, insert, keep and rename. A segment that another one follows has
    an ``exit`` and inserts nothing after its last turn.
    """
    if exit == START and entry != START or exit == SYSTEM and not (entry == SYSTEM or entry == START and "s" in turns.lower()):
        return None
    n = len(turns)
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + _LEAST.get(turns[i], KEEP)
    bound = least[0]
    while True:
        tried: dict[tuple[int, int], int] = {}
        path: list[str] = []
        beyond, todo = None, [(0, entry, 0, 0, "")]
        while todo:
            i, state, spent, depth, edit = todo.pop()
            path[depth:] = [edit]
            if i == n and (state in (START, ASSISTANT) if exit is None else state == exit):
                return spent, "".join(path)
            if tried.get((i, state), bound + 1) <= spent:
                continue
            tried[i, state] = spent
            steps = []
            if i < n and (turn := turns[i]) != "x":
                more = CUT_OFF if turn.isupper() else 0
                steps.append((i + 1, FOLLOWS[state], RENAME + more, "R"))
                if (kept := _KEPT.get(turn.lower(), {}).get(state)) is not None:
                    steps.append((i + 1, kept, KEEP + more, "K"))
            if i < n or exit is None:
                steps.append((i, FOLLOWS[state], INSERT, "I"))
            if i < n:
                steps.append((i + 1, state, DELETE, "D"))
            for after, reached, cost, edit in steps:  # the last one is tried first
                total = spent + cost + least[after]
                if total <= bound:
                    todo.append((after, reached, spent + cost, depth + 1, edit))
                elif beyond is None or total < beyond:
                    beyond = total
        if beyond is None:
            return None
        bound = beyond


def chained(segments: list[dict[tuple[int, int], tuple[int, str]]]) -> tuple[int, str]:
    """The cheapest edits of a whole conversation from those of its segments, each by (entry, exit)."""
    rest = [{START: 0, SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: 0}]  # what is missing at the end is inserted
    for own in reversed(segments):
        costs: dict[int, int] = {}
        for (entry, exit), (cost, _) in own.items():
            if exit in rest[-1]:
                costs[entry] = min(costs.get(entry, cost + rest[-1][exit]), cost + rest[-1][exit])
        rest.append(costs)
    rest.reverse()
    state, audit = START, []
    for own, now, then in zip(segments, rest, rest[1:]):
        # Edits of one segment never begin with those of another path through it, so the least may be taken at once.
        edits, state = min((edits, exit) for (entry, exit), (cost, edits) in own.items()
                           if entry == state and exit in then and cost + then[exit] == now[state])
        audit.append(edits)
    return rest[0][START], "".join(audit) + "I" * (rest[-1][state] // INSERT)


def _keyed(turns: DataFrame) -> DataFrame:
    """(conv_id, dated, turn, role, head, digest, text): turns with the columns that order them within a conversation."""
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").isNotNull().alias("dated"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.substring(text, 1, 64).alias("head"), F.md5(text).alias("digest"), text.alias("text"))


_ORDER = ["conv_id", "dated", "turn", "role", "head", "digest"]


def _searched(rows: DataFrame, id_type: str) -> DataFrame:
    """Segments of sorted turns with their edits; ``whole`` ones are a conversation by themselves."""
    schema = (f"conv_id {id_type}, part int, nth int, whole boolean, first string, last string, illegal long, "
              "paths array<struct<entry: int, exit: int, cost: int, edits: string>>")
    names = ["conv_id", "part", "nth", "whole", "first", "last", "illegal", "paths"]
    kind = pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int32()), ("edits", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth, conv, begun = TaskContext.get().partitionId(), 0, None, False
        turns = initials = ""
        cut = True  # a partition's first conversation may have begun in the one before

        def segment(whole: bool) -> tuple:
            nonlocal turns, initials, nth
            own, first = turns[:SEGMENT], initials[:SEGMENT]
            turns, initials, nth = turns[SEGMENT:], initials[SEGMENT:], nth + 1
            pairs = [(START, None)] if whole else [(a, b) for a in range(4) for b in range(4)]
            paths = [{"entry": a, "exit": b, "cost": found[0], "edits": found[1]} for a, b in pairs if (found := cheapest_edits(own, a, b))]
            illegal = sum(p not in ("su", "ua", "au") for p in map("".join, zip(first, first[1:])))
            return part, nth, whole, first[0], first[-1], illegal, paths

        def packed(ids: list, rows: list[tuple], like: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int32(), pa.int32(), pa.bool_(), pa.string(), pa.string(), pa.int64(), kind]
            return pa.RecordBatch.from_arrays([pa.array(ids, like), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

        like = None
        for batch in batches:
            ids, out, like = [], [], batch.schema.field(0).type
            for conv_id, own_turns, own_initials in zip(*(c.to_pylist() for c in batch.columns)):
                if begun and conv_id != conv:
                    while turns:
                        ids.append(conv)
                        out.append(segment(not cut and len(turns) <= SEGMENT))
                        cut = cut or bool(turns)
                    cut = False
                conv, begun = conv_id, True
                turns += own_turns
                initials += own_initials
                while len(turns) > SEGMENT:
                    ids.append(conv)
                    out.append(segment(False))
                    cut = True
            yield packed(ids, out, like)
        ids, out = [], []
        while turns:  # the last conversation may go on in the next partition
            ids.append(conv)
            out.append(segment(False))
        if out:
            yield packed(ids, out, like)

    return rows.mapInArrow(run, schema)


def conversation_edits(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for each conversation of (conv_id, turn, role, text).

    Turns go by ``turn`` (nulls first); those of one number by role, then text. A null role or text is
    empty. A turn counts once: as ``blank`` without any character but white space, else as
    ``duplicate`` of an earlier one with its role and text, else as ``truncated`` if it does not end
    with one of ``.!?``. ``gaps`` are missing turn numbers, ``illegal`` are neighbours that may not follow
    each other. Blank and duplicate turns have to go. ``audit`` has the initials of the cheapest edits, of equal ones the
    alphabetically least. An empty table gives no rows; other columns are not used.

    Texts stay where they are: only a few letters for each turn are sorted and searched.
    """
    keyed = _keyed(turns)
    ends = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    facts = durable(keyed.select(*_ORDER, ends.alias("end")).groupBy(*_ORDER, "end").agg(F.count("*").alias("copies")))
    # Turns that repeat role and text stand in several rows only if their numbers differ.
    same = ["conv_id", "role", "digest"]
    firsts = facts.groupBy(*same).agg(F.min(F.struct("dated", "turn")).alias("at")).select(
        *[F.col(c).alias(f"_{c}") for c in same], F.col("at.dated").alias("_dated"), F.col("at.turn").alias("_turn"))
    met = F.col("conv_id").eqNullSafe(F.col("_conv_id"))
    for c in ("role", "digest", "dated", "turn"):
        met &= F.col(c) == F.col(f"_{c}")
    rows = facts.join(firsts, met, "left").withColumn("new", F.col("_role").isNotNull() & (F.col("end") != ""))
    cut_off = F.col("new") & ~F.col("end").isin(".", "!", "?")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    copies = F.col("copies").cast("int")
    own = F.when(F.col("new"), F.concat(F.when(cut_off, F.upper(initial)).otherwise(initial), F.repeat(F.lit("x"), copies - 1))).otherwise(
        F.repeat(F.lit("x"), copies))
    rows = durable(rows.select(*_ORDER, "copies", "end", "new", cut_off.alias("cut_off"), own.alias("turns"), F.repeat(initial, copies).alias("initials")))

    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, *_ORDER).sortWithinPartitions(*_ORDER).select("conv_id", "turns", "initials")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    found = durable(_searched(ordered, id_type))

    def chain(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["part", "nth"])
        cost, audit = chained([{(p["entry"], p["exit"]): (p["cost"], p["edits"]) for p in paths} for paths in group["paths"]])
        between = zip(group["last"], group["first"].iloc[1:])
        illegal = int(group["illegal"].sum()) + sum(a + b not in ("su", "ua", "au") for a, b in between)
        return pd.DataFrame({"conv_id": group["conv_id"].iloc[:1], "illegal": illegal, "cost": cost, "audit": audit})

    result = f"conv_id {id_type}, illegal long, cost long, audit string"
    edits = found.where("whole").select("conv_id", "illegal", F.col("paths")[0]["cost"].cast("long").alias("cost"), F.col("paths")[0]["edits"].alias("audit"))
    edits = edits.union(found.where("not whole").groupBy("conv_id").applyInPandas(chain, result))
    numbers = F.when(F.col("dated"), F.col("turn"))
    counts = rows.groupBy("conv_id", numbers.alias("number")).agg(
        F.sum(F.when(F.col("end") == "", F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("end") != "", F.col("copies") - F.col("new").cast("long")).otherwise(0)).alias("duplicate"),
        F.sum(F.col("cut_off").cast("long")).alias("truncated")).groupBy(F.col("conv_id").alias("_conv_id")).agg(
        F.coalesce(F.max("number") - F.min("number") + 1 - F.count("number"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    return edits.join(counts, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text) for each turn that the ``edits`` of its conversation keep, rename or insert.

    A row with the edits goes ahead of each conversation's turns, which are edited as they stream by.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    heads = edits.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("body"))
    rows = heads.unionByName(_keyed(turns).withColumn("body", F.lit(1)), allowMissingColumns=True)
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(n, "conv_id").sortWithinPartitions("conv_id", "body", *_ORDER[1:]).select("conv_id", "body", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, place = None, "", 0, START, 0
        for batch in batches:
            out: list[tuple] = []

            def put(edit: str, role: str, text: str) -> None:
                nonlocal place
                out.append((conv, place, edit, role, text))
                place += 1

            def inserted() -> None:
                nonlocal at, state
                while audit[at: at + 1] == "I":
                    state, at = FOLLOWS[state], at + 1
                    put("I", ROLES[state], "")

            for conv_id, body, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not body:
                    conv, audit, at, state, place = conv_id, text, 0, START, 0
                    inserted()
                    continue
                edit = audit[at]
                at += 1
                if edit == "R":
                    state = FOLLOWS[state]
                    put(edit, ROLES[state], text)
                elif edit == "K":
                    state = _KEPT[role[0]][state]
                    put(edit, role, text)
                inserted()
            columns = list(zip(*out)) or [()] * 5
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "place", "edit", "role", "text"])

    return ordered.mapInArrow(run, f"conv_id {id_type}, place long, edit string, role string, text string")


def transcript_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines; turns are hashed as they stream by, however many there are."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    n = int(repaired.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = repaired.repartition(n, "conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "place", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, like = None, None, None
        for batch in batches:
            ids, hashes, like = [], [], batch.schema.field(0).type
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if state is not None:
                        ids.append(conv)
                        hashes.append(state.hexdigest())
                    conv, state = conv_id, sha256()
                state.update(f"{'' if place == 0 else chr(10)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, like), pa.array(hashes, pa.string())], names=["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], like), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    return ordered.mapInArrow(run, f"conv_id {id_type}, sha256 string")

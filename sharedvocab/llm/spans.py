"""Find, list and replace the matches of patterns in texts with column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharedvocab.llm.common import let

ONE_SPAN = "struct<kind:string,start:int,end:int,value:string>"
SPAN = f"array<{ONE_SPAN}>"
#: Matches that are gathered in one array before it joins the others: appending copies an array.
BLOCK = 256


def running(items: Column, state: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """Results of ``step(held, item)`` for each item in order, in time linear in their number.

    ``held`` and what ``step`` returns are structs of a ``state`` and the results ``found`` so far, an array of type ``kind``.
    """
    empty = F.array().cast(f"array<{kind}>")

    def blocks(items: Column) -> Column:
        def add_block(held: Column, i: Column) -> Column:
            first = F.struct(held["state"].alias("state"), empty.alias("found"))
            return F.aggregate(F.slice(items, i * BLOCK + 1, F.lit(BLOCK)), first, step, lambda own: F.struct(
                own["state"].alias("state"), F.concat(held["found"], F.array(own["found"])).alias("found")))

        start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("found"))
        return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")), start, add_block)["found"])

    return let(items, blocks)


def find(text: Column, pattern: str, kind: str, only_if: Column) -> Column:
    """Leftmost non-overlapping matches in order; ``only_if`` is a cheap test that every text with a match passes.

    Starts and ends count code points, the end exclusive.
    """
    def add(held: Column, pair: Column) -> Column:
        begin = held["state"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["hit"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("state"), F.concat(held["found"], F.array(span)).alias("found"))

    def place(gaps: Column) -> Column:
        hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        pairs = F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
        return running(pairs, F.lit(0), add, ONE_SPAN)

    return F.when(only_if, let(F.split(text, pattern, -1), place)).otherwise(F.array().cast(SPAN))


def of_kind(spans: Column, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def known_kinds(spans: Column, known: Column) -> Column:
    """For each of the spans, which ascend and do not overlap, the kind of a known span that shares a character with it, or null."""
    def event(at: Column, rank: int, other: Column, kind: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(rank).alias("rank"), other.alias("other"), kind.alias("kind"))

    def add(held: Column, e: Column) -> Column:
        # A span comes after all known ones that begin before its end; it meets one if the farthest of these ends behind its start.
        furthest = F.when(e["other"] > held["state"]["reach"], F.struct(e["other"].alias("reach"), e["kind"].alias("kind"))).otherwise(held["state"])
        own = F.when(held["state"]["reach"] > e["other"], held["state"]["kind"])
        return F.when(e["rank"] == 1, F.struct(furthest.alias("state"), held["found"].alias("found"))).otherwise(
            F.struct(held["state"].alias("state"), F.concat(held["found"], F.array(own)).alias("found")))

    events = F.array_sort(F.concat(F.transform(spans, lambda s: event(s["end"], 0, s["start"], F.lit(""))),
                                   F.transform(known, lambda k: event(k["start"], 1, k["end"], k["kind"]))))
    none = F.struct(F.lit(0).alias("reach"), F.lit(None).cast("string").alias("kind"))
    return F.when(F.size(known) > 0, running(events, none, add, "string")).otherwise(F.transform(spans, lambda s: F.lit(None).cast("string")))


def replaced(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], (-s["end"]).alias("rev"), s["end"], s["kind"])))

    def add(held: Column, s: Column) -> Column:
        cut = F.struct(held["state"].alias("after"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
        return F.when(s["start"] >= held["state"], F.struct(s["end"].alias("state"), F.concat(held["found"], F.array(cut)).alias("found"))).otherwise(held)

    def block(cuts: Column) -> Column:
        """The text from the end of the cut before these to the end of the last: taken out once, since finding a place reads all before it."""
        first = cuts[0]["after"]
        part = F.substring(text, first + 1, F.element_at(cuts, -1)["end"] - first)
        return let(part, lambda part: F.array_join(F.transform(cuts, lambda c: F.concat(
            F.substring(part, c["after"] - first + 1, c["start"] - c["after"]), F.lit("<"), F.upper(c["kind"]), F.lit(">"))), ""))

    def whole(cuts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(cuts), F.lit(BLOCK))
        rest = F.substring(text, F.element_at(cuts, -1)["end"] + 1, F.char_length(text))
        return F.concat(F.array_join(F.transform(starts, lambda i: let(F.slice(cuts, i, F.lit(BLOCK)), block)), ""), rest)

    return F.when(F.size(spans) > 0, let(running(ordered, F.lit(0), add, "struct<after:int,start:int,end:int,kind:string>"), whole)).otherwise(text)

"""Unordered pairs of labels, built with array functions instead of joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharedvocab.functions.text import utf16_key


def later(items: Column, label: Column) -> Column:
    """The labels of an array that come after ``label`` by UTF-16 code units."""
    return F.filter(items, lambda other: utf16_key(label) < utf16_key(other))


def ordered_pairs(items: Column) -> Column:
    """Array of structs ``(a, b)``, a before b: the k(k-1)/2 pairs of k distinct labels."""
    return F.flatten(F.transform(items, lambda a: F.transform(
        later(items, a), lambda b: F.struct(a.alias("a"), b.alias("b")))))

"""Tokenizers, stopword entries, byte-order marks and the tie-break order."""

import time

import pytest
from pyspark.sql import functions as F

from sharedvocab.functions.text import split_lines, split_tokens, stopword_entry, strip_bom, utf16_key, whitespace_tokens

TOKEN_CASES = [
    ("a b", ["a", "b"], ["a", "b"]),
    ("", [], [""]),
    ("   ", [], []),
    (" a", ["a"], ["", "a"]),
    ("a  ", ["a"], ["a"]),
    ("a\t\fb", ["a", "b"], ["a", "b"]),
    ("a\xa0b", ["a\xa0b"], ["a", "b"]),
    ("a\x0bb", ["a\x0bb"], ["a", "b"]),
    ("\xa0", ["\xa0"], []),
    ("a　b", ["a　b"], ["a　b"]),
    ("A a, a", ["A", "a,", "a"], ["A", "a,", "a"]),
    ("a  ", ["a", " "], ["a", " "]),
    ("\t x \x0b", ["x", "\x0b"], ["", "x"]),
    ("x\r\ny", ["x", "y"], ["x", "y"]),
]


@pytest.mark.parametrize("line,a_tokens,b_tokens", TOKEN_CASES)
def test_tokenizers(spark, line, a_tokens, b_tokens):
    row = spark.createDataFrame([(line,)], "line string").select(
        whitespace_tokens("line").alias("a"), split_tokens("line").alias("b")).first()
    assert row.a == a_tokens
    assert row.b == b_tokens


def test_null_line_gives_null_arrays(spark):
    row = spark.createDataFrame([(None,)], "line string").select(
        whitespace_tokens("line").alias("a"), split_tokens("line").alias("b")).first()
    assert row.a is None and row.b is None


def test_strip_bom_removes_one_leading_mark_only(spark):
    rows = spark.createDataFrame([("﻿x",), ("﻿﻿x",), ("x﻿",), (None,)], "line string").select(
        strip_bom("line").alias("l")).collect()
    assert [r.l for r in rows] == ["x", "﻿x", "x﻿", None]


def test_stopword_entry_is_first_tab_field_untrimmed(spark):
    lines = ["the", "of\t12\tx", "and ", "", "\tfoo", "\t"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(stopword_entry("line").alias("w")).collect()
    assert [r.w for r in rows] == ["the", "of", "and ", "", "", ""]


def test_split_lines_at_crlf_cr_lf(spark):
    row = spark.createDataFrame([("a\r\nb\rc\nd",)], "t string").select(split_lines("t").alias("l")).first()
    assert row.l == ["a", "b", "c", "d"]


def test_tie_order_is_utf16_code_units(spark):
    words = ["\U0001F600", "～", "é", "a", "Z", "9", "10"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    ordered = [r.word for r in df.orderBy(utf16_key("word")).collect()]
    assert ordered == ["10", "9", "Z", "a", "é", "\U0001F600", "～"]
    assert ordered == sorted(words, key=lambda w: w.encode("utf-16-be"))


def test_utf16_key_null_is_null(spark):
    assert spark.createDataFrame([(None,)], "word string").select(utf16_key("word").alias("k")).first().k is None
    assert spark.range(1).select(F.lit(1)).count() == 1


def test_long_separator_run_is_read_once(spark):
    line = "a" + " " * 40_000 + "b"
    start = time.monotonic()
    row = spark.createDataFrame([(line,)], "line string").select(split_tokens("line").alias("t")).first()
    assert row.t == ["a", "b"]
    assert time.monotonic() - start < 10

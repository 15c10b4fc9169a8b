"""Text expressions, all JVM-side so they stay inside whole-stage code generation.

Two tokenizers are supported because the two ranking variants split lines
differently:

* whitespace tokens ("A-tokens"): maximal runs of characters other than space,
  tab, LF, CR and form feed. Vertical tab, U+00A0 and U+3000 are ordinary
  characters, and no token is ever empty.
* split tokens ("B-tokens"): a one-argument regular-expression split at runs of
  white space and U+00A0. An empty line gives one empty token, a line that
  opens with a separator run gives a leading empty token, trailing runs give
  nothing and a line made only of separators gives no token at all.

Words are compared exactly (no case folding, punctuation stripping or Unicode
normalisation). Ties in a ranking are broken by the word's UTF-16 code units,
which differs from Spark's code-point order only when a character above U+FFFF
meets one in U+E000..U+FFFF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of whitespace tokens: space, tab, LF, CR and form feed.
WHITESPACE_SEPARATORS = r"[ \t\n\r\f]+"
# Separators of split tokens: Java's \s (space, tab, LF, VT, FF, CR) plus U+00A0.
SPLIT_SEPARATORS = r"[\s\xA0]+"
# Line terminators inside a multi-line text cell: CRLF, CR or LF.
LINE_BREAKS = r"\r\n|\r|\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(line: str | Column) -> Column:
    """Drop one leading U+FEFF byte-order mark; null stays null."""
    return F.regexp_replace(_col(line), r"\A\x{FEFF}", "")


def whitespace_tokens(line: str | Column) -> Column:
    """Array of whitespace tokens of a line; null for a null line."""
    return F.array_remove(F.split(_col(line), WHITESPACE_SEPARATORS, -1), "")


def split_tokens(line: str | Column) -> Column:
    """Array of split tokens of a line, following a one-argument regex split.

    Splitting with limit -1 keeps every empty piece, so the trailing run is
    removed first (with ``\\z``, the true end of input, tried only where a run starts) and the two special
    cases are handled explicitly.
    """
    c = _col(line)
    trimmed = F.regexp_replace(c, r"(?<![\s\xA0])" + SPLIT_SEPARATORS + r"\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SPLIT_SEPARATORS, -1))
    )


def split_lines(text: str | Column) -> Column:
    """Array of the lines of a multi-line text cell, split at CRLF, CR or LF."""
    return F.split(_col(text), LINE_BREAKS, -1)


def stopword_entry(line: str | Column) -> Column:
    """The stopword a list line names: its text before the first tab, untrimmed."""
    return F.substring_index(_col(line), "\t", 1)


def utf16_key(word: str | Column) -> Column:
    """Binary sort key whose byte order equals UTF-16 code-unit order."""
    return F.encode(_col(word), "UTF-16BE")


def rank_order(count_col: str = "cnt", word_col: str = "word") -> list[Column]:
    """The ranking order: count descending, then word by UTF-16 code units."""
    return [F.col(count_col).desc(), utf16_key(word_col).asc()]


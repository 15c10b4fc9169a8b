"""Lines to tokens: one row per token, optionally with its 1-based position in the line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharedvocab.functions.text import split_tokens, whitespace_tokens

TOKENIZERS = {"whitespace": whitespace_tokens, "split": split_tokens}


def token_array(tokenizer: str, line: str | Column = "line") -> Column:
    """Array of tokens of a line for a tokenizer name ('whitespace' or 'split')."""
    try:
        return TOKENIZERS[tokenizer](line)
    except KeyError:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; use one of {sorted(TOKENIZERS)}") from None


def tokenize(
    df: DataFrame,
    tokenizer: str = "whitespace",
    line_col: str = "line",
    keep: list[str] | None = None,
    with_pos: bool = False,
) -> DataFrame:
    """Explode a line column into ``word`` rows, keeping the ``keep`` columns.

    With ``with_pos`` a ``pos`` column (INT, 1-based) numbers the tokens of
    each line. Null lines give no rows.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c != line_col]
    tokens = token_array(tokenizer, line_col)
    if with_pos:
        return df.select(*keep, F.posexplode(tokens).alias("pos", "word")).select(
            *keep, (F.col("pos") + 1).cast("int").alias("pos"), "word"
        )
    return df.select(*keep, F.explode(tokens).alias("word"))


def tokenize_whitespace(df: DataFrame, line_col: str = "line", keep=None, with_pos: bool = True) -> DataFrame:
    """Whitespace tokens (first variant): never empty."""
    return tokenize(df, "whitespace", line_col, keep, with_pos)


def tokenize_split(df: DataFrame, line_col: str = "line", keep=None, with_pos: bool = True) -> DataFrame:
    """Split tokens (second variant): may include the empty word."""
    return tokenize(df, "split", line_col, keep, with_pos)


def token_count(tokenizer: str, line: str | Column = "line") -> Column:
    """Number of tokens of a line; 0 for a null line (whatever ``size`` returns for null)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(token_array(tokenizer, c))).cast("long")

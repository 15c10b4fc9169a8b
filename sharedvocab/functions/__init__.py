"""Column expressions shared by every operator: tokenizers, text cleanup and sort keys."""

from sharedvocab.functions.text import (
    rank_order,
    split_lines,
    stopword_entry,
    strip_bom,
    utf16_key,
    whitespace_tokens,
    split_tokens,
)

__all__ = [
    "rank_order",
    "split_lines",
    "stopword_entry",
    "strip_bom",
    "utf16_key",
    "whitespace_tokens",
    "split_tokens",
]

"""A document table (doc_id, text) read as two corpora of lines.

Even ``doc_id`` values form the left corpus and odd ones the right; each text
is split into lines at CRLF, CR or LF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharedvocab.functions.text import split_lines
from sharedvocab.operators.partitioning import spread


def document_side_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(side, doc_id, line): side 1 for even ids, 2 for odd; null text gives nothing."""
    docs = spread(documents.select(id_col, text_col).where(F.col(text_col).isNotNull()))
    return docs.select(
        F.when(F.col(id_col) % 2 == 0, F.lit(1)).otherwise(F.lit(2)).alias("side"),
        F.col(id_col),
        F.explode(split_lines(text_col)).alias("line"),
    )

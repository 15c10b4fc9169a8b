"""Assign lines to the left or right side by an exact label of their file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharedvocab.operators.broadcast import broadcast_if_bounded
from sharedvocab.sources.tables import file_sides, unique_lines


def route_corpus(
    lines: DataFrame,
    files: DataFrame,
    left: str,
    right: str,
    label_col: str = "file_name",
) -> DataFrame:
    """(side, line_id, line) for lines of files labelled exactly ``left`` (1) or ``right`` (2).

    Labels compare as stored (no trimming, case folding or percent-decoding).
    Lines of other files, and of file ids missing from the listing, are dropped;
    the text is passed on unchanged.
    """
    sides = broadcast_if_bounded(file_sides(files, label_col, left, right))
    tagged = lines.join(sides, "file_id").select("side", "line_id", "line")
    return unique_lines(tagged, ["side", "line_id", "line"])


def route_by_label(tagged: DataFrame, left: str, right: str, label_col: str = "file_name") -> DataFrame:
    """(side, line) for rows whose label is exactly ``left`` (1) or ``right`` (2); others dropped.

    Works on lines already tagged with a label, such as the base file names
    of a scanned folder. A row gets both sides when ``left == right``.
    """
    label = F.col(label_col)
    sides = F.array_compact(F.array(F.when(label == left, F.lit(1)), F.when(label == right, F.lit(2))))
    return tagged.where(label.isin(left, right)).select(F.explode(sides).alias("side"), "line")

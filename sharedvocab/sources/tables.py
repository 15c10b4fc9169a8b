"""Line tables as delivered: a file listing plus one row per line of each file.

Lines may be delivered more than once; repeated rows of one ``line_id`` are
exact copies, so each line is kept once. Lines are tagged with their corpus or
side by a broadcast join with the (size-checked) file listing *before* the
de-duplication shuffle, so only the wanted corpora move, and null lines are
dropped first where they carry no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.functions.text import strip_bom
from sharedvocab.operators.broadcast import broadcast_if_bounded

LINE_COLUMNS = ["line_id", "file_id", "line_no", "line", "landed_at"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unique_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``line_id``.

    Repeated deliveries of a line are exact copies, so removing duplicate rows
    of the selected columns (which include ``line_id``) keeps each line once.
    That is a hash aggregation on the row itself, which needs neither a sort
    nor a per-column ``first()`` buffer, and its shuffle is free of skew since
    line ids are unique.
    """
    cols = columns or LINE_COLUMNS
    if "line_id" not in cols:
        cols = ["line_id", *cols]
    return lines.select(*cols).distinct()


def file_sides(files: DataFrame, label_col: str, left: str, right: str) -> DataFrame:
    """(file_id, side) for files whose label is exactly ``left`` (1) or ``right`` (2).

    A file gets both sides when ``left == right``.
    """
    label = F.col(label_col)
    return (
        files.where(label.isin(left, right))
        .select(
            "file_id",
            F.explode(
                F.array_compact(
                    F.array(F.when(label == left, F.lit(1)), F.when(label == right, F.lit(2)))
                )
            ).alias("side"),
        )
    )


def side_lines(
    lines: DataFrame,
    files: DataFrame,
    left: str,
    right: str,
    label_col: str = "corpus",
    keep_null: bool = False,
    with_file: bool = False,
) -> DataFrame:
    """(side, line_id, line) for the lines of two corpora, once per line; with ``file_id`` if asked.

    Side 1 is the files labelled ``left``, side 2 those labelled ``right``;
    labels compare exactly. One leading U+FEFF is dropped from each line and
    null lines are dropped unless ``keep_null``.
    """
    sides = broadcast_if_bounded(file_sides(files, label_col, left, right))
    return _once(lines.join(sides, "file_id"), "side", keep_null, with_file)


def corpus_lines(
    lines: DataFrame,
    files: DataFrame,
    corpora: list[str] | None = None,
    keep_null: bool = False,
) -> DataFrame:
    """(corpus, line_id, line) for lines of files with a non-null corpus label.

    ``corpora`` restricts the labels (compared exactly). Lines of unlisted files
    are dropped; each line is kept once and loses one leading U+FEFF.
    """
    listed = files.where(F.col("corpus").isNotNull())
    if corpora is not None:
        listed = listed.where(F.col("corpus").isin(list(corpora)))
    labels = broadcast_if_bounded(listed.select("file_id", "corpus"))
    return _once(lines.join(labels, "file_id"), "corpus", keep_null, with_file=False)


def _once(tagged: DataFrame, label: str, keep_null: bool, with_file: bool) -> DataFrame:
    """Each line once per label, without its leading byte-order mark.

    Rows are compared without ``file_id``, or dealt out by line first: otherwise the
    comparison would reuse the partitioning of a join on ``file_id``, and all lines of
    a large file would stay in one task.
    """
    columns = [label, "line_id", *(["file_id"] if with_file else []), "line"]
    if not keep_null:
        tagged = tagged.where(F.col("line").isNotNull())
    tagged = tagged.select(*columns)
    once = unique_lines(tagged.repartition("line_id") if with_file else tagged, columns)
    return once.withColumn("line", strip_bom("line"))


def all_lines(lines: DataFrame, keep_null: bool = False) -> DataFrame:
    """(line_id, file_id, line) for every line once, with one leading U+FEFF dropped."""
    picked = lines if keep_null else lines.where(F.col("line").isNotNull())
    return unique_lines(picked, ["line_id", "file_id", "line"]).select(
        "line_id", "file_id", strip_bom("line").alias("line"))

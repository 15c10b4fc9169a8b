"""Command-line job: two corpus folders and a stopword file in, one ranked text file out.

    python -m sharedvocab.job [--variant total|left] [--top-n N] LEFT RIGHT STOPWORDS OUTPUT

LEFT and RIGHT are files or folders (read recursively; ``.gz`` files are
decompressed). STOPWORDS is a file (or folder) with one stopword per line,
anything after a tab ignored. OUTPUT must not exist; the job fails before any
work if it does. With ``--variant total`` (default) the job writes
``count<TAB>word`` lines of the words found on both sides, scored by left
plus right occurrences; with ``--variant left`` it writes ``word<TAB>count``
lines of left words also found on the right, scored by left occurrences.
``--top-n`` (default 20) limits the rows; zero or below writes every shared
word. The ranking is one part file, or with ``--several-files`` or without a limit
several, whose name order is rank order. The exit status is 0 on
success and 1 on failure.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.operators.partitioning import spread
from sharedvocab.plans.shared_words import VARIANT_TOKENIZER, kept_side_tokens, shared_words
from sharedvocab.session import build_session, path_exists
from sharedvocab.sinks.text_sink import COUNT_WORD, WORD_COUNT, write_ranked_text
from sharedvocab.sources.stopwords import read_stopword_file
from sharedvocab.sources.text_files import scan_text_lines


def compare_folders(spark: SparkSession, left: str, right: str, stopwords: str,
                    variant: str = "total", n: int = 20) -> DataFrame:
    """(rnk, word, cnt) for the shared words of two folders of text files."""
    sides = scan_text_lines(spark, left).select(F.lit(1).alias("side"), "line").unionByName(
        scan_text_lines(spark, right).select(F.lit(2).alias("side"), "line"))
    # gzip files cannot be split, so a few large ones would leave most cores idle while tokenizing.
    sides = spread(sides)
    kept = kept_side_tokens(sides, read_stopword_file(spark, stopwords), VARIANT_TOKENIZER[variant])
    return shared_words(kept, variant, n)


def run(spark: SparkSession, left: str, right: str, stopwords: str, output: str,
        variant: str = "total", n: int = 20, several_files: bool = False) -> None:
    """Compare two folders and write the ranked result to a new folder."""
    if variant not in VARIANT_TOKENIZER:
        raise ValueError(f"unknown variant {variant!r}; use 'total' or 'left'")
    if path_exists(spark, output):
        raise FileExistsError(f"output folder already exists: {output}")
    ranked = compare_folders(spark, left, right, stopwords, variant, n)
    fields = COUNT_WORD if variant == "total" else WORD_COUNT
    write_ranked_text(ranked, output, fields, single_file=n > 0 and not several_files)


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="sharedvocab.job", description=__doc__.splitlines()[0])
    parser.add_argument("left")
    parser.add_argument("right")
    parser.add_argument("stopwords")
    parser.add_argument("output")
    parser.add_argument("--variant", default="total", choices=sorted(VARIANT_TOKENIZER))
    parser.add_argument("--top-n", type=int, default=20)
    parser.add_argument("--several-files", action="store_true", help="write a long ranking in parallel")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job; returns the exit status (0 success, 1 failure)."""
    try:
        args = parse_args(sys.argv[1:] if argv is None else argv)
    except SystemExit as stop:
        return 1 if stop.code else 0
    try:
        session = spark or build_session("sharedvocab-job")
        run(session, args.left, args.right, args.stopwords, args.output, args.variant, args.top_n, args.several_files)
    except Exception as exc:
        print(f"sharedvocab.job failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

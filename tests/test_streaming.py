"""Streaming jobs: restart after a stop, repeated deliveries, equality with the batch queries."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from sharedvocab.plans import shared_words as sw
from sharedvocab.sources.stopwords import stopword_list
from sharedvocab.sources.tables import read_table
from sharedvocab.streaming import ingest, live_ranking, word_counts
from sharedvocab.streaming.common import line_stream, run_available


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def landed_files(spark, odd_dir, tmp_path_factory):
    """The odd lines split into six Parquet files; the last repeats rows of the first."""
    root = tmp_path_factory.mktemp("landed")
    lines = read_table(spark, odd_dir, "corpus_lines")
    lines.repartition(5, "line_id").write.parquet(str(root / "parts"))
    parts = sorted(p for p in os.listdir(root / "parts") if p.endswith(".parquet"))
    shutil.copy(root / "parts" / parts[0], root / "parts" / "zz-redelivered.parquet")
    return [str(root / "parts" / p) for p in parts + ["zz-redelivered.parquet"]]


def _land(files, target):
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(target, os.path.basename(f)))


def _run_in_two_parts(tmp_path, files, start):
    source = str(tmp_path / "source")
    _land(files[:3], source)
    run_available(start(source))
    _land(files[3:], source)
    run_available(start(source))


def test_live_ranking_survives_restart(spark, odd_dir, landed_files, tmp_path):
    files_tbl = read_table(spark, odd_dir, "corpus_files")
    stop = stopword_list(read_table(spark, odd_dir, "stopword_lines"), "default")
    for variant in ("total", "left"):
        results, checkpoint = str(tmp_path / f"res-{variant}"), str(tmp_path / f"ck-{variant}")

        def start(source):
            return live_ranking.start_live_ranking(line_stream(spark, source, max_files_per_trigger=1),
                                                   files_tbl, stop, results, checkpoint, variant=variant)

        _run_in_two_parts(tmp_path / variant, landed_files, start)
        got = [tuple(r) for r in live_ranking.published_ranking(spark, results).orderBy("rnk").collect()]
        batch = sw.shared_words_total if variant == "total" else sw.shared_words_left
        assert got == [tuple(r) for r in batch(spark, odd_dir).orderBy("rnk").collect()]
        epochs = spark.read.parquet(results).select("epoch").distinct().count()
        assert epochs >= 2


def test_ingest_writes_each_line_once(spark, odd_dir, landed_files, tmp_path):
    files_tbl = read_table(spark, odd_dir, "corpus_files")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "ck")

    def start(source):
        return ingest.start_ingest(line_stream(spark, source, max_files_per_trigger=2), files_tbl, table, checkpoint)

    _run_in_two_parts(tmp_path, landed_files, start)
    got = ingest.read_clean_lines(spark, table)
    assert got.count() == got.select("line_id").distinct().count()
    listed = read_table(spark, odd_dir, "corpus_lines").join(files_tbl.select("file_id"), "file_id", "left_semi")
    assert got.count() == listed.select("line_id").distinct().count()
    assert got.where(F.col("line").startswith("﻿")).count() == 0
    assert os.path.isdir(os.path.join(table, "corpus=alpha"))


def test_upserted_counts_equal_batch_counts(spark, odd_dir, landed_files, tmp_path):
    files_tbl = read_table(spark, odd_dir, "corpus_files")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "ck")

    def start(source):
        return word_counts.start_upserts(line_stream(spark, source, max_files_per_trigger=1), files_tbl,
                                         table, checkpoint)

    _run_in_two_parts(tmp_path, landed_files, start)
    got = {tuple(r) for r in word_counts.read_word_counts(spark, table).collect()}
    batch = {tuple(r) for r in word_counts.corpus_word_counts_upsert(spark, odd_dir).collect()}
    assert got == batch
    compacted = str(tmp_path / "compacted")
    word_counts.compact(spark, table, compacted)
    assert {tuple(r) for r in word_counts.read_word_counts(spark, compacted).collect()} == batch


def test_ingest_keeps_odd_corpus_labels(spark, tmp_path):
    # Labels and lines are made up for the test.
    files_tbl = spark.createDataFrame(
        [(1, "beta ", "a.txt"), (2, "2026", "b.txt"), (3, None, "c.txt"), (4, "a/b=c%d", "d.txt")],
        "file_id long, corpus string, file_name string")
    rows = [(10, 1, 1, "﻿x y", None), (11, 2, 1, "z", None), (12, 3, 1, None, None), (13, 4, 1, "w", None),
            (10, 1, 1, "﻿x y", None), (14, 5, 1, "unlisted", None)]
    source = tmp_path / "src"
    spark.createDataFrame(rows, "line_id long, file_id long, line_no long, line string, landed_at timestamp") \
        .write.parquet(str(source))
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "ck")
    run_available(ingest.start_ingest(line_stream(spark, str(source)), files_tbl, table, checkpoint))
    got = sorted((r.line_id, r.corpus, r.line) for r in ingest.read_clean_lines(spark, table).collect())
    assert got == [(10, "beta ", "x y"), (11, "2026", "z"), (12, None, None), (13, "a/b=c%d", "w")]


def _drop_last_commit(checkpoint):
    """Remove the newest batch commit, as a stop between writing a batch and committing it leaves things."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(last)


def test_replayed_batch_changes_nothing(spark, odd_dir, landed_files, tmp_path):
    files_tbl = read_table(spark, odd_dir, "corpus_files")
    stop = stopword_list(read_table(spark, odd_dir, "stopword_lines"), "default")
    source = str(tmp_path / "source")
    _land(landed_files, source)
    results, ck_rank = str(tmp_path / "results"), str(tmp_path / "ck-rank")
    table, ck_counts = str(tmp_path / "table"), str(tmp_path / "ck-counts")

    def start_rank():
        return live_ranking.start_live_ranking(line_stream(spark, source, max_files_per_trigger=2),
                                               files_tbl, stop, results, ck_rank)

    def start_counts():
        return word_counts.start_upserts(line_stream(spark, source, max_files_per_trigger=2), files_tbl,
                                         table, ck_counts)

    run_available(start_rank())
    run_available(start_counts())
    ranking = [tuple(r) for r in live_ranking.published_ranking(spark, results).orderBy("rnk").collect()]
    counts = {tuple(r) for r in word_counts.read_word_counts(spark, table).collect()}
    replayed = _drop_last_commit(ck_rank)
    _drop_last_commit(ck_counts)
    run_available(start_rank())
    run_available(start_counts())
    assert [tuple(r) for r in live_ranking.published_ranking(spark, results).orderBy("rnk").collect()] == ranking
    assert {tuple(r) for r in word_counts.read_word_counts(spark, table).collect()} == counts
    assert spark.read.parquet(results).agg(F.max("epoch")).first()[0] == replayed


def test_ingest_command_runs_once_and_resumes(spark, odd_dir, landed_files, tmp_path):
    source = str(tmp_path / "source")
    _land(landed_files[:2], source)
    listing = os.path.join(odd_dir, "corpus_files.parquet")
    args = [source, listing, str(tmp_path / "table"), str(tmp_path / "ck"), "--once"]
    assert ingest.main(args, spark=spark) == 0
    first = ingest.read_clean_lines(spark, str(tmp_path / "table")).count()
    _land(landed_files[2:], source)
    assert ingest.main(args, spark=spark) == 0
    got = ingest.read_clean_lines(spark, str(tmp_path / "table"))
    assert got.count() > first
    assert got.count() == got.select("line_id").distinct().count()
    assert ingest.main(["too", "few"], spark=spark) == 1


def test_live_ranking_command_once(spark, odd_dir, landed_files, tmp_path):
    source = str(tmp_path / "source")
    _land(landed_files, source)
    results = str(tmp_path / "results")
    args = [source, os.path.join(odd_dir, "corpus_files.parquet"), os.path.join(odd_dir, "stopword_lines.parquet"),
            results, str(tmp_path / "ck"), "--variant", "left", "--once"]
    assert live_ranking.main(args, spark=spark) == 0
    got = [tuple(r) for r in live_ranking.published_ranking(spark, results).orderBy("rnk").collect()]
    assert got == [tuple(r) for r in sw.shared_words_left(spark, odd_dir).orderBy("rnk").collect()]
    assert live_ranking.main(["missing-arguments"], spark=spark) == 1


def _batch(spark, folder, name, rows):
    """One landed file of (line_id, file_id, line) rows, made up for the test."""
    frame = spark.createDataFrame([(i, f, i, line, None) for i, f, line in rows],
                                  "line_id long, file_id long, line_no long, line string, landed_at timestamp")
    frame.coalesce(1).write.parquet(str(folder / name))


def test_live_ranking_before_any_word_is_shared(spark, tmp_path):
    files = spark.createDataFrame([(1, "alpha"), (2, "beta")], "file_id long, corpus string")
    stop = spark.createDataFrame([], "word string")
    landed, results, checkpoint = tmp_path / "landed", str(tmp_path / "results"), str(tmp_path / "checkpoint")

    def run():
        run_available(live_ranking.start_live_ranking(line_stream(spark, str(landed / "*")), files, stop, results, checkpoint))
        return [tuple(r) for r in live_ranking.published_ranking(spark, results).orderBy("rnk").collect()]

    _batch(spark, landed, "a", [(1, 1, "red green red")])
    assert run() == []
    _batch(spark, landed, "b", [(2, 2, "blue")])
    assert run() == []
    _batch(spark, landed, "c", [(3, 2, "red blue")])
    assert run() == [(1, "red", 3)]


def test_count_table_keeps_one_row_per_word(spark, tmp_path):
    files = spark.createDataFrame([(1, "alpha"), (2, "beta")], "file_id long, corpus string")
    landed, table = tmp_path / "landed", str(tmp_path / "table")
    for name, rows in (("a", [(1, 1, "red red"), (2, 2, "red")]), ("b", [(3, 1, "red blue"), (1, 1, "red red")])):
        _batch(spark, landed, name, rows)
        run_available(word_counts.start_upserts(line_stream(spark, str(landed / "*")), files, table, str(tmp_path / "checkpoint")))
        found = sorted(tuple(r) for r in word_counts.read_word_counts(spark, table).collect())
    assert found == [("alpha", "blue", 1), ("alpha", "red", 3), ("beta", "red", 1)]

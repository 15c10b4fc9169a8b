"""Text-file scanning, ranked text sinks and the command-line job."""

import gzip
import os

import pytest

from corpus_frames import lines_df, stop_df
from sharedvocab import job
from sharedvocab.plans.shared_words import kept_side_tokens, shared_words
from sharedvocab.sinks.text_sink import write_count_word, write_word_count
from sharedvocab.sources.stopwords import read_stopword_file
from sharedvocab.sources.text_files import lines_per_file_name, scan_file_name, scan_text_lines

# Two tiny corpora and a stopword file, made up for the test.
LEFT = "the cat sat on the mat\ncat cat dog Dog\nbird, bird fish\n"
RIGHT = "the dog dog dog dog\ncat bird fish fish\non Dog owl\n"
STOP = "the\t100\non\n"


def part_files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def test_scan_handles_terminators_bom_and_gzip(spark, tmp_path):
    folder = tmp_path / "in" / "batch1"
    folder.mkdir(parents=True)
    (folder / "a b.txt").write_bytes(b"\xef\xbb\xbfa\r\nb\rc\n\nd")
    with gzip.open(folder / "z.txt.gz", "wb") as fh:
        fh.write("﻿gz1\ngz2\n".encode())
    lines = sorted(r.line for r in scan_text_lines(spark, str(tmp_path / "in")).collect())
    assert lines == sorted(["a", "b", "c", "", "d", "gz1", "gz2"])


def test_scan_missing_path_fails(spark, tmp_path):
    with pytest.raises(Exception):
        scan_text_lines(spark, str(tmp_path / "missing")).collect()


def test_file_names_are_decoded(spark, tmp_path):
    names = ["a b.txt", "p%20q.txt", "x+y.txt", "résumé.txt.gz"]
    for name in names:
        path = tmp_path / "d" / name
        path.parent.mkdir(exist_ok=True)
        if name.endswith(".gz"):
            with gzip.open(path, "wb") as fh:
                fh.write(b"one\ntwo\n")
        else:
            path.write_bytes(b"one\n")
    tagged = lines_per_file_name(scan_file_name(spark, str(tmp_path / "d")))
    got = {r.file_name: r.n_lines for r in tagged.collect()}
    assert got == {"a b.txt": 1, "p%20q.txt": 1, "x+y.txt": 1, "résumé.txt.gz": 2}


def test_stopword_file_first_field_untrimmed(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_bytes(b"the\nof\t12\tx\nthe\nand \n\n\tfoo\n\t\n")
    assert {r.word for r in read_stopword_file(spark, str(path)).collect()} == {"the", "of", "and ", ""}


def _ranked(spark, variant):
    kept = kept_side_tokens(lines_df(spark, LEFT.splitlines(), RIGHT.splitlines()), stop_df(spark, STOP),
                            "whitespace" if variant == "total" else "split")
    return shared_words(kept, variant, 20)


def test_sinks_write_one_exact_file(spark, tmp_path):
    out = str(tmp_path / "total")
    write_count_word(_ranked(spark, "total"), out)
    files = part_files(out)
    assert len(files) == 1
    assert open(os.path.join(out, files[0]), "rb").read() == b"5\tdog\n4\tcat\n3\tfish\n2\tDog\n2\tbird\n"
    out = str(tmp_path / "left")
    write_word_count(_ranked(spark, "left"), out)
    files = part_files(out)
    assert open(os.path.join(out, files[0]), "rb").read() == b"cat\t3\nDog\t1\nbird\t1\ndog\t1\nfish\t1\n"


def test_sink_refuses_existing_folder(spark, tmp_path):
    out = tmp_path / "exists"
    out.mkdir()
    (out / "keep.txt").write_text("x")
    with pytest.raises(FileExistsError):
        write_count_word(_ranked(spark, "total"), str(out))
    assert os.listdir(out) == ["keep.txt"]


def test_sink_keeps_odd_words_unchanged(spark, tmp_path):
    ranked = spark.createDataFrame([(1, "", 3), (2, "a\xa0b", 2), (3, "c\x0bd", 2), (4, "e　f", 1)],
                                   "rnk long, word string, cnt long")
    out = str(tmp_path / "odd")
    write_count_word(ranked, out)
    text = open(os.path.join(out, part_files(out)[0]), "rb").read().decode()
    assert text == "3\t\n2\ta\xa0b\n2\tc\x0bd\n1\te　f\n"


def test_full_ranking_part_files_concatenate_in_rank_order(spark, tmp_path):
    rows = [(i + 1, f"w{i:05d}", 10_000 - i) for i in range(5000)]
    ranked = spark.createDataFrame(rows, "rnk long, word string, cnt long").repartition(7)
    out = str(tmp_path / "full")
    write_count_word(ranked, out, single_file=False)
    text = b"".join(open(os.path.join(out, f), "rb").read() for f in part_files(out)).decode()
    assert text.splitlines() == [f"{c}\t{w}" for _, w, c in rows]


def _write_inputs(tmp_path):
    left = tmp_path / "left" / "b1"
    right = tmp_path / "right" / "b2"
    left.mkdir(parents=True)
    right.mkdir(parents=True)
    (left / "first list.txt").write_text(LEFT)
    with gzip.open(right / "second list.txt.gz", "wb") as fh:
        fh.write(RIGHT.encode())
    (tmp_path / "stopwords.txt").write_text(STOP)
    return str(tmp_path / "left"), str(tmp_path / "right"), str(tmp_path / "stopwords.txt")


def test_job_end_to_end(spark, tmp_path):
    left, right, stop = _write_inputs(tmp_path)
    out = str(tmp_path / "out")
    assert job.main([left, right, stop, out], spark=spark) == 0
    assert open(os.path.join(out, part_files(out)[0])).read() == "5\tdog\n4\tcat\n3\tfish\n2\tDog\n2\tbird\n"
    out_left = str(tmp_path / "out_left")
    assert job.main([left, right, stop, out_left, "--variant", "left"], spark=spark) == 0
    assert open(os.path.join(out_left, part_files(out_left)[0])).read() == "cat\t3\nDog\t1\nbird\t1\ndog\t1\nfish\t1\n"


def test_job_fails_on_existing_output_and_bad_input(spark, tmp_path):
    left, right, stop = _write_inputs(tmp_path)
    out = tmp_path / "out"
    out.mkdir()
    assert job.main([left, right, stop, str(out)], spark=spark) == 1
    assert os.listdir(out) == []
    assert job.main([left, str(tmp_path / "nope"), stop, str(tmp_path / "o2")], spark=spark) == 1
    assert job.main(["only-one-arg"], spark=spark) == 1


def test_routing_one_folder_by_file_name_drops_other_files(spark, tmp_path):
    from sharedvocab.operators.routing import route_by_label

    folder = tmp_path / "inputs"
    folder.mkdir()
    (folder / "first list.txt").write_text(LEFT)
    (folder / "second list.txt").write_text(RIGHT)
    (folder / "stopwords.txt").write_text(STOP)
    sides = route_by_label(scan_file_name(spark, str(folder)), "first list.txt", "second list.txt")
    assert sorted(r.side for r in sides.collect()) == [1, 1, 1, 2, 2, 2]
    kept = kept_side_tokens(sides, read_stopword_file(spark, str(folder / "stopwords.txt")), "whitespace")
    got = [(r.word, r.cnt) for r in shared_words(kept, "total", 20).orderBy("rnk").collect()]
    assert got == [("dog", 5), ("cat", 4), ("fish", 3), ("Dog", 2), ("bird", 2)]


def test_stopword_file_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "stop-bom.txt"
    path.write_bytes("﻿the\t1\r\nof\n".encode())
    assert {r.word for r in read_stopword_file(spark, str(path)).collect()} == {"the", "of"}


def test_job_on_empty_corpus_writes_an_empty_file(spark, tmp_path):
    left, right, stop = _write_inputs(tmp_path)
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "nothing.txt").write_text("")
    out = str(tmp_path / "out-empty")
    assert job.main([left, str(empty), stop, out], spark=spark) == 0
    assert "".join(open(os.path.join(out, f)).read() for f in part_files(out)) == ""

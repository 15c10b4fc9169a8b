"""Round trips through archives, and tool calls linked in order; all rows are made up."""

import base64
import hashlib
import io
import json
import random
import zipfile

import pytest

from sharedvocab.llm import web_archives
from sharedvocab.llm.tool_calls import link_tool_calls
from sharedvocab.llm.web_archives import members, read_archives, write_archives


def test_pages_come_back_from_archives(spark, tmp_path):
    rows = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e\n", "x\r\n\r\ny" * 9), (None, "u", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in read_archives(write_archives(pages, str(tmp_path / "out"))).collect()}
    assert len(got) == 6 and got[2].refers_to == 1 and got[4].refers_to == 3 and got[2].payload_bytes == 9
    assert bytes(got[5].payload) == b"x\r\n\r\ny" * 9 and got[1].record_type == "response"
    assert read_archives(write_archives(pages.limit(0), str(tmp_path / "none"))).collect() == []


@pytest.mark.parametrize("most", [500_000, 0])
def test_records_against_every_payload_compared(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(web_archives, "MOST_BROADCAST", most)
    rng = random.Random(most)
    texts = [None, "", "<p>hot</p>" * 50] + ["é" * rng.randrange(1, 30) + str(i % 40) for i in range(60)]
    rows = [(i, None if i % 7 == 0 else f"http://x/{i}", rng.choice(texts[:3] if i % 3 == 0 else texts), "sha", i) for i in rng.sample(range(1000), 300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, sha string, first long").repartition(5)
    got = {r.page_id: r for r in read_archives(write_archives(pages, str(tmp_path / "out"), 5)).collect()}
    first = {}
    for page_id, _, html, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", page_id)
    assert len(got) == len(rows)
    for page_id, url, html, *_ in rows:
        raw, r = (html or "").encode(), got[page_id]
        earlier = first[html or ""] if len(raw) >= 5 and first[html or ""] != page_id else None
        assert (r.url, r.refers_to, r.payload_bytes) == (url, earlier, len(raw))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert r.record_type == ("response" if earlier is None else "revisit") and r.payload == (raw if earlier is None else None)


def test_members_of_an_archive_with_a_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1)  # every size and offset counts as too large for the old fields
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        for name, data in (("a", b"0123"), ("b", b"45"), ("c", b"")):
            z.writestr(name, data)
    assert b"PK\x06\x06" in file.getvalue()
    found = members(file)
    assert {k: file.getvalue()[a:a + n] for k, (a, n) in found.items()} == {"a": b"0123", "b": b"45", "c": b""}


def test_members_of_plain_and_zip64_archives():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        with z.open("big", "w", force_zip64=True) as m:
            m.write(b"0123")
        z.writestr("small", b"45")
        z.comment = b"a comment"
    found = members(file)
    assert [file.getvalue()[a:a + n] for a, n in (found["big"], found["small"])] == [b"0123", b"45"]


def test_calls_are_linked_checked_and_ordered(spark):
    call = lambda i, **a: (i, "add", json.dumps(a))
    rows = [(1, 1, "assistant", None, [call("b", x="$a"), call("a", x="1", n=2)], None), (1, 2, "tool", "3", None, "a"),
            (1, 3, "tool", "4", None, "lost"), (1, 4, "assistant", None, [call("p", x="$q"), call("q", x="$p"), ("r", None, "{bad")], None),
            (2, 1, "user", "hi", None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                     "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    got = {r.id: r for r in link_tool_calls(messages, {"add": {"x": ("string", True), "n": ("integer", False)}}).collect()}
    assert (got["a"].level, got["b"].level, got["p"].level) == (0, 1, None)
    assert got["a"].record == '{"arguments":{"n":2,"x":"1"},"id":"a","name":"add","result":"3"}'
    assert got["a"].valid and not got["r"].valid and got["lost"].status == "stray" and got["b"].status == "unanswered"
    assert all(json.loads(r.record) for r in got.values())


def test_a_quoted_id_within_a_text_is_no_use_of_a_call(spark):
    calls = [("a", "say", json.dumps({"x": 'one "$b'})), ("b", "say", json.dumps({"x": "$a"}))]
    messages = spark.createDataFrame([(1, 1, "assistant", None, calls, None)], "conv_id long, turn long, role string, text string, "
                                     "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    got = {r.id: r.level for r in link_tool_calls(messages, {"say": {"x": ("string", True)}}).collect()}
    assert got == {"a": 0, "b": 1}

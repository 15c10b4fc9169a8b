"""Write web pages as WARC records into ZIP archives, and read records from such archives by range.

An archive holds its records, each compressed by itself, as a stored member, next to a stored
index of their places. A reader parses the central directory (and its ZIP64 form), finds both members and reads just
the bytes it needs: nothing is extracted, and one archive can feed many tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedvocab.llm.common import durable, read, salted_join
from sharedvocab.session import scratch_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Bytes of neighbouring records that are read at once, about.
RANGE = 4 << 20
#: Digests of repeated payloads, of about 100 bytes each, that are sent to every executor.
MOST_BROADCAST = 500_000


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit of an earlier one with the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http + payload if refers_to is None else http
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write (page_id, url, html) as one archive for each task with pages; returns the archives' ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the smallest ``page_id`` becomes a
    response and the others revisit it; rows that repeat that id are responses too. A null
    html is an empty payload. A task that runs again writes a file of another name, and only
    listed files count.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha"))
    firsts = durable(rows.where(F.octet_length("html") >= least_bytes).groupBy("sha").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha", "first"))
    # Up to this many repeated payloads pages stay where they are read; beyond it they are shuffled to their digests.
    few = firsts.count() <= MOST_BROADCAST
    joined = rows.join(F.broadcast(firsts), "sha", "left") if few else salted_join(rows, firsts, ["sha"], "left")
    rows = joined.select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        name, archive, places, at = f"{uuid.uuid4().hex}.zip", None, [], 0
        for batch in batches:
            for page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if archive is None:
                    stream = store.open_output_stream(f"{root}/{name}")
                    archive = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                    member = archive.open(RECORDS, "w", force_zip64=True)
                record = gzip.compress(warc_record(page_id, url, text.encode("utf-8"), refers_to), 6, mtime=0)
                member.write(record)
                places.append(json.dumps({"offset": at, "length": len(record), "url": url}))
                at += len(record)
        if archive is not None:
            member.close()
            archive.writestr(INDEX, "\n".join(places))
            archive.close()
            stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])

    return durable(rows.mapInArrow(run, "path string"))


def members(file: BinaryIO) -> dict[str, tuple[int, int]]:
    """(offset, length) of the bytes of each stored member of a ZIP archive, from its central directory."""
    size = file.seek(0, io.SEEK_END)
    file.seek(max(0, size - 65_557))  # the end record and the longest comment
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    file.seek(max(0, size - len(tail) + end - 20))
    locator = file.read(20)
    if locator[:4] == b"PK\x06\x07":  # ZIP64
        file.seek(struct.unpack_from("<Q", locator, 8)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    while directory[at: at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46: at + 46 + n_name].decode("utf-8")
        extra = directory[at + 46 + n_name: at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, in this order, of the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, offset))
            extra = extra[4 + n:]
        if method == 0:
            file.seek(offset + 26)
            found[name] = offset + 30 + sum(struct.unpack("<HH", file.read(4))), packed
        at += 46 + n_name + n_extra + n_comment
    return found


def parse_record(raw: bytes) -> tuple:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of a WARC record."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    ids = [int(m) if (m := fields.get(k, "")[len("<urn:page:"): -1]) else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
    return ids[0], fields.get("WARC-Target-URI"), kind, ids[1], size, digest, payload if kind == "response" else None


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives at ``path``; a revisit has no payload of its own."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = open_folder(path)
                with store.open_input_file(name) as file:
                    found = members(file)
                    file.seek(found[INDEX][0])
                    places = [json.loads(x) for x in file.read(found[INDEX][1]).splitlines()]
                starts, lengths = [], []
                for p in places:
                    if not starts or sum(lengths[-1]) >= RANGE:
                        starts.append(found[RECORDS][0] + p["offset"])
                        lengths.append([])
                    lengths[-1].append(p["length"])
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(starts)), pa.array(starts, pa.int64()),
                                                  pa.array(lengths, pa.list_(pa.int64()))], names=["path", "start", "lengths"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = open_folder(path)
                with store.open_input_file(name) as file:
                    file.seek(start)
                    rows = [parse_record(gzip.decompress(file.read(n))) for n in lengths]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORD)], schema=RECORD)

    listed = archives.select("path").mapInArrow(ranges, "path string, start long, lengths array<long>")
    # A fixed number of tasks: the list is small, however much the ranges hold, and would be merged into one.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(tasks, "path", "start").mapInArrow(
        records, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives in the shared folder and read back: what each record says of its payload."""
    archives = write_archives(read(spark, data_dir, "pages"), scratch_path(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

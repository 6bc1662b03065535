"""WARC records in ZIP packages, written and read in place.

A package is a ZIP file whose members are stored, not compressed: `archive/data.warc.gz`
with one gzip member per record, and `indexes/index.jsonl` with each record's place in it.
The reader parses the central directory (ZIP64 included), finds both members, and reads
single records by their byte range; nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.llm.batches import slices
from terrasift.llm.stored import new_folder, stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Compressed bytes after which a task begins the next package.
PACKAGE_BYTES = 64 << 20
#: Bytes of a package that one task reads at least.
READ_BYTES = 8 << 20
_ID = "urn:terrasift:page:"


class Member(NamedTuple):
    name: str
    start: int
    size: int


def members(file: BinaryIO, size: int) -> list[Member]:
    """The stored members of a ZIP file and where their bytes lie."""
    at = max(0, size - 65_557)
    file.seek(at)
    tail = file.read(size - at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file, or cut")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, offset):
        if tail[end - 20:end - 16] != b"PK\6\7":
            raise ValueError("no ZIP64 locator before the end of the central directory")
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, offset = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(offset)
    directory, at, found = file.read(length), 0, []
    for _ in range(count):
        _, method, _, _, packed, full, name_size, extra_size, comment_size, _, _, _, header = struct.unpack_from("<10sH4sIIIHHHHHII", directory, at)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            file.seek(header)
            local_name, local_extra = struct.unpack_from("<HH", file.read(30), 26)
            found.append(Member(name, header + 30 + local_name + local_extra, packed))
        at += 46 + name_size + extra_size + comment_size
    return found


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without its payload, as one gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        **({"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{_ID}{refers_to}>"} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def read_record(raw: bytes) -> dict:
    """What a record says; a response's payload is checked against its digest."""
    head, rest = gzip.decompress(raw).split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(fields[name][len(_ID) + 1:-1]) if fields.get(name, "")[len(_ID) + 1:-1] else None
    told, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and digest(payload) != told:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": told, "payload": None if revisit else payload,
    }


def with_first_copy(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, refers_to): the smallest page_id with an equal payload, null for that page itself.

    Only digests are grouped, so thousands of copies of a page cost a partial minimum.
    Rows of one page_id count as one page.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    known = rows.select("page_id", "sha").distinct()
    # Only payloads with copies, written so that Spark can split the join of a very common one.
    first = stored(known.groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select(F.col("sha").alias("of"), "first"), "first-copies")
    later = known.join(first, known["sha"] == first["of"]).filter("first is not null and not first <=> page_id").select(
        F.col("page_id").alias("later"), F.col("sha").alias("copied"), F.col("first").alias("refers_to"))
    return rows.join(later, rows["page_id"].eqNullSafe(later["later"]) & (rows["sha"] == later["copied"]), "left").select("page_id", "url", "html", "refers_to")


def write_packages(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page (page_id, url, html) into packages under `folder`; returns their paths.

    `folder` is a URI that all executors reach. Each attempt of a task writes files of its
    own, and only those of the attempts that count are listed.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = FileSystem.from_uri(folder)
        target.create_dir(base, recursive=True)
        data, index = io.BytesIO(), []

        def close() -> pa.RecordBatch:
            package = io.BytesIO()
            with zipfile.ZipFile(package, "w", zipfile.ZIP_STORED) as z:
                z.writestr(RECORDS, data.getvalue())
                z.writestr(INDEX, "\n".join(index))
            name = f"{uuid.uuid4().hex}.wacz"
            with target.open_output_stream(f"{base}/{name}") as out:
                out.write(package.getbuffer())
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)]), pa.array([data.tell()])], ["package", "records", "bytes"])

        for part in slices(batches, "html"):
            for page_id, url, html, refers_to in zip(*[part.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")]):
                raw = record(page_id, url, html.encode(), refers_to, date)
                index.append(json.dumps({"offset": data.tell(), "length": len(raw)}))
                data.write(raw)
                if data.tell() >= PACKAGE_BYTES:
                    yield close()
                    data, index = io.BytesIO(), []
        if index:
            yield close()

    return stored(with_first_copy(pages).mapInArrow(run, "package string, records long, bytes long"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages (columns `package`: URIs, and `bytes`), each read by its own byte range."""
    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for uri in part.column("package").to_pylist():
                source, path = FileSystem.from_uri(uri)
                with source.open_input_file(path) as file:
                    found = {m.name: m for m in members(file, file.size())}
                    file.seek(found[INDEX].start)
                    places = [json.loads(x) for x in file.read(found[INDEX].size).decode().splitlines()]
                starts = [found[RECORDS].start + p["offset"] for p in places]
                yield pa.RecordBatch.from_arrays([pa.array([uri] * len(places)), pa.array(starts, pa.int64()), pa.array([p["length"] for p in places], pa.int64())], ["package", "start", "size"])

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, file = None, None
        for part in batches:
            rows, size = [], 0
            for package, start, length in zip(*[c.to_pylist() for c in part.columns]):
                if package != uri:
                    if file:
                        file.close()
                    source, path = FileSystem.from_uri(package)
                    uri, file = package, source.open_input_file(path)
                file.seek(start)
                rows.append(read_record(file.read(length)))
                size += rows[-1]["payload_bytes"]
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kinds)
        if file:
            file.close()

    places = packages.select("package").repartition("package").mapInArrow(locate, "package string, start long, size long")
    # The table of places is small, but what it points to isn't: the archives' bytes decide the number of tasks.
    tasks = (packages.agg(F.sum("bytes")).first()[0] or 0) // READ_BYTES + 1
    ranges = places.repartition(tasks, "package", F.floor(F.col("start") / READ_BYTES)).sortWithinPartitions("package", "start")
    return ranges.mapInArrow(read, schema)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for packages in the session's shared storage."""
    return new_folder(pages.sparkSession, "packages")

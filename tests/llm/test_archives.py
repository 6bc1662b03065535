"""Packages against Python's own ZIP reader, and records against the pages they hold."""

from __future__ import annotations

import io
import zipfile

import pytest

from terrasift.llm import archives


@pytest.mark.parametrize("limit", [None, 10])
def test_members_lie_where_the_directory_says(monkeypatch, limit):
    if limit:  # Small sizes then take the ZIP64 form too.
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file, contents = io.BytesIO(), {"a/b.warc.gz": b"0123456789" * 9, "leer é": b"", "x": b"PK\5\6"}
    with zipfile.ZipFile(file, "w") as z:
        for name, data in contents.items():
            z.writestr(name, data)
        z.writestr(zipfile.ZipInfo("packed"), b"a" * 99, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    raw = file.getvalue()
    assert {m.name: raw[m.start:m.start + m.size] for m in archives.members(file, len(raw))} == contents
    with pytest.raises(ValueError):
        archives.members(io.BytesIO(raw[:50]), 50)


def test_pages_come_back(spark, monkeypatch):
    html = {1: "<p>é</p>\r\n\r\nx", 2: "", 3: None, 4: "<p>é</p>\r\n\r\nx", 9: "z" * 300_000, 7: "z" * 300_000}
    rows = [(i, "http://a.example/ü\r\nX: y" if i == 1 else None, h, 0) for i, h in html.items()] + [(None, None, "only", 0), (9, None, html[9], 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int").repartition(3)
    found = archives.read_packages(archives.write_packages(pages, archives.archive_folder(pages))).collect()
    assert len(found) == len(rows)
    first = {1: None, 2: None, 3: 2, 4: 1, 7: None, 9: 7, None: None}
    for r in found:
        payload = ("only" if r.page_id is None else html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), archives.digest(payload), first[r.page_id])
        assert r.record_type == ("response" if r.refers_to is None else "revisit")
        assert r.payload == (payload if r.refers_to is None else None)
    empty = pages.limit(0)
    assert archives.read_packages(archives.write_packages(empty, archives.archive_folder(empty))).collect() == []

"""WARC archives read back give the payloads written."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from helpers import PAGES, prose

from marquee.llm import warc
from marquee.llm.common import new_folder


@pytest.mark.parametrize("chunk_bytes", [warc.CHUNK_BYTES, 100])
def test_round_trip(spark, chunk_bytes):
    tricky = "é" * 99 + "\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n" + prose(1, 80)
    pages = [(1, "http://a/b c\r\nX: y", tricky), (2, None, None), (3, "u", ""), (4, "u", tricky), (5, "u", "x" * 100), (6, "u", "y" * 201), (None, "u", "no id"), (8, "u", prose(2, 30_000))]
    folder = new_folder(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(pages, PAGES), folder, chunk_bytes=chunk_bytes)
    rows = warc.read_archives(spark, folder, chunk_bytes=chunk_bytes).collect()
    payloads = {str(i): (h or "").encode() for i, _, h in pages}
    last = {str(r.record_id): r for r in rows if r.last}
    assert set(last) == set(payloads) and sum(r.last for r in rows) == len(pages)
    for name, payload in payloads.items():
        r = last[name]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == {"1": ("revisit", "4"), "2": ("revisit", "3")}.get(name, ("response", None))
        if r.record_type == "response":
            chunks = sorted((c.chunk, bytes(c.data)) for c in rows if str(c.record_id) == name)
            assert [k for k, _ in chunks] == list(range(len(chunks)))
            assert b"".join(d for _, d in chunks) == payload
            assert max(len(d) for _, d in chunks) <= chunk_bytes


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up records: one gzip member each, other header case, types and identifiers."""
    record = lambda kind, name, body: gzip.compress(f"WARC/1.1\r\nwarc-type:{kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n")
    bodies = [b"software: x\r\n", b"\r\n\r\n\r\n", bytes(range(256)) * 600 + b"\r\n\r", b""]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(record("resource", i, b) for i, b in enumerate(bodies)))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    for i, body in enumerate(bodies):
        mine = sorted((r.chunk, bytes(r.data), r.last, r.payload_bytes) for r in rows if r.record_id == f"urn:uuid:{i}")
        assert b"".join(r[1] for r in mine) == body and mine[-1][2:] == (True, len(body))


def test_small_payloads_and_repeated_rows(spark):
    folder = new_folder(spark, "warc-test")
    pages = [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "large enough"), (4, "u", "large enough"), (4, "u", "large enough")]
    warc.write_archives(spark.createDataFrame(pages, PAGES), folder, revisit_bytes=6)
    rows = warc.read_archives(spark, folder, with_data=False).where("last").collect()
    assert sorted((r.record_id, r.record_type, r.refers_to) for r in rows) == [
        ("1", "response", None), ("2", "response", None), ("3", "revisit", "4"), ("4", "response", None), ("4", "response", None),
    ]


def test_empty_table(spark):
    folder = new_folder(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], PAGES), folder)
    assert warc.read_archives(spark, folder).count() == 0

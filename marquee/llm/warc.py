"""WARC archives written from a table of pages and read back as chunked records.

Writing: a payload longer than ``chunk_bytes`` becomes a first record and
continuation records of at most that size, as the WARC standard provides for.
Of pages with equal payloads one is stored, and the others are revisit records
that refer to it.

Reading: Spark decompresses each archive as a stream of pieces between blank lines,
and the pieces give one row per record identifier and chunk number. A row carries
the digest and size of the payload up to and including its chunk, so a record's last
chunk has its full digest. Neither side holds an archive, or a second copy of a
payload, in memory: a payload is whole only in the table's own row.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 16
CHUNKS = "record_id string, chunk int, record_type string, refers_to string, data binary, payload_bytes long, payload_digest string, last boolean"
_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 digest in base 32: each five digits are four letters."""
    part = lambda i: F.conv(F.substring(digest, i * 5 + 1, 5), 16, 10).cast("int")
    letter = lambda n, k: F.substring(F.lit(_BASE32), F.shiftright(n, 15 - 5 * k).bitwiseAND(F.lit(31)) + 1, F.lit(1))
    return F.concat(*[letter(part(i), k) for i in range(8) for k in range(4)])


def write_archives(pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url", payload: str = "html", chunk_bytes: int = CHUNK_BYTES, revisit_bytes: int = 0) -> None:
    """Writes one gzip-compressed WARC file per task to ``folder``, which must not exist.

    A null payload is empty. Among payloads of at least ``revisit_bytes`` that are
    equal, the one with the largest identifier is stored; repeated rows of that
    identifier are stored each. Rows without identifier are never referred to."""
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(record_id).alias("id"), F.regexp_replace(F.col(url), r"\s", "%20").alias("url"), body.alias("body")).withColumn("digest", F.sha1("body"))
    stored = pages.select(F.col(record_id).alias("id"), F.sha1(body).alias("digest")).groupBy("digest").agg(F.max("id").alias("stored"))
    size = F.octet_length("body")
    refers = F.when((size >= revisit_bytes) & ~F.col("id").eqNullSafe(F.col("stored")), F.col("stored"))
    n_chunks = F.when(F.col("refers").isNull(), F.greatest(F.ceil(size / chunk_bytes).cast("int"), F.lit(1))).otherwise(1)
    chunk = F.when(F.col("refers").isNull(), F.substring(F.col("body"), F.col("k") * chunk_bytes + 1, F.lit(chunk_bytes))).otherwise(F.lit("").cast("binary"))
    cut = (
        rows.join(stored, "digest")
        .withColumn("refers", refers)
        .select("*", n_chunks.alias("n"), F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("k"))
        .select("id", "url", "refers", _base32(F.col("digest")).alias("digest"), size.alias("size"), "n", "k", chunk.alias("chunk"))
    )
    name = lambda i: F.concat(F.lit("<urn:page:"), F.coalesce(i.cast("string"), F.lit("")), F.lit(">"))
    part = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("#"), F.col("k") + 1, F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    first, split = F.col("k") == 0, F.col("n") > 1
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        line("WARC-Type", F.when(F.col("refers").isNotNull(), "revisit").when(first, "response").otherwise("continuation")),
        line("WARC-Record-ID", F.when(first, name(F.col("id"))).otherwise(part)),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        F.when(F.col("refers").isNotNull(), line("WARC-Refers-To", name(F.col("refers")))),
        F.when(first, line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))),
        F.when(first, line("WARC-Payload-Length", F.col("size"))),
        F.when(split, line("WARC-Segment-Number", F.col("k") + 1)),
        F.when(split & ~first, line("WARC-Segment-Origin-ID", name(F.col("id")))),
        F.when(split & (F.col("k") + 1 == F.col("n")), line("WARC-Segment-Total-Length", F.col("size"))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length("chunk")),
    )
    record = F.concat(F.concat(header, F.lit(_END)).cast("binary"), F.col("chunk")).cast("string")
    # The text writer ends every row with the two line ends that close a WARC record.
    cut.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(folder)


class _Stream:
    """The bytes of archives, put together again from the pieces between blank lines."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.buffer = pieces, bytearray()

    def _more(self) -> bool:
        piece = next(self.pieces, None)
        if piece is not None:
            self.buffer += piece + _END.encode()
        return piece is not None

    def until(self, end: bytes) -> bytes | None:
        """The bytes before ``end``, which is passed over; None at the end."""
        while (at := self.buffer.find(end)) < 0:
            if not self._more():
                return None
        found = bytes(self.buffer[:at])
        del self.buffer[: at + len(end)]
        return found

    def take(self, n: int) -> bytes:
        while len(self.buffer) < n:
            if not self._more():
                raise ValueError("the archive ends within a record")
        found = bytes(self.buffer[:n])
        del self.buffer[:n]
        return found


def _name(identifier: str | None) -> str | None:
    """What a record identifier names: the page's id, or in other archives the whole of it."""
    return identifier and (identifier.strip("<>").removeprefix("urn:page:") or None)


def read_records(pieces: Iterator[bytes], chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunk rows of archives, in their order; ``pieces`` are the bytes between blank lines."""
    stream, row, sha = _Stream(pieces), {}, hashlib.sha1()
    while (head := stream.until(_END.encode())) is not None:
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])}
        left, kind = int(fields["content-length"]), fields["warc-type"]
        if kind != "continuation":
            sha = hashlib.sha1()
            row = {"record_id": _name(fields["warc-record-id"]), "record_type": kind, "refers_to": _name(fields.get("warc-refers-to")), "chunk": -1, "payload_bytes": 0}
        total = int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None
        whole = "warc-segment-number" not in fields
        while True:
            data = stream.take(min(left, chunk_bytes))
            left -= len(data)
            sha.update(data)
            row = row | {"chunk": row["chunk"] + 1, "data": data, "payload_bytes": row["payload_bytes"] + len(data)}
            row["payload_digest"] = base64.b32encode(sha.digest()).decode()
            row["last"] = not left and (whole or row["payload_bytes"] == total)
            if kind == "revisit" and "warc-payload-length" in fields:  # its payload is the one it refers to
                row |= {"payload_bytes": int(fields["warc-payload-length"]), "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:")}
            yield row
            if not left:
                break
        stream.take(len(_END))


def read_archives(spark: SparkSession, folder: str, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of all archives in ``folder``.

    ``with_data=False`` leaves ``data`` null where only digests are wanted."""
    columns = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = pa.schema([("record_id", pa.string()), ("chunk", pa.int32()), ("record_type", pa.string()), ("refers_to", pa.string()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece.as_py() for batch in batches for piece in batch.column(0))
        records = read_records(pieces, chunk_bytes)
        while rows := list(islice(records, 500)):
            yield pa.RecordBatch.from_pylist(rows if with_data else [r | {"data": None} for r in rows], kinds)

    # A gzip file is never split, so a task sees the pieces of whole archives in order.
    pieces = spark.read.option("pathGlobFilter", "*.gz").option("lineSep", _END).text(folder)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(run, CHUNKS).select(*columns)

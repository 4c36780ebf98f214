"""Write captured pages as WARC archives and assemble captures from archives.

A capture is a transaction of three records: the request, the response and a
metadata record, of which the first and last name the response they are
concurrent to. A payload that an earlier capture already holds is written as a
revisit that refers to it. Reading joins the records of each transaction again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STATUS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(kind: str, capture: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{capture}')}>"


def _record(kind: str, block: bytes, content_type: str, fields: dict[str, str | None]) -> bytes:
    """One record as a gzip member of its own, so that readers can seek to it."""
    head = {"WARC-Type": kind} | fields | {"Content-Type": content_type, "Content-Length": str(len(block))}
    lines = [f"{name}: {' '.join(value.split())}" for name, value in head.items() if value is not None]
    return gzip.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def _transaction(capture: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    common = {"WARC-Date": date, "WARC-Target-URI": url}
    response = _record_id("response", capture)
    request = f"GET {url or '/'} HTTP/1.1\r\n\r\n".encode()
    out = _record("request", request, "application/http; msgtype=request", common | {"WARC-Record-ID": _record_id("request", capture), "WARC-Concurrent-To": response})
    fields = common | {"WARC-Record-ID": response, "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    head = _STATUS % len(payload)
    if first is None:
        out += _record("response", head + payload, "application/http; msgtype=response", fields)
    else:
        fields |= {"WARC-Profile": _SAME, "WARC-Refers-To": _record_id("response", first)}
        out += _record("revisit", head, "application/http; msgtype=response", fields)
    about = b"" if capture is None else b"captureId: %d\r\n" % capture
    return out + _record("metadata", about, "application/warc-fields", common | {"WARC-Record-ID": _record_id("metadata", capture), "WARC-Concurrent-To": response})


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    captured: datetime | None = None,
) -> None:
    """Write every page to gzipped WARC files in ``folder``.

    Of equal payloads of at least ``least_bytes`` the one with the smallest id is a
    response and the others revisit it. A null payload is empty and a null address
    is left out. Rows that repeat an id are one capture when read again.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    source = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    marks = source.where(F.length("html") >= least_bytes).select("id", F.sha1("html").alias("mark"))
    firsts = marks.groupBy("mark").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = marks.join(firsts, "mark").where("id > first").select("id", "first").distinct()

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c) for c in ("id", "url", "html", "first")))
            data = [_transaction(*(x.as_py() for x in row), date) for row in rows]
            # The last record is small, so the size that ends its gzip member ends in a zero byte.
            yield pa.RecordBatch.from_arrays([pa.array([d[:-1] for d in data], pa.binary())], names=["data"])

    records = source.join(revisits, "id", "left").select("id", "url", "html", "first").mapInArrow(archive, "data binary")
    # The text writer puts the separator after every row, which gives each its last byte back.
    records.select(F.col("data").cast("string").alias("value")).write.option("lineSep", "\0").text(folder)


def _members(data: bytes) -> Iterator[bytes]:
    """The gzip members of a file, fed in small parts so that no rest is copied again and again."""
    at = 0
    while at < len(data):
        unpack, out = zlib.decompressobj(31), []
        while not unpack.eof and at < len(data):
            part = data[at : at + 16384]
            out.append(unpack.decompress(part))
            at += len(part) - len(unpack.unused_data)
        yield b"".join(out)


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    for member in _members(data):
        at = 0
        while (end := member.find(b"\r\n\r\n", at)) >= 0:
            lines = member[at:end].decode("utf-8", "replace").split("\r\n")[1:]
            fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
            size = int(fields.get("content-length", 0))
            yield fields, member[end + 4 : end + 4 + size]
            at = end + 8 + size


_RECORD = "kind string, transaction string, url string, date string, digest string, bytes long, refers_to string, payload binary, about string"


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per WARC record; sizes and digests of responses are those of the bytes read."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "transaction", "url", "date", "digest", "bytes", "refers_to", "payload", "about"]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary(), pa.string()]

        def packed(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for fields, block in _records(content.as_py()):
                    kind = fields.get("warc-type")
                    known, size, payload, about = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, None, None, None
                    if kind in ("response", "revisit"):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size = len(payload)
                        if kind == "response":
                            known = digest(payload)
                        else:
                            size = next((int(x[15:]) for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:")), None)
                            payload = None
                    elif kind == "metadata":
                        about = block.decode("utf-8", "replace")
                    transaction = fields.get("warc-concurrent-to") or fields.get("warc-record-id")
                    rows.append((kind, transaction, fields.get("warc-target-uri"), fields.get("warc-date"), known, size, fields.get("warc-refers-to"), payload if payloads else None, about))
                    held += len(block)
                    if held > 1 << 24:
                        yield packed(rows)
                        rows, held = [], 0
                if rows:
                    yield packed(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its number, ``request``, ``response`` and ``metadata``.

    The records of a transaction meet by the response that they are concurrent to.
    A missing record is null; a repeated one counts once. For revisits ``refers_to``
    in the response is the number of the capture that holds the payload.
    """
    common = ["url", "date"]
    parts = {
        "request": F.struct(*common),
        "response": F.struct("kind", *common, "digest", "bytes", "refers_to", "payload"),
        "metadata": F.struct(*common, "about"),
    }
    role = F.when(F.col("kind") == "revisit", "response").otherwise(F.col("kind"))
    joined = records.groupBy("transaction").agg(*(F.max(F.when(role == k, v)).alias(k) for k, v in parts.items()))
    number = F.regexp_extract("metadata.about", r"captureId: (-?\d+)", 1)
    numbered = joined.where("response is not null").withColumn("capture_id", F.when(number != "", number.cast("long")))
    named = numbered.select(F.col("transaction").alias("_of"), F.col("capture_id").alias("_first"))
    wanted = numbered.where("response.refers_to is not null").join(named, F.col("response.refers_to") == F.col("_of"))
    wanted = wanted.select("transaction", "_first")
    return numbered.join(wanted, "transaction", "left").select(
        "capture_id", "request", F.col("response").withField("refers_to", F.col("_first")).alias("response"), "metadata"
    )

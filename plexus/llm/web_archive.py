"""Web archives (WARC): writing captures, and assembling them again.

A capture is a transaction of three records: the request, the response and the
metadata about both, which name the response in ``WARC-Concurrent-To``. A
payload that a later page repeats is stored once; the other captures of it are
``revisit`` records, which keep the HTTP headers but no payload.

Spark's own text writer and binary reader move the files, so every store that
Spark reaches will do. Its line separator is what ends a WARC record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.frames import map_rows, stored

RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 12_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("capture STRING, kind STRING, url STRING, payload_digest STRING, payload_bytes BIGINT, "
           "fields MAP<STRING, STRING>, payload BINARY")


def digest(payload: bytes) -> str:
    """The bare upper-case base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def capture_records(page_id: int | None, url: str | None, payload: bytes, first_page: int | None,
                    first_url: str | None, revisit: bool, date: str) -> list[bytes]:
    """The response or revisit, the request and the metadata of one page."""
    ids = [f"<urn:uuid:{uuid.uuid4()}>" for _ in range(3)]
    common = {"WARC-Date": date, "WARC-Target-URI": url}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    answer = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": ids[0], **common,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    about = {"page-id": page_id}
    if revisit:
        answer |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Target-URI": first_url}
        about["refers-to-page-id"] = first_page
    fields = "".join(f"{k}: {v}\r\n" for k, v in about.items() if v is not None).encode()
    return [
        _record(answer, http if revisit else http + payload),
        _record({"WARC-Type": "request", "WARC-Record-ID": ids[1], **common, "WARC-Concurrent-To": ids[0],
                 "Content-Type": "application/http; msgtype=request"}, b"GET / HTTP/1.1\r\n\r\n"),
        _record({"WARC-Type": "metadata", "WARC-Record-ID": ids[2], **common, "WARC-Concurrent-To": ids[0],
                 "Content-Type": "application/warc-fields"}, fields)]


def write_archive(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> None:
    """Write the captures of ``page_id, url, html`` as gzipped WARC files.

    A null html is an empty payload. Of pages with equal payloads of at least
    ``least_bytes`` bytes, those with the largest id hold the payload and the
    others, null ids included, revisit it. ``date`` is the time of capture in
    the form 2026-01-31T12:00:00Z.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    repeated = stored(
        pages.where(F.octet_length("html") >= least_bytes).groupBy("sha1")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("page_id", "url")).alias("first"))
        .where("n > 1").select("sha1", F.col("first.page_id").alias("first_page"), F.col("first.url").alias("first_url")),
        "repeated-payloads")

    def make():
        def write(pages: dict) -> dict:
            rows = zip(*(pages[c] for c in ("page_id", "url", "html", "first_page", "first_url")))
            return {"value": [r for page_id, url, html, first, first_url in rows for r in capture_records(
                page_id, url, html.encode(), first, first_url, first is not None and page_id != first, date)]}
        return write

    (map_rows(pages.join(repeated, "sha1", "left"), "value BINARY", make, rows=200)
     .select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def archive_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        at += len(RECORD_END)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row a record; ``capture`` is the id of the response it belongs to.

    Length and digest of a response are those of the payload read, and a
    digest that differs from the header's raises ValueError. ``payloads=False``
    leaves the payloads themselves out.
    """
    def make():
        import gzip

        def parse(files: dict) -> dict:
            out = {c.split()[0]: [] for c in re.sub(r"<.*?>", "", RECORDS).split(", ")}
            for headers, block in (r for content in files["content"] for r in archive_records(gzip.decompress(content))):
                kind, payload, size, sha1, fields = headers["warc-type"], None, None, None, None
                if kind in ("response", "revisit"):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    sha1, size = headers["warc-payload-digest"].removeprefix("sha1:"), len(payload)
                    if kind == "revisit":
                        size, payload = int(re.search(rb"(?i)\r\ncontent-length: (\d+)", http)[1]), None
                    elif digest(payload) != sha1:
                        raise ValueError(f"damaged payload in {headers['warc-record-id']}")
                elif kind == "metadata":
                    fields = [tuple(line.split(": ", 1)) for line in block.decode().split("\r\n") if line]
                for name, value in zip(out, (headers.get("warc-concurrent-to", headers["warc-record-id"]), kind,
                                             headers.get("warc-target-uri"), sha1, size, fields,
                                             payload if payloads else None)):
                    out[name].append(value)
            return out
        return parse

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return map_rows(files, RECORDS, make, rows=1)


def captures(records: DataFrame) -> DataFrame:
    """One nested row a capture: its ``response``, ``request`` and ``metadata``.

    The records of a transaction meet through the response's id, which request
    and metadata name as concurrent; a record that is missing is null.
    """
    def part(*kinds: str, of: list[str]):
        return F.first(F.when(F.col("kind").isin(*kinds), F.struct(*of)), ignorenulls=True)

    return records.groupBy("capture").agg(
        part("response", "revisit", of=["kind", "url", "payload_digest", "payload_bytes", "payload"]).alias("response"),
        part("request", of=["url"]).alias("request"),
        part("metadata", of=["fields"]).alias("metadata"))

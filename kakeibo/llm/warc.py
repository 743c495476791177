"""Web archives (WARC 1.1): write page captures, read them back and assemble their records.

Each capture is a request, a response (or a revisit of an equal earlier
payload) and a metadata record. Reading joins the three through their
concurrent-to identifiers into one nested row.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 6000
CRLF = "\r\n"

_RECORD = "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload_length bigint, fields string, payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives print digests."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, page_id: Column, url: Column) -> Column:
    """Identifier from what tells captures of one payload apart."""
    digits = F.md5(F.concat_ws("/", F.lit(kind), F.coalesce(page_id.cast("string"), F.lit("")), "digest", url))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, str | Column], body: Column) -> Column:
    """One record without the two line ends that close it. Headers with null values are left out."""
    headers = headers | {"Content-Length": F.octet_length(body).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v) for name, v in headers.items()]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF + CRLF), body)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", revisit_from: int = 0) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped archives into a new folder.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of
    at least ``revisit_from`` bytes, the capture with the largest page_id is
    the response and the others are revisits of it, without a payload of their
    own. ``date`` is the capture time all records state. Rows without a page_id
    stay responses. Rows that repeat a page_id with another url or payload are
    captures of their own; rows equal in all three are one. Other columns are
    ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    newest = rows.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("newest"))
    rows = rows.join(newest, "digest").withColumn("length", F.octet_length("payload"))
    page, first = F.col("page_id"), F.col("newest.page_id")
    other = (page != first) | ~F.col("url").eqNullSafe(F.col("newest.url"))
    revisit = (F.col("length") >= revisit_from) & page.isNotNull() & other
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    own = {"WARC-Date": date, "WARC-Target-URI": uri}
    capture = _record_id("capture", page, F.col("url"))
    reply = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("length").cast("string"),
        F.lit(CRLF + CRLF),
        F.when(revisit, F.lit("")).otherwise(F.col("payload")),
    )
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    records = F.array(
        _record(
            {"WARC-Type": "request", "WARC-Record-ID": _record_id("request", page, F.col("url")), "WARC-Concurrent-To": capture, **own, "Content-Type": "application/http; msgtype=request"},
            F.lit(f"GET / HTTP/1.1{CRLF}{CRLF}"),
        ),
        _record(
            {
                "WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
                "WARC-Record-ID": capture,
                **own,
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                "WARC-Profile": F.when(revisit, F.lit(profile)),
                "WARC-Refers-To": F.when(revisit, _record_id("capture", first, F.col("newest.url"))),
                "Content-Type": "application/http; msgtype=response",
            },
            reply,
        ),
        _record(
            {"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", page, F.col("url")), "WARC-Concurrent-To": capture, **own, "Content-Type": "application/warc-fields"},
            F.concat(
                F.coalesce(F.concat(F.lit("page-id: "), page.cast("string"), F.lit(CRLF)), F.lit("")),
                F.coalesce(F.concat(F.lit("refers-to-page: "), F.when(revisit, first.cast("string")), F.lit(CRLF)), F.lit("")),
            ),
        ),
    )
    # Two line ends close every record, so they serve as the writer's separator.
    out = rows.select(F.explode(records)).write.option("lineSep", CRLF + CRLF).option("compression", "gzip")
    out.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split(CRLF))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of one archive."""
    at, ends = 0, (CRLF + CRLF).encode()
    while (stop := data.find(ends, at)) >= 0:
        headers = _fields(data[at:stop])
        length = int(headers["content-length"])
        yield headers, data[stop + 4 : stop + 4 + length]
        at = stop + 8 + length


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _RECORD.split(", ")]
    types = [pa.int64() if "bigint" in x else pa.binary() if "binary" in x else pa.string() for x in _RECORD.split(", ")]
    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            data = content.as_buffer().to_pybytes()
            for headers, block in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                kind = headers["warc-type"]
                http, _, payload = block.partition(b"\r\n\r\n") if kind in ("response", "revisit") else (b"", b"", None)
                length = _fields(http).get("content-length")
                rows.append(
                    (
                        headers["warc-record-id"],
                        kind,
                        headers.get("warc-concurrent-to"),
                        headers.get("warc-refers-to"),
                        headers.get("warc-target-uri"),
                        headers.get("warc-payload-digest"),
                        len(payload) if kind == "response" else length and int(length),
                        block.decode("utf-8", "replace") if kind == "metadata" else None,
                        payload if kind == "response" else None,
                    )
                )
                held += len(block)
                if held > 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder of archives, gzipped or not, one row each. A task reads whole files."""
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parsed, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture through their concurrent-to identifiers: one nested row per capture.

    Returns ``capture_id`` and the structs ``request``, ``response`` (a response
    or revisit) and ``metadata``, with the columns of ``records``; a part that is
    missing is null. Records stored twice count once. Drop ``payload`` before if
    it is not needed.
    """
    fields = F.struct(*(x for x in records.columns))
    kind = F.col("record_type")
    capture = F.coalesce("concurrent_to", "record_id").alias("capture_id")
    return records.groupBy(capture).agg(
        F.first(F.when(kind == "request", fields), ignorenulls=True).alias("request"),
        F.first(F.when(kind.isin("response", "revisit"), fields), ignorenulls=True).alias("response"),
        F.first(F.when(kind == "metadata", fields), ignorenulls=True).alias("metadata"),
    )

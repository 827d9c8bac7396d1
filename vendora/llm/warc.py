"""WARC archives: writing captures, reading records, and assembling captures from them."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = ("record_id string, type string, target_uri string, date string, concurrent_to array<string>, refers_to string,"
          " payload_digest string, payload_bytes long, payload binary")


def _record(record_id: Column, kind: Column | str, url: Column, extra: list[Column], content_type: str, block: Column) -> Column:
    """One record as text.  The writer ends each with the two line ends that close a record."""
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
                         F.concat(F.lit("WARC-Record-ID: "), record_id), F.concat(F.lit("WARC-Target-URI: "), url),
                         F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"), *extra,
                         F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(header, F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, least_revisit: int = 1000, records_per_file: int = 5000) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a request, a response and a metadata record.

    Of payloads that are equal and have at least ``least_revisit`` bytes, the one with the
    largest ``page_id`` is written in full; the others become revisit records that refer to it.
    A null page is an empty payload.  A page without an address is named by its record.
    Record ids are made from page ids; a page without one gets a number.  Pages that share an
    id share their record ids too, and an empty table writes an archive without records.

    Digests are joined to the few that repeat, so a payload that is common is counted before
    the shuffle and its rows can be split over tasks.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    named = F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("row-"), F.monotonically_increasing_id()))
    rows = pages.select("page_id", named.alias("name"), "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest"))
    repeated = (rows.filter(F.col("size") >= least_revisit).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    rows = rows.join(repeated, "digest", "left")

    name = lambda page, kind: F.concat(F.lit("<urn:x-capture:"), page, F.lit(f":{kind}>"))
    main, original = name(F.col("name"), "response"), name(F.col("original"), "response")
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20"), F.regexp_replace(main, "[<>]", ""))
    again = F.col("original") != F.col("page_id")
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    beside = F.concat(F.lit("WARC-Concurrent-To: "), main)
    response = _record(main, F.when(again, "revisit").otherwise("response"), url,
                       [digest, F.when(again, F.concat(F.lit("WARC-Refers-To: "), original)),
                        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))],
                       "application/http;msgtype=response", F.when(again, head).otherwise(F.concat(head, F.col("html"))))
    request = _record(name(F.col("name"), "request"), "request", url, [beside], "application/http;msgtype=request",
                      F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record(name(F.col("name"), "metadata"), "metadata", url, [beside], "application/warc-fields",
                       F.concat(F.lit("payload-bytes: "), F.col("size"), F.lit("\r\n")))
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", 3 * records_per_file).text(path))


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """The header fields (names in lower case) and the block of each record of an archive.

    A record that is cut off ends the archive without an error.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields: dict[str, list[str]] = {}
        last = None
        while (line := stream.readline()).strip():
            if line[:1] in b" \t" and last:  # a continued field
                fields[last][-1] = f"{fields[last][-1]} {line.decode('utf-8', 'replace').strip()}".strip()
                continue
            key, _, value = line.decode("utf-8", "replace").partition(":")
            last = key.strip().lower()
            fields.setdefault(last, []).append(value.strip())
        size = int(fields.get("content-length", ["0"])[0])
        block = stream.read(size)
        if len(block) < size:
            return
        yield fields, block


def _parsed(fields: dict[str, list[str]], block: bytes) -> dict:
    """A row for one record; the payload of an HTTP message is what follows its header."""
    first = lambda name: fields.get(name, [None])[0]
    kind, payload, size = first("warc-type"), block, len(block)
    if (first("content-type") or "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":  # the payload stands elsewhere, its length in the header that was kept
            lengths = [line.partition(b":")[2] for line in head.lower().split(b"\r\n") if line.startswith(b"content-length:")]
            size = int(lengths[0]) if lengths and lengths[0].strip().isdigit() else None
    digest = (first("warc-payload-digest") or "").rpartition(":")[2] if kind == "revisit" else hashlib.sha1(payload).hexdigest()
    return {"record_id": first("warc-record-id"), "type": kind, "target_uri": first("warc-target-uri"), "date": first("warc-date"),
            "concurrent_to": fields.get("warc-concurrent-to", []), "refers_to": first("warc-refers-to"),
            "payload_digest": digest or None, "payload_bytes": size, "payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, plain or in gzip, with the columns of ``RECORD``.

    The digest and the length are taken from the payload itself; for a revisit, whose payload
    stands in another record, from its header.  One task reads an archive whole, so archives
    should stay within some tens of megabytes.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
                        ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                stream = io.BytesIO(data)
                rows, size = [], 0
                for record in records(io.BufferedReader(gzip.GzipFile(fileobj=stream)) if data[:2] == b"\x1f\x8b" else stream):
                    rows.append(_parsed(*record))
                    size += len(record[1])
                    if size > 8_000_000 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(found: DataFrame) -> DataFrame:
    """Join request, response and metadata records that were made together into one row per capture.

    ``found`` has columns of ``RECORD``, of which the payload may be missing.  A capture is a
    response or revisit record.  Another record belongs to it if one names the other as
    concurrent, or both name the same record.  Returns the columns of the capture's own record
    with ``requests`` and ``metadata``, arrays of structs of the same columns, in order of
    record id.  Captures without such records have empty arrays; other records without a
    capture are left out, as are those without an id.  Of records with equal ids, which
    archives must not have, each capture keeps its row.
    """
    names = F.array_union(F.array("record_id"), F.coalesce("concurrent_to", F.array().cast("array<string>")))
    captures = found.filter("type in ('response', 'revisit') and record_id is not null")
    keys = captures.select(F.col("record_id").alias("capture"), F.explode(names).alias("name"))
    others = found.filter("type in ('request', 'metadata') and record_id is not null").select(
        F.struct(*found.columns).alias("other"), F.explode(names).alias("name"))
    beside = others.join(keys, "name").groupBy("capture").agg(F.array_sort(F.collect_set("other")).alias("others"))
    of = lambda kind: F.filter(F.coalesce("others", F.array()), lambda x: x["type"] == kind)
    return (captures.join(beside, captures["record_id"] == beside["capture"], "left")
            .select(*found.columns, of("request").alias("requests"), of("metadata").alias("metadata")))

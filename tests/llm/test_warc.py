"""Archives written and read back, and records as other writers arrange them."""

import gzip
import hashlib
import io
import os

from vendora.llm import warc

SCHEMA = "page_id long, url string, html string, name string"


def captures(spark, pages, path):
    warc.write_archives(pages, path)
    return warc.assemble_captures(warc.read_archives(spark, path)).collect()


def test_round_trip(spark, tmp_dir):
    large, odd = "é<p>\r\n\r\nWARC/1.1\r\n" * 100, "small"
    pages = [(1, "http://a/x y", large, "n"), (5, "http://b", large, "n"), (3, None, large, None), (4, "http://c", odd, "n"), (6, "http://d", odd, "n"), (7, "http://e", None, "n")]
    rows = {r.record_id: r for r in captures(spark, spark.createDataFrame(pages, SCHEMA), f"{tmp_dir}/a")}
    assert len(rows) == 6
    for page, _, html, _ in pages:
        row, payload = rows[f"<urn:x-capture:{page}:response>"], (html or "").encode()
        again = html == large and page != 5
        assert (row.type, row.refers_to) == (("revisit", "<urn:x-capture:5:response>") if again else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert bytes(row.payload) == (b"" if again else payload)
        assert [r.type for r in row.requests] == ["request"] and [r.type for r in row.metadata] == ["metadata"]


def test_odd_rows(spark, tmp_dir):
    rows = spark.createDataFrame([(None, None, "x" * 2000, None), (None, None, "x" * 2000, None), (2, "u", "", "n"), (2, "u", "", "n")], SCHEMA)
    assert sorted(r.payload_bytes for r in captures(spark, rows, f"{tmp_dir}/b")) == [0, 0, 2000, 2000]
    assert captures(spark, rows.limit(0), f"{tmp_dir}/c") == []


def record(kind, name, block, *fields, http=True):
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"warc-record-id: <{name}>", *fields, f"Content-Length: {len(block)}"]
    head += [f"Content-Type: application/http; msgtype={kind}"] if http else []
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_links_in_either_direction(spark, tmp_dir):
    get, page = b"GET / HTTP/1.1\r\n\r\n", b"HTTP/1.1 200 OK\r\n\r\nbody"
    parts = [record("warcinfo", "i", b"software: x\r\n", http=False), record("request", "q1", get),
             record("response", "r1", page, "WARC-Concurrent-To: <q1>"), record("metadata", "m1", b"a: b", "WARC-Concurrent-To: <q1>", http=False),
             record("response", "r2", page), record("request", "q2", get, "WARC-Concurrent-To:", " <r2>"), record("request", "q3", get)]
    os.makedirs(f"{tmp_dir}/d")
    with open(f"{tmp_dir}/d/x.warc.gz", "wb") as file:
        file.write(b"".join(map(gzip.compress, parts)) + gzip.compress(record("response", "cut", page)[:-12]))
    rows = warc.assemble_captures(warc.read_archives(spark, f"{tmp_dir}/d")).collect()
    assert {r.record_id: [x.record_id for x in r.requests + r.metadata] for r in rows} == {"<r1>": ["<q1>", "<m1>"], "<r2>": ["<q2>"]}
    assert {bytes(r.payload) for r in rows} == {b"body"}
    assert len(list(warc.records(io.BytesIO(b"".join(parts))))) == 7

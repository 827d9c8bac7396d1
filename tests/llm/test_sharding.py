"""Shards against their definition: contiguous, gapless and of nearly equal size."""

import zlib

import pytest

from vendora.llm import sharding

SCHEMA = "doc_id long, text string, size int"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_sizes_slots_and_checksums(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    rows = sharding.balanced_shards(docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 8) <= largest
    # Copies stand together unless a cut falls between them.
    split = {x for x in {r.text_crc32 for r in rows} if len({r.shard for r in rows if r.text_crc32 == x}) > 1}
    assert len(split) <= 7


def test_a_text_that_is_most_of_the_table(spark):
    rows = spark.createDataFrame([(i, "copy" if i % 3 else f"text {i}", 0) for i in range(800)], SCHEMA)
    found = sharding.balanced_shards(rows, 8).groupBy("shard").sum("size").collect()
    sizes = [r[1] for r in found]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 20


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, None, 1), (None, None, 1), (1, "é", 2), (1, "é", 2), (2, "", 3)], SCHEMA)
    found = sharding.balanced_shards(rows, 3).collect()
    assert sorted((r.doc_id or 0, r.size) for r in found) == [(0, 1), (0, 1), (1, 3), (1, 3), (2, 1)]
    assert sharding.balanced_shards(rows.limit(0), 3).count() == 0

"""Each operator applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm import bpe, decontamination, html_text, language_id, license_scan, secret_scan, sharding, simhash, token_alignment, url_filter, vector_codes, vector_links, warc
from vendora.llm.storage import materialize, shared_path, with_row_key
from vendora.operators.joins import heavy_keys, lookup_join


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def rank_file(folder: str | None = None) -> bytes:
    """The content of the multilingual rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """The contents of the byte-level tokenizer and of the tokenizer of pieces in ``folder``, by default the one that TOKENIZER_DIR names."""
    def content(name: str) -> bytes:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    return content("byte_bpe_50k.json"), content("piece_bpe_32k.model")


def archive_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and describe each capture."""
    path = shared_path(spark, "archives")
    warc.write_archives(_table(spark, sf_dir, "pages"), path)
    found = materialize(warc.read_archives(spark, path).drop("payload"), "records")
    page = lambda name: F.regexp_extract(name, r"^<urn:x-capture:(-?\d+):", 1).try_cast("long")
    return warc.assemble_captures(found).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page(F.col("refers_to")).alias("refers_to"), "target_uri", F.size("requests").alias("n_requests"), F.size("metadata").alias("n_metadata"))


def vector_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings with cosine 0.98 or more under the same label."""
    found = vector_links.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = license_scan.scan_licenses(_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"].cast("long"))
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"), "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.render_pages(_table(spark, sf_dir, "pages"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, with models trained on a sample of the same documents."""
    docs = _table(spark, sf_dir, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.train_models(secret_scan.labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.PATTERNS))
    return found.select("doc_id", *map(count, secret_scan.PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def text_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that are at most two bits apart."""
    prints = materialize(simhash.fingerprints(_table(spark, sf_dir, "documents")), "fingerprints")
    found = simhash.near_duplicates(prints)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and give digests of both."""
    ranks = rank_file()
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    return found.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(doc_id) -> Column:
    """Whether a document is kept from training: a quarter, chosen by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document from models of the documents that are not held out."""
    docs = _table(spark, sf_dir, "documents")
    model = language_id.fit_contexts(language_id.count_contexts(docs.filter(~held_out("doc_id"))))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage close to a benchmark item: one row for each document and item."""
    found = decontamination.benchmark_matches(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal size."""
    found = sharding.balanced_shards(_table(spark, sf_dir, "documents"), 8)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


#: Rules for crawled pages: host, start of the path, verdict.
PAGE_URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the rules for crawled pages allow or block each page's URL, and by which rule."""
    rules = spark.createDataFrame(PAGE_URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), rules).drop("url")


def vector_codes_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compress all embeddings to 16 bytes each, with the error of each vector and of all vectors of its label."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label")
    found, books = vector_codes.compress_vectors(vectors)
    # As text with a mark before it, a label can be told from a null one and joined like any other.
    labelled = found.withColumn("label", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")))
    errors = labelled.groupBy("label").agg(F.sum("error").alias("label_error"))
    joined = lookup_join(labelled, errors, "label", heavy_keys(labelled, "label"))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                         F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers over every document, and weigh the links by how many documents share them."""
    files = tokenizer_files()
    docs = with_row_key(_table(spark, sf_dir, "documents").select("doc_id", "text"), "key")
    found = token_alignment.align_texts(docs, *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = materialize(found.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    scored = token_alignment.score_links(aligned, *token_alignment.vocabulary_sizes(*files))
    return scored.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

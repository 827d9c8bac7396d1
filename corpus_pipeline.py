"""Prepare the ``documents`` table for training a language model, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents for the next one; the last
returns their token ids.  ``run`` writes every stage's result to shared storage and reads it
again, so a lost executor costs no more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm import bpe, decontamination, language_id, secret_scan, simhash
from vendora.llm.queries import rank_file
from vendora.llm.storage import materialize, with_row_key


def _packed(docs: DataFrame) -> DataFrame:
    """``text`` beside all other columns in one, ``row``, so that none of them meets a name that an operator uses."""
    return docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row"), "text")


def _unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents again, in their order."""
    return found.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and name the language where it is unknown.

    Only texts without any letter are rejected.  A known language stays as it is.  If no
    document names one, there is nothing to learn and unknown languages stay unknown.
    """
    model = language_id.fit_contexts(language_id.count_contexts(docs))
    if model is None:
        return language_id.with_letters(docs)
    found = language_id.identify_languages(_packed(docs), model).filter("lang_pred != 'und'")
    return _unpacked(found.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the first in the table.

    Rows are told apart by their place in the table, as ids may be missing or repeated.  The
    places are written once: another scan may divide the files differently and number anew.
    """
    keyed = materialize(with_row_key(_packed(docs), "place"), "keyed")
    prints = materialize(simhash.fingerprints(keyed.select(F.col("place").alias("doc_id"), "text")), "fingerprints")
    kept = simhash.near_duplicates(prints).filter("doc_id = component_id").select(F.col("doc_id").alias("place"))
    return _unpacked(keyed.join(kept, "place", "left_semi"), docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.benchmark_matches(_packed(docs), benchmark)
    return _unpacked(found.filter("size(matches) = 0"), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and bring the character counts up to date."""
    ratios = secret_scan.train_models(secret_scan.labelled_samples(docs))
    redacted = secret_scan.redact_secrets(docs, ratios)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (``ids``, ``n_tokens``) in the place of its text.

    If the documents have a column of such a name, it stays and the new one is called ``text_ids``
    or ``text_n_tokens``.
    """
    found = bpe.encode_texts(_packed(docs), rank_file())
    others = [c for c in docs.columns if c != "text"]
    free = lambda name: f"text_{name}" if name in others else name
    return found.select("row.*", F.col("ids").alias(free("ids")), F.expr("octet_length(ids) div 4").alias(free("n_tokens")))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

"""Held-out accuracy, and code lengths that are those of true probabilities."""

import collections
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from vendora.llm import language_id


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").filter("text is not null and lang is not null")
    apart = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_contexts(language_id.count_contexts(docs.filter(~apart)))
    rows = language_id.identify_languages(docs.filter(apart), model).filter("lang_pred != 'und'").collect()
    assert len(rows) > 150 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_each_context_has_probabilities_that_add_up_to_one():
    texts = {"a": "the cat and the hat", "b": "die katze und der hut"}
    counts = []
    for lang, text in texts.items():
        b = language_id._with_context(text).astype(int)
        run, n = np.unique(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:], return_counts=True)
        counts.append(pd.DataFrame({"lang": lang, "run": run, "n": n}))
    model = language_id.fit_contexts(pd.concat(counts))
    for context in ["the", "xyz", "", " ka", "\xff"]:
        before = model.bits(context)
        chance = [np.exp2(before - model.bits(context + chr(c))) for c in range(128)]
        whole = np.sum(chance, axis=0)
        assert (whole <= 1 + 1e-4).all()  # the other 128 bytes begin no character of their own here
        unseen = 128 * chance[1]
        assert np.allclose(whole + unseen, 1, atol=1e-3)
    assert language_id.predict(model, "the hat")[0] == "a" and language_id.predict(model, "der hut")[0] == "b"


def plain_code_length(samples, text):
    """PPM with exclusion as it is defined, byte by byte."""
    followers = collections.defaultdict(collections.Counter)
    for sample in samples:
        data = bytes(3) + sample.encode()
        for i in range(3, len(data)):
            for order in range(4):
                followers[data[i - order:i]][data[i]] += 1

    def chances(context):
        shorter = chances(context[1:]) if context else [1 / 256] * 256
        seen = followers.get(context)
        if not seen:
            return shorter
        weight = sum(seen.values()) + len(seen)
        left = sum(p for byte, p in enumerate(shorter) if byte not in seen)
        return [seen[byte] / weight if byte in seen else len(seen) / weight * p / left for byte, p in enumerate(shorter)]

    data = bytes(3) + text.encode()
    return -sum(math.log2(chances(data[i - 3:i])[data[i]]) for i in range(3, len(data)))


def test_code_lengths_are_those_of_plain_ppm(spark):
    samples = {"a": ["the cat", "and the hat"], "b": ["die katze", "der hut"], "c": ["été"]}
    rows = spark.createDataFrame([(t, lang) for lang, texts in samples.items() for t in texts], "text string, lang string")
    model = language_id.fit_contexts(language_id.count_contexts(rows))
    for text in ["the hut", "xyz é", "d", "hat hat"]:
        assert np.allclose(model.bits(text), [plain_code_length(samples[lang], text) for lang in model.languages], rtol=1e-4)


def test_rare_language_is_learned_from_a_small_sample(spark):
    rows = [(f"common words number {i} in a text", "en") for i in range(3000)] + [(f"wörter über große züge {i}", "de") for i in range(12)]
    counts = language_id.count_contexts(spark.createDataFrame(rows, "text string, lang string"), max_documents=100)
    assert language_id.predict(language_id.fit_contexts(counts), "große wörter")[0] == "de"
    begins = counts[counts["run"] < 256].groupby("lang")["n"].sum()  # the first byte of each sampled text
    assert begins["de"] == 12 and 20 <= begins["en"] <= 100


def test_many_languages_keep_all_contexts():
    rng = np.random.default_rng(1)
    runs = rng.integers(1, 200, (60000, 4)) @ np.array([1 << 24, 1 << 16, 1 << 8, 1])
    model = language_id.fit_contexts(pd.DataFrame({"lang": [f"l{i % 30:02}" for i in range(60000)], "run": runs, "n": 1}))
    size = int(model.symbol.max()) + 1
    s = model.symbol[np.stack([runs >> 24, runs >> 16 & 255, runs >> 8 & 255, runs & 255])]
    row = model.row[(s[0] * size + s[1]) * size + s[2]]
    assert len(np.unique(row)) == len(np.unique(runs >> 8)) and (model.place[row * size + s[3]] >= 0).all()
    assert model.cost.nbytes < 100_000_000


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "en", 0.5), (2, "", "en", 0.5), (3, "123 ...", "en", None), (3, "123 ...", "en", None),
                                  (None, "words here", "en", 1.0), (4, "Wörter " * 300000, None, 1.0)], "doc_id long, text string, lang string, score double")
    model = language_id.fit_contexts(language_id.count_contexts(rows))
    found = language_id.identify_languages(rows, model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert sorted(r.lang_pred for r in found.collect()) == ["en", "en", "und", "und", "und", "und"]
    assert language_id.fit_contexts(language_id.count_contexts(rows.limit(0))) is None
    assert {r.lang_pred for r in language_id.identify_languages(rows, None).collect()} == {"und"}

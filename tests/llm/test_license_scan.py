"""License phrases against a plain word search, and notices with small changes."""

import re

from vendora.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_places(text):
    words = WORD.findall((text or "").translate(LOWER))
    places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
              if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    return len(words), sorted(places)


def check(rows, texts):
    for row in rows:
        n, places = plain_places(texts[row.doc_id])
        assert row.n_words == n
        assert sorted((s.start, s.label) for s in row.spans if s.phrase) == places
        assert 0 <= row.score <= 1


def test_phrases_match_a_plain_search(spark):
    texts = [None, "", "...", "word", "CC BY", "cc-by cc by, CC\nBY by cc", "All rights reserved. all Rights reserved all rights",
             "general public general public license public license", "cc by " * 5000, "ÀLL rights reserved éall rights reserved", "K cc by"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(license_scan.scan_licenses(rows).collect(), texts)


def test_whole_table_matches_a_plain_search(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check(license_scan.scan_licenses(docs).collect(), {r.doc_id: r.text for r in docs.collect()})


def test_notices_with_changes(spark):
    notice = dict((label, text) for text, label in license_scan.NOTICES)["mit"].split()
    changed = notice[:9] + ["gladly"] + notice[9:20] + notice[21:]
    texts = [" ".join(changed), " ".join(notice[:8]), "Licensed under the Apache License, Version 2.0.", "the of the and of the license at the of"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = {r.doc_id: {s.label for s in r.spans} for r in license_scan.scan_licenses(rows).collect()}
    assert labels == {0: {"mit"}, 1: set(), 2: {"apache-2.0"}, 3: set()}


def test_relatives_keep_their_own_labels(spark):
    texts = ["Licensed under the GNU General Public License version 2.", "Licensed under the GNU General Public License, version 3",
             "licensed under a Creative Commons Attribution 4.0 International License",
             "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
             "licensed under the GNU General Public License version 2 and licensed under the GNU General Public License version 3"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = {r.doc_id: [s.label for s in r.spans if not s.phrase] for r in license_scan.scan_licenses(rows).collect()}
    assert labels == {0: ["gpl-2.0"], 1: ["gpl-3.0"], 2: ["cc-by-4.0"], 3: ["cc-by-sa-4.0"], 4: ["gpl-2.0", "gpl-3.0"]}


def test_scattered_pairs_are_no_notice(spark):
    """Every pair of a notice stands in the text, each a little farther from its place than the one before."""
    notice = next(text for text, label in license_scan.NOTICES if label == "apache-2.0" and text.startswith("unless")).split()
    scattered = " ".join(f"{a} {b} x{i} x" for i, (a, b) in enumerate(zip(notice, notice[1:])))
    backwards = " ".join(f"{a} {b}" for a, b in reversed(list(zip(notice[::2], notice[1::2]))))
    inserted = " ".join(notice[:20] + ["one", "two", "three"] + notice[20:])
    rows = spark.createDataFrame(list(enumerate([scattered, backwards, inserted])), "doc_id long, text string")
    spans = {r.doc_id: [(s.start, s.end, s.label) for s in r.spans] for r in license_scan.scan_licenses(rows).collect()}
    assert spans == {0: [], 1: [], 2: [(0, len(notice) + 3, "apache-2.0")]}


def test_later_parts_and_long_templates(spark):
    disclaimer = next(text for text, label in license_scan.NOTICES if label == "mit" and text.startswith("the software is provided"))
    long = " ".join(f"w{i}" for i in range(300))
    texts = ["Some code. " + disclaimer.upper(), "x " + long.replace("w150 ", "") + " y", " ".join(long.split()[:200]), "a " + long]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(rows, [*license_scan.NOTICES, (long, "long")], license_scan.PHRASES | {long: "exact"})
    spans = {r.doc_id: [(s.start, s.end, s.label, round(s.score, 3)) for s in r.spans] for r in found.collect()}
    assert spans == {0: [(2, 2 + len(disclaimer.split()), "mit", 1.0)], 1: [(1, 300, "long", round(297 / 299, 3))], 2: [],
                     3: [(1, 301, "exact", 1.0), (1, 301, "long", 1.0)]}


def test_repeated_rows_nulls_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "cc by", 1), (1, "cc by", 1), (None, "cc by", 2), (None, None, 2)], "doc_id long, text string, row int")
    found = license_scan.scan_licenses(rows)
    assert sorted((r.doc_id or 0, r.n_words, len(r.spans)) for r in found.collect()) == [(0, 0, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1)]
    assert license_scan.scan_licenses(rows.limit(0)).count() == 0
    assert "Python" not in found._jdf.queryExecution().toString()

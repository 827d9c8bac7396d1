"""License notices in texts, found by votes of matching word pairs on offset diagonals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.llm.storage import ascii_lower, with_row_key

#: Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Parts and usual short forms of public license notices, with SPDX-like labels.  Each part is found on its own.
NOTICES = [
    ("the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "mit"),
    ("the software is provided as is without warranty of any kind express or implied including but not limited to the"
     " warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or"
     " copyright holders be liable for any claim damages or other liability whether in an action of contract tort or"
     " otherwise arising from out of or in connection with the software or the use or other dealings in the software", "mit"),
    ("redistributions in binary form must reproduce the above copyright notice this list of conditions and the following"
     " disclaimer in the documentation and or other materials provided with the distribution", "bsd"),
    ("this software is provided by the copyright holders and contributors as is and any express or implied warranties"
     " including but not limited to the implied warranties of merchantability and fitness for a particular purpose are"
     " disclaimed in no event shall the copyright holder or contributors be liable for any direct indirect incidental"
     " special exemplary or consequential damages including but not limited to procurement of substitute goods or services"
     " loss of use data or profits or business interruption however caused and on any theory of liability whether in"
     " contract strict liability or tort including negligence or otherwise arising in any way out of the use of this"
     " software even if advised of the possibility of such damage", "bsd"),
    ("unless required by applicable law or agreed to in writing software distributed under the license is distributed on"
     " an as is basis without warranties or conditions of any kind either express or implied see the license for the"
     " specific language governing permissions and limitations under the license", "apache-2.0"),
    ("this program is distributed in the hope that it will be useful but without any warranty without even the implied"
     " warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details", "gpl"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at", "apache-2.0"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
     " documentation files the software to deal in the software without restriction", "mit"),
    ("licensed under the gnu general public license version 3", "gpl-3.0"),
    ("licensed under the gnu general public license version 2", "gpl-2.0"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general"
     " public license as published by the free software foundation", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that"
     " the following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by-4.0"),
    ("licensed under a creative commons attribution sharealike 4 0 international license", "cc-by-sa-4.0"),
]

#: Words that tell a license from its relatives.  A notice that has them counts only where they stand in the text too.
DISTINCTIONS = {"gpl-2.0": "version 2", "gpl-3.0": "version 3", "cc-by-4.0": "attribution 4 0", "cc-by-sa-4.0": "attribution sharealike 4 0"}

#: Runs of characters outside words: everything in ASCII but digits and lower-case letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_table(spark: SparkSession, notices: list[tuple[str, str]], phrases: dict[str, str],
                   distinctions: dict[str, str]) -> DataFrame:
    """One row for each template: its number, words, label, number of word pairs, whether it is a phrase, and its distinction."""
    listed = [(i, text, label, text.count(" "), i < len(phrases), None if i < len(phrases) else distinctions.get(label))
              for i, (text, label) in enumerate([*phrases.items(), *notices])]
    if any(pairs < 1 for _, _, _, pairs, _, _ in listed) or any(" " not in words for words in distinctions.values()):
        raise ValueError("a template or distinction has 2 words at least")
    return spark.createDataFrame(listed, "template int, words string, label string, pairs int, phrase boolean, distinction string")


def pair_places(templates: DataFrame) -> DataFrame:
    """One row for each word pair of each template, with its hash, its place and whether it belongs to the distinction."""
    words = F.split("words", " ")
    return (templates.select("template", "distinction", F.posexplode(F.arrays_zip(
                words.alias("a"), F.slice(words, 2, 1 << 30).alias("b"))).alias("place", "pair"))
            .filter("pair.b is not null")
            .withColumn("pair_text", F.concat_ws(" ", "pair.a", "pair.b"))
            .select("template", "place", F.xxhash64("pair.a", "pair.b").alias("hash"), "pair_text",
                    F.expr("coalesce(contains(concat(' ', distinction, ' '), concat(' ', pair_text, ' ')), false)").alias("telling")))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                  coverage: float = 0.8, drift: int = 3, distinctions: dict[str, str] = DISTINCTIONS) -> DataFrame:
    """Find license phrases and notices in every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of digits, ASCII letters (in lower case) and non-ASCII characters.  The
    hashes of all pairs of neighbouring words are joined to the places of the templates'
    pairs, and each hit votes for the diagonal "place in the text minus place in the
    template".  A phrase stands where all of its pairs agree on one diagonal.  A notice may
    have words inserted or left out: votes of diagonals at most ``drift`` apart count together.
    They do so in bands of twice that width which overlap by half, so a span is never much
    longer than its template, and its words stand in order but for as many places.  A span is
    verified by the different pairs of the notice in it: at least ``coverage`` of all, and every
    pair of the label's words in ``distinctions`` if the notice has them.  Of bands that overlap,
    the best counts; a short notice that follows itself at once may be one span.

    The templates are given by the caller and join as a broadcast; texts are never shuffled,
    only their hits and one count a row are.

    Returns for each row ``doc_id``, ``n_words``, ``spans`` (an array of start and end word,
    label, ``phrase`` flag and score, in order of place) and ``score``, the best share of a
    template that was found (0 without any).  A null or empty text has no words and no spans;
    repeated rows and null ids each keep a row of their own; other columns are ignored.
    """
    split = F.array_remove(F.split(ascii_lower(F.coalesce("text", F.lit(""))), SEPARATOR), "")
    # The one-element explode keeps the optimizer from splitting the text again for each use.
    words = with_row_key(docs.select("doc_id", "text"), "row").select("doc_id", "row", F.explode(F.array(split)).alias("words"))
    pairs = words.select("doc_id", "row", F.posexplode_outer(F.arrays_zip(
        F.col("words").alias("a"), F.slice("words", 2, 1 << 30).alias("b"))).alias("at", "pair"))
    pairs = pairs.select("doc_id", "row", "at", F.xxhash64("pair.a", "pair.b").alias("pair_hash"),
                         F.col("pair.a").alias("a"), F.col("pair.b").alias("b"))
    templates = template_table(docs.sparkSession, notices, phrases, distinctions)
    places = pair_places(templates)
    needed = places.groupBy("template").agg(F.sum(F.col("telling").cast("int")).alias("needed"))
    hits = pairs.join(F.broadcast(places),
                      F.expr("pair_hash = hash and concat_ws(' ', a, b) = pair_text"), "left")
    # Fixed-width columns only, so that the one pass over all word pairs aggregates in place:
    # each 64 places of a template have a mask of their own.
    votes = hits.groupBy("doc_id", "row", "template", (F.col("at") - F.col("place")).alias("diagonal"), F.expr("place div 64").alias("mask")).agg(
        F.max("at").alias("last"), F.min("at").alias("start"), F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("places"),
        F.bit_or(F.expr("if(telling, shiftleft(1L, place % 64), 0L)")).alias("telling"))

    known = templates.join(needed, "template").drop("words", "distinction")
    by_row = votes.repartition("doc_id", "row").join(F.broadcast(known), "template", "left")
    half = F.floor(F.col("diagonal") / max(drift, 1))
    bands = F.when(F.col("phrase"), F.array("diagonal")).when(F.col("template").isNotNull(), F.array(half - 1, half)).otherwise(F.array(F.lit(0)))
    span = ["doc_id", "row", "template", "label", "phrase", "pairs", "needed", "band"]
    merged = (by_row.withColumn("band", F.explode(bands))
              .groupBy(*span, "mask")
              .agg(F.max("last").alias("last"), F.min("start").alias("start"), F.bit_or("places").alias("places"), F.bit_or("telling").alias("telling"))
              .groupBy(*span)
              .agg(F.max("last").alias("last"), F.min("start").alias("start"), F.sum(F.bit_count("places")).alias("found"),
                   F.sum(F.bit_count("telling")).alias("told"))
              .withColumn("share", F.col("found") / F.col("pairs"))
              .withColumn("whole", (F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(coverage)) & (F.col("told") == F.col("needed"))))
    in_order = Window.partitionBy("doc_id", "row", "template").orderBy("band")
    rival = lambda shift: F.when(shift("whole").over(in_order) & (F.abs(shift("band").over(in_order) - F.col("band")) == 1), shift("share").over(in_order))
    best = F.col("phrase") | ((F.col("share") > F.coalesce(rival(F.lag), F.lit(0.0))) & (F.col("share") >= F.coalesce(rival(F.lead), F.lit(0.0))))
    merged = merged.withColumn("best", F.col("whole") & best)
    found = F.when(F.col("best"), F.struct("start", (F.col("last") + 2).alias("end"), "label", "phrase", F.col("share").alias("score")))
    return (merged.groupBy("doc_id", "row")
            .agg(F.coalesce(F.max("last") + 1, F.lit(0)).cast("long").alias("n_words"),
                 F.array_sort(F.collect_list(found)).alias("spans"),
                 F.coalesce(F.max(F.when(F.col("template").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"))
            .drop("row"))

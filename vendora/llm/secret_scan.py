"""Secrets in texts: assignments, access keys, hex strings, and strings that look random.

Two first-order character models, one of random strings and one of ordinary identifiers, are
compared by the logarithm of their likelihood ratio.  Both are trained on labelled samples.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of keys and identifiers; the models know these and nothing else.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"

#: Patterns of each kind, the group whose length counts, and its least length.  The order breaks ties.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
}

#: Strings of the alphabet that are long enough for the models to judge.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

_SPANS = "array<struct<start:int,end:int,rank:int,kind:string,value:string,byte_start:int,byte_end:int>>"

#: Running states are collected in blocks of this many, as adding one to an array copies the array.
BLOCK = 256


def labelled_samples(docs: DataFrame, max_documents: int = 20000) -> DataFrame:
    """Samples (``value``, ``random``) to train on, from about ``max_documents`` rows of ``docs`` at most.

    Each text gives its words, paths and names as ordinary identifiers, and its digest in hex,
    in base64 and in capitals with digits as random strings.  A hash of the text chooses the
    rows, so copies count once or not at all in the bound's expectation.
    """
    share = min(1.0, max_documents / max(docs.count(), 1))
    chosen = docs.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).filter("text is not null")
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z/][A-Za-z0-9+/_=-]{3,}"), F.lit(0))
    digest = F.unhex(F.sha2("text", 256))
    strings = F.array(F.lower(F.hex(digest)), F.base64(digest), F.regexp_replace(F.upper(F.base64(digest)), "[^A-Z0-9]", ""))
    return (chosen.select(F.explode(words).alias("value"), F.lit(False).alias("random"))
            .union(chosen.select(F.explode(strings), F.lit(True))))


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random over ordinary, of each character following each other one.

    A character's rare followers are estimated from how frequent they are anywhere, and a
    class without samples is an even distribution.  The result has one number for each pair of ``ALPHABET``, row by row: its
    size does not depend on the samples.
    """
    n = len(ALPHABET)
    place = lambda c: F.instr(F.lit(ALPHABET), F.col(c)) - 1
    letters = samples.select("random", F.explode(F.array(F.split("value", ""))).alias("letters"))
    pairs = letters.select("random", F.explode(F.arrays_zip(
        F.col("letters").alias("a"), F.slice("letters", 2, 1 << 30).alias("b"))).alias("pair")).select("random", "pair.*")
    counts = {True: [0] * (n * n), False: [0] * (n * n)}
    known = pairs.groupBy("random", "a", "b").count().withColumns({"a": place("a"), "b": place("b")})
    for row in known.filter("a >= 0 and b >= 0").collect():
        counts[row["random"]][row["a"] * n + row["b"]] += row["count"]

    def chances(count: list[int], weight: int = 5) -> list[float]:
        alone = [1 + sum(count[b::n]) for b in range(n)]
        return [(count[a * n + b] + weight * alone[b] / sum(alone)) / (sum(count[a * n:a * n + n]) + weight)
                for a in range(n) for b in range(n)]

    return [math.log(x) - math.log(y) for x, y in zip(chances(counts[True]), chances(counts[False]))]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _running(items: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The states after each of ``items``, from ``zero`` on; ``items`` should be bound by ``_let``."""
    def block(before: Column, i: Column) -> Column:
        return F.aggregate(F.slice(items, i * BLOCK + 1, F.lit(BLOCK)), F.array(before),
                           lambda states, item: F.concat(states, F.array(step(F.element_at(states, -1), item))))

    blocks = F.aggregate(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), F.array(F.array(zero)),
                         lambda done, i: F.concat(done, F.array(block(F.element_at(F.element_at(done, -1), -1), i))))
    # Each block begins with the state before it.
    states = F.flatten(F.transform(blocks, lambda states: F.slice(states, 2, BLOCK)))
    return F.when(F.size(items) > 0, states).otherwise(F.slice(F.array(zero), 1, 0))


def _matches(text: Column, kind: str, pattern: str, group: int, rank: int, least: int) -> Column:
    """All matches of ``pattern`` from left to right whose ``group`` has at least ``least`` characters.

    The text between the matches gives their places, counted in characters and in bytes.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    ends = lambda found: _running(found, F.struct(F.lit(0).alias("at"), F.lit(0).alias("byte")), lambda end, x: F.struct(
        (end["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
        (end["byte"] + F.octet_length(x["gap"]) + F.octet_length(x["match"])).alias("byte")))
    span = lambda x, end: F.struct((end["at"] - F.length(x["match"])).alias("start"), end["at"].alias("end"), F.lit(rank).alias("rank"),
                                   F.lit(kind).alias("kind"), x["value"].alias("value"),
                                   (end["byte"] - F.octet_length(x["match"])).alias("byte_start"), end["byte"].alias("byte_end"))
    found = _let(F.filter(pieces, lambda x: x["match"].isNotNull()), lambda found: F.zip_with(found, ends(found), span))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: F.length(s["value"]) >= least)).otherwise(F.array().cast(_SPANS))


def secret_spans(text: Column, ratios: list[float], margin: float = 10.0) -> Column:
    """All secrets of a text as an array of structs ``start``, ``end`` (exclusive), ``rank``, ``kind``, ``value``.

    Besides the kinds of ``PATTERNS``, a string of 20 or more key characters is of kind
    ``random`` if it is ``e ** margin`` times likelier under the model of random strings, and
    touches no other span.  Places count characters; ``byte_start`` and ``byte_end`` are the same
    places in bytes.  A null or empty text has no secrets.  The work grows in proportion to the
    text, also where it is one long string or a list of very many.
    """
    text, n, random = F.coalesce(text, F.lit("")), len(ALPHABET), len(PATTERNS)
    spans = F.array_sort(F.concat(*(_matches(text, kind, pattern, group, rank, least)
                                    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())),
                                  _matches(text, "random", CANDIDATE, 0, random, 0)))
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")

    def evidence(value: Column) -> Column:
        places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        return _let(places, lambda p: F.aggregate(F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p)), lambda a, b: a * n + b),
                                                  F.lit(0.0), lambda total, pair: total + F.get(table, pair)))

    def chosen(spans: Column) -> Column:
        known = lambda s: s["rank"] < random
        # How far the other kinds reach from the left, and where the next one begins.
        left = _running(spans, F.lit(0), lambda end, s: F.when(known(s), F.greatest(end, s["end"])).otherwise(end))
        right = _let(F.reverse(spans), lambda back: F.reverse(_running(
            back, F.lit(2**31 - 1), lambda start, s: F.when(known(s), s["start"]).otherwise(start))))
        apart = lambda x: (x["left"] <= x["span"]["start"]) & (x["right"] >= x["span"]["end"])
        kept = F.filter(F.arrays_zip(spans.alias("span"), left.alias("left"), right.alias("right")),
                        lambda x: F.when(known(x["span"]), True).when(apart(x), evidence(x["span"]["value"]) >= margin).otherwise(False))
        return F.transform(kept, lambda x: x["span"])

    return _let(spans, lambda spans: F.when(F.size(spans) > 0, chosen(spans)).otherwise(spans))


def scan_secrets(docs: DataFrame, ratios: list[float], margin: float = 10.0) -> DataFrame:
    """Add ``spans``, the secrets of each row's ``text``, to ``doc_id``.

    One row for each row of ``docs``, in one pass without a shuffle.  Null ids and repeated
    rows stay as they are; other columns are ignored.
    """
    # The one-element explode keeps the optimizer from finding the spans again for each use.
    return docs.select("doc_id", F.explode(F.array(secret_spans(F.col("text"), ratios, margin))).alias("spans"))


def redact_secrets(docs: DataFrame, ratios: list[float], margin: float = 10.0, mark: str = "[secret]") -> DataFrame:
    """Replace each run of overlapping secrets in ``text`` by ``mark``; all rows and columns stay."""
    def redacted(text: Column, spans: Column) -> Column:
        ends = _running(spans, F.lit(0), lambda end, s: F.greatest(end, s["byte_end"]))
        whole = F.encode(text, "UTF-8")

        def cut(ends: Column) -> Column:
            # A span that begins before the end of those to its left belongs to their run.
            before = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
            first = F.filter(F.zip_with(spans, before, lambda s, end: F.struct(end.alias("end"), s["byte_start"].alias("start"))),
                             lambda x: x["start"] >= x["end"])
            kept = F.transform(first, lambda x: F.substring(whole, x["end"] + 1, x["start"] - x["end"]).cast("string"))
            return F.concat(F.array_join(kept, mark), F.lit(mark), F.substring(whole, F.element_at(ends, -1) + 1, F.octet_length(text)).cast("string"))

        return _let(ends, cut)

    # The caller's columns stay together in one, so that no name of theirs can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    found = rows.select("row", F.explode(F.array(secret_spans(F.col("row.text"), ratios, margin))).alias("spans"))
    text = F.when(F.size("spans") > 0, redacted(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")

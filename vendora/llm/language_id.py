"""Language identification by prediction by partial matching (PPM).

For each language, the bytes that followed each context of zero to three bytes are counted.
A byte that a context has not seen costs an escape to the next shorter context.  The counts
are frozen after training, so the cost in bits of every byte in every context is known
beforehand, and a text's code length under a language is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
_LETTER = regex.compile(r"\p{L}")


def _with_context(text: str) -> np.ndarray:
    """The text's bytes behind three zero bytes, which stand for its beginning."""
    return np.frombuffer(b"\0" * ORDER + text.encode("utf-8", "surrogatepass"), np.uint8)


def count_contexts(samples: DataFrame, max_documents: int = 20000) -> pd.DataFrame:
    """Count each run of four bytes for each language in ``samples`` (``text``, ``lang``).

    About ``max_documents`` rows at most are used, which also bounds the number of counts.  Each
    language gives an equal part, or all of its rows if they are fewer, so that a rare one is
    learned as well; a hash of the text chooses the rows.  Counts are summed inside each task first.
    """
    rows = samples.filter("text is not null and lang is not null").select("text", "lang")
    sizes = rows.groupBy("lang").count().collect()  # the model has a column for each language, too
    share = F.lit(1.0)
    for lang, number in sizes:
        if number * len(sizes) > max_documents:
            share = F.when(F.col("lang") == lang, max_documents / len(sizes) / number).otherwise(share)
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                runs = []
                for text in texts:
                    b = _with_context(text).astype(np.uint32)
                    runs.append(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:])
                run, n = np.unique(np.concatenate(runs), return_counts=True)
                yield pd.DataFrame({"lang": lang, "run": run.astype(np.int64), "n": n})

    counts = chosen.mapInPandas(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    return counts.toArrow().to_pandas()  # columns, where toPandas may hold an object for each value


@dataclass
class ContextModel:
    """Costs in bits of each byte in each context, for all languages side by side.

    Only bytes that followed a context in some language have costs there.  For any other byte the
    context has the costs of its escape, and the next shorter context those of the byte.
    """

    languages: list[str]
    symbol: np.ndarray  # numbers the bytes that training saw; 0 stands for all others
    row: np.ndarray  # of each context of three symbols, the number of the longest known part of it
    shorter: np.ndarray  # of each row, the row of the context without its first byte
    escape: np.ndarray  # rows x languages
    place: np.ndarray  # of each row and symbol, where its costs are, or -1
    cost: np.ndarray  # places x languages

    def bits(self, text: str) -> np.ndarray:
        """The text's code length under each language."""
        total, size = np.zeros(len(self.languages)), int(self.symbol.max()) + 1
        data = _with_context(text)
        for start in range(0, len(data) - ORDER, 1 << 20):  # bounds memory for very long texts
            s = self.symbol[data[start:start + (1 << 20) + ORDER]]
            row, last = self.row[(s[:-3] * size + s[1:-2]) * size + s[2:-1]], s[3:]
            while len(row):
                place = self.place[row * size + last]
                unseen = place < 0
                total += self.cost[place[~unseen]].sum(0, dtype=float)
                row, last = row[unseen], last[unseen]
                total += self.escape[row].sum(0, dtype=float)
                row = self.shorter[row]
        return total


def fit_contexts(counts: pd.DataFrame) -> ContextModel | None:
    """Work out all costs from the counts of runs of four bytes (``lang``, ``run``, ``n``).

    In a context seen n times with d different next bytes, an escape has probability
    d / (n + d) and a byte seen c times has c / (n + d).  After an escape, the shorter context
    chooses among the bytes not seen in the longer one, so each context's probabilities add
    up to one.  The shortest context falls back on all 256 bytes alike.  Without counts there
    is no model.

    No context is left out.  The model has a number for each language and each different run of
    up to four bytes that the sample holds.
    """
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    lang, n = np.searchsorted(languages, counts["lang"].to_numpy()), counts["n"].to_numpy(float)
    runs = counts["run"].to_numpy(np.int64)
    parts = np.stack([runs >> 24, runs >> 16 & 255, runs >> 8 & 255, runs & 255], axis=1)
    seen = np.unique(parts)
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size, s = len(seen) + 1, symbol[parts]

    # Before any context, all bytes are alike; symbol 0 has the share of those that training did not see.
    pairs, chance = np.arange(size), np.full((size, len(languages)), 1 / 256)
    chance[0] = 1 - len(seen) / 256
    row, rows, known = np.zeros(1, np.int64), 0, np.zeros(1, np.int64)
    shorter, escapes, places, costs = [], [], [], []
    for order in range(ORDER + 1):
        context = np.zeros(len(s), np.int64)
        for k in range(ORDER - order, ORDER):
            context = context * size + s[:, k]
        before, before_chance = pairs, chance
        # The last resort, the empty context, has every symbol.
        pairs, at = np.unique(context * size + s[:, ORDER], return_inverse=True) if order else (np.arange(size), s[:, ORDER])
        count = np.zeros((len(pairs), len(languages)))
        np.add.at(count, (at, lang), n)
        keys, first, own = np.unique(pairs // size, return_index=True, return_inverse=True)
        cut = size ** max(order - 1, 0) * size
        below = before_chance[np.searchsorted(before, pairs % cut)]
        summed = lambda values: np.add.reduceat(values, first)
        total, different, used = summed(count), summed((count > 0).astype(float)), summed(np.where(count > 0, below, 0))
        left = np.maximum(1 - used, 0)
        full = left <= 1e-12  # a context that every byte has followed has no escape
        weight = np.maximum(np.where(full, total, total + different), 1)
        scale = np.divide(np.where(total > 0, different / weight, 1), left, out=np.zeros_like(left), where=~full)
        chance = np.where(count > 0, count / weight[own], scale[own] * below)
        bits = lambda p: -np.log2(np.maximum(p, 1e-30)).astype(np.float32)
        place = np.full(len(keys) * size, -1, np.int32)
        place[own * size + pairs % size] = sum(map(len, costs)) + np.arange(len(pairs))
        alone = np.where(pairs % size == 0, max(256 - len(seen), 1), 1)[:, None]  # one of the unseen bytes
        costs.append(bits(chance / alone))
        places.append(place)
        escapes.append(bits(scale))
        shorter.append(np.searchsorted(known, keys % (cut // size)) + rows - len(known) if order else np.zeros(1, np.int64))
        row = np.tile(row, size) if order else row
        row[keys] = rows + np.arange(len(keys))
        rows, known = rows + len(keys), keys
    return ContextModel(languages, symbol, row.astype(np.int32), np.concatenate(shorter), np.concatenate(escapes),
                        np.concatenate(places), np.concatenate(costs))


def has_letter(text: str | None) -> bool:
    return bool(text and _LETTER.search(text))


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` has a letter of any script."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([has_letter(text.as_py()) for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def predict(model: ContextModel | None, text: str | None) -> tuple[str, float]:
    """The language with the shortest code, and its share of the probability of all languages.

    ``und`` and 0 if the text is null or has no letter, or if nothing was learned.  Of equal
    languages the first by name is taken.
    """
    if not model or not has_letter(text):
        return "und", 0.0
    bits = model.bits(text)
    best = int(bits.argmin())
    return model.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def identify_languages(docs: DataFrame, model: ContextModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, from its whole ``text``.

    Columns of these names are replaced; the others stay.  Repeated rows each keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    names, at = [*docs.columns, "lang_pred", "score"], docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(shared.value, text.as_py()) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())], names)

    return docs.mapInArrow(score, ", ".join(f"`{c}` {kind}" for c, kind in [*docs.dtypes, ("lang_pred", "string"), ("score", "double")]))

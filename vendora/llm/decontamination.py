"""Passages of benchmark items in texts, allowing for small edits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.llm.storage import materialize, with_row_key

_SPACE = regex.compile(r"\s+")
MATCHES = "array<struct<item_id:bigint,end:int,distance:int>>"


def normalize(text: str | None) -> str:
    """Case-folded text with single spaces."""
    return _SPACE.sub(" ", (text or "").casefold()).strip()


def pieces(item: str, rate: float) -> tuple[int, list[tuple[int, str]]]:
    """An item's error budget, and its cut into one piece more than that: (start, piece)."""
    budget = min(int(len(item) * rate), max(len(item) - 1, 0))
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return budget, [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and where that part ends.

    Myers' bit-parallel method: two bit vectors hold the column of vertical differences, and
    one addition moves them on by a character.  Of equal parts the first counts.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance, best, end = full, 0, size, size, 0
    for i, c in enumerate(text, 1):
        equal = places.get(c, 0)
        diagonal = ((equal & up) + up ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += 1 if rise & top else -1 if fall & top else 0
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(diagonal | rise)) & full, rise & diagonal & full
        if distance < best:
            best, end = distance, i
    return best, end


class Matcher:
    """Finds the items of one benchmark in normalized texts."""

    def __init__(self, items: dict[int, str], rate: float):
        self.items, self.found = {}, ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for number, item in items.items():
            if item:
                budget, parts = pieces(item, rate)
                self.items[number] = item, budget
                for start, piece in parts:
                    places.setdefault(piece, []).append((number, start + len(piece) - 1))
        for piece, where in places.items():
            self.found.add_word(piece, where)
        if places:
            self.found.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, int]]:
        """(item, end, distance) of each item that some part of ``text`` is near enough to: the nearest part.

        An edit can spoil one piece only, so one of them is left unchanged in every part within
        the budget.  Each hit of a piece says where the item would start, to within the budget.
        """
        starts: dict[int, set[int]] = {}
        for end, where in self.found.iter(text) if self.items else ():
            for number, offset in where:
                starts.setdefault(number, set()).add(end - offset)
        out = []
        for number, hits in starts.items():
            item, budget = self.items[number]
            best, windows = (budget + 1, 0), []
            for start in sorted(hits):  # windows that overlap are read once
                low, high = max(0, start - budget), start + len(item) + budget
                if text.startswith(item, max(start, 0)):
                    best, windows = (0, start + len(item)), []
                    break
                if windows and low <= windows[-1][1]:
                    windows[-1][1] = high
                else:
                    windows.append([low, high])
            for low, high in windows:
                distance, end = best_match(item, text[low:high])
                best = min(best, (distance, low + end))
            if best[0] <= budget:
                out.append((number, best[1], best[0]))
        return sorted(out)


def item_parts(benchmark: DataFrame, max_bytes: int) -> Iterator[tuple[list[int], dict[int, str]]]:
    """The different items in order, in parts of at most ``max_bytes`` of text or of one item: ids and even texts."""
    ids, items, size = [], {}, 0
    for row in benchmark.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        item = normalize(row["text"])
        more = len(item.encode("utf-8", "surrogatepass"))
        if ids and size + more > max_bytes:
            yield ids, items
            ids, items, size = [], {}, 0
        items[len(ids)] = item
        ids.append(row["item_id"])
        size += more
    yield ids, items


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, rate: float = 0.08, max_bytes: int = 4_000_000) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) in the whole texts of ``docs``.

    An item is in a text if some part of the text is within ``rate`` times the item's length
    in edits of single characters, after both are case-folded and white space is made even.
    Every such item is found.

    Adds ``matches`` to the rows of ``docs``: an array of ``item_id``, ``end`` (place in the
    even text where the nearest part ends) and ``distance``, by item; empty where nothing
    matches, and for null or empty texts.  Null and empty items match nothing; items with the
    same id count as that id.  Repeated rows each keep their row.

    The benchmark is broadcast.  One larger than ``max_bytes`` is cut into parts; the texts are
    then written once and searched for one part after the other, so no task holds more than one.
    The search tables of a part take some sixty times its text in memory.
    """
    used = benchmark.filter("item_id is not null and text is not null")
    docs = docs.drop("matches")
    parts = item_parts(used, max_bytes)
    first, second = next(parts), next(parts, None)
    if second is None:
        return _search(docs, first, rate)
    keyed = materialize(with_row_key(docs.select(F.struct(*docs.columns).alias("doc")), "row"), "keyed-texts")
    texts = keyed.select("row", "doc.text")
    found = None
    for number, part in enumerate(chain([first, second], parts)):
        matched = _search(texts, part, rate).filter("size(matches) > 0").select("row", F.lit(number).alias("part"), "matches")
        matched = materialize(matched, "part-matches")
        found = matched if found is None else found.union(matched)
    listed = F.array_sort(F.collect_list(F.struct("part", "matches")))
    found = found.groupBy("row").agg(F.flatten(F.transform(listed, lambda x: x["matches"])).alias("matches"))
    return keyed.join(found, "row", "left").select("doc.*", F.coalesce("matches", F.array().cast(MATCHES)).alias("matches"))


def _search(docs: DataFrame, part: tuple[list[int], dict[int, str]], rate: float) -> DataFrame:
    """Add ``matches`` with the items of one part."""
    shared = docs.sparkSession.sparkContext.broadcast(part)
    names, at = [*docs.columns, "matches"], docs.columns.index("text")
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("end", pa.int32()), ("distance", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items = shared.value
        matcher = Matcher(items, rate)
        for batch in batches:
            found = [[{"item_id": ids[n], "end": end, "distance": d} for n, end, d in matcher.matches(normalize(t.as_py()))]
                     for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names)

    schema = ", ".join(f"`{c}` {t}" for c, t in [*docs.dtypes, ("matches", MATCHES)])
    return docs.mapInArrow(search, schema)

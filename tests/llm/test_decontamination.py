"""Benchmark matches against edit distances by the plain recurrence."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from vendora.llm import decontamination


def plain_distance(item, text):
    """The least edit distance of the item to any part of the text."""
    above = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        row = [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (c != d)))
        above = row
    return min(above)


@settings(max_examples=300, deadline=None)
@given(item=st.text("abc", min_size=1, max_size=90), text=st.text("abc", max_size=60))
def test_bit_parallel_distance(item, text):
    assert decontamination.best_match(item, text)[0] == plain_distance(item, text)


def test_every_match_within_the_budget_is_found():
    chance = random.Random(6)
    word = lambda: "".join(chance.choice("abcdefgh") for _ in range(chance.randint(2, 8)))
    items = {i: " ".join(word() for _ in range(20)) for i in range(12)}
    matcher = decontamination.Matcher(items, 0.08)
    for _ in range(150):
        number = chance.randrange(12)
        passage = list(items[number])
        for _ in range(chance.randint(0, 12)):
            at = chance.randrange(len(passage))
            passage[at:at + chance.choice([0, 1])] = chance.choice(["", "x", "a"])
        text = " ".join(word() for _ in range(10)) + " " + "".join(passage) + " " + word()
        expected = {n: d for n, item in items.items() if (d := plain_distance(item, text)) <= int(len(item) * 0.08)}
        assert {n: d for n, _, d in matcher.matches(text)} == expected


def test_odd_rows(spark):
    item = "A question about the length of rivers in the north of the country"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (None, "x"), (3, "  ")], "item_id long, text string")
    rows = spark.createDataFrame([(1, "Before. " + item.upper().replace(" ", "\n ") + " after", 5), (1, None, 5), (None, "", None),
                                  (2, item[:30], 5), (3, "y" * 200000 + item.replace("rivers", "river"), 5)], "doc_id long, text string, matches int")
    found = decontamination.benchmark_matches(rows, benchmark)
    assert found.columns == ["doc_id", "text", "matches"]
    assert sorted((r.doc_id or 0, [(m.item_id, m.distance) for m in r.matches]) for r in found.collect()) == [
        (0, []), (1, []), (1, [(1, 0)]), (2, []), (3, [(1, 1)])]
    assert decontamination.benchmark_matches(rows.limit(0), benchmark).count() == 0
    assert all(not r.matches for r in decontamination.benchmark_matches(rows, benchmark.limit(0)).collect())


def test_large_benchmark_is_matched_in_parts(spark):
    items = [f"Question {i}: how many {w} are on the table in the hall?" for i, w in enumerate(["apples", "pears", "plums", "figs", "nuts"])]
    benchmark = spark.createDataFrame([(i // 2, item) for i, item in enumerate(items)], "item_id long, text string")
    texts = [" and ".join(items), items[3], items[3], None, "nothing", items[4].replace("hall", "halls")]
    rows = spark.createDataFrame([(None if i == 2 else i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    whole = decontamination.benchmark_matches(rows, benchmark)
    listed = lambda found: sorted(map(str, found.collect()))
    assert len(whole.first().matches) == 5
    for max_bytes in (10, 130):  # one and two items a part
        found = decontamination.benchmark_matches(rows, benchmark, max_bytes=max_bytes)
        assert found.columns == whole.columns and listed(found) == listed(whole)

import itertools
import os
import random

import duckdb

from vendora.llm import queries
from vendora.llm.url_filter import URL_VERDICTS_SQL, filter_urls

RULES = "host string, path string, verdict string"


def brute_force(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    ends = [rest.index(c) for c in "/?#" if c in rest]
    host, tail = rest[:min(ends, default=len(rest))], rest[min(ends, default=len(rest)):]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    path = tail.split("?")[0].split("#")[0]
    fitting = [(len(h + p), len(h), verdict == "block", h + p) for h, p, verdict in rules
               if h and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    if not fitting:
        return host, path, None, default
    *_, block, rule = max(fitting)
    return host, path, rule, "block" if block else "allow"


def judged(spark, urls, rules, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = filter_urls(pages, spark.createDataFrame(rules, RULES), **options)
    return [tuple(r)[2:] for r in found.orderBy("page_id").collect()]


def test_equals_brute_force_on_random_urls_and_rules(spark):
    random.seed(5)
    hosts = ["a.b", "b", "a", "x.a.b", "B.a", "", "a..b", ".b", "b.", "é.a", "b:80"]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab", "//", "/a/b/é"]
    urls = [f"http://{h}{p}{end}" for h, p, end in itertools.product(hosts, paths, ["", "?a/b", "#x?/a"])]
    urls += [None, "", "a.b/a", "http:/a.b/", "x://a.b/a://b/", "://b", "http://" + "a." * 3000 + "b/" + "a/" * 3000]
    rules = [(random.choice(["a.b", "b", "a", "x.a.b"]), random.choice(paths), random.choice(["allow", "block"])) for _ in range(12)]
    rules += [("a", "/a", "allow"), ("a", "/a", "block"), (None, "/", "block"), ("", "/a", "block"), ("b", None, "block"), ("b", "a", "block")]
    expected = [brute_force(u, rules) for u in urls]
    assert judged(spark, urls, rules) == expected
    assert judged(spark, urls, rules, broadcast_rules=0) == expected


def test_without_rules_or_rows(spark):
    assert judged(spark, ["http://a.b/c"], [], default="block") == [("a.b", "/c", None, "block")]
    assert judged(spark, [], [("a", "/", "allow")]) == []


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "http://a/x", "mine", 5, 7), (1, "http://a/x", "mine", 5, 7), (None, None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string, key int, code int")
    found = filter_urls(pages, spark.createDataFrame([("a", "/", "block")], RULES))
    assert found.columns == ["page_id", "url", "key", "code", "host", "path", "rule", "verdict"]
    blocked = (1, "http://a/x", 5, 7, "a", "/x", "a/", "block")
    assert sorted(map(tuple, found.collect()), key=str) == [blocked, blocked, (None, None, None, None, "", "", None, "allow")]


def test_page_verdicts_match_sql(spark, sf001):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{os.path.join(sf001, 'pages.parquet')}')")
        expected = db.execute(URL_VERDICTS_SQL).fetchall()
    found = queries.page_url_verdicts(spark, sf001)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)

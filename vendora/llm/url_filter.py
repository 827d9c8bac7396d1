"""Allow and block rules for URLs, matched by digests of host suffixes and path prefixes.

A rule names a host and the start of a path, such as ``example.com/en/``.  It fits the host
itself and all of its subdomains.  Each URL is expanded into all such expressions that could be
a rule, these meet the rules by the first bytes of their digests, and the whole digest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendora.llm.storage import ascii_lower

#: Lists of at most this many rules (some 60 MB) are sent to every executor; longer ones meet the expressions in a shuffle.
BROADCAST_RULES = 500_000

URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, action) AS (VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
cut AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (SELECT page_id, regexp_extract(rest, '^[^/?#]*') AS stored, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM cut),
urls AS (SELECT page_id, translate(stored, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM parts)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       COALESCE(arg_max(action, length(rule_host || rule_path)), 'allow') AS verdict
FROM urls LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL.

    The host ends before the first ``/``, ``?`` or ``#`` and has A to Z lower-cased; the path ends
    before ``?`` or ``#``.  Both are empty without ``://``, and for a null.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return ascii_lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, path), 256))


def _prefix(digest: Column) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("long")


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", broadcast_rules: int = BROADCAST_RULES) -> DataFrame:
    """Judge the ``url`` of every row; returns the rows with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  Among the rules that
    fit a URL the longest wins, of equally long ones that with the longer host, and ``block`` if both
    verdicts stand for the same host and path.  ``rule`` is the winner's text, or null where no rule
    fits and ``default`` is the verdict.

    A null URL, or one without ``://``, has an empty host and path and no rule.  Repeated rows are
    judged one by one.  Columns of ``pages`` with one of the four new names are replaced.  Rules that
    no URL can fit are without effect: those with a null, an empty host or a path that does not
    start with ``/``, unless it is empty.

    A URL has as many expressions as there are pairs of a number of host labels and a length of
    path among the rules, which does not grow with the rules' number.  They are reduced to one row
    a URL before that is shuffled, so that a rule which fits most URLs gathers nothing in one task.
    """
    host, path = ascii_lower("host"), F.col("path")
    usable = rules.select(host.alias("host"), path.alias("path"), (F.col("verdict") == "block").cast("long").alias("block")).filter(
        "host != '' and (path = '' or path like '/%') and block is not null")
    labels, length = F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")
    # The winner is the greatest code: its length, then its host's length, then its verdict.
    code = (F.length("host") + F.length("path")).cast("long") * 2**32 + F.length("host") * 2 + F.col("block")
    digests = usable.select(_digest(F.col("host"), path).alias("digest"), code.alias("code")).select(
        _prefix(F.col("digest")).alias("prefix"), "digest", "code")
    shapes = usable.groupBy(labels, length).count().collect()
    if sum(s["count"] for s in shapes) <= broadcast_rules:
        digests = F.broadcast(digests)

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    url_host, url_path = split_url(F.col("url"))
    urls = pages.select(F.monotonically_increasing_id().alias("key"), F.struct(*kept).alias("row"), url_host.alias("host"), url_path.alias("path"))
    known = F.array(*(F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["length"]).alias("length")) for s in shapes)) if shapes else \
        F.array().cast("array<struct<labels int, length int>>")
    possible = F.filter(known, lambda s: (s["labels"] <= F.size(F.split("host", r"\."))) & (s["length"] <= F.length("path")))
    expressions = urls.select("*", F.explode_outer(possible).alias("shape")).withColumn(
        "wanted", _digest(F.call_function("substring_index", "host", F.lit("."), -F.col("shape.labels")),
                          F.call_function("left", "path", F.col("shape.length"))))
    found = expressions.join(digests, _prefix(F.col("wanted")) == F.col("prefix"), "left")
    best = found.groupBy("key", "row", "host", "path").agg(F.max(F.when(F.col("wanted") == F.col("digest"), F.col("code"))).alias("code"))
    host_length = F.expr("cast(code % 4294967296 div 2 as int)")
    rule = F.concat(F.call_function("right", "host", host_length),
                    F.call_function("left", "path", F.expr("cast(code div 4294967296 as int)") - host_length))
    verdict = F.when(F.col("code").isNull(), default).when(F.col("code") % 2 == 1, "block").otherwise("allow")
    return best.select("row.*", "host", "path", rule.alias("rule"), verdict.alias("verdict"))

"""URL rules, in DataFrame expressions only: an index by rare tokens picks the rules to try.

Each rule is a regular expression over `host + path`.  It is filed under one word
that every URL it fits must contain whole: of the words in its pattern, the one that
the fewest URLs have.  A URL's words fetch the rules filed under them, and only those
run their regular expression.  Rules without such a word are tried on every URL.

The rules travel inside the plan, so their number is checked; URLs are neither
shuffled nor joined.  A null URL, or one without `://`, has an empty host and path
and fits no rule.  Rows are never dropped or merged; repeated rows stay.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.llm.common import let, read_table

MAX_RULES = 20_000
ENTRY = "struct<token:string,name:string,pattern:string,verdict:string,rank:int>"


@dataclass(frozen=True)
class Rule:
    """`pattern` is searched in host + path; `tokens` are words that a fitting URL has whole, in lower case."""
    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def site_rule(name: str, verdict: str) -> Rule:
    """A rule written `host/path`: the host or its subdomains, where the path starts with `/path`.

    Longer rules outrank shorter ones.
    """
    host, _, path = name.partition("/")
    whole = re.split(r"[^0-9a-z]+", f"{host}/{path}".lower())
    return Rule(name, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape('/' + path)}", tuple(t for t in whole[:-1] if t),
                verdict, 1000 + len(name))


SITE_RULES = (
    site_rule("org/", "allow"), site_rule("example.org/es/", "block"), site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"), site_rule("com/de/", "block"),
)

#: Words that mark pages without prose; a URL is blocked where one stands as a path segment of its own.
NO_PROSE = ("login", "signin", "signup", "register", "cart", "checkout", "basket", "wishlist", "unsubscribe",
            "porn", "xxx", "casino", "betting", "torrent")
PATTERN_RULES = tuple(
    Rule(f"segment {word}", rf"/{word}(?:[/.]|$)", (word,), "block", 1) for word in NO_PROSE
)


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), r"[^0-9a-z]+"))


def index_rules(addresses: Column, urls: DataFrame, rules: tuple[Rule, ...]) -> list[dict]:
    """Each rule with the one of its tokens that the fewest rows of `urls` contain ('' if it has none)."""
    words = sorted({t for r in rules for t in r.tokens})
    found = (urls.select(F.explode(_tokens(addresses)).alias("token")).where(F.col("token").isin(words))
             .groupBy("token").count().collect()) if words else []
    count = {r.token: r["count"] for r in found}
    return [{"token": min(r.tokens, key=lambda t: (count.get(t, 0), t), default=""), "name": r.name,
             "pattern": r.pattern, "verdict": r.verdict, "rank": r.rank} for r in rules]


def judge(urls: DataFrame, url_col: str = "url", rules: tuple[Rule, ...] = SITE_RULES + PATTERN_RULES,
          default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` (the fitting rule of the highest rank, else null) and `verdict`."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; a plan holds {MAX_RULES} at most")
    url = F.col(url_col)
    address = F.concat(url_host(url), url_path(url))
    filed = index_rules(address, urls, rules)
    # an array of buckets by the token's hash, so that a word finds its rules in one step
    n = max(1, 2 * len({x["token"] for x in filed}))
    spark = urls.sparkSession
    tokens = sorted({x["token"] for x in filed})
    place = dict(spark.createDataFrame([(t,) for t in tokens], "t string")
                 .select("t", F.pmod(F.hash("t"), F.lit(n))).collect()) if tokens else {}
    buckets: list[list[dict]] = [[] for _ in range(n)]
    for x in filed:
        buckets[place[x["token"]]].append(x)
    index = F.from_json(F.lit(json.dumps(buckets)), f"array<array<{ENTRY}>>")

    def fitting(where: Column) -> Column:
        words = F.array_union(F.array(F.lit("")), _tokens(where))
        candidates = F.flatten(F.transform(words, lambda w: F.filter(
            F.get(index, F.pmod(F.hash(w), F.lit(n))), lambda r: r["token"] == w)))
        hits = F.filter(candidates, lambda r: F.regexp_like(where, r["pattern"]))
        return F.array_max(F.transform(hits, lambda r: F.struct(r["rank"], r["name"], r["verdict"])))

    best = F.col("_best")
    return (urls.withColumns({"host": url_host(url), "path": url_path(url), "_best": let(address, fitting)})
            .withColumns({"rule": best["name"], "verdict": F.coalesce(best["verdict"], F.lit(default))}).drop("_best"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL; `pattern` names a fitting pattern rule."""
    judged = judge(read_table(spark, folder, "pages").select("page_id", "url"))
    site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict",
                         F.when(~site, F.col("rule")).alias("pattern"))

"""Verdicts on URLs from pattern rules, with column expressions only.

Every rule has literal tokens that a URL it fits must hold. A rule is indexed under the one of
them that fewest URLs hold; the tokens of a URL fetch its candidate rules, and only those run
their regular expressions. Each distinct address is judged once.

The host is what stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in
lower case (A-Z only); the path goes on up to ``?``, ``#`` or the end. A null URL or one without
``://`` has neither, fits no rule and is allowed.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "rule string, pattern string, tokens array<string>, verdict string, rank int"


class Rule(NamedTuple):
    """A pattern over host and path; of several that fit a URL, the highest rank wins."""

    rule: str
    pattern: str
    tokens: list[str]
    verdict: str
    rank: int


def site_rule(site: str, verdict: str) -> Rule:
    """Fits a host with all its subdomains where the path starts as given, as in ``example.org/en/``.

    The longest such rule wins, and any of them over word rules.
    """
    host, slash, path = site.partition("/")
    whole = (slash + path)[:(slash + path).rfind("/") + 1]  # a path may end inside a token
    tokens = re.findall("[a-z0-9]+", (host + whole).lower())
    return Rule(site, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tokens, verdict, len(site))


def word_rule(phrase: str, verdict: str) -> Rule:
    """Fits where the words of a phrase stand one after another in the host or path."""
    words = phrase.lower().split()
    between = "[^A-Za-z0-9]+"
    return Rule(phrase, f"(?i)(?<![A-Za-z0-9]){between.join(words)}(?![A-Za-z0-9])", words, verdict, 0)


# Words of addresses that rarely lead to prose worth training on.
BLOCKED_WORDS = ("casino", "bets", "betting", "poker", "pills", "viagra", "porn", "xxx", "escort", "torrent",
                 "payday loan", "replica watches")


def address(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL column; empty strings where there are none."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per input row: id, host, path, the winning rule and its pattern (or null) and the verdict."""
    spark = pages.sparkSession
    host, path = address(F.col(url_column).cast("string"))
    addresses = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    target = F.concat("host", "path")
    tokens = addresses.select(target.alias("target")).distinct().select(
        "target", F.explode(F.array_distinct(F.split(F.lower("target"), "[^a-z0-9]+"))).alias("token"))

    table = spark.createDataFrame(rules, RULE_SCHEMA)
    options = table.select("rule", "pattern", "verdict", "rank", F.explode("tokens").alias("token"))
    held = tokens.join(options.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    index = options.join(held, "token", "left").groupBy("rule", "pattern", "verdict", "rank").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("rarest"))

    fitting = tokens.join(index.withColumn("token", F.col("rarest.token")), "token").where("target rlike pattern")
    best = fitting.groupBy("target").agg(F.max(F.struct("rank", "rule", "pattern", "verdict")).alias("best"))
    return addresses.withColumn("target", target).join(best, "target", "left").select(
        id_column, "host", "path", "best.rule", "best.pattern", "best.rank",
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))

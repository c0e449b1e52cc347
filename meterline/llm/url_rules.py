"""URL filtering with many pattern rules, each indexed by its rarest literal token.

A rule can only match a URL that contains all of the rule's literal tokens, so it is enough to look for
the rarest one. URLs fetch their candidate rules by joining on tokens, and only those run their regular
expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.shared import LOWER, UPPER
from meterline.sources.tables import stored

RULE_SCHEMA = "name string, verdict string, pattern string, tokens array<string>, weight int"


@dataclass(frozen=True)
class Rule:
    """A regular expression over ``host + path``, the whole tokens that every match contains, and a weight
    that decides between fitting rules."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int


def site_rule(name: str, verdict: str) -> Rule:
    """Rule for a host with its subdomains and all paths that begin as given, like ``example.org/en/``."""
    closed = re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", name)
    return Rule(name, verdict, rf"^(?:[^/]*\.)?{re.escape(name)}", tuple(closed), len(name))


def word_rule(word: str, verdict: str = "block", in_host: bool = False) -> Rule:
    """Rule without a name for URLs that contain ``word`` as a whole token, in any case; ``in_host``: only in the host."""
    place = "^[^/]*" if in_host else ""
    return Rule(None, verdict, rf"(?i){place}(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word.lower(),), 0)


def wildcard_rules(table: DataFrame) -> DataFrame:
    """Rules from a table of any length with the columns ``pattern`` and ``verdict``, for :func:`judge_urls`.

    A pattern names a host with its subdomains, and after a slash the beginning of a path; ``*`` stands for any
    characters: ``example.com``, ``example.com/ads/``, ``example.*/*/print``. Case matters in paths only, longer
    patterns win. Null and blank patterns are left out.
    """
    pattern = F.trim("pattern")
    whole_host = ~pattern.contains("/")
    host = F.translate(F.substring_index(pattern, "/", 1), UPPER, LOWER)
    name = F.concat(host, F.expr("substring(trim(pattern), length(substring_index(trim(pattern), '/', 1)) + 1)"))
    literal = F.regexp_replace(F.regexp_replace(name, r"([^A-Za-z0-9*\s\x{80}-\x{10FFFF}])", r"\\$1"), r"\*+", ".*")
    ending = F.when(whole_host, F.lit("(?:/|$)")).otherwise(F.lit(""))
    # A token counts if the pattern itself closes it on both sides; the end of a host does, too.
    closed = F.concat(name, F.when(whole_host, F.lit("/")).otherwise(F.lit("")))
    tokens = F.regexp_extract_all(F.translate(closed, UPPER, LOWER), F.lit(r"(?<![a-z0-9*])([a-z0-9]+)(?=[^a-z0-9*])"))
    return table.where(F.length(pattern) > 0).select(
        name.alias("name"), "verdict", F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), literal, ending).alias("pattern"),
        tokens.alias("tokens"), F.length(name).alias("weight"))


#: Tokens of hosts and paths that carry no articles, in English, German, French and Spanish where they differ.
UNWANTED_WORDS = tuple("""
    adserver adclick popunder clickbank
    porn porno xxx hentai camgirls sexcam sexcams milf escort escorts
    casino casinos poker gambling jackpot roulette bookmaker sportwetten spielautomaten apuestas tragaperras
    viagra cialis levitra tramadol xanax pills potenzmittel
    torrent torrents warez keygen serialz
    login signin signup logout anmelden connexion checkout cart warenkorb panier carrito
    spam payday backlinks
""".split())

#: Words that give away a host, while articles may well have them in their paths.
UNWANTED_HOST_WORDS = ("banners", "slots")


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path after the host, up to a query or fragment; empty without one."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[Rule] | DataFrame, default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``) by ``rules``, a list or a table as of :func:`wildcard_rules`.

    Returns ``page_id``, ``host``, ``path``, the ``rule`` that decided (null if it has no name or none
    fits) and the ``verdict``. Of several fitting rules the heaviest wins, then the last by name. A null
    URL or one without ``://`` has an empty host and path, which only rules without tokens can match.
    """
    spark = pages.sparkSession
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    places = located.select(F.concat("host", "path").alias("place")).distinct()
    # Every place also has the empty token, under which rules without a literal token are filed.
    tokens = places.select("place", F.explode(F.array_distinct(F.concat(
        F.split(F.translate("place", UPPER, LOWER), "[^a-z0-9]+"), F.array(F.lit(""))))).alias("token"))
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame([(r.name, r.verdict, r.pattern, [t.lower() for t in r.tokens], r.weight) for r in rules], RULE_SCHEMA)
    table = rules.withColumn("tokens", F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit(""))))
    fitting = (
        tokens.join(index_by_rarest(table, tokens), "token").where("place rlike pattern")
        .groupBy("place").agg(F.max(F.struct("weight", "name", "verdict")).alias("best"))
    )
    # Stored first: the join can then deal the pages of one popular URL over many tasks.
    judged = located.join(stored(fitting, "url-verdicts"), F.concat("host", "path") == F.col("place"), "left")
    return judged.select("page_id", "host", "path", F.col("best.name").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def index_by_rarest(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """``rules`` with the ``token`` of each that the fewest places contain."""
    literals = rules.withColumn("token", F.explode("tokens"))
    counts = tokens.join(literals.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    found = literals.join(counts, "token", "left")
    first = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))
    return found.groupBy("name", "verdict", "pattern", "weight").agg(first["token"].alias("token"))

"""URL rules, indexed by their rarest literal token.

A rule is written in the common ad-filter notation:

* ``||example.net/en/`` - the host ``example.net`` or a subdomain, then the path prefix,
* ``^`` - a separator: any character but a letter or digit, or an end of the address,
* ``*`` - any characters.

Testing every rule on every URL costs rules x URLs regular expressions.  Instead each
rule is filed under one word that any matching URL must contain - of its words the one
that the fewest URLs hold - and a URL only runs the rules filed under its own words.
Rules without such a word are tried on every URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ANY = ""  # the index entry of rules that have no whole literal word


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both empty for null or without ``://``."""
    split = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(address, split, 1), UPPER, LOWER)
    return df.withColumns({"host": host, "path": F.regexp_extract(address, split, 2)})


def compile_rules(rules: DataFrame) -> DataFrame:
    """``(rule, action, weight, regex, words)`` from ``(rule, action, weight, pattern)``.

    ``words`` are the literal words that a matching address holds as whole words.
    """
    body = F.regexp_replace("pattern", r"\A\|\|", "^")
    regex = F.regexp_replace("pattern", r"\A\|\|", "")
    regex = F.regexp_replace(regex, r"([\\.+?\[\](){}$|])", r"\\$1")
    regex = F.regexp_replace(regex, r"\^", r"(?:[^A-Za-z0-9]|\\A|\\z)")
    regex = F.regexp_replace(regex, r"\*", ".*")
    start = F.when(F.startswith("pattern", F.lit("||")), r"(?s)\A(?:[^/]*\.)?").otherwise("(?s)")
    words = F.regexp_extract_all(body, F.lit(r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"), F.lit(0))
    return rules.select("rule", "action", "weight", F.concat(start, regex).alias("regex"), words.alias("words"))


def index_rules(compiled: DataFrame, address_words: DataFrame) -> DataFrame:
    """Each rule filed under its word that is rarest in ``address_words`` (``word`` column)."""
    rule_words = compiled.select("rule", "action", "weight", "regex", F.explode_outer("words").alias("word"))
    wanted = rule_words.select("word").where("word is not null").distinct()
    counts = address_words.join(wanted, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = Window.partitionBy("rule", "action", "weight", "regex").orderBy(F.coalesce("n", F.lit(0)), "word")
    return (
        rule_words.join(counts, "word", "left")
        .withColumn("_order", F.row_number().over(rarest))
        .where("_order = 1")
        .select("rule", "action", "weight", "regex", F.coalesce("word", F.lit(ANY)).alias("word"))
    )


def match_rules(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path`` and ``matched``: the best rule that fits, or null.

    ``rules`` has ``rule``, ``action``, ``weight`` (bigger wins, then the smaller rule) and
    ``pattern``.  Addresses are matched once each, however many pages repeat them, and
    without their query or fragment.  A null URL is an empty address; an empty rule table
    leaves every page unmatched.  Columns of ``pages`` called ``host``, ``path``,
    ``matched`` or ``_address`` are replaced.
    """
    pages = with_host_and_path(pages, url).withColumn("_address", F.concat("host", "path"))
    addresses = pages.select("_address").distinct()
    words = F.array_distinct(F.regexp_extract_all("_address", F.lit("[A-Za-z0-9]+"), F.lit(0)))
    address_words = addresses.select("_address", F.explode(F.array_append(words, F.lit(ANY))).alias("word"))
    index = index_rules(compile_rules(rules), address_words)
    best = F.min(F.struct((-F.col("weight")).alias("_order"), "rule", "action"))
    matched = (
        address_words.join(index, "word")
        .where(F.expr("_address rlike regex"))
        .groupBy("_address")
        .agg(best.alias("matched"))
    )
    return pages.drop("matched").join(matched, "_address", "left").drop("_address")

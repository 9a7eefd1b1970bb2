import re

from pyspark.sql import functions as F

from covisit.llm.url_filter import match_rules

RULES = "rule string, action string, weight int, pattern string"
SITES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def slow_site_rule(url):
    """Longest site rule whose host is the URL's or above it, and whose path starts the URL's."""
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = []
    for rule, _ in SITES:
        site, _, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_site_rules_equal_brute_force(spark):
    hosts = ["example.net", "A.Example.NET", "net", "anet", "example.net:80", "x.example.com", "example.com", "a.org", "ORG", "net.example.com"]
    paths = ["", "/", "/en/", "/en", "/EN/x", "/de/1?q=/en/", "/fr/#/de/", "/fr/a.b", "?/en/", "#"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/en/", "a://b://example.net/en/", "http://example.net/en/\nx", "http://net/" + "a" * 50_000]
    rows = [(i % 90, u, "m", "h") for i, u in enumerate(urls)] + [(1, urls[0], "m", "h")]
    rules = spark.createDataFrame([(r, a, len(r), f"||{r}") for r, a in SITES], RULES)
    got = match_rules(spark.createDataFrame(rows, "page_id long, url string, matched string, host string"), rules).collect()
    want = [(i, u, *slow_site_rule(u)) for i, u, *_ in rows]
    assert sorted(((r.page_id, r.url, r.host, r.path, r.matched and r.matched.rule) for r in got), key=str) == sorted(want, key=str)


def test_separators_wildcards_and_rules_without_words(spark):
    rules = [("ads", "block", 1, "^ads^"), ("x", "block", 2, "/img*.gif"), ("dot", "allow", 3, "a.b")]
    urls = {"http://ads.site/": "ads", "http://my-ads.site/": "ads", "http://roads.site/": None, "http://s/img/1.gif": "x", "http://s/img.gift": "x", "http://s/1.gif": None, "http://s/a.b": "dot", "http://s/aXb": None}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = match_rules(pages, spark.createDataFrame(rules, RULES)).select("url", F.col("matched.rule")).collect()
    assert {r.url: r.rule for r in got} == urls


def test_empty_tables(spark):
    rules, pages = spark.createDataFrame([("r", "block", 1, "^a^")], RULES), spark.createDataFrame([("http://a/",)], "url string")
    assert match_rules(pages.limit(0), rules).count() == 0
    assert match_rules(pages, rules.limit(0)).collect()[0].matched is None

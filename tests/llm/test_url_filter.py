"""Addresses are split and ruled as stated; the classifier tells unseen hosts apart."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionmart.llm.url_filter import _ngrams, judged_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/")]

# Made-up addresses for the test.
LABELLED = [(f"https://{a}-{b}.example.net/{i}", 1) for i, a in enumerate(("cheap", "free", "hot")) for b in ("pills", "casino", "loans")] + [
    (f"https://{a}{b}.example.net/{i}", 0) for i, a in enumerate(("river", "stone", "green")) for b in ("town", "school", "garden")]


def test_rules_and_parts(spark):
    urls = {
        "http://A.Example.ORG/en/12?x=/es/": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "x://example.org/fr/#top": ("example.org", "/fr/", "org/", "allow"),
        "x://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://org?/": ("org", "", None, None),
        "http://É.com/fr/a://b": ("É.com", "/fr/a://b", "com/fr/", "allow"),
        "http://cheap-casino.example.net/fr/": ("cheap-casino.example.net", "/fr/", None, "block"),
        "http://greenriver.example.net/de/": ("greenriver.example.net", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labelled = spark.createDataFrame(LABELLED, "url string, blocked int")
    got = {r.page_id: r for r in judged_urls(pages, labelled, RULES).collect()}
    assert len(got) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict or verdict is None and got[i].verdict in ("allow", "block")
    assert judged_urls(pages.limit(0), labelled, RULES).count() == 0


def test_ngrams_have_their_lengths(spark):
    row = spark.createDataFrame([("abcd",)], "text string").select(_ngrams(F.col("text"), "h").alias("found")).first()
    assert row.found == ["h^ab", "habc", "hbcd", "hcd$", "h^abc", "habcd", "hbcd$", "h^abcd", "habcd$"]

"""Distances between sources equal the sums over all terms, however the terms are cut into blocks."""

from __future__ import annotations

import pytest

from sessionmart.llm import source_divergence
from sessionmart.llm.queries import comparison_sql, sources_compared

from ..oracle import assert_same


@pytest.mark.parametrize("block", [source_divergence.BLOCK_POSTINGS, 500])
def test_distances_equal_a_plain_join(spark, mid_dir, odd_dir, block, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(source_divergence, "TERMS_IN_MEMORY", 20 * block)
    for tables in (mid_dir, odd_dir):
        assert assert_same(sources_compared(spark, tables), tables, comparison_sql("source_divergence")) > 1000


def test_odd_rows_and_clashing_columns(spark):
    # Made-up texts: 40 documents share two terms; source "b" never writes one of them.
    rows = [("Apple PEAR apple", "x", "a")] * 30 + [("pear", "x", "b")] * 10 + [
        (None, "x", None), ("rare words", "y", "a"), ("", "y", "b"), ("z" * 200_000, None, None)]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, term int, n string")
    found = {(r.lang, r.source, r.part, r["item"]): (r.value, r["rank"]) for r in source_divergence.source_divergence(docs).collect()}
    share = lambda n, total: 1 + 1_000_000_000 * (n + 5) // (total + 10)
    a, b, none = ([share(n, sum(uses)) for n in uses] for uses in ((60, 30), (0, 10), (0, 0)))
    apart = lambda p, q: sum(abs(x - y) for x, y in zip(p, q))
    assert found["x", "a", "pair", "b"] == found["x", "b", "pair", "a"] == (apart(a, b), 1)
    assert found["x", "a", "pair", ""] == (apart(a, none), 2)
    assert found["x", "b", "term", "pear"][0] == b[1] - share(40, 100)
    # Languages without a common term, and equal distances: ranked by item.
    assert found["y", "a", "pair", "b"] == found["y", "b", "pair", "a"] == (0, 1)
    assert not [key for key in found if key[0] == ""]
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_huge_counts(spark):
    row = spark.sql("select 3000000000000 n, 4000000000000 total, 7L terms").select(source_divergence._share("n", "total"))
    assert row.first()[0] == 1 + 10**9 * (3 * 10**12 + 5) // (4 * 10**12 + 35)

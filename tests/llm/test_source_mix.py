"""The mix meets its targets, hands out exact quotas and repeats itself."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sessionmart.llm.source_mix import draw_mix, measured, mixed_documents, source_targets, split_quotas


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Deal the words by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total >= most * sizes[s]}
        if not over:
            return fixed | {s: left * weight[s] / total for s in open_}
        for s in over:
            fixed[s] = most * sizes[s]
        left -= sum(fixed[s] for s in over)
        open_ -= over
    return fixed


def test_targets_equal_repeated_dealing(spark):
    sizes = {None: 900, "": 5, "a": 100_000, "b": 40, "c": 7000, "d": 0, "ä": 800, "z": 12_345}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2).collect()}
    want = expected_targets(sizes)
    assert all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in sizes)


def test_quotas_are_dealt_exactly(spark):
    quotas = {1: 40, 2: 0, 3: 333, 4: 7}
    rows = spark.createDataFrame(list(quotas.items()), "source_no int, n long")
    got = split_quotas(rows, 11, seed=3).collect()
    assert {s: sum(r.n for r in got if r.source_no == s) for s in quotas} == quotas
    shards = [sum(r.n for r in got if r.shard == k) for k in range(11)]
    assert sum(shards) == 380 and max(shards) - min(shards) <= 4 and min(r.n for r in got) >= 0


@pytest.mark.parametrize("shard_words", [8_000_000, 60_000])
def test_words_taken_meet_the_targets(spark, mid_dir, shard_words):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    rows = draw_mix(docs.select("doc_id", *measured(docs)), shard_words=shard_words)
    got = rows.withColumn("taken", F.col("size") * F.size("shards")).collect()
    assert len(got) == docs.count()
    again = {r.doc_id: r.shards for r in draw_mix(docs.repartition(5).select("doc_id", *measured(docs)),
                                                  shard_words=shard_words).collect()}
    assert again == {r.doc_id: r.shards for r in got}
    assert all(r.taken <= 2 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        # Tiny blocks hold too few documents to choose from: then one document may be missing.
        slack = 0.01 * own[0].target if shard_words > 10**6 else max(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= slack, source


def test_odd_rows_and_clashing_names(spark):
    schema = "doc_id long, text string, source string, size string, target int, `key` string, doc string"
    rows = [(1, "a b c", None, "s", 1, "k", "d"), (1, "a b c", None, "s", 1, "k", "d"), (None, None, "x", None, None, None, None),
            (3, "", "x", "", 0, "", ""), (4, "w " * 500, "y", "", 0, "", "")]
    docs = spark.createDataFrame(rows, schema)
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "shard"]
    assert {r.doc_id for r in mixed.collect()} <= {1, None, 3, 4}
    assert mixed_documents(docs.limit(0)).count() == 0
    assert mixed_documents(docs.where("doc_id = 3")).count() == 0

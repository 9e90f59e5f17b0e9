"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from sessionmart.llm.graph import components
from sessionmart.llm.shingle_join import linked_groups, near_duplicate_groups, without_near_duplicates


def brute_groups(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids[top(i)] = min(ids.get(top(i), doc_id), doc_id)
    return {(doc_id, len(sets[i]), ids[top(i)]) for i, (doc_id, _) in enumerate(rows)}


def edited_copies(seed):
    """Made-up texts: groups of copies with a few replaced words, and odd rows."""
    rng = random.Random(seed)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([4, 20, 60, 150]))]
        for _ in range(rng.choice([1, 3, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
            rows.append(" ".join(words))
    rows += ["", None, " \n ", "one", "ONE", "one two", "two one", "a b c", "a b  C", "x " * 3000, "x " * 9]
    rng.shuffle(rows)
    return [(i * 7 + 3, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("percent,size", [(90, 3), (80, 5)])
@pytest.mark.parametrize("local_shingles", [2_000_000, 0])
def test_groups_equal_all_pairs(spark, percent, size, local_shingles):
    rows = edited_copies(percent)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = near_duplicate_groups(docs, size, percent, local_shingles).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == brute_groups(rows, size, percent)


def test_search_in_memory_equals_all_pairs():
    rng = np.random.default_rng(5)
    base = np.arange(120, dtype=np.uint64)
    sets = [np.unique(np.concatenate((rng.choice(base, 120 - k, replace=False),
                                      rng.integers(1000, 9999, rng.integers(0, 9), dtype=np.uint64))))
            for k in rng.integers(0, 14, 80)]
    groups = linked_groups(sets, 90)
    parent = np.arange(len(sets))
    for i in range(len(sets)):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 90 * (len(sets[i]) + len(sets[j]) - shared):
                parent[parent == parent[i]] = parent[j]
    same = lambda x: {tuple(np.flatnonzero(x == v)) for v in np.unique(x)}
    assert same(groups) == same(parent)


def test_real_documents_equal_all_pairs(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert {tuple(r) for r in near_duplicate_groups(docs, 3, 90).collect()} == brute_groups(rows, 3, 90)


def test_odd_rows(spark):
    schema = "doc_id long, text string, root string, node int"
    docs = spark.createDataFrame([
        (None, "a b c d e f", "x", 1), (2, "a b c d e f", None, 2), (2, "a b c d e f", None, 2),
        (3, None, "y", None), (4, "q r s t u v", "z", 3)], schema)
    got = sorted(near_duplicate_groups(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(2, 2, 2), (2, 2, 2), (3, 0, 3), (4, 2, 4), (None, 2, 2)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "4", "None"]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (500, 500)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {500: 500}

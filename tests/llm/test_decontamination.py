"""Benchmark passages are found whole and with replaced words, and nothing else is."""

from __future__ import annotations

import random

from sessionmart.llm.decontamination import benchmark_passages, without_benchmark


def made_up(seed=3):
    """Made-up prose and benchmark items over a small vocabulary."""
    rng = random.Random(seed)
    prose = lambda n: [f"w{min(rng.randrange(300), rng.randrange(300))}" for _ in range(n)]
    items = [prose(n) for n in (15, 20, 33, 59, 40, 4)]
    docs, leaks = [], set()
    for doc_id in range(120):
        words = prose(rng.choice([0, 5, 80, 400]))
        if doc_id % 3 == 0:
            item = rng.randrange(5)
            passage = list(items[item])
            for i in rng.sample(range(len(passage)), len(passage) // 10 if doc_id % 2 else 0):
                passage[i] = "replaced"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
            leaks.add((doc_id, item))
        docs.append((doc_id, " ".join(w.capitalize() + "," * (i % 9 == 0) for i, w in enumerate(words))))
    return docs, [(i, " ".join(item)) for i, item in enumerate(items)], leaks


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    docs, items, leaks = made_up()
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for most in (1_000_000, 50):  # the benchmark at once, and in parts
        found = benchmark_passages(docs, items, broadcast_seeds=most)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == leaks
    assert {r.doc_id for r in without_benchmark(docs, items).collect()} == set(range(120)) - {d for d, _ in leaks}


def test_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, item, "a"), (1, None, "b"), (2, "", "c"), (3, item, None), (3, item, None), (4, "one", "")],
                                 "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(None, item), (1, None), (2, ""), (3, "one")], "item_id long, text string")
    assert sorted(str(r.doc_id) for r in benchmark_passages(docs, items).collect()) == ["3", "None"]
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert benchmark_passages(docs.limit(0), items).count() == 0
    assert without_benchmark(docs, items.limit(0)).count() == 6

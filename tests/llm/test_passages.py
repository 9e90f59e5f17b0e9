"""Planted passages are found with their bounds, also with words replaced, and nothing else is."""

from __future__ import annotations

import random

from sessionmart.llm.passages import best_chains, shared_passages


def test_planted_passages(spark):
    rng = random.Random(4)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]  # made-up words
    passages = [prose(n) for n in (55, 80, 300, 30)]
    docs, places = [], {}
    for doc_id in range(60):
        words, kind = prose(rng.choice([20, 200, 900])), doc_id % 6
        if kind < 4:
            copy = list(passages[kind])
            if doc_id >= 12:
                for i in range(7, len(copy), 17):
                    copy[i] = f"edit{rng.randrange(10**6)}"
                if doc_id % 2 and len(copy) > 50:
                    del copy[33]
            at = rng.randrange(len(words))
            words[at:at] = copy
            places[doc_id] = (kind, at, at + len(copy))
        docs.append((doc_id, " ".join(words)))
    docs += [(None, docs[0][1]), (100, None), (101, ""), (102, "one two"), (103, "same " * 400), (104, "same " * 300)]
    found = shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    holders = {r.doc_id for r in found} | {r.other_id for r in found}
    # Copies with replaced words are found by the seeds left in them: surely in long ones.
    assert holders >= {d for d, (kind, *_) in places.items() if kind == 2 or kind < 3 and d < 12}
    assert len(holders & {d for d, (kind, *_) in places.items() if kind == 1}) >= 8
    for r in found:
        if r.doc_id < 100:
            kind, start, end = places[r.doc_id]
            assert kind == places[r.other_id][0] < 3 and r.identity >= 0.8
            if r.doc_id < 12:
                assert (r.start, r.end, r.identity) == (start, end, 1)
    assert shared_passages(spark.createDataFrame(docs[:0], "doc_id long, text string")).count() == 0


def test_a_passage_held_twice_is_found_twice(spark):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]  # made-up words
    passage = prose(80)
    docs = [(1, prose(30) + passage + prose(30)), (2, prose(40) + passage + prose(50) + passage + prose(20))]
    found = shared_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(2, 1, 40, 120, 30, 110, 1.0), (2, 1, 170, 250, 30, 110, 1.0)]


def test_halves_in_different_earlier_documents(spark):
    rng = random.Random(6)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]  # made-up words
    left, right = prose(70), prose(70)
    docs = [prose(20) + left + prose(20), prose(20) + right + prose(20), prose(30) + left + right, left + right + prose(30)]
    found = shared_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string"))
    assert (3, 2, 0, 140, 30, 170, 1.0) in {tuple(r) for r in found.collect()}


def test_chains_rise_in_both_texts():
    a, b = [0, 5, 10, 12, 400, 405], [50, 55, 3, 62, 70, 75]
    assert best_chains(a, b) == [[0, 1, 3], [4, 5], [2]]

"""Texts like the target score below others; models equal a plain count."""

from __future__ import annotations

import random
from collections import Counter
from math import log2

import pytest

from sessionmart.llm.domain_relevance import PAIR_SMOOTHING, WORD_SMOOTHING, count_models, cross_entropy_difference, in_blocks


def test_target_like_texts_score_lower(spark):
    rng = random.Random(2)
    topics = [[f"{t}{i}" for i in range(200)] for t in "ab"]  # made-up words of two domains
    text = lambda topic: " ".join(rng.choice(topics[topic] if rng.random() < 0.7 else topics[0] + topics[1]) for _ in range(120))
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(300)] + [(None, "a1 b1"), (900, None), (901, " ")],
                                 "doc_id long, text string")
    target = spark.createDataFrame([(text(0),) for _ in range(40)] + [(None,)], "text string")
    rows = cross_entropy_difference(docs, target).collect()
    assert len(rows) == 303
    score = {r.doc_id: r.difference for r in rows}
    assert max(score[i] for i in range(0, 300, 2)) < min(score[i] for i in range(1, 300, 2))
    assert score[900] is None and score[901] is None and score[None] is not None
    nothing = cross_entropy_difference(docs.limit(0), target.limit(0))
    assert nothing.count() == 0


def plain_entropy(text, texts, vocabulary):
    """Bits per word of a text under a model counted on some texts."""
    split = [t.lower().split() for t in texts if t]
    single, both = Counter(w for t in split for w in t), Counter(p for t in split for p in zip(t, t[1:]))
    words, bits = text.lower().split(), 0.0
    for i, word in enumerate(words):
        chance = (single[word] + WORD_SMOOTHING / vocabulary) / (single.total() + WORD_SMOOTHING)
        if i:
            before = words[i - 1]
            chance = (both[before, word] + PAIR_SMOOTHING * chance) / (single[before] + PAIR_SMOOTHING)
        bits -= log2(chance)
    return bits / len(words)


def test_counts_equal_a_plain_count(spark):
    texts = ["the cat and the dog", "The cat", None, "dog"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    totals = count_models(*in_blocks(docs), docs.where("doc_id = 0")).where("block is null").groupBy().sum(
        "vocabulary", "target_words", "every_words").first()
    assert tuple(totals) == (4, 5, 8)
    for r in cross_entropy_difference(docs, docs.where("doc_id = 0")).where("n_words > 0").collect():
        assert r.target_entropy == pytest.approx(plain_entropy(texts[r.doc_id], texts[:1], 4))
        assert r.corpus_entropy == pytest.approx(plain_entropy(texts[r.doc_id], texts, 4))
    by_text, by_id = (cross_entropy_difference(docs, docs.where("doc_id = 0").select(c)).orderBy("doc_id").collect() for c in ("text", "doc_id"))
    assert by_text == by_id


def test_rare_words_count_in_a_large_corpus(spark):
    # Made-up words: two that occur once, among over two million others.
    texts = ["rare pair", *["common words " * 55_000] * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r for r in cross_entropy_difference(docs, docs.where("doc_id = 1")).collect()}
    assert score[0].target_entropy == pytest.approx(plain_entropy(texts[0], texts[1:2], 4))
    assert score[0].corpus_entropy == pytest.approx(plain_entropy(texts[0], texts, 4))

"""Counts equal a plain reading of their definitions; prose is kept and junk is not."""

from __future__ import annotations

import os
import re

import numpy as np

from sessionmart.llm import text_quality as tq


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


def test_counts_equal_their_definitions(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text", "lang")
    odd = ["", None, " \n\n", "a a a a", "é ü x y\x1fz \x85", "a b\n a b\na b\n\n\n|<>", "x y z " * 30, "😀 #"[2:]]
    docs = docs.union(spark.createDataFrame([(-i, t, None) for i, t in enumerate(odd, 1)] + [(None, "a", "en")], docs.schema))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = tq.prose_verdicts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        if text is None or len(text) < 20_000:
            assert tuple(r)[1:6] == plain_counts(text), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)
    assert tq.prose_verdicts(docs.limit(0)).count() == 0


def test_labelled_prose_is_kept_and_junk_is_not(spark, mid_dir):
    read = lambda name: spark.read.parquet(os.path.join(mid_dir, f"{name}.parquet"))
    rows = tq.prose_verdicts(read("documents")).join(read("labels"), "doc_id").collect()
    good, junk = ([r.kept for r in rows if r.quality == q and (q == 0 or not r.base_failed)] for q in (1, 0))
    assert np.mean(good) >= 0.99 and np.mean(junk) <= 0.2, (np.mean(good), np.mean(junk), len(junk))


def test_references_do_not_depend_on_partitions(spark):
    texts = [("all words here occur once", "xx")] * 30
    docs = spark.createDataFrame(texts, "text string, lang string")
    (together, _), = tq.language_references(docs.coalesce(1))
    (apart, _), = tq.language_references(docs.repartition(12))
    assert together == apart == {word: 0.2 for word in (b"all", b"words", b"here", b"occur", b"once")}


def test_references_keep_every_word_and_pass_over_lone_languages(spark, monkeypatch):
    # Made-up texts: 600 different words beside a common one, and junk with a language of its own.
    texts = [(i, " ".join(f"word{i}x{j} the" for j in range(60)), "xx", 1) for i in range(40)]
    docs = spark.createDataFrame(texts + [(99, " ".join(["#$%&|"] * 40 + ["<>*"] * 40), "junk", 1), (100, None, None, 1)],
                                 "doc_id long, text string, lang string, n int")
    references = tq.language_references(docs)
    monkeypatch.setattr(tq, "WORDS_IN_MEMORY", 50)
    assert [shares for shares, _ in references] == [shares for shares, _ in tq.language_references(docs.repartition(7))] == [
        {b"the": 0.5}]
    verdicts = {r.doc_id: r for r in tq.prose_verdicts(docs).collect()}
    assert verdicts[99].character_distance > 0.5 and not verdicts[99].kept and not verdicts[100].kept


def test_distance():
    p = np.array([1.0, 0, 0])
    assert tq.distance(p, p * 7) == 0 and tq.distance(p, p[::-1]) == 1 and tq.distance(p, p * 0) == 1

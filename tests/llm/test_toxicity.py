"""Disguised words are restored, and held-out labels are predicted."""

from __future__ import annotations

import os
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sessionmart.llm import toxicity
from sessionmart.llm.toxicity import _CODES, character_model, disguised, readings, restore, toxicity_scores, without_toxic


@pytest.fixture(scope="module")
def english(spark):
    """Made-up sentences that hold the words to restore."""
    lines = ["the stupid idiot saw a total loser", "what a stupid little book is this", "an idiot is not a loser", "see the moon soon"]
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines * 5)], "doc_id long, text string")


def test_disguises_are_undone(english):
    model = character_model(english)
    for written, meant in {"1d10t": "idiot", "$tup1d": "stupid", "i d i o t": "idiot", "l.0.s.e.r": "loser",
                           "stuuuupid": "stupid", "l00000k": None, "booook": "book"}.items():
        if meant:
            assert restore(written, model) == meant, written


def test_the_restored_reading_is_the_likeliest_of_all(english):
    model = character_model(english)
    codes = lambda text: [int(_CODES[ord(c)]) for c in f"  {text} "]
    chance = lambda text: sum(float(model[a, b, c]) for a, b, c in zip(codes(text), codes(text)[1:], codes(text)[2:]))
    for written in ("1d10t", "$tup1d", "bo000k", "l1ll"):  # made-up disguises
        options = [(sum(c == "" for c in way), "".join(way)) for way in product(*readings(written))]
        best = max(chance(text) - dropped for dropped, text in options)
        restored = restore(written, model)
        assert max(chance(text) - dropped for dropped, text in options if text == restored) == pytest.approx(best, abs=1e-3)


def test_long_tokens_take_time_in_proportion(english):
    model, token = character_model(english), "a1B2" * 10_000  # made up, like an encoded image
    times = []
    for text in (token, token * 4):
        start = time.process_time()
        assert len(restore(text.lower(), model)) == len(text)
        times.append(time.process_time() - start)
    assert times[1] < 8 * times[0]


def test_trigrams_are_counted_across_pieces(monkeypatch):
    batch = pa.RecordBatch.from_arrays([pa.array(["abc" * 50, None, "", "xyz", "éa"])], ["text"])
    whole = toxicity._count_trigrams(iter([batch]))
    expected = [b.to_pydict() for b in whole]
    monkeypatch.setattr(toxicity, "PIECE_BYTES", 7)
    assert [b.to_pydict() for b in toxicity._count_trigrams(iter([batch, batch.slice(0, 0)]))] == expected


def test_disguises_are_noticed():
    # Made-up disguised words.
    for written in (b"i_d_i_o_t", b"i d i o t", b"i-d-i-o-t", b"idio7", b"worthle$$", b"1diot"):
        assert written in disguised(b"you " + written + b" there"), written
    assert not disguised(b"a plain text of 2020, with_names")


def test_held_out_labels_are_predicted(spark, mid_dir):
    read = lambda name: spark.read.parquet(os.path.join(os.path.dirname(mid_dir), "sf0.1", f"{name}.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity_scores(read("documents"), read("labels").where(~held_out))
    rows = scores.join(read("labels").where(held_out), "doc_id").collect()
    toxic, clean = (np.array([r.score >= 0.5 for r in rows if r.toxic == t]) for t in (1, 0))
    # Some documents labelled toxic hold no toxic word at all.
    assert toxic.mean() >= 0.85 and clean.mean() <= 0.02, (toxic.mean(), clean.mean())


def test_disguised_documents_and_odd_rows(spark, english):
    # Made-up texts and labels for the test.
    rows = [(i, f"you {w} person number{i}", 1) for i, w in enumerate(["idiot", "loser"] * 4)] + [
        (100 + i, f"you fine person number{i}", 0) for i in range(12)]
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    more = [(200, "such an 1d10t today"), (201, "you l o s e r !"), (202, ""), (203, None), (None, "idiot"), (204, "x" * 50_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(i, t, None) for i, t in more],
                                 "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert min(scores[i] for i in (0, 1, 200, 201)) >= 0.5 > max(scores[i] for i in (100, 202, 203, 204))
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(100, 112), 202, 203, 204}
    assert toxicity_scores(docs.limit(0), labels).count() == 0 == toxicity_scores(docs, labels.limit(0)).where("score >= 0.5").count()

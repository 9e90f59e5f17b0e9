"""Token counts of sections add up and follow the rule for tokens across an edge."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

from sessionmart.llm import token_counts
from sessionmart.llm.token_counts import PATTERN, _encoding, attribute, opening_body_closing, rank_file, section_tokens


def owner_of(begin, end, spans):
    shared = [min(end, e) - max(begin, s) for s, e in spans]
    return max(range(len(spans)), key=lambda i: (shared[i], -i)) if spans and max(shared) > 0 else -1


def test_tokens_join_intervals_by_most_bytes():
    rng = np.random.default_rng(1)
    for _ in range(200):
        ends = np.cumsum(rng.integers(1, 9, rng.integers(0, 12)))
        edges = np.unique(rng.integers(0, 60, 8))
        spans = [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])]
        spans += [(spans[-1][1], spans[-1][1] + 3)] if spans else []
        starts, stops = (np.array([s[i] for s in spans], np.int64) for i in range(2))
        expected = [owner_of(b, e, spans) for b, e in zip([0, *ends[:-1]], ends)]
        assert attribute(ends, starts, stops).tolist() == expected


def test_documents_equal_single_tokens(spark, small_dir):
    ranks = rank_file()
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "\n"), (-3, "été\n日本語 naïve\n\n😀"), (-4, "a" * 3000)], docs.schema)
    docs = docs.union(odd)
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoder = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    expected = set()
    for doc_id, text in docs.collect():
        spans = [(len((text or "")[:s].encode()), len(text[:e].encode())) for _, s, e in opening_body_closing(text or "")]
        at, counts = 0, [0] * len(spans)
        for token in encoder.encode_ordinary(text or ""):
            size = len(encoder.decode_single_token_bytes(token))
            counts[owner_of(at, at + size, spans)] += 1
            at += size
        expected |= {(doc_id, name, n, sum(counts)) for (name, _, _), n in zip(opening_body_closing(text or ""), counts)}
        expected |= set() if text else {(doc_id, None, 0, 0)}
    got = section_tokens(docs, ranks).collect()
    assert {(r.doc_id, r.section, r.n_tokens, r.doc_tokens) for r in got} == expected
    assert PATTERN and section_tokens(docs.limit(0), ranks).count() == 0


def test_long_white_space_is_counted(spark, monkeypatch):
    ranks = rank_file()
    texts = ["a" + " " * 50 + "b", " \n" * 30, "a\x1c" + "\t" * 40 + "\x1cb \n" + " " * 20 + ".", "\u3000" * 30 + "1 a"]
    whole = [_encoding(ranks)[0](text).tolist() for text in texts]
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(r"[^\S\x1c-\x1f]{10,}"))
    assert [_encoding(ranks)[0](text).tolist() for text in texts] == whole
    monkeypatch.undo()
    docs = spark.createDataFrame([(1, "a" + " " * 1_500_000 + "b", 5)], "doc_id long, text string, section int")
    row, = section_tokens(docs, ranks).collect()
    assert row.section == "opening" and row.n_tokens == row.doc_tokens > 1

"""The stages pass documents on, drop what they should and leave the rest."""

from __future__ import annotations

import os
import re

import corpus_pipeline


def test_every_stage_takes_effect(spark, small_dir):
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.schema.names == documents.schema.names
        kept[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        docs = docs.persist()
    counts = [documents.count(), *map(len, kept.values())]
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] // 2
    mail = re.compile(r"[\w.]+@mail\d?\.example\.com")
    before = {m for t in kept["decontamination"].values() for m in mail.findall(t)}
    after = {m for t in kept["pseudonyms"].values() for m in mail.findall(t)}
    assert len(before) == len(after) and not before & after
    mixed = corpus_pipeline.run(spark, small_dir)
    assert mixed.columns == [*documents.columns, "shard"]
    assert {r.doc_id for r in mixed.collect()} <= set(kept["pseudonyms"])

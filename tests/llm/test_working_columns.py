"""Pipeline operators keep columns whose names they use themselves, and rows without an id."""

from __future__ import annotations

from sessionmart.llm.decontamination import without_benchmark
from sessionmart.llm.shingle_join import near_duplicate_groups, without_near_duplicates
from sessionmart.llm.source_mix import mixed_documents

NAMES = ["_place", "_bit", "_bits", "_id", "_hash", "_text_hash", "text_hash", "key", "row", "shard", "0"]


def test_clashing_names_are_kept(spark):
    # Made-up documents: 3 copies 1, and 5 holds the benchmark item.
    item = " ".join(f"item{i}" for i in range(20))
    texts = {1: "a b c d e f g", 2: "other words of some length here", 3: "a b c d e f g", 5: item}
    docs = spark.createDataFrame([(i, t, "s", *[f"{n}{i}" for n in NAMES]) for i, t in texts.items()],
                                 ["doc_id", "text", "source", *NAMES])
    for kept, left in ((without_near_duplicates(docs), {1, 2, 5}),
                       (without_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string")), {1, 2, 3})):
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.collect() if r.doc_id in left}
    mixed = mixed_documents(docs)
    assert sorted(mixed.columns) == sorted(docs.columns) and dict(mixed.dtypes)["shard"] == "int"


def test_near_copies_without_an_id_join_their_group(spark):
    text = " ".join(f"word{i}" for i in range(100))
    docs = spark.createDataFrame([(2, text), (None, text + " more"), (None, text + " other"), (7, "alone in this table")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs, 3, 90).collect()), key=str)
    assert got == [(2, 2), (7, 7), (None, 2), (None, 2)]

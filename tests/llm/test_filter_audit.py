"""The filter audit equals a judgement of every document in every order."""

from __future__ import annotations

from sessionmart.llm.filter_audit import filter_effects
from sessionmart.llm.queries import comparison_sql, filter_interactions

from ..oracle import assert_same


def test_every_order_equals_judging_document_by_document(spark, mid_dir, odd_dir):
    for tables in (mid_dir, odd_dir):
        assert assert_same(filter_interactions(spark, tables), tables, comparison_sql("filter_effects")) >= 600


def test_copies_ids_and_odd_rows(spark):
    # Made-up texts: `long` passes every filter, `short` fails A alone.
    long, short = " ".join(f"word{i}" for i in range(150)), "a few words"
    rows = [(1, long, "x"), (2, long, "x"), (2, long, "x"), (3, long, "y"), (None, long, "x"),
            (4, short, None), (5, None, ""), (6, "", ""), (7, "Z" * 200_000, "x")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                 "doc_id long, text string, lang string, digest string, first int")
    labels = spark.createDataFrame([(2, 1, None), (2, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in filter_effects(docs, labels).collect()}
    assert len(found) == 3 * 120 * 5
    copies = found["x", "EABCD", 1]
    # Document 2 is a copy of 1, on both of its rows; the row without an id is none.
    assert (copies.removed, copies.kept, copies.unique_fails, copies.good_lost, copies.toxic_lost) == (2, 3, 2, 2, 2)
    assert found["x", "ABCDE", 3].redundant == 1 and found["x", "ABCDE", 1].removed == 1
    assert found["y", "EABCD", 1].removed == 1
    # The null text is the empty one's first holder; short texts go whatever comes later.
    assert found["", "EABCD", 1].removed == 1 and found["", "ABCDE", 5].kept == 0
    assert found["x", "ABCDE", 5].shapley == 120 * 2
    assert filter_effects(docs.limit(0), labels).count() == 0
    assert {r.good_lost for r in filter_effects(docs, labels.limit(0)).collect()} == {0}

"""Long texts reach Python in batches of limited size."""

from __future__ import annotations

import pyarrow as pa
import pytest

from sessionmart.llm.pseudonyms import pseudonymized
from sessionmart.llm.tables import BATCH_BYTES, in_small_batches

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES = 30_000


@pytest.fixture
def session(spark):
    before = spark.conf.get(LIMIT, None)
    spark.conf.unset(LIMIT)
    yield spark
    spark.conf.unset(LIMIT)
    if before:
        spark.conf.set(LIMIT, before)


def _largest(docs) -> int:
    """Bytes of text in the largest batch."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows * TEXT_BYTES])], ["n"])
    return max(row.n for row in docs.mapInArrow(sizes, "n long").collect())


def _long_texts(spark):
    return spark.range(0, 300, 1, 1).selectExpr("id as doc_id", f"repeat('a', {TEXT_BYTES}) as text")


def test_texts_come_in_small_batches(session):
    docs = _long_texts(session)
    assert pseudonymized(docs, b"k" * 16).count() == 300
    assert _largest(docs) <= 2 * BATCH_BYTES


def test_a_limit_of_the_session_stays(session):
    session.conf.set(LIMIT, "100k")
    assert _largest(in_small_batches(_long_texts(session))) <= 200_000
    assert session.conf.get(LIMIT) == "100k"

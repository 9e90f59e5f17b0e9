"""Which rows of a stored table an upsert keeps, and where they stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionmart.operators.upsert import kept_and_winners

KEY = ["project", "id"]
THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to broadcast."""
    before = spark.conf.get(THRESHOLD)
    spark.conf.set(THRESHOLD, "-1")
    yield spark
    spark.conf.set(THRESHOLD, before)


def _staged(spark, ids):
    return spark.createDataFrame([("app", i, -1, 1, 1, n) for n, i in enumerate(ids)],
                                 "project string, id long, value int, extracted_at long, extract_id long, line_no int")


def test_rows_that_no_staged_row_changes_are_not_shuffled(large_tables):
    target = large_tables.range(0, 400, 1, 4).select(F.lit("app").alias("project"), "id", F.lit(0).alias("value"))
    kept, _ = kept_and_winners(target, _staged(large_tables, [5, 150, 399, 1000]), KEY, target.columns)
    found = kept.select("id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.id for r in found) == [i for i in range(400) if i not in (5, 150, 399)]
    assert sum(r.task == r.id // 100 for r in found) >= 390


def test_repeated_rows_and_rows_without_a_key_stay(large_tables):
    target = large_tables.createDataFrame(
        [("app", 1, 0), ("app", 1, 0), ("app", 2, 0), ("app", 2, 0), ("app", None, 0), (None, 2, 0)],
        "project string, id long, value int")
    kept, winners = kept_and_winners(target, _staged(large_tables, [2, None]), KEY, target.columns)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [("app", 1, 0), ("app", 1, 0), ("app", None, 0), (None, 2, 0)], key=str)
    assert winners.count() == 2

"""Sums over intervals equal those over all pairs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal, localcontext
from random import Random

from pyspark.sql import functions as F

from sessionmart.operators.interval_join import interval_totals

START = datetime(2026, 3, 1)


def test_totals_equal_all_pairs(spark):
    rng = Random(5)
    at = lambda minutes: START + timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 1]))
    # User 1 is busy, user 3 has points only, user 4 intervals only; many bounds meet a point.
    points = [(rng.choice([1, 1, 1, 2, 3, None]), at(rng.randrange(600)), rng.choice([Decimal("999999999999999.000000000001"), Decimal("0.5"), None]))
              for _ in range(800)]
    intervals = []
    for i in range(150):
        begin = rng.randrange(600)
        intervals.append((rng.choice([1, 1, 2, 4, None]), i // 2, at(begin), at(begin + rng.choice([0, 0, 3, 70, 400, -5]))))
    expected_count, expected_sum = Counter(), Counter()
    for user, i, begin, end in intervals:
        if user is not None and end >= begin:
            inside = [v for u, t, v in points if u == user and begin <= t <= end]
            expected_count[user, i] += len(inside)
            with localcontext(prec=60):
                expected_sum[user, i] += sum(v for v in inside if v is not None)
    totals = interval_totals(
        spark.createDataFrame(intervals, "user long, i int, begin timestamp_ntz, end timestamp_ntz"),
        spark.createDataFrame(points, "user long, at timestamp_ntz, value decimal(37,12)"),
        ["user"], ["user", "i"], "begin", "end", "at", {"n": F.lit(1), "total": F.col("value")}).collect()
    assert {(r.user, r.i): r.n for r in totals} == dict(expected_count)
    assert {(r.user, r.i): r.total for r in totals} == dict(expected_sum)

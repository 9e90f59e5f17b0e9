"""Pairs of sessions and payments come payment by payment, which keeps stored pairs small."""

from datetime import datetime
from itertools import groupby

from sessionmart.operators.marts import session_user_transactions


def test_each_payment_is_paired_with_all_sessions_in_a_row(spark):
    at = datetime(2026, 3, 1, 10)
    sessions = spark.createDataFrame([("app", 1, n) for n in range(60)], "project string, user_id long, id long")
    payments = spark.createDataFrame([("app", 1, n, at) for n in range(40)],
                                     "project string, user_id long, id long, created_at timestamp_ntz")
    pairs = session_user_transactions(sessions, payments).collect()
    assert len({(r.id, r.transaction_id) for r in pairs}) == len(pairs) == 60 * 40
    assert len([*groupby(pairs, lambda r: r.transaction_id)]) == 40

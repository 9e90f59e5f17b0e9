"""Hand-worked marts on a few made-up sessions, events, rates and payments
(all on 2025-05-14): interval bounds, overlapping sessions, shared session
ids, missing rates and both first-payment scopes."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from sessionmart import schemas as S
from sessionmart.operators import marts

A, B = "project_a_", "project_b_"


def at(hh, mm, ss=0, us=0):
    return datetime(2025, 5, 14, hh, mm, ss, us)


@pytest.fixture(scope="module")
def tables(spark):
    sessions = spark.createDataFrame([
        (A, 1, 1, True, "home", at(10, 20), at(10, 0), at(10, 30)),
        (A, 1, 2, True, "home", at(10, 40), at(10, 20), at(10, 50)),
        (A, 2, 1, True, "home", at(11, 10), at(11, 0), at(11, 20)),
        (B, 1, 1, True, "home", at(10, 20), at(10, 0), at(10, 30)),
        (A, 3, 3, True, "home", at(12, 10), at(12, 0), at(12, 20)),
    ], S.SESSIONS)
    events = spark.createDataFrame([
        (1, 1, A, "view", 1, at(10, 0)),
        (1, 2, A, "view", 1, at(10, 20)),
        (1, 3, A, "view", 1, at(10, 25)),
        (1, 4, A, "view", 1, at(9, 59, 59, 999999)),
        (2, 1, A, "view", 1, at(11, 5)),
        (1, 1, B, "view", 1, at(10, 5)),
    ], S.EVENTS)
    rates = spark.createDataFrame([
        ("USD", "USD", Decimal("1"), date(2025, 5, 14)),
        ("EUR", "USD", Decimal("1.1"), date(2025, 5, 14)),
        ("BYN", "EUR", Decimal("0.28"), date(2025, 5, 14)),
        ("BYN", "USD", Decimal("0.3"), date(2025, 5, 13)),
    ], S.RATES)
    payments = spark.createDataFrame([
        (A, 1, 1, at(9, 0), Decimal("10"), "EUR", True),
        (A, 2, 1, at(10, 0), Decimal("20"), "USD", True),
        (A, 3, 1, at(10, 30), Decimal("100"), "EUR", True),
        (A, 4, 1, at(10, 10), Decimal("50"), "BYN", True),
        (A, 5, 2, at(11, 5), Decimal("5"), "USD", True),
        (B, 1, 1, at(10, 15), Decimal("10"), "EUR", True),
        (A, 6, 3, at(12, 5), Decimal("7"), "USD", False),
        (A, 7, 3, at(12, 6), Decimal("8"), "USD", None),
    ], S.PAYMENTS)
    return sessions, events, rates, payments


def _by_key(df, value):
    return {(r.project, r.user_id, r.id): r[value] for r in df.collect()}


def test_conversion(tables):
    _s, _e, rates, payments = tables
    got = {(r.project, r.id): r.amount_in_usd
           for r in marts.transactions_in_usd(payments, rates).collect()}
    assert got == {(A, 1): Decimal("11"), (A, 2): Decimal("20"), (A, 3): Decimal("110"),
                   (A, 5): Decimal("5"), (B, 1): Decimal("11"), (A, 6): Decimal("7"),
                   (A, 7): Decimal("8")}
    unconverted = [r.id for r in marts.unconverted_transactions(payments, rates).collect()]
    assert unconverted == [4]


def test_event_counts(tables):
    sessions, events, _r, _p = tables
    got = _by_key(marts.user_sessions_with_events_count(sessions, events),
                  "amount_of_events_in_session")
    assert got == {(A, 1, 1): 2, (A, 1, 2): 2, (A, 2, 1): 1, (B, 1, 1): 1}


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400])
def test_revenue_and_first_times(tables, bucket_seconds):
    sessions, _e, rates, payments = tables
    mart = marts.session_analytics(sessions, payments, rates, bucket_seconds).collect()
    got = {(r.project, r.user_id, r.id): (r.sum_in_usd, r.first_successful_transaction,
                                          r.first_successful_transaction_in_usd) for r in mart}
    assert got == {
        (A, 1, 1): (Decimal("130"), at(9, 0), at(10, 0)),
        (A, 1, 2): (Decimal("110"), at(9, 0), at(10, 0)),
        (A, 2, 1): (Decimal("5"), None, None),
        (B, 1, 1): (Decimal("11"), at(10, 15), None),
    }
    scoped = marts.session_analytics_in_session_scope(sessions, payments, rates, bucket_seconds)
    got = {(r.project, r.user_id, r.id): (r.first_successful_transaction,
                                          r.first_successful_transaction_in_usd)
           for r in scoped.collect()}
    assert got == {
        (A, 1, 1): (at(10, 0), at(10, 0)),
        (A, 1, 2): (at(10, 30), None),
        (A, 2, 1): (at(11, 5), at(11, 5)),
        (B, 1, 1): (at(10, 15), None),
    }


def test_without_usd_to_usd_rate(tables):
    sessions, _e, rates, payments = tables
    no_usd = rates.where("NOT (currency_from = 'USD' AND currency_to = 'USD')")
    got = _by_key(marts.session_analytics(sessions, payments, no_usd), "sum_in_usd")
    assert got == {(A, 1, 1): Decimal("110"), (A, 1, 2): Decimal("110"), (B, 1, 1): Decimal("11")}


def test_full_mart_has_every_session(tables):
    sessions, events, rates, payments = tables
    full = marts.session_mart_full(sessions, events, payments, rates)
    got = _by_key(full, "events")
    assert got == {(A, 1, 1): 2, (A, 1, 2): 2, (A, 2, 1): 1, (B, 1, 1): 1, (A, 3, 3): 0}

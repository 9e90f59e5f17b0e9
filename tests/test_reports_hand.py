"""Hand-worked reports on a few made-up sessions, payments and staged batches."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

from sessionmart import jobs
from sessionmart import schemas as S
from sessionmart.operators import reports

P = "project_a_"


def at(day, hour=0, minute=0, second=0, micros=0):
    return datetime(2025, 5, day, hour, minute, second, micros)


def session(user_id, ident, start, end, page="home"):
    return (P, user_id, ident, True, page, end, start, end)


def test_payments_are_credited_once_and_pages_compared(spark):
    sessions = spark.createDataFrame([
        session(1, 1, at(14, 10), at(14, 12)), session(1, 2, at(14, 11), at(14, 13), "Home"),
        session(1, 3, at(14, 11), at(14, 11, 30)), session(2, 1, at(14, 10), at(14, 12))], S.SESSIONS)
    pay = lambda ident, user_id, when, success=True: (P, ident, user_id, when, Decimal(10), "EUR", success)
    payments = spark.createDataFrame([
        pay(1, 1, at(14, 10)), pay(2, 1, at(14, 11, 15)), pay(3, 1, at(14, 13)), pay(4, 1, at(14, 14)),
        pay(5, 2, at(14, 11), None), pay(6, 1, at(15, 11))], S.PAYMENTS)
    rates = spark.createDataFrame([("EUR", "USD", Decimal(2), date(2025, 5, 14))], S.RATES)
    credited = reports.payment_session_attribution(sessions, payments, rates).collect()
    assert {r.payment_id: r.session_id for r in credited} == {1: 1, 2: 3, 3: 2, 4: None}
    pages = {r.page_name: tuple(r)[2:] for r in reports.revenue_by_session_page(sessions, payments, rates).collect()}
    assert pages == {"home": (3, 2, 2, 2 / 3, Decimal(60)), "Home": (1, 1, 1, 1.0, Decimal(40))}


def test_retention_by_week_of_first_visit(spark):
    visits = [(1, 5), (1, 11), (1, 12), (2, 11), (2, 26), (3, 12)]  # 5 and 12 May 2025 are Mondays
    sessions = spark.createDataFrame([session(u, i, at(d), at(d)) for i, (u, d) in enumerate(visits)], S.SESSIONS)
    got = sorted(tuple(r)[1:] for r in reports.weekly_user_retention(sessions).collect())
    assert got == [(date(2025, 5, 5), 0, 2, 2, 1.0), (date(2025, 5, 5), 1, 1, 2, 0.5),
                   (date(2025, 5, 5), 3, 1, 2, 0.5), (date(2025, 5, 12), 0, 1, 1, 1.0)]


def test_lag_counts_each_accepted_batch_once(spark):
    line = lambda extract_id, minute, page="1": (
        extract_id, 1, "project_a_connection", at(14, 10, minute), "1", "1", "click", page, "2025-05-14 10:00:00")
    events = spark.createDataFrame([line(1, 0), line(2, 10), line(3, 20), line(4, 30, "99")], S.EVENT_EXTRACTS)
    loads = spark.createDataFrame([
        (1, 1, at(14, 10), None), (2, 1, at(14, 10), at(14, 10, 1, 0, 500_000)), (3, 1, at(14, 10), at(14, 12)),
        (4, 2, at(14, 10), at(14, 10, 20, 1)), (5, 4, at(14, 10), at(14, 10, 31))], S.BATCH_LOADS)
    pages = spark.createDataFrame([(1, "home", at(1))], S.PAGES)
    got = reports.session_load_lag(spark.createDataFrame([], S.SESSION_EXTRACTS), events, pages, loads).collect()
    assert [tuple(r) for r in got] == [(P, at(14, 10), 3, 2, 1, 60.5, 330.75, 601.0)]


def test_credited_revenue_adds_up_to_daily_revenue(spark, small_dir):
    total = lambda df, column: sum(r[column] for r in df.collect())
    assert total(jobs.payment_session_attribution(spark, small_dir), "amount_in_usd") == total(
        jobs.daily_revenue_by_project(spark, small_dir), "revenue_usd")
    assert jobs.session_load_lag(spark, small_dir).count() and os.path.isdir(small_dir)

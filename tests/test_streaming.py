"""Streaming loads give the same tables however the input is cut into
micro-batches, in whatever order batches arrive, and across restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sessionmart import schemas as S
from sessionmart.operators import marts
from sessionmart.sources import table_store
from sessionmart.sources.warehouse import Tables, read_table
from sessionmart.streaming import session_load

PARTS = 4


def _split(src_dir: str, name: str, dst: str, column: str, parts: int, reverse: bool = False):
    """Write ``name`` as ``parts`` files cut by ``column`` ranges; with
    ``reverse`` the later ranges get the earlier file times."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    values = sorted(set(table.column(column).to_pylist()))
    cuts = [values[len(values) * i // parts] for i in range(parts)] + [None]
    paths = []
    for i in range(parts):
        mask = pc.greater_equal(table.column(column), cuts[i])
        if cuts[i + 1] is not None:
            mask = pc.and_(mask, pc.less(table.column(column), cuts[i + 1]))
        path = os.path.join(dst, f"{name}_{i:02d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    order = list(reversed(paths)) if reverse else paths
    for n, path in enumerate(order):
        os.utime(path, (1_700_000_000 + n * 10, 1_700_000_000 + n * 10))
    return order


def _landing(src_dir: str, reverse: bool) -> str:
    dst = tempfile.mkdtemp(prefix="landing-")
    for name in ("session_extracts", "event_extracts"):
        _split(src_dir, name, dst, "extract_id", PARTS, reverse)
    return dst


def _load(spark, src_dir, landing, root, current=None, end="*", **kwargs):
    if "sessions" not in kwargs:
        t = Tables(spark, src_dir)
        kwargs |= {"sessions": t.user_sessions, "events": t.site_events}
    return session_load.run_session_load(
        spark, f"{landing}/session_extracts{end}", f"{landing}/event_extracts{end}", root,
        current or (lambda name: read_table(spark, src_dir, name)), **kwargs)


def _rows(df):
    return Counter(map(tuple, df.collect()))


def assert_marts_equal_a_rebuild(sessions, events, payments, rates, stored):
    usd = marts.transactions_in_usd(payments, rates)
    for name, rebuilt in {
        "transactions_in_usd": usd,
        "user_sessions_with_events_count": marts.user_sessions_with_events_count(sessions, events),
        "sum_of_transactions_in_session": marts.sum_of_transactions_in_session(sessions, usd),
        "first_successful_transaction": marts.first_successful_transaction(sessions, payments),
        "first_successful_transaction_in_usd": marts.first_successful_transaction_in_usd(sessions, payments),
        "session_analytics": marts.session_analytics(sessions, payments, rates),
    }.items():
        assert _rows(stored(name).select(*rebuilt.columns)) == _rows(rebuilt), name


def _assert_marts_equal_a_rebuild(spark, wh, payments, rates):
    assert_marts_equal_a_rebuild(session_load.final_sessions(spark, wh), session_load.final_events(spark, wh), payments, rates,
                                 lambda name: session_load.final_mart(spark, wh, name))


AT = datetime(2026, 3, 28, 1, 0)
SCHEMAS = {"session_extracts": S.SESSION_EXTRACTS, "event_extracts": S.EVENT_EXTRACTS}


def _session_line(extract_id, user_id, page="home"):
    """A made-up staged session."""
    start, end = "2026-03-27 10:00:00", "2026-03-27 11:00:00"
    return (extract_id, 1, "lumen_app_connection", AT, user_id, "1", "true", page, end, start, end)


def _event_line(extract_id, line_no, user_id, name="click", page_id="1"):
    """A made-up staged event inside that session."""
    return (extract_id, line_no, "lumen_app_connection", AT, user_id, str(line_no), name, page_id, "2026-03-27 10:30:00")


def test_batches_are_judged_whole_and_marts_follow_every_table(spark):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="warehouse-")
    tables = {
        "payments": [("lumen_app_", 1, 1, datetime(2026, 3, 27, 10, 5), Decimal(10), "EUR", True)],
        "exchange_rates": [("EUR", "USD", Decimal(2), date(2026, 3, 27))],
        "site_pages": [(1, "home", AT)],
    }
    schemas = {"payments": S.PAYMENTS, "exchange_rates": S.RATES, "site_pages": S.PAGES}
    current = lambda name: spark.createDataFrame(tables[name], schemas[name])
    empty = {"sessions": spark.createDataFrame([], S.SESSIONS), "events": spark.createDataFrame([], S.EVENTS)}

    def load(**lines):
        for name in SCHEMAS:
            spark.createDataFrame(lines.get(name, []), SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{landing}/{name}")
        wh = _load(spark, None, landing, root, current, end="", **empty)
        _assert_marts_equal_a_rebuild(spark, wh, current("payments"), current("exchange_rates"))
        return (wh, {r.user_id for r in session_load.final_sessions(spark, wh).collect()},
                {r.user_id: r.sum_in_usd for r in session_load.final_mart(spark, wh, "session_analytics").collect()})

    _wh, users, totals = load(session_extracts=[_session_line(7, "1"), _session_line(8, "2")],
                              event_extracts=[_event_line(7, 1, "1")])
    assert users == {1, 2} and totals == {1: 20}
    # The rest of batch 8 arrives later and lacks a name: none of its rows stays.
    tables["payments"].append(("lumen_app_", 2, 1, datetime(2026, 3, 27, 10, 6), Decimal(5), "EUR", True))
    wh, users, totals = load(event_extracts=[_event_line(8, 1, "2", name=None)])
    assert users == {1} and totals == {1: 30}
    assert {r.extract_id for r in session_load.refused_batches(spark, wh).collect()} == {8}
    # A page and a rate that came since count for the next batch.
    tables["site_pages"].append((9, "new", AT))
    tables["exchange_rates"][0] = ("EUR", "USD", Decimal(3), date(2026, 3, 27))
    wh, users, totals = load(event_extracts=[_event_line(9, 1, "1", page_id="9")])
    assert totals == {1: 45} and session_load.final_events(spark, wh).count() == 1
    # Nothing new has landed, but a payment is gone.
    del tables["payments"][0]
    assert _load(spark, None, landing, root, current, end="", **empty) and {
        r.sum_in_usd for r in session_load.final_mart(spark, wh, "session_analytics").collect()} == {15}


def test_bucket_count_follows_table_size():
    assert table_store.choose_buckets(0, 3) == 1
    assert table_store.choose_buckets(6_000_000, 3) == 1
    assert table_store.choose_buckets(6_000_001, 3) == 2


class _DeadAt:
    """Made-up weather service for the test: one location never answers."""

    def __call__(self, url, params, timeout):
        if params["lat"] == 2.0:
            raise ConnectionError("made-up failure")
        return 200, ('{"coord": {"lat": 1, "lon": 1}, "weather": [{"main": "Clear", "description": "clear"}], '
                     '"main": {"temp": 4.5}, "dt": 1772409600}')

"""After any kind of change the marts equal a full rebuild, and only touched buckets are written."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from sessionmart import schemas as S
from sessionmart.plans import mart_upkeep
from sessionmart.sources.user_buckets import UserTable

from .test_streaming import assert_marts_equal_a_rebuild

DAY = datetime(2026, 3, 27)
USERS = range(1, 13)


class _Warehouse:
    """Made-up tables of twelve users, each with a session, an event in it and a payment."""

    def __init__(self, spark):
        self.spark, self.root = spark, tempfile.mkdtemp(prefix="upkeep-")
        self.rows = {
            "sessions": {u: [("app_", u, 100 + u, True, "home", DAY + timedelta(hours=2), DAY, DAY + timedelta(hours=2))] for u in USERS},
            "events": {u: [(u, u, "app_", "click", 1, DAY + timedelta(hours=1))] for u in USERS}}
        self.payments = {u: ("app_", u, u, DAY + timedelta(minutes=30 + u), Decimal(u), "EUR", True) for u in USERS}
        self.rates = {"EUR": Decimal(2), "USD": Decimal(1)}
        for name in self.rows:
            self.write(name, set(self.rows[name]))

    def table(self, name):
        return UserTable(self.spark, f"{self.root}/{name}", 16, {"sessions": S.SESSIONS, "events": S.EVENTS}[name])

    def write(self, name, users):
        rows = self.spark.createDataFrame([r for u in self.rows[name] for r in self.rows[name][u]], self.table(name).schema)
        buckets = self.table(name).buckets_of(self.spark.createDataFrame([("app_", u) for u in users], "project string, user_id long"))
        self.table(name).replace(rows, buckets)
        return buckets

    def follow(self, touched=(), ids=()):
        frames = (self.spark.createDataFrame(list(self.payments.values()), S.PAYMENTS),
                  self.spark.createDataFrame([(c, "USD", r, DAY.date()) for c, r in self.rates.items()], S.RATES))
        ids = self.spark.createDataFrame([("app_", i) for i in ids], "project string, id long")
        written = mart_upkeep.follow_changes(
            self.spark, f"{self.root}/marts", self.table("sessions"), self.table("events"), *frames, touched, ids)
        assert_marts_equal_a_rebuild(self.table("sessions").read(), self.table("events").read(), *frames,
                                     lambda name: mart_upkeep.read_mart(self.spark, f"{self.root}/marts", name))
        return written


@pytest.fixture(scope="module")
def warehouse(spark):
    made = _Warehouse(spark)
    assert len(made.follow()) > 4
    return made


def test_nothing_changed(warehouse):
    assert warehouse.follow() == set()


def test_events_and_sessions(warehouse):
    warehouse.rows["events"][3].append((3, 99, "app_", "click", 1, DAY))
    touched = warehouse.write("events", {3})
    assert warehouse.follow(touched) == touched and len(touched) == 1
    warehouse.rows["sessions"][4] = []
    touched = warehouse.write("sessions", {4})
    assert warehouse.follow(touched, [104]) == touched


def test_a_session_id_shared_with_another_user(warehouse):
    # User 5 pays first, so their new session 109 ends user 9's claim to the first payment.
    before = mart_upkeep.read_mart(warehouse.spark, f"{warehouse.root}/marts", "session_analytics").where("user_id = 9").first()
    assert before.first_successful_transaction is not None
    session = list(warehouse.rows["sessions"][5][0])
    session[2] = 109
    warehouse.rows["sessions"][5].append(tuple(session))
    touched = warehouse.write("sessions", {5})
    assert warehouse.follow(touched, [109]) > touched
    # When user 5's payments go, the claim returns.
    del warehouse.payments[5]
    warehouse.follow()


def test_payments_and_rates(warehouse):
    warehouse.payments[7] = ("app_", 7, 7, DAY + timedelta(minutes=1), Decimal(70), "USD", True)
    assert len(warehouse.follow()) == 1
    warehouse.rates["USD"] = Decimal("1.5")
    assert len(warehouse.follow()) == 1
    del warehouse.rates["EUR"]
    assert len(warehouse.follow()) > 4


def test_a_run_that_broke_off_is_repeated(warehouse, monkeypatch):
    warehouse.payments[8] = ("app_", 8, 8, DAY + timedelta(minutes=2), Decimal(80), "USD", True)

    def fail(*_):
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(mart_upkeep.marts, "session_analytics_from", fail)
    with pytest.raises(RuntimeError):
        warehouse.follow()
    monkeypatch.undo()
    assert len(warehouse.follow()) == 1


def test_converted_payments_are_stored_by_the_tasks_that_read_them(warehouse, monkeypatch):
    in_place, replace = [], UserTable.replace

    def watched(self, rows, buckets, as_they_lie=None):
        if as_they_lie is not None:
            in_place.append(self.path.rsplit("/", 1)[-1])
        replace(self, rows, buckets, as_they_lie)

    monkeypatch.setattr(UserTable, "replace", watched)
    warehouse.payments[7] = (*warehouse.payments[7][:4], Decimal(70), *warehouse.payments[7][5:])
    assert warehouse.follow()
    assert in_place == ["transactions_in_usd"]

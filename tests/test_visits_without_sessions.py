"""Visits outside sessions, at the edges of sessions, pauses and hours."""

from datetime import datetime, timedelta

from sessionmart import schemas as S
from sessionmart.operators.reports import visits_without_sessions

NINE = datetime(2026, 3, 1, 9)


def test_visits(spark):
    def at(minutes):
        return NINE + timedelta(minutes=minutes)

    sessions = [("shop", 1, 1, True, "home", at(60), at(0), at(60)), ("shop", 1, 2, True, "home", at(20), at(10), at(20)),
                ("shop", 3, 3, True, "home", at(0), at(50), at(50))]  # the last one ends before it starts
    # User 1: inside (0, 30, 60), then 61 and 91 (a pause of 30 minutes) and 122.  User 2 has no session.
    minutes = {1: [0, 30, 60, 61, 91, 122], 2: [5, 5, 200], 3: [50]}
    events = [(user, n, "shop", "view", n % 2, at(m)) for user, times in minutes.items() for n, m in enumerate(times)]
    found = visits_without_sessions(spark.createDataFrame(events, S.EVENTS), spark.createDataFrame(sessions, S.SESSIONS)).collect()
    assert {(r.user_id, r.started_at): (r.ended_at, r.events, r.pages, r.known_user) for r in found} == {
        (1, at(61)): (at(91), 2, 2, True), (1, at(122)): (at(122), 1, 1, True),
        (2, at(5)): (at(5), 2, 2, False), (2, at(200)): (at(200), 1, 1, False), (3, at(50)): (at(50), 1, 1, True)}
    assert len(found) == 5

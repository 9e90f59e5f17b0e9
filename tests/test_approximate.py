"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

import bisect
import math

from sessionmart import jobs

from .oracle import duck


def test_daily_active_users_within_five_percent(spark, mid_dir):
    got = {(r.project, r.day): (r.users_estimate, r.events)
           for r in jobs.approx_daily_active_users(spark, mid_dir).collect()}
    exact = duck(mid_dir).sql(
        "SELECT project, CAST(created_at AS DATE), count(DISTINCT user_id), count(*) "
        "FROM site_events GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for project, day, users, events in exact:
        estimate, n = got[(project, day)]
        assert n == events
        assert abs(estimate - users) <= 0.05 * users

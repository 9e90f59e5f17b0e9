"""Laws of the load operators: upserts are idempotent and order-free, time
slices tile, the fixed timestamp rules, and plan shapes that matter at scale."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sessionmart import schemas as S
from sessionmart.jobs import SLICE_AS_OF
from sessionmart.operators import extracts, marts, reports, upsert
from sessionmart.operators.interval_join import interval_join, interval_self_overlaps
from sessionmart.sources.warehouse import Tables

from .oracle import rows_of_df


def _staged_rows(draw_rows):
    rows = []
    for line_no, (extract_id, user_id, minute, name) in enumerate(draw_rows, start=1):
        rows.append((extract_id, line_no, "project_a_connection",
                     datetime(2026, 3, 28, 0, 0) + timedelta(minutes=10 * extract_id),
                     str(user_id), "1", "true", name, "2026-03-28 00:00:00",
                     f"2026-03-28 00:{minute:02d}:00", f"2026-03-28 00:{minute:02d}:00"))
    return rows


ROWS = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 3), st.integers(0, 59),
                          st.sampled_from(["a", "b", "NA", ""])), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_upsert_is_idempotent_and_order_free(spark, rows):
    staged = spark.createDataFrame(_staged_rows(rows), S.SESSION_EXTRACTS)
    typed = extracts.cast_sessions(staged)
    cols = S.SESSIONS.names

    empty = spark.createDataFrame([], S.SESSIONS)
    once = upsert.upsert(empty, typed, S.SESSION_KEY, cols)
    # Rows staged twice, and batches staged in reverse order, give the same table.
    again = typed.unionByName(typed)
    for extract_id in sorted({r[0] for r in rows}, reverse=True):
        again = again.unionByName(typed.where(typed.extract_id == extract_id))
    assert rows_of_df(upsert.upsert(empty, again, S.SESSION_KEY, cols), cols) == rows_of_df(once, cols)
    assert rows_of_df(upsert.upsert(once, typed, S.SESSION_KEY, cols), cols) == rows_of_df(once, cols)
    keys = [tuple(r) for r in once.select(*S.SESSION_KEY).collect()]
    assert len(keys) == len(set(keys))


def test_adjacent_slices_tile(spark, small_dir):
    events = Tables(spark, small_dir).site_events
    day = timedelta(days=1)
    whole = reports.recent_events(events, SLICE_AS_OF, 2 * day).count()
    first = reports.recent_events(events, SLICE_AS_OF - day, day).count()
    second = reports.recent_events(events, SLICE_AS_OF, day).count()
    assert whole == first + second


def test_fixed_timestamp_rules(spark):
    # Made-up staged values for the test.
    values = ["2026-03-28", "2026-03-28 10:00:00", "2026-03-28 10:00:00.123456",
              "2026-02-30 10:00:00", "not-a-time", "2026-03-28T10:00:00", " 2026-03-28",
              "2026-03-28 10:00:00.1234567", "2026-03-28 24:00:00", "2026-03-28\n"]
    rows = [(1, i + 1, "c", datetime(2026, 3, 28), "1", "1", "t", "p", v, v, v)
            for i, v in enumerate(values)]
    typed = extracts.cast_sessions(spark.createDataFrame(rows, S.SESSION_EXTRACTS))
    assert sorted(r.line_no for r in typed.collect()) == [1, 2, 3]


def test_integer_and_boolean_rules(spark):
    ids = ["7", "007", "-1", "2147483647", "-2147483648", "2147483648", "99999999999",
           "12.0", "1e6", " 7", "", "0000000000000000000001",
           "42\n", "42\r", "42\u2028"]
    bools = ["True", "t", "FALSE", "on", "1", "yes", "maybe", " n ", "OFF", "", "2", "y", "t", "t", "t"]
    rows = [(1, i + 1, "c", datetime(2026, 3, 28), v, "1", b, "p",
             "2026-03-28", "2026-03-28", "2026-03-28") for i, (v, b) in enumerate(zip(ids, bools))]
    typed = {r.line_no: (r.user_id, r.active) for r in
             extracts.cast_sessions(spark.createDataFrame(rows, S.SESSION_EXTRACTS)).collect()}
    assert typed == {1: (7, True), 2: (7, True), 3: (-1, False), 4: (2147483647, True),
                     5: (-2147483648, True), 12: (1, True)}


def test_interval_join_plans_no_cartesian_product(spark, mid_dir):
    t = Tables(spark, mid_dir)
    plan = marts.session_analytics(t.user_sessions, t.payments, t.exchange_rates)._jdf \
        .queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_slice_filter_reaches_the_scan(spark, mid_dir):
    events = Tables(spark, mid_dir).site_events
    plan = reports.recent_events(events, SLICE_AS_OF, timedelta(days=1))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at" in plan


def test_long_intervals_are_not_repeated_without_limit(spark):
    at = lambda *day: datetime(*day)
    spans = [(1, 1, at(1, 1, 1), at(9999, 12, 31)), (1, 2, at(2026, 1, 1), at(2026, 3, 1)),
             (1, 3, at(2026, 2, 1, 5), at(2026, 2, 1, 6)), (1, 4, at(2026, 5, 1), at(2026, 4, 1)), (2, 5, at(2026, 1, 1), at(2026, 1, 1))]
    intervals = spark.createDataFrame(spans, "u long, id long, s timestamp_ntz, e timestamp_ntz")
    moments = [(1, at(2026, 2, 1, 5)), (1, at(2026, 2, 1, 6)), (1, at(2026, 3, 1, 1)), (2, at(2026, 1, 1))]
    points = spark.createDataFrame(moments, "u long, t timestamp_ntz")
    got = sorted((r.id, r.t) for r in interval_join(intervals, points, ["u"], "s", "e", "t").collect())
    assert got == sorted((i, t) for u, i, s, e in spans for v, t in moments if u == v and s <= t <= e)
    pairs = interval_self_overlaps(intervals, ["u"], "id", "s", "e").collect()
    assert sorted((r.id_a, r.id_b, r.overlap_start, r.overlap_end) for r in pairs) == [
        (1, 2, at(2026, 1, 1), at(2026, 3, 1)), (1, 3, at(2026, 2, 1, 5), at(2026, 2, 1, 6)),
        (2, 3, at(2026, 2, 1, 5), at(2026, 2, 1, 6))]

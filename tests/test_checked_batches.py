"""Every refusal reason of a batch is counted by its lines, copies once."""

from datetime import datetime

from sessionmart import schemas as S
from sessionmart.operators.quality import checked_batches, extract_quarantine

AT, TEXT = datetime(2026, 3, 1), "2026-03-01 00:00:00"


def test_reasons_are_counted_by_line(spark):
    def session(batch, line, user="1", number="1", page="home"):
        return (batch, line, "shop", AT, user, number, "t", page, TEXT, TEXT, TEXT)

    def event(batch, line, number, page):
        return (batch, line, "shop", AT, "1", number, "view", page, TEXT)

    sessions = spark.createDataFrame([
        session(1, 1), session(1, 1), session(1, 2, number="2"),            # delivered twice
        session(2, 1), session(2, 2, number="01"), session(2, 3, user=None),  # one key twice, one missing
        session(2, 4, user=None), session(2, 5, number="x", page=None)], S.SESSION_EXTRACTS)
    events = spark.createDataFrame([
        event(1, 1, "1", "7"), event(3, 1, "1", "8"), event(3, 2, "2", "8"), event(3, 3, "3", None)], S.EVENT_EXTRACTS)
    pages = spark.createDataFrame([(7, "home", AT)], S.PAGES)
    found = {r.extract_id: r for r in checked_batches(sessions, events, pages).collect()}
    assert {n: (r.session_rows, r.event_rows, r.redelivered) for n, r in found.items()} == {
        1: (2, 1, True), 2: (5, 0, False), 3: (0, 3, False)}
    refused = {(r.extract_id, r.reason): r.offending_rows for r in extract_quarantine(sessions, events, pages).collect()}
    assert refused == {(2, "repeated_key"): 2, (2, "null_field"): 3, (2, "bad_value"): 1,
                       (3, "unknown_page"): 2, (3, "null_field"): 1}

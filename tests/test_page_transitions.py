"""Page views and their successions within sessions, by hand."""

from datetime import datetime, timedelta

from sessionmart import schemas as S
from sessionmart.operators.reports import page_transitions

NINE = datetime(2026, 3, 1, 9)


def test_steps_between_pages(spark):
    end = NINE + timedelta(hours=1)
    sessions = [("shop", user, user, True, "home", end, NINE, end) for user in (1, 2)]
    seen = {1: [7, 7, 8, 7, 8], 2: [7, 9]}  # page 9 has no name
    events = [(user, n, "shop", "view", page, NINE + timedelta(minutes=n)) for user, ids in seen.items() for n, page in enumerate(ids)]
    found = page_transitions(spark.createDataFrame(sessions, S.SESSIONS), spark.createDataFrame(events, S.EVENTS),
                             spark.createDataFrame([(7, "home", NINE), (8, "cart", NINE)], S.PAGES)).collect()
    assert {(r.from_page_id, r.to_page_id): (r.from_page_name, r.to_page_name, r.steps, r.sessions, round(r.share, 3)) for r in found} == {
        (7, 8): ("home", "cart", 2, 1, 0.667), (8, 7): ("cart", "home", 1, 1, 0.5), (7, 9): ("home", None, 1, 1, 0.333)}

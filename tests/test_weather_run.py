"""Which of several answers to a location's request counts."""

from datetime import datetime, timedelta

from sessionmart import schemas as S
from sessionmart.plans.weather_run import counting_answers

HOUR = datetime(2026, 3, 1, 9)


def test_counting_answers(spark):
    # Made-up attempts: (location, statuses in the order they came).
    asked = {1: [503, 200, 404], 2: [500, 429], 3: [503] * 10 + [200], 4: [404, 200]}
    rows = [(place * 100 + n, place, HOUR + timedelta(minutes=n), status, "{}")
            for place, statuses in asked.items() for n, status in enumerate(statuses)]
    rows.append((900, 9, HOUR + timedelta(hours=2), 200, "{}"))  # an unknown location
    locations = spark.createDataFrame([(n, "x", 0.0, 0.0, "XX") for n in range(1, 6)], S.WEATHER_LOCATIONS)
    landed = counting_answers(locations, spark.createDataFrame(rows, S.WEATHER_PAYLOADS)).collect()
    first = {r.location_id: (r.payload_id, r.status) for r in landed if r.fetched_at.hour == 9}
    assert first == {1: (101, 200), 2: (201, 429), 3: (309, 503), 4: (400, 404), 5: (None, 0)}
    later = [r for r in landed if r.fetched_at.hour == 11]
    assert len(later) == 5 and all(r.payload_id is None and r.payload == "unreachable" for r in later)
    assert len(landed) == 10

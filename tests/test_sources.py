"""Readers and writers: JDBC scan options, lossless CSV staging, the empty
day of the series store and typed catalog tables."""

from __future__ import annotations

import tempfile
from datetime import datetime

from sessionmart import schemas as S
from sessionmart.functions.dates import full_hour
from sessionmart.sources import catalog, csv_stage, table_store
from sessionmart.sources.jdbc import jdbc_options


def test_jdbc_options_partition_and_keep_wall_clock_times():
    opts = jdbc_options("jdbc:postgresql://db:5432/project_a", "user_sessions", "id",
                        1, 1_000_000, 16, user="reader")
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "16"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == "1000000"
    assert opts["preferTimestampNTZ"] == "true" and int(opts["fetchsize"]) >= 1000
    assert opts["user"] == "reader"


def test_csv_stage_round_trip_is_lossless(spark):
    ts = datetime(2026, 3, 28, 1, 30, 0, 123456)
    # Made-up staged values for the test, covering what plain CSV loses.
    values = [None, "", " ", "  padded  ", "NA", "null", "00123", 'q"uo,te\nnew line',
              "ünïcödé ✓", "2026-03-28 01:18:10.000001", "\t tab", "\\N", "\\\\N", "\\n"]
    rows = [(1, i + 1, "lumen_app_connection", ts, v, v, v, v, v, v, v)
            for i, v in enumerate(values)]
    root = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame(rows, S.SESSION_EXTRACTS)
    csv_stage.stage_batches(df, root, "sessions")
    csv_stage.stage_batches(df, root, "sessions")  # staging again replaces the batch
    back = {r.line_no: r for r in csv_stage.read_staged(spark, root, "sessions").collect()}
    assert len(back) == len(values)
    for i, v in enumerate(values):
        r = back[i + 1]
        assert (r.page_name, r.user_id, r.updated_at) == (v, v, v)
        assert r.extracted_at == ts and r.project == "lumen_app_" and r.day == "2026_03_28"
    groups = csv_stage.read_staged(spark, root, "sessions").groupBy(
        "project", "day", "extract_id").count().collect()
    assert [tuple(r) for r in groups] == [("lumen_app_", "2026_03_28", 1, len(values))]


def test_typed_tables_are_created_once(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    names = catalog.create_typed_tables(spark, "sessionmart_catalog_test", root)
    assert len(names) == len(S.SOURCE_TABLES) + len(S.WAREHOUSE_TABLES)
    again = catalog.create_typed_tables(spark, "sessionmart_catalog_test", root)
    assert again == names
    props = {r.key: r.value for r in
             spark.sql("SHOW TBLPROPERTIES sessionmart_catalog_test.user_sessions").collect()}
    assert props["primary_key"] == "project,user_id,id"


class _FlakyTransport:
    """Made-up transport for the test: fails ``failures`` times, then answers."""

    def __init__(self, failures: int, status: int = 200, error: bool = True):
        self.failures = failures
        self.status = status
        self.error = error
        self.calls = 0

    def __call__(self, url, params, timeout):
        self.calls += 1
        if self.calls <= self.failures:
            if self.error:
                raise ConnectionError("made-up failure")
            return 503, "unavailable"
        return self.status, '{"cod": 200}'


def test_fetch_retries_until_the_budget_is_spent():
    from sessionmart.sources.weather_api import fetch_one

    t = _FlakyTransport(9)
    assert fetch_one(t, "offline://weather", {}, 10, 0.0, 1.0) == (200, '{"cod": 200}')
    assert t.calls == 10
    t = _FlakyTransport(10)
    assert fetch_one(t, "offline://weather", {}, 10, 0.0, 1.0) == (0, "ConnectionError")
    assert t.calls == 10
    # A 5xx status is retried; after the budget its status and body are landed.
    t = _FlakyTransport(10, error=False)
    assert fetch_one(t, "offline://weather", {}, 10, 0.0, 1.0) == (503, "unavailable")
    # A 401 is not retried: the parser rejects its body later.
    t = _FlakyTransport(0, status=401)
    assert fetch_one(t, "offline://weather", {}, 10, 0.0, 1.0)[0] == 401 and t.calls == 1


def test_raw_rows_are_replaced_by_project_and_tags_kept(spark):
    at = datetime(2026, 3, 28)
    session = lambda tag, user_id: (tag, user_id, 1, True, "home", at, at, at)
    path = tempfile.mkdtemp(prefix="raw-") + "/table"
    tags = ["0012345678", "0012345679", ""]
    projects = lambda names: spark.createDataFrame([(n,) for n in names], "project string")
    table_store.load_raw_batch(spark.createDataFrame([session(t, 1) for t in tags], S.SESSIONS), path, projects(tags))
    kept = lambda: sorted((r.project, r.user_id) for r in table_store.read_raw(spark, path, S.SESSIONS).collect())
    assert kept() == [("", 1), ("0012345678", 1), ("0012345679", 1)]
    # One project's next batch has a valid row, another's has none.
    table_store.load_raw_batch(spark.createDataFrame([session(tags[0], 2)], S.SESSIONS), path, projects(tags[:2]))
    assert kept() == [("", 1), ("0012345678", 2)]
    table_store.write_user_table(spark.createDataFrame([session(t, 1) for t in tags], S.SESSIONS), f"{path}2", 2)
    assert {r.project for r in table_store.read_table(spark, f"{path}2", S.SESSIONS).collect()} == set(tags)
    table_store.write_user_table(spark.createDataFrame([], S.SESSIONS), f"{path}3", 2)
    assert table_store.read_table(spark, f"{path}3", S.SESSIONS).count() == 0


def test_staged_rows_keep_an_empty_connection(spark):
    path = tempfile.mkdtemp(prefix="staged-")
    rows = [(i, 1, connection, datetime(2026, 3, 28), *["x"] * 7) for i, connection in enumerate(["", "lumen_app_connection"])]
    csv_stage.stage_batches(spark.createDataFrame(rows, S.SESSION_EXTRACTS), path, "sessions")
    assert {(r.extract_id, r.project) for r in csv_stage.read_staged(spark, path, "sessions").collect()} == {(0, ""), (1, "lumen_app_")}


def test_full_hours_do_not_follow_the_session_zone(spark):
    # The clocks of New York skip 02:30 on this day.
    rows = spark.createDataFrame([(datetime(2026, 3, 8, 2, 30, 1, 5),)], "at timestamp_ntz").select(full_hour("at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows.first()[0] == datetime(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

"""One function per named query: ``(spark, tables_dir) -> DataFrame``.

Each reads the tables it needs from ``tables_dir`` (one Parquet dataset per
table, see ``sources.warehouse``), runs the library operators and returns the
result lazily.  Jobs that store something write under a fresh folder of the
shared checkpoint root (``runtime.new_work_dir``) and return what they read
back from it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas as S
from .operators import extracts, marts, quality, reports, upsert, weather
from .plans import batch_audit, refresh, source_fill, weather_run
from .runtime import new_work_dir, together
from .sources import catalog, csv_stage, readings_store, table_store
from .sources.warehouse import Tables, read_table, table_path
from .streaming import session_load, weather_load

# The instant and look-back used by the slice reports.
SLICE_AS_OF = datetime(2026, 3, 28, 0, 0, 0)
SLICE_LOOKBACK = timedelta(days=1)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# Session marts -----------------------------------------------------------

def session_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.session_analytics(t.user_sessions, t.payments, t.exchange_rates)


def session_analytics_in_session_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.session_analytics_in_session_scope(t.user_sessions, t.payments, t.exchange_rates)


def session_mart_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.session_mart_full(t.user_sessions, t.site_events, t.payments, t.exchange_rates)


def session_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.session_events(t.user_sessions, t.site_events)


def user_sessions_with_events_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.user_sessions_with_events_count(t.user_sessions, t.site_events)


def transactions_in_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.transactions_in_usd(t.payments, t.exchange_rates)


def session_user_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.session_user_transactions(t.user_sessions, t.payments)


def session_usd_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.session_usd_transactions(
        t.user_sessions, marts.transactions_in_usd(t.payments, t.exchange_rates))


def sum_of_transactions_in_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.sum_of_transactions_in_session(
        t.user_sessions, marts.transactions_in_usd(t.payments, t.exchange_rates))


def first_successful_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.first_successful_transaction(t.user_sessions, t.payments)


def first_successful_transaction_in_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.first_successful_transaction_in_usd(t.user_sessions, t.payments)


def first_successful_transaction_in_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.first_successful_transaction_in_session(t.user_sessions, t.payments)


def first_successful_usd_transaction_in_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.first_successful_usd_transaction_in_session(t.user_sessions, t.payments)


def successful_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.successful_transactions(_t(spark, tables_dir).payments)


def successful_usd_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.successful_usd_transactions(_t(spark, tables_dir).payments)


def usd_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.usd_rates(_t(spark, tables_dir).exchange_rates)


def transaction_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.transaction_date(_t(spark, tables_dir).payments)


def usd_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.usd_amount_of_payments(t.payments, t.exchange_rates)


def unconverted_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.unconverted_transactions(t.payments, t.exchange_rates)


# Reports -------------------------------------------------------------------

def recent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_events(_t(spark, tables_dir).site_events, SLICE_AS_OF, SLICE_LOOKBACK)


def recent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_sessions(_t(spark, tables_dir).user_sessions, SLICE_AS_OF, SLICE_LOOKBACK)


def missing_usd_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.missing_usd_rates(t.payments, t.exchange_rates)


def daily_revenue_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.daily_revenue_by_project(t.payments, t.exchange_rates)


def payments_without_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.payments_without_sessions(t.payments, t.user_sessions)


def session_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_overlaps(_t(spark, tables_dir).user_sessions)


def revenue_by_session_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.revenue_by_session_page(t.user_sessions, t.payments, t.exchange_rates)


def payment_session_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.payment_session_attribution(t.user_sessions, t.payments, t.exchange_rates)


def weekly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_user_retention(_t(spark, tables_dir).user_sessions)


def session_load_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.session_load_lag(t.session_extracts, t.event_extracts, t.site_pages, t.batch_loads)


def top_users_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_users_by_events(_t(spark, tables_dir).site_events)


def events_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.events_by_page(t.site_events, t.site_pages)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_active_users(_t(spark, tables_dir).site_events)


def approx_session_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    totals = marts.sum_of_transactions_in_session(
        t.user_sessions, marts.transactions_in_usd(t.payments, t.exchange_rates))
    return reports.approx_revenue_quantiles(totals)


# Staged extracts and checks --------------------------------------------------

def cast_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extracts.cast_sessions(_t(spark, tables_dir).session_extracts)


def cast_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extracts.cast_events(_t(spark, tables_dir).event_extracts)


def tag_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return extracts.tag_project(t.session_extracts, t.event_extracts)


def union_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extracts.union_projects(_t(spark, tables_dir).session_extracts)


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.not_null_violations(t.session_extracts, t.event_extracts)


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.domain_violations(t.session_extracts, t.event_extracts)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.duplicate_keys(t.session_extracts, t.event_extracts)


def orphan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.orphan_events(t.event_extracts, t.site_pages)


def late_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.late_extract_rows(t.session_extracts, t.event_extracts)


def stale_session_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.stale_session_updates(t.user_sessions, t.session_extracts)


def extract_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refusing reasons per batch; the refused batches' staged rows are stored
    unchanged with their reasons next to the summary."""
    t = _t(spark, tables_dir)
    work = new_work_dir(spark, "extract_quarantine")
    summary = quality.extract_quarantine(t.session_extracts, t.event_extracts, t.site_pages)
    stored = table_store.store(summary, f"{work}/batches")
    table_store.write_table(
        quality.quarantined_rows(t.session_extracts, stored), f"{work}/session_rows")
    table_store.write_table(
        quality.quarantined_rows(t.event_extracts, stored), f"{work}/event_rows")
    return stored.select("extract_id", "connection_id", "extracted_at", "reason", "offending_rows")


def load_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    checked = table_store.store(
        quality.checked_batches(t.session_extracts, t.event_extracts, t.site_pages),
        f"{new_work_dir(spark, 'load_batch_audit')}/checked")
    return batch_audit.load_batch_audit(t.user_sessions, t.session_extracts, checked)


def upsert_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid staged session rows merged into the stored sessions; the
    merged table is written to a new folder, never over its own input."""
    t = _t(spark, tables_dir)
    merged = upsert.upsert(t.user_sessions, extracts.cast_sessions(t.session_extracts),
                           S.SESSION_KEY, S.SESSIONS.names)
    path = f"{new_work_dir(spark, 'upsert_sessions')}/user_sessions"
    # The row count of a Parquet table comes from file footers, not a scan.
    table_store.write_user_table(merged, path, table_store.choose_buckets(t.user_sessions.count()))
    return table_store.read_table(spark, path, S.SESSIONS)


def upsert_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    merged = upsert.upsert(t.site_events, extracts.cast_events(t.event_extracts),
                           S.EVENT_KEY, S.EVENTS.names)
    path = f"{new_work_dir(spark, 'upsert_events')}/site_events"
    table_store.write_user_table(merged, path, table_store.choose_buckets(t.site_events.count()))
    return table_store.read_table(spark, path, S.EVENTS)


# Staging, raw and typed tables ---------------------------------------------

def csv_stage_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every batch of both extract tables as CSV file groups and report
    the rows each written group holds, read back from the files."""
    t = _t(spark, tables_dir)
    root = f"{new_work_dir(spark, 'csv_stage')}/staged"
    csv_stage.stage_batches(t.session_extracts, root, "sessions")
    csv_stage.stage_batches(t.event_extracts, root, "events")
    return csv_stage.staged_groups(spark, root)


def csv_stage_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged session files read back, one row per staged line, as text."""
    t = _t(spark, tables_dir)
    root = f"{new_work_dir(spark, 'csv_stage')}/staged"
    csv_stage.stage_batches(t.session_extracts, root, "sessions")
    return csv_stage.read_staged(spark, root, "sessions").select(
        "project", "extract_id", "line_no", *S.SESSION_FIELDS)


def raw_table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sessions table after every staged batch was loaded in order,
    each load replacing only its own project's partition."""
    t = _t(spark, tables_dir)
    path = f"{new_work_dir(spark, 'raw_tables')}/user_sessions_raw"
    typed = extracts.cast_sessions(t.session_extracts)
    latest = table_store.latest_batch_per_project(typed, t.session_extracts)
    latest = latest.select(*S.SESSIONS.names, "extract_id", "line_no")
    projects = t.session_extracts.select(extracts.project_tag().alias("project")).distinct()
    table_store.load_raw_batch(latest, path, projects)
    return table_store.read_raw(spark, path, latest.schema)


def create_typed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the typed source and warehouse tables in a new database, load
    the given warehouse tables into them, and list each table with its key,
    column count and row count."""
    database = f"sessionmart_{uuid.uuid4().hex[:8]}"
    root = new_work_dir(spark, "typed_tables")
    catalog.create_typed_tables(spark, database, root)
    t = _t(spark, tables_dir)
    loads = {
        "user_sessions": t.user_sessions, "events": t.site_events, "pages": t.site_pages,
        "transactions": t.payments, "exchange_rates": t.exchange_rates,
    }
    for name, df in loads.items():
        columns = spark.table(f"{database}.{name}").columns
        df.select(*columns).write.insertInto(f"{database}.{name}")
    parts = []
    for name, (schema, key) in {**S.SOURCE_TABLES, **S.WAREHOUSE_TABLES}.items():
        parts.append(spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("primary_key"),
            F.lit(len(schema.fields)).alias("columns"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Weather ---------------------------------------------------------------------

# The day used by the single-day weather queries, and the instant after which
# readings of that day count as late arrivals.
HISTORY_DAY = "2026_03_15"
READ_DAY = "2026_03_20"


def rejected_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.rejected_payloads(_t(spark, tables_dir).weather_payloads)


def parse_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.parse_weather(_t(spark, tables_dir).weather_payloads)


def primary_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.primary_condition(_t(spark, tables_dir).weather_payloads)


def epoch_to_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.epoch_to_datetime_of(_t(spark, tables_dir).weather_payloads, "UTC")


def day_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.day_stamp_of(_t(spark, tables_dir).weather_payloads)


def temperature_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.temperature_readings(_t(spark, tables_dir).weather_payloads)


def wind_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.wind_readings(_t(spark, tables_dir).weather_payloads)


def weather_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_daily_summary(_t(spark, tables_dir).weather_payloads)


def weather_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_hourly_series(_t(spark, tables_dir).weather_payloads)


def append_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A day's temperature history (fetched before the next midnight) with the
    readings of that day that arrived later appended, duplicates kept."""
    obs = weather.observations(_t(spark, tables_dir).weather_payloads)
    cut = (datetime.strptime(HISTORY_DAY, "%Y_%m_%d") + timedelta(days=1)).isoformat(sep=" ")
    cutoff = F.lit(cut).cast("timestamp_ntz")
    stored = weather.as_stored(
        weather.temperature_series(obs.where(F.col("fetched_at") < cutoff)),
        weather.TEMPERATURE_COLUMNS).where(F.col("day") == HISTORY_DAY)
    late = weather.as_stored(
        weather.temperature_series(obs.where(F.col("fetched_at") >= cutoff)),
        weather.TEMPERATURE_COLUMNS).where(F.col("day") == HISTORY_DAY)
    return weather.append_readings(stored, late).drop("day")


def _sink_readings(spark: SparkSession, tables_dir: str) -> str:
    obs = weather.observations(_t(spark, tables_dir).weather_payloads)
    root = f"{new_work_dir(spark, 'weather_series')}/series"
    series = {"temperature": weather.as_stored(weather.temperature_series(obs), weather.TEMPERATURE_COLUMNS),
              "wind": weather.as_stored(weather.wind_series(obs), weather.WIND_COLUMNS)}
    together(spark, *[partial(readings_store.append_series, rows, root, name) for name, rows in series.items()])
    return root


def daily_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store both series partitioned by location and day; return the stored
    temperature dataset."""
    root = _sink_readings(spark, tables_dir)
    return readings_store.read_series(spark, root, "temperature")


def parquet_read_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored day of the temperature series (empty when nothing is stored)."""
    root = _sink_readings(spark, tables_dir)
    return readings_store.read_day(spark, root, "temperature", READ_DAY)


# Streaming loads -------------------------------------------------------------

def _session_load(spark: SparkSession, tables_dir: str) -> session_load.Warehouse:
    t = _t(spark, tables_dir)
    return session_load.run_session_load(
        spark, table_path(tables_dir, "session_extracts"), table_path(tables_dir, "event_extracts"),
        new_work_dir(spark, "session_load"), lambda name: read_table(spark, tables_dir, name),
        sessions=t.user_sessions, events=t.site_events)


def incremental_session_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every staged batch into the warehouse; the final sessions table."""
    return session_load.final_sessions(spark, _session_load(spark, tables_dir))


def incremental_event_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final events table the same load leaves behind."""
    return session_load.final_events(spark, _session_load(spark, tables_dir))


def streaming_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-session event counts as stored after the load's last batch."""
    return session_load.final_mart(
        spark, _session_load(spark, tables_dir), "user_sessions_with_events_count")


def streaming_session_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue mart as stored after the load's last batch."""
    return session_load.final_mart(spark, _session_load(spark, tables_dir), "session_analytics")


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and store all six marts from the given tables; the stored
    revenue mart."""
    t = _t(spark, tables_dir)
    return refresh.refresh_marts(
        spark, t.user_sessions, t.site_events, t.payments, t.exchange_rates,
        f"{new_work_dir(spark, 'marts')}/marts")


def incremental_weather_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every landed response into the series store; the stored
    temperature series."""
    work = new_work_dir(spark, "weather_load")
    weather_load.run_weather_load(
        spark, table_path(tables_dir, "weather_payloads"), f"{work}/series", f"{work}/checkpoint")
    return weather_load.stored_series(spark, f"{work}/series", "temperature")


def hourly_weather_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every hour for which the service's answers are known, from request to
    stored series; what became of each location's request."""
    t = _t(spark, tables_dir)
    return weather_run.run(spark, t.weather_locations, t.weather_payloads, new_work_dir(spark, "weather_run"))


def source_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill an empty warehouse from every project's sessions and events, day by day;
    the loaded sessions with the end of the slice that brought them."""
    t = _t(spark, tables_dir)
    fill = source_fill.SourceFill(spark, new_work_dir(spark, "source_fill"))
    fill.run(t.user_sessions, t.site_events, t.site_pages)
    return fill.sessions()


def event_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.event_name_variants(_t(spark, tables_dir).site_events)


def visits_without_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.visits_without_sessions(t.site_events, t.user_sessions)


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.page_transitions(t.user_sessions, t.site_events, t.site_pages)


def currency_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.currency_text_variants(t.payments, t.exchange_rates)

"""Slices and reports over the warehouse tables: recent changes, conversion
gaps, daily revenue, heavy users, page traffic, session overlaps and cheap
approximate statistics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.dates import calendar_date, full_hour, whole_epoch_seconds
from ..functions.money import exact_sum
from .extracts import project_tag
from .interval_join import (
    DEFAULT_BUCKET_SECONDS,
    interval_join,
    interval_self_overlaps,
    points_outside,
    running_max,
)
from .marts import (
    successful_transactions,
    sum_of_transactions_in_session,
    transactions_in_usd,
    unconverted_transactions,
)
from .quality import checked_batches, is_accepted


def _ntz(value: datetime | str):
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def time_slice(df: DataFrame, column: str, as_of: datetime | str, lookback: timedelta) -> DataFrame:
    """Rows with ``as_of - lookback < column <= as_of``.  Consecutive windows
    tile without gap or overlap; the bounds are literals, so the filter is
    pushed to the Parquet or JDBC scan."""
    end = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(as_of)
    return df.where((F.col(column) > _ntz(end - lookback)) & (F.col(column) <= _ntz(end)))


def recent_events(events: DataFrame, as_of: datetime | str, lookback: timedelta) -> DataFrame:
    """Events created in the look-back window ending at ``as_of``."""
    return time_slice(events, "created_at", as_of, lookback)


def recent_sessions(sessions: DataFrame, as_of: datetime | str, lookback: timedelta) -> DataFrame:
    """Sessions updated in the look-back window ending at ``as_of``."""
    return time_slice(sessions, "updated_at", as_of, lookback)


def missing_usd_rates(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Currency texts and days that have payments but no rate into USD, with
    the number of payments, successful payments and their exact amount."""
    return (
        unconverted_transactions(payments, rates)
        .groupBy("currency", calendar_date("created_at").alias("currency_date"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.col("success")).alias("successful"),
            F.sum("amount").cast("decimal(28,4)").alias("amount"),
        )
    )


def daily_revenue_by_project(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Converted revenue of successful payments per project and calendar day."""
    return (
        successful_transactions(transactions_in_usd(payments, rates))
        .groupBy("project", calendar_date("created_at").alias("day"))
        .agg(
            exact_sum("amount_in_usd").alias("revenue_usd"),
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("user_id").alias("payers"),
        )
    )


def payments_without_sessions(payments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Payments whose (project, user_id) has no stored session."""
    return payments.join(sessions.select(*S.USER_KEY), S.USER_KEY, "left_anti")


def session_overlaps(
    sessions: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Pairs of one user's sessions in a project whose [created_at, updated_at]
    spans intersect; empty spans overlap nothing."""
    return interval_self_overlaps(
        sessions, S.USER_KEY, "id", "created_at", "updated_at", bucket_seconds)


def top_users_by_events(events: DataFrame, top: int = 10) -> DataFrame:
    """Per project, the ``top`` users with most events; ties go to the smaller
    user id.  The ``row_number() <= top`` filter is planned as a group limit
    that also runs before the shuffle, so only ``top`` rows per project and
    map task move."""
    counts = events.groupBy("project", "user_id").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("project").orderBy(F.col("events").desc(), F.col("user_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("project", F.col("rank").cast("int"), "user_id", "events")
    )


def events_by_page(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Daily events and distinct (project, user) visitors per page, named from
    the page table (NULL for unknown ids).  Aggregates first, then attaches
    the names, so the join sees one row per page and day."""
    daily = events.groupBy("page_id", calendar_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("project", "user_id").alias("users"),
    )
    names = pages.select(F.col("id").alias("page_id"), F.col("name").alias("page_name"))
    return daily.join(names, "page_id", "left").select(
        "page_id", "day", "page_name", "events", "users")


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct active users per project and day by HyperLogLog++ (relative
    standard deviation ``rsd``), with the exact event count."""
    return events.groupBy("project", calendar_date("created_at").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_revenue_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of per-session dollar totals per
    project, from mergeable quantile sketches (rank error <= 1/accuracy)."""
    q = F.percentile_approx(F.col("sum_in_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return totals.groupBy("project").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    ).select(
        "project", "sessions",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def event_name_variants(events: DataFrame) -> DataFrame:
    """Event names that are spelled several ways, differing only in case or
    surrounding spaces ('Page_View', 'page_view', 'click '): per normalized
    name, its spellings and its number of events.  The set of
    spellings is collected map-side, so a very common name costs no more
    than its number of spellings."""
    normalized = F.lower(F.trim(F.col("event_name")))
    return (
        events.groupBy(normalized.alias("normalized_name"))
        .agg(F.array_sort(F.collect_set("event_name")).alias("spellings"),
             F.count(F.lit(1)).alias("events"))
        .where(F.size("spellings") > 1)
    )


def currency_text_variants(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Currency texts of unconverted payments ('usd', 'EUR '), with how many
    of their payments (and what amount) would convert if the text were
    upper-cased and trimmed -- the revenue lost to spelling alone."""
    unconverted = unconverted_transactions(payments, rates).withColumn(
        "normalized_currency", F.upper(F.trim(F.col("currency"))))
    r = rates.where(F.col("currency_to") == F.lit("USD")).select(
        F.col("currency_from").alias("_cur"), F.col("currency_date").alias("_day"),
        F.lit(True).alias("_rate"))
    cond = (F.col("normalized_currency") == F.col("_cur")) & (
        calendar_date("created_at") == F.col("_day"))
    return (
        unconverted.join(r, cond, "left")
        .groupBy("currency", "normalized_currency")
        .agg(F.count(F.lit(1)).alias("payments"),
             F.sum("amount").cast("decimal(28,4)").alias("amount"),
             F.count_if(F.col("_rate").isNotNull()).alias("recoverable_payments"),
             F.sum(F.when(F.col("_rate").isNotNull(), F.col("amount"))).cast("decimal(28,4)")
             .alias("recoverable_amount"))
        .where(F.col("currency") != F.col("normalized_currency"))
    )


def revenue_by_session_page(sessions: DataFrame, payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Per project and page: its sessions and users, how many sessions have a
    converted payment, and their revenue (a payment inside two overlapping
    sessions counts in both)."""
    totals = sum_of_transactions_in_session(sessions, transactions_in_usd(payments, rates))
    return (
        sessions.select(*S.SESSION_KEY, "page_name").join(totals, S.SESSION_KEY, "left")
        .groupBy("project", "page_name")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.count("sum_in_usd").alias("paying_sessions"),
            F.coalesce(exact_sum("sum_in_usd"), F.lit(0)).cast("decimal(38,12)").alias("revenue_usd"),
        )
        .select("project", "page_name", "sessions", "users", "paying_sessions",
                (F.col("paying_sessions") / F.col("sessions")).alias("conversion_rate"), "revenue_usd")
    )


def payment_session_attribution(sessions: DataFrame, payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Each successful converted payment with the one session it is credited
    to: of its user's sessions that hold its time, the one that started last
    (at a tie, the largest id); none when there is no such session.  Revenue by
    session then adds up to total revenue even where sessions overlap."""
    paid = successful_transactions(transactions_in_usd(payments, rates)).select(
        "project", F.col("id").alias("payment_id"), "user_id", "created_at", "amount_in_usd")
    spans = sessions.select(*S.USER_KEY, F.col("id").alias("session_id"),
                            F.col("created_at").alias("_start"), F.col("updated_at").alias("_end"))
    key = ["project", "payment_id", "user_id"]
    credited = (
        interval_join(spans, paid.select(*key, "created_at"), S.USER_KEY, "_start", "_end", "created_at")
        .groupBy(*key).agg(F.max(F.struct("_start", "session_id")).alias("_last"))
        .select(*key, F.col("_last.session_id").alias("session_id"))
    )
    return paid.join(credited, key, "left").select(
        *key, "created_at", "amount_in_usd", "session_id")


def weekly_user_retention(sessions: DataFrame) -> DataFrame:
    """Per project and week of first visit, the users who start a session in
    each later week.  Weeks start on Monday."""
    weeks = sessions.select(*S.USER_KEY, F.trunc("created_at", "week").alias("week")).distinct()
    first = weeks.groupBy(*S.USER_KEY).agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("project", "cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    number = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        weeks.join(first, S.USER_KEY)
        .groupBy("project", "cohort_week", number.alias("week_number"))
        .agg(F.count(F.lit(1)).alias("active_users"))
        .join(sizes, ["project", "cohort_week"])
        .select("project", "cohort_week", "week_number", "active_users", "cohort_users",
                (F.col("active_users") / F.col("cohort_users")).alias("retention"))
    )


# A batch should be in the warehouse before the next one is cut.
LATE_SECONDS = 600


def _seconds_between(start: str, end: str):
    """Exact seconds from one NTZ timestamp to another, with the fraction."""
    minutes = [whole_epoch_seconds(c) - F.second(c) for c in (end, start)]
    rest = [F.date_part(F.lit("SECOND"), F.col(c)) for c in (end, start)]
    return ((minutes[0] - minutes[1]) + (rest[0] - rest[1])).cast("double")


def session_load_lag(
    session_extracts: DataFrame, event_extracts: DataFrame, pages: DataFrame, loads: DataFrame,
) -> DataFrame:
    """Per project and hour, how long after its cut-off each accepted batch
    first reached the warehouse.  ``loads`` is the log of load attempts; broken
    off attempts and later reloads do not count."""
    batches = checked_batches(session_extracts, event_extracts, pages).where(is_accepted())
    loaded = loads.groupBy("extract_id").agg(F.min("finished_at").alias("loaded_at"))
    accepted = batches.join(loaded, "extract_id", "left")
    lag = F.col("_lag")
    return (
        accepted.withColumn("_lag", _seconds_between("extracted_at", "loaded_at"))
        .groupBy(project_tag().alias("project"), full_hour("extracted_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("accepted_batches"), F.count(lag).alias("loaded_batches"),
            F.count_if(lag > LATE_SECONDS).alias("late_batches"),
            F.min(lag).alias("min_lag_seconds"), F.avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


# The longest pause within one visit.
VISIT_PAUSE_MINUTES = 30


def visits_without_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Visits that no stored session covers: a user's events outside all sessions, with
    no pause of over ``VISIT_PAUSE_MINUTES`` between them.  ``known_user`` tells whether
    the user has any session in the project at all."""
    user = S.USER_KEY
    alone = points_outside(sessions, events.select(*user, "page_id", "created_at"), user,
                           "created_at", "last_activity_at", "created_at")
    at, last = F.col("created_at"), F.col("_last")
    pause = F.expr(f"INTERVAL {VISIT_PAUSE_MINUTES} MINUTES")
    timed = running_max(alone, user, "created_at", at, "_last", with_current=False)
    begun = F.when(last.isNull() | (at > last + pause), at)
    visits = running_max(timed, user, "created_at", begun, "started_at").groupBy(*user, "started_at").agg(
        F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("page_id").alias("pages"))
    known = sessions.select(*user).distinct().withColumn("known_user", F.lit(True))
    return visits.join(known, user, "left").withColumn("known_user", F.coalesce("known_user", F.lit(False)))


def page_transitions(sessions: DataFrame, events: DataFrame, pages: DataFrame) -> DataFrame:
    """How often a view of one page is directly followed by a view of another within a
    session.  Consecutive events on one page are a single view.  ``share`` is taken of all
    views of the first page, so what its shares lack to 1 is how often it ends a session."""
    visited = interval_join(
        sessions.select(*S.SESSION_KEY, F.col("created_at").alias("_start"), F.col("last_activity_at").alias("_end")),
        events.select(*S.USER_KEY, F.col("id").alias("event_id"), F.col("created_at").alias("event_at"), "page_id"),
        S.USER_KEY, "_start", "_end", "event_at")
    in_order = Window.partitionBy(*S.SESSION_KEY).orderBy("event_at", "event_id")
    views = visited.withColumn("_previous", F.lag("page_id").over(in_order)).where(
        F.col("_previous").isNull() | (F.col("_previous") != F.col("page_id")))
    step = ["project", "from_page_id", "to_page_id"]
    steps = views.withColumn("from_page_id", F.col("page_id")).withColumn("to_page_id", F.lead("page_id").over(in_order))
    counted = steps.groupBy(*S.SESSION_KEY, *step[1:]).agg(F.count(F.lit(1)).alias("steps")).groupBy(*step).agg(
        F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("sessions"))
    # One row for each pair of pages by now; the views that end a session have no second page.
    views_of_page = F.sum("steps").over(Window.partitionBy("project", "from_page_id"))
    shares = counted.withColumn("share", F.col("steps") / views_of_page).where("to_page_id is not null")
    for end in ("from", "to"):
        shares = shares.join(pages.select(F.col("id").alias(f"{end}_page_id"), F.col("name").alias(f"{end}_page_name")),
                             f"{end}_page_id", "left")
    return shares.select(*step, "from_page_name", "to_page_name", "steps", "sessions", "share")

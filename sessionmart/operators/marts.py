"""Per-session marts: events per session, dollar conversion, revenue per
session and first successful payments.

Semantics kept on purpose:

* Events count between a session's ``created_at`` and ``last_activity_at``;
  revenue counts between ``created_at`` and ``updated_at``.  Both ends are
  inclusive, and a row inside two overlapping sessions counts in both.
* Conversion is an inner lookup on the exact currency text and calendar day;
  a payment without such a rate (even a USD one, without a USD->USD row)
  drops out.
* The default "first successful transaction" has no session time bound and
  ranks within (project, session id) across all users holding that id, ties
  going to the smaller user id; ``*_in_session`` variants bound it by the
  session and keep users apart.

Every join between large tables is keyed by (project, user_id), so they
share one hash partitioning.  Time-bounded pairings use the bucketed
interval join, totals per session use running sums without any pairs, and "first" rankings aggregate per user before joining instead
of ranking the sessions x payments product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.dates import calendar_date
from ..functions.money import USD, usd_amount
from .interval_join import DEFAULT_BUCKET_SECONDS, interval_join, interval_totals

K = S.SESSION_KEY
U = S.USER_KEY


# Filters ---------------------------------------------------------------

def successful_transactions(payments: DataFrame) -> DataFrame:
    """Payments whose ``success`` is true; false and NULL are dropped."""
    return payments.where(F.col("success"))


def successful_usd_transactions(payments: DataFrame) -> DataFrame:
    """Successful payments paid in exactly 'USD' (case and spaces matter)."""
    return payments.where(F.col("success") & (F.col("currency") == F.lit(USD)))


def usd_rates(rates: DataFrame) -> DataFrame:
    """Rates whose target currency is exactly 'USD', USD->USD included."""
    return rates.where(F.col("currency_to") == F.lit(USD))


def transaction_date(payments: DataFrame) -> DataFrame:
    """The calendar day used to look up each payment's exchange rate."""
    return payments.select(*S.PAYMENT_KEY, calendar_date("created_at").alias("transaction_date"))


# Conversion ------------------------------------------------------------

def _with_usd_rate(payments: DataFrame, rates: DataFrame, how: str = "inner") -> DataFrame:
    """Payments joined to the same-day rate into USD of their currency text.

    The rates side is one row per (currency, day): bounded by the calendar,
    not by the data, so the planner broadcasts it by its measured size.
    """
    r = usd_rates(rates).select(
        F.col("currency_from").alias("_rate_currency"),
        F.col("currency_date").alias("_rate_date"),
        "exchange_rate",
    )
    cond = (F.col("currency") == F.col("_rate_currency")) & (
        calendar_date("created_at") == F.col("_rate_date")
    )
    return payments.join(r, cond, how)


def usd_amount_of_payments(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Each convertible payment with its amount, rate and exact dollar value."""
    return _with_usd_rate(payments, rates).select(
        *S.PAYMENT_KEY, "amount", "exchange_rate",
        usd_amount("amount", "exchange_rate").alias("amount_in_usd"),
    )


def transactions_in_usd(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Every payment with a same-day rate into USD, converted exactly; the
    currency becomes the literal 'USD' and ``success`` is kept as is."""
    return _with_usd_rate(payments, rates).select(
        usd_amount("amount", "exchange_rate").alias("amount_in_usd"),
        "success",
        F.lit(USD).alias("currency"),
        "created_at", "user_id", "id", "project",
    )


def payments_with_usd(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Every payment, with its dollar value where its day has a rate (``converted``)."""
    return _with_usd_rate(payments, rates, "left").select(
        *S.PAYMENT_KEY, "created_at", "currency", "success", F.col("exchange_rate").isNotNull().alias("converted"),
        usd_amount("amount", "exchange_rate").alias("amount_in_usd"))


def converted_only(payments: DataFrame) -> DataFrame:
    """``transactions_in_usd`` from the rows of ``payments_with_usd``."""
    return payments.where("converted").select(
        "amount_in_usd", "success", F.lit(USD).alias("currency"), "created_at", "user_id", "id", "project")


def unconverted_transactions(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Payments that have no same-day rate into USD for their currency text."""
    r = usd_rates(rates).select(
        F.col("currency_from").alias("_rate_currency"), F.col("currency_date").alias("_rate_date"))
    cond = (F.col("currency") == F.col("_rate_currency")) & (
        calendar_date("created_at") == F.col("_rate_date"))
    return payments.join(r, cond, "left_anti")


# Pairings --------------------------------------------------------------

def session_events(
    sessions: DataFrame, events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Each session paired with its user's events in [created_at, last_activity_at]."""
    s = sessions.select(*K, F.col("created_at").alias("_s_start"),
                        F.col("last_activity_at").alias("_s_end"))
    e = events.select(*U, F.col("id").alias("event_id"), F.col("created_at").alias("event_at"))
    return interval_join(s, e, U, "_s_start", "_s_end", "event_at", bucket_seconds).select(
        *K, "event_id", "event_at")


def session_user_transactions(sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Each session paired with every payment of the same user and project.

    The pairs come payment by payment, so that of a pair's columns only the session's
    id changes from row to row, and they take little space where they are stored.
    """
    paid = payments.select(*U, F.col("id").alias("transaction_id"), F.col("created_at").alias("transaction_at"))
    return paid.join(sessions.select(*K).hint("shuffle_hash"), U).select(*K, "transaction_id", "transaction_at")


def session_usd_transactions(
    sessions: DataFrame, usd_transactions: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Each session paired with its user's successful converted transactions in
    [created_at, updated_at]; ``usd_transactions`` is ``transactions_in_usd``."""
    s = sessions.select(*K, F.col("created_at").alias("_s_start"),
                        F.col("updated_at").alias("_s_end"))
    t = successful_transactions(usd_transactions).select(
        *U, F.col("id").alias("transaction_id"), F.col("created_at").alias("_t_at"), "amount_in_usd")
    return interval_join(s, t, U, "_s_start", "_s_end", "_t_at", bucket_seconds).select(
        *K, "transaction_id", "amount_in_usd")


# Aggregates ------------------------------------------------------------

def user_sessions_with_events_count(
    sessions: DataFrame, events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Events per session; sessions without events have no row."""
    events = events.select(*U, F.col("created_at").alias("event_at"))
    return interval_totals(
        sessions, events, U, K, "created_at", "last_activity_at", "event_at",
        {"amount_of_events_in_session": F.lit(1)}, bucket_seconds).where("amount_of_events_in_session > 0")


def sum_of_transactions_in_session(
    sessions: DataFrame, usd_transactions: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Exact dollar total per session of its successful converted payments in
    [created_at, updated_at]; sessions without any have no row."""
    paid = successful_transactions(usd_transactions).select(*U, F.col("created_at").alias("paid_at"), "amount_in_usd")
    totals = interval_totals(
        sessions, paid, U, K, "created_at", "updated_at", "paid_at",
        {"payments": F.lit(1), "amounts": F.col("amount_in_usd").isNotNull().cast("int"), "sum_in_usd": F.col("amount_in_usd")},
        bucket_seconds)
    return totals.where("payments > 0").select(
        "user_id", "id", "project", F.when(F.col("amounts") > 0, F.col("sum_in_usd")).cast(S.USD_TOTAL).alias("sum_in_usd"))


# First successful payment ------------------------------------------------

def first_per_session_id(sessions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Earliest candidate payment per (project, session id) over all users
    holding that id; ties go to the smaller user id.

    Equal to ranking every (session, payment) pair with ``row_number`` over
    (id, project), but the payments are first reduced to one earliest time per
    user, so the join is sessions x 1 rather than sessions x payments.
    """
    per_user = candidates.groupBy(*U).agg(F.min("created_at").alias("_first_at"))
    ids = sessions.select(*K).join(per_user, U)
    best = F.min(F.struct(F.col("_first_at"), F.col("user_id"))).alias("_best")
    return ids.groupBy("project", "id").agg(best).select(
        F.col("_best.user_id").alias("user_id"),
        "project",
        "id",
        F.col("_best._first_at").alias("created_at"),
    )


def first_successful_transaction(sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Per (project, session id): the earliest successful payment, any
    currency, of any user holding that id, with no session time bound."""
    return first_per_session_id(sessions, successful_transactions(payments))


def first_successful_transaction_in_usd(sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """As ``first_successful_transaction`` over payments made in 'USD'."""
    return first_per_session_id(sessions, successful_usd_transactions(payments))


def _first_in_session(
    sessions: DataFrame, candidates: DataFrame, bucket_seconds: int
) -> DataFrame:
    s = sessions.select(*K, F.col("created_at").alias("_s_start"),
                        F.col("updated_at").alias("_s_end"))
    c = candidates.select(*U, F.col("created_at").alias("_t_at"))
    return (
        interval_join(s, c, U, "_s_start", "_s_end", "_t_at", bucket_seconds)
        .groupBy(*K)
        .agg(F.min("_t_at").alias("created_at"))
        .select("user_id", "project", "id", "created_at")
    )


def first_successful_transaction_in_session(
    sessions: DataFrame, payments: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per session: its user's earliest successful payment in [created_at, updated_at]."""
    return _first_in_session(sessions, successful_transactions(payments), bucket_seconds)


def first_successful_usd_transaction_in_session(
    sessions: DataFrame, payments: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per session: its user's earliest successful 'USD' payment in [created_at, updated_at]."""
    return _first_in_session(sessions, successful_usd_transactions(payments), bucket_seconds)


# Final marts -----------------------------------------------------------

def session_analytics_from(
    totals: DataFrame, first: DataFrame, first_usd: DataFrame
) -> DataFrame:
    """The revenue mart from stored totals and first-payment tables: one row
    per total, with both first times matched on project, id and user_id."""
    f1 = first.select(*K, F.col("created_at").alias("first_successful_transaction"))
    f2 = first_usd.select(*K, F.col("created_at").alias("first_successful_transaction_in_usd"))
    return (
        totals.select(*K, "sum_in_usd")
        .join(f1, K, "left")
        .join(f2, K, "left")
        .select("project", "id", "user_id", "sum_in_usd",
                "first_successful_transaction", "first_successful_transaction_in_usd")
    )


def session_analytics(
    sessions: DataFrame, payments: DataFrame, rates: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per-session dollar revenue with the first successful and first
    dollar-paid payment times (user-history scope)."""
    totals = sum_of_transactions_in_session(
        sessions, transactions_in_usd(payments, rates), bucket_seconds)
    return session_analytics_from(
        totals,
        first_successful_transaction(sessions, payments),
        first_successful_transaction_in_usd(sessions, payments),
    )


def session_analytics_in_session_scope(
    sessions: DataFrame, payments: DataFrame, rates: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The revenue mart with first times taken inside each session."""
    totals = sum_of_transactions_in_session(
        sessions, transactions_in_usd(payments, rates), bucket_seconds)
    return session_analytics_from(
        totals,
        first_successful_transaction_in_session(sessions, payments, bucket_seconds),
        first_successful_usd_transaction_in_session(sessions, payments, bucket_seconds),
    )


def session_mart_full(
    sessions: DataFrame, events: DataFrame, payments: DataFrame, rates: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per stored session with its event count (0 when none), dollar
    total and both first-payment times (user-history scope)."""
    counts = user_sessions_with_events_count(sessions, events, bucket_seconds)
    totals = sum_of_transactions_in_session(
        sessions, transactions_in_usd(payments, rates), bucket_seconds)
    f1 = first_successful_transaction(sessions, payments).select(
        *K, F.col("created_at").alias("first_successful_transaction"))
    f2 = first_successful_transaction_in_usd(sessions, payments).select(
        *K, F.col("created_at").alias("first_successful_transaction_in_usd"))
    return (
        sessions.select(*K)
        .join(counts, K, "left")
        .join(totals.select(*K, "sum_in_usd"), K, "left")
        .join(f1, K, "left")
        .join(f2, K, "left")
        .select(
            *K,
            F.coalesce("amount_of_events_in_session", F.lit(0).cast("long")).alias("events"),
            "sum_in_usd", "first_successful_transaction", "first_successful_transaction_in_usd",
        )
    )

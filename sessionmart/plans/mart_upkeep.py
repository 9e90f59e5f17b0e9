"""Brings the six stored marts up to date after changes, without a full rebuild.

Marts and warehouse tables are dealt to the same user buckets.  Changed
sessions and events name their buckets; changed payments and exchange rates are
found by comparing a fingerprint of each bucket's converted payments with that
of the last run.  Only the buckets found so are computed again.

First payments need one more step, since users of one project can hold the same
session id and the earliest payment among them counts.  Buckets of users who
share a changed session's id are therefore computed as well.  This lookup reads
keys and first payments of all users, but no events, payments or other columns.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.money import USD
from ..operators import marts
from ..operators.interval_join import DEFAULT_BUCKET_SECONDS
from ..runtime import together
from ..sources import fs
from ..sources.user_buckets import FOLDERS, Bucket, UserTable

SESSION_ID = ["project", "id"]


def _fingerprints(table: UserTable, converted: DataFrame) -> dict[Bucket, str]:
    """A number for each bucket that changes with any payment or rate in it."""
    row = F.xxhash64(*converted.columns).cast("decimal(20,0)")
    found = table.dealt(converted).groupBy(*FOLDERS).agg(F.concat_ws(":", F.count("*"), F.sum(row)).alias("print"))
    return {(r[0], r[1]): r["print"] for r in found.collect()}


def _first_payments(converted: DataFrame) -> DataFrame:
    """Each user's first successful payment, and the first one paid in dollars."""
    paid = marts.successful_transactions(converted)
    in_usd = F.when(F.col("currency") == USD, F.col("created_at"))
    return paid.groupBy(*S.USER_KEY).agg(F.min("created_at").alias("any"), F.min(in_usd).alias("usd"))


def follow_changes(
    spark: SparkSession, root: str, sessions: UserTable, events: UserTable, payments: DataFrame, rates: DataFrame,
    touched: Iterable[Bucket] = (), session_ids: DataFrame | None = None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> set[Bucket]:
    """Update the marts under ``root``; returns the buckets that were computed again.

    ``touched`` are the buckets whose sessions or events changed since the last
    run, ``session_ids`` the ``project, id`` of the changed sessions.  The first
    run computes every bucket.  A run that broke off may be repeated.
    """
    table = lambda name: UserTable(spark, f"{root}/{name}", sessions.buckets)
    seen = f"{root}/payments_seen"
    converted = marts.payments_with_usd(payments, rates)
    prints = _fingerprints(sessions, converted)
    first_run = not fs.is_complete(spark, seen)
    before = {} if first_run else {(r[0], r[1]): r[2] for r in spark.read.parquet(seen).collect()}
    paid = {bucket for bucket in prints.keys() | before.keys() if prints.get(bucket) != before.get(bucket)}
    touched = set(touched) | paid
    if first_run:
        touched |= sessions.buckets_of(sessions.read()) | events.buckets_of(events.read()) or {("_", 0)}
        paid = touched
    if not touched:
        return touched
    together(spark, lambda: table("converted_payments").replace(converted, paid),
             lambda: table("first_payments").replace(_first_payments(converted), paid))

    keys = sessions.read().select(*S.SESSION_KEY)
    if not first_run:
        ids = sessions.read(paid).select(*SESSION_ID)
        ids = ids if session_ids is None else ids.union(session_ids.select(*SESSION_ID))
        touched |= sessions.buckets_of(keys.join(ids.distinct(), SESSION_ID, "left_semi"))
        keys = keys.join(sessions.read(touched).select(*SESSION_ID).distinct(), SESSION_ID, "left_semi")

    here, paid_here = sessions.read(touched), table("converted_payments").read(touched)
    usd = marts.converted_only(paid_here)
    first = table("first_payments").read()
    earliest = lambda column: marts.first_per_session_id(keys, first.where(F.col(column).isNotNull()).select(
        *S.USER_KEY, F.col(column).alias("created_at")))
    rebuilt = {
        "user_sessions_with_events_count": marts.user_sessions_with_events_count(here, events.read(touched), bucket_seconds),
        "sum_of_transactions_in_session": marts.sum_of_transactions_in_session(here, usd, bucket_seconds),
        "first_successful_transaction": earliest("any"),
        "first_successful_transaction_in_usd": earliest("usd"),
    }
    # Converted payments lie in their users' buckets already.
    together(spark, partial(table("transactions_in_usd").replace, usd.limit(0), touched, as_they_lie=usd),
             *[partial(table(name).replace, rows, touched) for name, rows in rebuilt.items()])
    table("session_analytics").replace(marts.session_analytics_from(*[table(name).read(touched) for name in (
        "sum_of_transactions_in_session", "first_successful_transaction", "first_successful_transaction_in_usd")]), touched)
    spark.createDataFrame([(*bucket, text) for bucket, text in prints.items()],
                          "folder string, bucket int, print string").write.mode("overwrite").parquet(seen)
    return touched


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart as ``follow_changes`` left it."""
    return UserTable(spark, f"{root}/{name}", 1).read()

"""Full rebuild of the six derived session tables.

Each table is recomputed from the current warehouse tables and stored,
replacing its previous contents; the revenue mart is then built from the
stored totals and first-payment tables.  Every write replaces one folder
that no step of the same rebuild reads from, so a failed rebuild can simply
run again, and running it twice on unchanged inputs gives identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import marts
from ..operators.interval_join import DEFAULT_BUCKET_SECONDS
from ..sources import table_store

MARTS = (
    "transactions_in_usd",
    "user_sessions_with_events_count",
    "first_successful_transaction",
    "first_successful_transaction_in_usd",
    "sum_of_transactions_in_session",
    "session_analytics",
)


def mart_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def refresh_marts(
    spark: SparkSession,
    sessions: DataFrame,
    events: DataFrame,
    payments: DataFrame,
    rates: DataFrame,
    root: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Rebuild and store all six marts under ``root``; returns the stored
    ``session_analytics``."""

    def store(name: str, df: DataFrame) -> DataFrame:
        return table_store.store(df, mart_path(root, name))

    usd = store("transactions_in_usd", marts.transactions_in_usd(payments, rates))
    store("user_sessions_with_events_count",
          marts.user_sessions_with_events_count(sessions, events, bucket_seconds))
    first = store("first_successful_transaction",
                  marts.first_successful_transaction(sessions, payments))
    first_usd = store("first_successful_transaction_in_usd",
                      marts.first_successful_transaction_in_usd(sessions, payments))
    totals = store("sum_of_transactions_in_session",
                   marts.sum_of_transactions_in_session(sessions, usd, bucket_seconds))
    return store("session_analytics", marts.session_analytics_from(totals, first, first_usd))


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored mart; it always holds at least the schema file of its rebuild."""
    return table_store.read_table(spark, mart_path(root, name))

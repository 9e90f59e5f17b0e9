"""Partitioned JDBC scans of a project's source database.

The source relations (sessions, events) are read in ``num_partitions``
parallel range queries over a numeric column, with a large fetch size, and
with timestamps read as TIMESTAMP_NTZ so wall-clock values are not shifted.
A time slice is applied as a DataFrame filter on a literal bound, which
Spark pushes into each range query's WHERE clause, so only the slice leaves
the database.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ..operators.reports import time_slice

DEFAULT_FETCH_SIZE = 10_000


def jdbc_options(
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    **extra: str,
) -> dict[str, str]:
    """Reader options of one partitioned scan.  Credentials belong in
    ``extra`` (``user``, ``password``) or the URL's secret store, never in logs."""
    return {
        "url": url,
        "dbtable": table,
        "partitionColumn": partition_column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(num_partitions),
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
        **{k: str(v) for k, v in extra.items()},
    }


def jdbc_source_scan(
    spark: SparkSession,
    options: dict[str, str],
    time_column: str | None = None,
    as_of: datetime | str | None = None,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Read every column of one source relation; with ``time_column``, only
    rows in ``(as_of - lookback, as_of]``."""
    df = spark.read.format("jdbc").options(**options).load()
    if time_column is not None:
        df = time_slice(df, time_column, as_of, lookback)
    return df

"""Read the warehouse and staging tables from a folder of Parquet datasets.

Each table is the dataset ``<tables_dir>/<name>.parquet``.  Columns are
selected and cast to the fixed schemas in ``schemas`` so that later steps can
rely on names and types, and so that the scan reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "user_sessions": S.SESSIONS,
    "site_events": S.EVENTS,
    "site_pages": S.PAGES,
    "payments": S.PAYMENTS,
    "exchange_rates": S.RATES,
    "session_extracts": S.SESSION_EXTRACTS,
    "event_extracts": S.EVENT_EXTRACTS,
    "batch_loads": S.BATCH_LOADS,
    "weather_locations": S.WEATHER_LOCATIONS,
    "weather_payloads": S.WEATHER_PAYLOADS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the schema's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table, conformed to its fixed schema."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), TABLE_SCHEMAS[name])


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)

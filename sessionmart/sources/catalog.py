"""Typed table definitions in the Spark catalog.

Creates the three source relations and seven warehouse tables, when absent,
as Parquet tables with fixed column types and NOT NULL columns.  Parquet
enforces no key, so each table records its primary key as a table property;
the checks in ``operators.quality`` enforce keys and NULLs before loading.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from .. import schemas as S


def column_ddl(schema: T.StructType) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}"
        for f in schema.fields)


def create_typed_tables(spark: SparkSession, database: str, root: str) -> list[str]:
    """Create the database and every table of ``schemas.SOURCE_TABLES`` and
    ``schemas.WAREHOUSE_TABLES`` under ``root`` unless they exist; returns
    the qualified table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    names = []
    for name, (schema, key) in {**S.SOURCE_TABLES, **S.WAREHOUSE_TABLES}.items():
        qualified = f"`{database}`.`{name}`"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({column_ddl(schema)}) USING parquet "
            f"LOCATION '{root}/{name}' "
            f"TBLPROPERTIES ('primary_key' = '{','.join(key)}')")
        names.append(f"{database}.{name}")
    return names

"""Staging of extract batches as header CSV files, read back losslessly.

Layout: ``<root>/<entity>/project=<tag>/day=<yyyy_MM_dd>/extract_id=<id>/``,
one file group per project, day, entity and batch.  Writing uses dynamic
partition overwrite, so staging a batch again replaces exactly its files and
nothing else.

Spark's CSV defaults lose data (NULL versus empty text, surrounding spaces,
embedded newlines, microseconds).  The options below round-trip all of them:
NULL is written as ``\\N`` and an empty text as ``""``; quotes are doubled;
spaces are kept; multi-line values are read back whole; and every source
field is read with an explicit all-text schema, so nothing is inferred.  A
text that is itself ``\\N`` is written with one more backslash, as is one that
already looks so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.dates import day_stamp
from ..operators.extracts import distinct_lines, project_tag
from .table_store import clustered_for_write

NULL_TEXT = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
WRITE_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
PARTITIONS = ("project", "day", "extract_id")
ENTITY_FIELDS = {"sessions": S.SESSION_FIELDS, "events": S.EVENT_FIELDS}


def file_schema(entity: str) -> T.StructType:
    """Columns inside one staged file, in order."""
    return T.StructType(
        [T.StructField("line_no", S.INT), T.StructField("connection_id", S.STRING),
         T.StructField("extracted_at", S.NTZ)]
        + [T.StructField(f, S.STRING) for f in ENTITY_FIELDS[entity]])


def read_schema(entity: str) -> T.StructType:
    """File columns plus the partition columns taken from the folder names."""
    return T.StructType(
        file_schema(entity).fields
        + [T.StructField("project", S.STRING), T.StructField("day", S.STRING),
           T.StructField("extract_id", S.LONG)])


def escaped(name: str) -> Column:
    """A text column as it is staged, so that a text ``\\N`` stays apart from NULL."""
    return F.when(F.col(name).rlike(r"^\\+N\z"), F.concat(F.lit("\\"), F.col(name))).otherwise(F.col(name)).alias(name)


def unescaped(name: str) -> Column:
    """The text that ``escaped`` was given."""
    return F.when(F.col(name).rlike(r"^\\\\+N\z"), F.substring(name, 2, 2**31 - 1)).otherwise(F.col(name)).alias(name)


def stage_batches(extracts: DataFrame, root: str, entity: str) -> None:
    """Write each distinct staged line of ``entity`` into the file group of its
    project, day and batch, replacing those groups if they exist."""
    meta = ["line_no", "connection_id", "extracted_at"]
    cols = [*meta, *[escaped(f) for f in ENTITY_FIELDS[entity]]]
    staged = distinct_lines(extracts).select(
        *cols, project_tag().alias("project"),
        day_stamp("extracted_at").alias("day"), "extract_id")
    (clustered_for_write(staged, PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**WRITE_OPTIONS).partitionBy(*PARTITIONS).csv(f"{root}/{entity}"))


def read_staged(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Read staged files of ``entity`` back as text, exactly as staged.  The tag
    comes from the connection in the file, as a folder cannot name an empty one."""
    rows = spark.read.schema(read_schema(entity)).options(**READ_OPTIONS).csv(f"{root}/{entity}")
    rows = rows.withColumn("project", project_tag())
    return rows.select(*[unescaped(c) if c in ENTITY_FIELDS[entity] else c for c in rows.columns])


def land_staged(spark: SparkSession, root: str, landing_root: str) -> None:
    """Hand staged files over to the session load: append them as the Parquet
    extracts (``session_extracts``, ``event_extracts``) that it streams from."""
    for entity, schema in (("sessions", S.SESSION_EXTRACTS), ("events", S.EVENT_EXTRACTS)):
        (read_staged(spark, root, entity).select(*schema.names)
         .write.mode("append").parquet(f"{landing_root}/{entity[:-1]}_extracts"))


def staged_groups(spark: SparkSession, root: str) -> DataFrame:
    """One row per written file group with the number of data rows it holds."""
    parts = [
        read_staged(spark, root, entity).groupBy(*PARTITIONS).agg(
            F.count(F.lit(1)).alias("rows")).withColumn("entity", F.lit(entity))
        for entity in ENTITY_FIELDS
    ]
    return parts[0].unionByName(parts[1]).select("project", "day", "entity", "extract_id", "rows")

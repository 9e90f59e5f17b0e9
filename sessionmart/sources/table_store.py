"""Parquet table storage for the warehouse.

Tables keyed by user are partitioned by ``project`` and a hash bucket of
``user_id``: the key columns never change, so a row never moves between
partitions when it is updated (a date partition would strand old versions
when ``created_at`` changes), and an upsert rewrites only the partitions its
batch touches.

A Parquet folder must never be overwritten by a job that is reading it:
Spark deletes the target before the reading tasks run.  Every rewrite here
therefore goes through a separate staging folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.extracts import project_tag

USER_BUCKET = "user_bucket"
# Loads write these tables again and again; they take less space so than with Spark's default.
COMPRESSION = "zstd"
# Hash buckets per project.  Each bucket is one partition folder and the unit
# an upsert rewrites, so size it to the table: about one bucket per few
# hundred MB of a project's rows (thousands on a large cluster).
DEFAULT_USER_BUCKETS = 16


# Target rows per (project, user bucket) folder of the largest table.
ROWS_PER_BUCKET = 2_000_000


def choose_buckets(largest_rows: int, projects: int = 1) -> int:
    """Buckets per project so that a folder holds about ``ROWS_PER_BUCKET``
    rows of the largest table."""
    per_project = largest_rows / max(projects, 1)
    return int(max(1, -(-per_project // ROWS_PER_BUCKET)))


def user_bucket(buckets: int = DEFAULT_USER_BUCKETS, column: str = "user_id") -> Column:
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Tasks a heavy partition folder is spread over when a row key is given.
WRITE_SPREAD = 8


def clustered_for_write(
    df: DataFrame, partition_by: Sequence[str | Column], spread_by: Sequence[str] = (),
    spread: int = WRITE_SPREAD,
) -> DataFrame:
    """Rows clustered by the output partition columns, so a folder gets one
    or a few files instead of one per input task.  With ``spread_by`` (the
    row key), a salt from the key splits each folder over up to ``spread``
    tasks, so a heavy folder (a hot user's bucket) is not written by one
    task; no sampling pass is needed, unlike range partitioning."""
    cols = list(partition_by)
    if spread_by:
        cols.append(F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(spread)))
    return df.repartition(*cols)


def one_file_per_folder(df: DataFrame, partition_by: Sequence[str | Column]) -> DataFrame:
    """Rows for many small folders, each written by one task.  Creating a file costs
    far more than its few rows, so the tasks keep their number: adaptive execution
    would merge them by their bytes and leave all files to a few."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *partition_by)


#: Writer options for many small files.  On ``file:`` paths, Hadoop starts a process to set the
#: permissions of each folder, file and checksum file, which takes far longer than writing a few rows.
#: These leave out the checksum files; Parquet's pages hold checksums of their own.  Other file
#: systems are not affected.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_user_table(df: DataFrame, path: str, buckets: int = DEFAULT_USER_BUCKETS) -> None:
    """Write a table keyed by (project, user_id, ...) partitioned by project
    and user bucket, replacing whatever was at ``path``."""
    parts = [TAG_FOLDER, USER_BUCKET]
    rows = df.withColumn(USER_BUCKET, user_bucket(buckets)).withColumn(TAG_FOLDER, tag_folder())
    write_table(clustered_for_write(rows, parts, ["user_id", "id"]), path, parts)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a stored table; with ``schema``, its columns and types as written,
    so an empty table reads back and a tag of digits stays text."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


# Partition folder of the tag; the tag itself stays a column of the files, since
# a folder name cannot tell an empty tag from none.
TAG_FOLDER = "project_folder"


def tag_folder() -> Column:
    return F.coalesce(F.nullif("project", F.lit("")), F.lit("_"))


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay.  ``df``
    must not be read from ``path`` itself.  Rows are written as they come:
    data read from a clustered staging folder keeps its few files per folder."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(*partition_by).parquet(path))


def latest_batch_per_project(typed_sessions: DataFrame, session_extracts: DataFrame) -> DataFrame:
    """Typed rows of each project's latest staged batch time (every batch with
    that ``extracted_at``), as a sequence of per-project replacements leaves
    the raw table: each load replaces its project's rows only."""
    latest = session_extracts.groupBy(project_tag().alias("project")).agg(
        F.max("extracted_at").alias("extracted_at"))
    return typed_sessions.join(latest, ["project", "extracted_at"])


def load_raw_batch(batch: DataFrame, path: str, projects: DataFrame | None = None) -> None:
    """Replace the raw rows of each project in ``batch``; other projects keep
    their own latest batch.  A project of ``projects(project)`` without a row in
    ``batch`` has staged no valid row: its old rows go."""
    folder = tag_folder().alias(TAG_FOLDER)
    rows = batch.select("*", folder)
    if projects is not None:
        # One row of nulls makes the folder be replaced; readers pass over it.
        empty = projects.join(batch.select("project").distinct(), "project", "left_anti").select(folder).distinct()
        rows = rows.unionByName(empty, allowMissingColumns=True)
    replace_partitions(rows, path, [TAG_FOLDER])


def read_raw(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The raw table that ``load_raw_batch`` keeps."""
    return read_table(spark, path, schema).where(F.col("project").isNotNull())


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored copy, read
    with the written schema so that an empty result reads back too.  Later
    steps read the stored copy, which also cuts the lineage."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Ordinary Parquet tables in folders by project and a hash bucket of the user.

A user's rows of every such table lie in the bucket of one name, so a job that
knows whose data changed reads and replaces a few folders instead of a table.
Buckets are replaced whole; what replaces them must come from other tables, so
that a job which broke off can run again.

Every replaced bucket holds one row of nulls.  It makes Spark replace the folder
even where no row is left; readers pass over it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .table_store import COMPRESSION, TAG_FOLDER, USER_BUCKET, clustered_for_write, replace_partitions, tag_folder, user_bucket

#: A project's folder and the number of a bucket in it.
Bucket = tuple[str, int]

FOLDERS = [TAG_FOLDER, USER_BUCKET]
_HELD = "is_held"


def within(buckets: Iterable[Bucket]) -> Column:
    """A filter on the folder columns, which Spark applies before it lists any file."""
    by_folder: dict[str, list[int]] = {}
    for folder, number in buckets:
        by_folder.setdefault(folder, []).append(number)
    return reduce(or_, ((F.col(TAG_FOLDER) == folder) & F.col(USER_BUCKET).cast("int").isin(numbers)
                        for folder, numbers in by_folder.items()), F.lit(False))


class UserTable:
    """A table with the columns ``project`` and ``user_id``, dealt to ``buckets`` buckets a project."""

    def __init__(self, spark: SparkSession, path: str, buckets: int, schema: T.StructType | None = None):
        self.spark, self.path, self.buckets, self.schema = spark, path, buckets, schema

    def dealt(self, rows: DataFrame) -> DataFrame:
        return rows.select("*", tag_folder().alias(TAG_FOLDER), user_bucket(self.buckets).alias(USER_BUCKET))

    def buckets_of(self, rows: DataFrame) -> set[Bucket]:
        """The buckets that hold the users of ``rows``; there are no more than the table has folders."""
        return {tuple(row) for row in self.dealt(rows.select("project", "user_id")).select(*FOLDERS).distinct().collect()}

    def replace(self, rows: DataFrame, buckets: Iterable[Bucket], as_they_lie: DataFrame | None = None) -> None:
        """Let the given buckets hold those of ``rows`` that belong there, and nothing else.
        ``as_they_lie`` are further rows of these buckets, read from a table of the same layout: they
        are written by the tasks that have them, without another shuffle."""
        buckets = sorted(buckets)
        if not buckets:
            return
        empty = self.spark.createDataFrame(buckets, f"{TAG_FOLDER} string, {USER_BUCKET} int")
        kept = self.dealt(rows).where(within(buckets)).select(*rows.columns)
        spread = [c for c in ("user_id", "id", "created_at") if c in rows.columns]
        stored = self._clustered(kept, spread)
        if as_they_lie is not None:
            stored = stored.unionByName(self._in_folders(as_they_lie))
        replace_partitions(stored.unionByName(empty, allowMissingColumns=True), self.path, FOLDERS)

    def copy(self, source: UserTable, buckets: Iterable[Bucket]) -> None:
        """Let the given buckets hold what they hold in ``source``, a table of the same layout.
        Its files lie in their buckets already, so no row is shuffled."""
        replace_partitions(source._stored(buckets), self.path, FOLDERS)

    def append(self, rows: DataFrame) -> None:
        """Add rows to their buckets."""
        self._clustered(rows).write.mode("append").option("compression", COMPRESSION).partitionBy(*FOLDERS).parquet(self.path)

    def read(self, buckets: Iterable[Bucket] | None = None) -> DataFrame:
        """The rows of the given buckets (all), without the folder columns."""
        return self._stored(buckets).where(_HELD).drop(_HELD, *FOLDERS)

    def _clustered(self, rows: DataFrame, spread_by: Iterable[str] = ()) -> DataFrame:
        """Rows in the tasks that write their buckets.  What follows from a row's own columns is
        added after the shuffle, which so moves nothing but the rows."""
        return self._in_folders(clustered_for_write(rows, [tag_folder(), user_bucket(self.buckets)], list(spread_by)))

    def _in_folders(self, rows: DataFrame) -> DataFrame:
        return self.dealt(rows).withColumn(_HELD, F.lit(True))

    def _stored(self, buckets: Iterable[Bucket] | None) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(T.StructType([
                *self.schema.fields, T.StructField(_HELD, T.BooleanType()),
                T.StructField(TAG_FOLDER, T.StringType()), T.StructField(USER_BUCKET, T.IntegerType())]))
        rows = reader.parquet(self.path)
        return rows if buckets is None else rows.where(within(buckets))

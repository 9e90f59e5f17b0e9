"""A weather series stored load by load, whose small files are merged now and then.

Layout: ``<root>/<series>/part=<load>/day=<yyyy_MM_dd>/location=<id>/``.  A load
writes its own part, so a load that is repeated replaces its rows instead of adding
them again.  A merged part holds all readings of the days in it, up to the load that
it is named for.  Readers take the parts in order, and a merged one takes the place
of what came before it for its days.  Parts count once they are complete, so a load
or a merge that stops midway changes nothing for readers and can simply run again.

Only days that several parts share are merged, so a merge reads what changed since
the last one, not the whole history.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fs
from .readings_store import SERIES_SCHEMAS
from .small_files import write_folders
from .table_store import one_file_per_folder

FOLDERS = ("day", "location")
#: Sorts a merged part after the load that it reaches up to, and before the next load.
MERGED = "-merged"
DELETES_AT_ONCE = 8
LOCATION_GROUPS = 32
LISTED_IN_TURN = "spark.sql.sources.parallelPartitionDiscovery.threshold"


class SeriesParts:
    """The stored parts of one series under ``root``."""

    def __init__(self, spark: SparkSession, root: str, series: str):
        self.spark, self.path, self.schema = spark, f"{root}/{series}", SERIES_SCHEMAS[series]
        self._written: set[str] = set()

    def add(self, readings: DataFrame, load: int) -> None:
        """Store the readings of a load; loads are numbered in the order they happen."""
        self._write(readings, f"{load:012d}")

    def read(self) -> DataFrame:
        """All stored readings, repeated ones included; empty when nothing is stored."""
        return self._read(chain.from_iterable(self._folders().values())).select(*self.schema.names)

    def file_counts(self) -> DataFrame:
        """Data files and readings of each location and day."""
        folders = list(chain.from_iterable(self._folders().values()))
        file = F.col("_metadata.file_path") if folders else F.lit("")
        return self._read(folders).select(*FOLDERS, file.alias("file")).groupBy(*FOLDERS).agg(
            F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("readings"))

    def merge(self) -> None:
        """Leave one file for each location and day.  No load may run meanwhile."""
        spread = [folders for folders in self._folders().values() if len(folders) > 1]
        if spread:
            self._write(self._read(chain.from_iterable(spread)), self._parts()[-1].removesuffix(MERGED) + MERGED)

    def remove_replaced(self) -> None:
        """Delete the days that a merge has replaced, in parts written through this object.
        Queries that began before the merge still read them, so call it when those have ended."""
        current = set(chain.from_iterable(self._folders().values()))
        replaced = [folder for part in self._written for folder in self._days(part).values() if folder not in current]
        with ThreadPoolExecutor(DELETES_AT_ONCE) as pool:
            list(pool.map(partial(fs.remove, self.spark), replaced))

    def _write(self, readings: DataFrame, part: str) -> None:
        # A location's day is a few readings an hour, so one task can write all of it.  Locations go to
        # tasks in groups, so that few tasks make the same day's folder.
        group = F.pmod(F.xxhash64("location"), F.lit(LOCATION_GROUPS))
        rows, path = one_file_per_folder(readings.select(*self.schema.names), ["day", group]), f"{self.path}/part={part}"
        local = fs.local_path(self.spark, path)
        if local is None:
            rows.write.mode("overwrite").partitionBy(*FOLDERS).parquet(path)
        else:
            # Replaces what a load that stopped midway has left; the part counts once it is marked.
            (rows.limit(0).write.mode("overwrite").options(**{"partitionOverwriteMode": "static", fs.MARKED: "false"})
             .partitionBy(*FOLDERS).parquet(path))
            write_folders(rows, local, FOLDERS)
            Path(local, "_SUCCESS").touch()
        self._written.add(part)

    def _parts(self) -> list[str]:
        parts = sorted(name.removeprefix("part=") for name in fs.list_dirs(self.spark, self.path))
        return [part for part in parts if fs.is_complete(self.spark, f"{self.path}/part={part}")]

    def _days(self, part: str) -> dict[str, str]:
        """The folder of each day in a part."""
        path = f"{self.path}/part={part}"
        return {day: f"{path}/{day}" for day in fs.list_dirs(self.spark, path)}

    def _folders(self) -> dict[str, list[str]]:
        """For each day the folders that hold its readings."""
        folders: dict[str, list[str]] = {}
        for part in self._parts():
            for day, folder in self._days(part).items():
                if part.endswith(MERGED):
                    folders[day] = []
                folders.setdefault(day, []).append(folder)
        return folders

    def _read(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        # Below this number of folders, Spark would list them one by one, each in a job with a task per location.
        before = self.spark.conf.get(LISTED_IN_TURN)
        self.spark.conf.set(LISTED_IN_TURN, 0)
        try:
            return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        finally:
            self.spark.conf.set(LISTED_IN_TURN, before)

"""Filling a warehouse from the projects' own databases, one day's slice at a time.

A slice holds the sessions last updated, and the events created, after one midnight
and not after the next, which names it.  Each project's slice is one batch: staged as
CSV files, checked, and loaded whole or not at all, from those files alone.

A ledger remembers each slice that was checked, with the reasons of a refusal, and
such a slice is not fetched again.  A fill that broke off goes on where the ledger
ends: what was staged without an entry is staged anew, and the tables are always
written from the staged files of accepted slices.  All pending days are worked on at
the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.dates import calendar_date, day_stamp
from ..functions.text_rules import INT32_MAX, INT32_MIN, OUT_OF_RANGE, TOO_LONG
from ..operators.quality import UNKNOWN_PAGE
from ..operators.upsert import latest_per_key
from ..sources import fs, table_store
from ..sources.csv_stage import READ_OPTIONS, WRITE_OPTIONS, escaped, unescaped

SLICE = ["project", "slice_end"]
SLICE_END = T.StructField("slice_end", S.NTZ)
LEDGER = T.StructType([
    T.StructField("project", S.STRING), SLICE_END, T.StructField("sessions", S.LONG),
    T.StructField("events", S.LONG), T.StructField("reasons", T.ArrayType(S.STRING))])
#: Each entity's table, key and the time that puts a row in a slice.
ENTITIES = {"sessions": (S.SESSIONS, S.SESSION_KEY, "updated_at"),
            "events": (S.EVENTS, S.EVENT_KEY, "created_at")}
FOLDERS = [table_store.TAG_FOLDER, "day"]


def slice_end(time: str) -> Column:
    """The first midnight that is not before ``time``."""
    midnight = calendar_date(time).cast(S.NTZ)
    return F.when(midnight == F.col(time), midnight).otherwise(F.date_add(calendar_date(time), 1).cast(S.NTZ))


def _flagged(rows: DataFrame, entity: str, name: str, numbers: list[str], *others: Column) -> DataFrame:
    outside = [~F.col(c).between(INT32_MIN, INT32_MAX) for c in numbers]
    reasons = [F.when(F.length(name) > S.MAX_NAME_LENGTH, TOO_LONG), *[F.when(o, OUT_OF_RANGE) for o in outside], *others]
    return rows.select(*SLICE, F.lit(entity).alias("entity"), F.array_compact(F.array(*reasons)).alias("reasons"))


def checked_slices(sessions: DataFrame, events: DataFrame, pages: DataFrame) -> DataFrame:
    """One ledger row for each slice: its rows, and why it is refused (no reason: accepted)."""
    known = pages.select(F.col("id").alias("page_id"), F.lit(True).alias("is_known")).distinct()
    events = events.join(known, "page_id", "left")
    lines = _flagged(sessions, "sessions", "page_name", ["id"]).unionByName(
        _flagged(events, "events", "event_name", ["id", "page_id"], F.when(F.col("is_known").isNull(), UNKNOWN_PAGE)))
    return lines.groupBy(*SLICE).agg(
        F.count_if(F.col("entity") == "sessions").alias("sessions"),
        F.count_if(F.col("entity") == "events").alias("events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"))


class SourceFill:
    """A fill that keeps its staged files, its ledger and the loaded tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def run(self, sessions: DataFrame, events: DataFrame, pages: DataFrame) -> None:
        """Load every slice of the sources that the ledger does not have yet."""
        ledger = self.slices()
        self._stage("sessions", sessions, ledger)
        self._stage("events", events, ledger)
        pending = [self._staged(entity).join(ledger, SLICE, "left_anti") for entity in ENTITIES]
        checked_slices(*pending, pages).write.mode("append").parquet(f"{self.root}/slices")
        self._load()

    def slices(self) -> DataFrame:
        """The ledger: every slice checked so far."""
        path = f"{self.root}/slices"
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(path)

    def sessions(self) -> DataFrame:
        """The loaded sessions, each with the end of the slice that brought it."""
        return self._table("sessions")

    def events(self) -> DataFrame:
        return self._table("events")

    def _stage(self, entity: str, rows: DataFrame, ledger: DataFrame) -> None:
        """Write pending slices as text, one group of files per project and day."""
        schema, _key, time = ENTITIES[entity]
        pending = rows.select(*schema.names, slice_end(time).alias("slice_end")).join(ledger, SLICE, "left_anti")
        texts = pending.select(
            *[escaped(f.name) if f.dataType == S.STRING else F.col(f.name).cast("string") for f in schema.fields],
            F.col("slice_end").cast("string"), table_store.tag_folder().alias(FOLDERS[0]), day_stamp("slice_end").alias("day"))
        # Rebalancing gives a small slice one file and spreads a large one over tasks.
        (texts.hint("rebalance", *FOLDERS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(**WRITE_OPTIONS).partitionBy(*FOLDERS).csv(f"{self.root}/staged/{entity}"))

    def _staged(self, entity: str) -> DataFrame:
        """The staged rows in their own types again."""
        fields = [*ENTITIES[entity][0].fields, SLICE_END]
        texts = T.StructType([T.StructField(name, S.STRING) for name in [*[f.name for f in fields], *FOLDERS]])
        rows = self.spark.read.schema(texts).options(**READ_OPTIONS).csv(f"{self.root}/staged/{entity}")
        return rows.select(*[unescaped(f.name) if f.dataType == S.STRING else F.col(f.name).cast(f.dataType) for f in fields])

    def _load(self) -> None:
        """Write both tables from the accepted slices; the latest slice with a key wins."""
        accepted = self.slices().where(F.size("reasons") == 0)
        size = accepted.agg(F.sum(F.greatest("sessions", "events")).alias("rows"), F.count_distinct("project").alias("projects")).first()
        buckets = table_store.choose_buckets(size.rows or 0, size.projects)
        for entity, (schema, key, _time) in ENTITIES.items():
            rows = self._staged(entity).join(accepted.select(*SLICE), SLICE, "left_semi")
            latest = latest_per_key(rows, key, [*schema.names, "slice_end"], ["slice_end"])
            table_store.write_user_table(latest, f"{self.root}/{entity}", buckets)

    def _table(self, entity: str) -> DataFrame:
        schema = T.StructType([*ENTITIES[entity][0].fields, SLICE_END])
        return table_store.read_table(self.spark, f"{self.root}/{entity}", schema)

"""The scheduled session load: staged extracts streamed into the warehouse.

Both extract tables are read as file streams with an explicit schema (batch
metadata typed, every source field text) and unioned into one stream of
lines.  Each micro-batch, in ``foreachBatch``:

1. lands its lines, and takes all lines landed so far of every staged batch
   (one ``extract_id`` across both tables) that it holds a line of, so a batch
   whose files arrive apart is still judged whole;
2. checks these batches -- missing required fields, values that do not fit,
   keys repeated within the batch, unknown pages -- and stores refused batches'
   rows with their reasons under ``quarantine/``;
3. casts the lines, adds them to the history of staged rows, and computes the
   touched user buckets of the sessions and events tables again: the tables as
   they were before the first load, overwritten by the latest staged row of each
   key from an accepted batch (ordered by ``extracted_at``, ``extract_id``,
   ``line_no``);
4. updates the six marts for the users touched, also by payments and exchange
   rates that changed meanwhile (``plans.mart_upkeep``).

All tables are ordinary Parquet folders by project and user bucket
(``sources.user_buckets``).  Since a bucket always follows from the history and
the verdicts, a batch that is refused late, after its last file arrived, is taken
out like any other, and a micro-batch that broke off is simply run again: with
the stream checkpoint, a restart neither repeats nor loses a batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import extracts, quality
from ..operators.interval_join import DEFAULT_BUCKET_SECONDS
from ..operators.upsert import VERSION_COLUMNS, kept_and_winners
from ..plans import mart_upkeep
from ..runtime import together
from ..sources import fs, table_store
from ..sources.user_buckets import Bucket, UserTable

SESSIONS_TABLE = "user_sessions"
EVENTS_TABLE = "site_events"
TEN_MINUTES = "10 minutes"

# Gives a reference table (site_pages, payments, exchange_rates) as it stands now.
CurrentTable = Callable[[str], DataFrame]

TABLE_SCHEMAS = {SESSIONS_TABLE: S.SESSIONS, EVENTS_TABLE: S.EVENTS}
TABLE_KEYS = {SESSIONS_TABLE: S.SESSION_KEY, EVENTS_TABLE: S.EVENT_KEY}
STAGED_VERSION = S.T.StructType([S.T.StructField(c, t) for c, t in zip(VERSION_COLUMNS, (S.NTZ, S.LONG, S.INT))])
VERDICT_SCHEMA = "extract_id long, refused boolean, judged long"


@dataclass
class Warehouse:
    """Folder layout of one warehouse under ``root``."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def before_loads(self, name: str) -> str:
        return f"{self.root}/before_loads/{name}"

    def staged_rows(self, name: str) -> str:
        return f"{self.root}/staged_rows/{name}"

    def landed(self, batch_id: int | str) -> str:
        return f"{self.root}/landed/batch={batch_id}"

    def verdicts(self, batch_id: int | str) -> str:
        return f"{self.root}/verdicts/batch={batch_id}"

    def quarantine(self, batch_id: int) -> str:
        return f"{self.root}/quarantine/batch={batch_id}"

    @property
    def seeded_marker(self) -> str:
        return f"{self.root}/seeded"

    @property
    def marts(self) -> str:
        return f"{self.root}/marts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint/extracts"


def refused_batches(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """``extract_id`` of the staged batches whose latest verdict is a refusal."""
    if not fs.list_dirs(spark, f"{wh.root}/verdicts"):
        return spark.createDataFrame([], "extract_id long")
    verdicts = spark.read.schema(VERDICT_SCHEMA).parquet(wh.verdicts("*"))
    return verdicts.groupBy("extract_id").agg(F.max_by("refused", "judged").alias("refused")).where(
        "refused").select("extract_id")


def stored_table(spark: SparkSession, wh: Warehouse, name: str, buckets: int = 1) -> UserTable:
    """A warehouse table; ``buckets`` only matters for writes."""
    return UserTable(spark, wh.table(name), buckets, TABLE_SCHEMAS[name])


def _sources_of(spark: SparkSession, wh: Warehouse, name: str, buckets: int) -> tuple[UserTable, UserTable]:
    """What a warehouse table follows from: its rows before any load, and the history of staged rows."""
    return (UserTable(spark, wh.before_loads(name), buckets, TABLE_SCHEMAS[name]),
            UserTable(spark, wh.staged_rows(name), buckets, S.T.StructType([*TABLE_SCHEMAS[name], *STAGED_VERSION])))


def stored_buckets(spark: SparkSession, wh: Warehouse) -> int:
    """The bucket count the warehouse was seeded with."""
    return spark.read.parquet(wh.seeded_marker).first()["buckets"]


def seed(
    spark: SparkSession, wh: Warehouse, sessions: DataFrame, events: DataFrame,
    buckets: int | None = None,
) -> int:
    """Write the stored tables the stream starts from, unless a previous run
    finished doing so; returns the bucket count of the layout.  Without
    ``buckets``, it follows the size of the events table.  The marker (which
    records the bucket count) is written last; the stream only starts after
    it, so re-seeding never discards applied batches."""
    if fs.is_complete(spark, wh.seeded_marker):
        return stored_buckets(spark, wh)
    if buckets is None:
        size = events.agg(F.count("*").alias("rows"), F.countDistinct("project").alias("projects")).first()
        buckets = table_store.choose_buckets(size["rows"], size["projects"])

    def write(name: str, rows: DataFrame) -> None:
        before, staged = _sources_of(spark, wh, name, buckets)
        folders = before.buckets_of(rows) or {("_", 0)}
        before.replace(rows.select(*TABLE_SCHEMAS[name].names), folders)
        stored_table(spark, wh, name, buckets).copy(before, folders)
        staged.replace(spark.createDataFrame([], staged.schema), {("_", 0)})

    together(spark, lambda: write(SESSIONS_TABLE, sessions), lambda: write(EVENTS_TABLE, events))
    spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(
        wh.seeded_marker)
    return buckets


def apply_staged(spark: SparkSession, wh: Warehouse, name: str, typed: DataFrame, buckets: int) -> set[Bucket]:
    """Add typed rows to a table's history and compute the buckets they touch again; returns these buckets."""
    before, staged = _sources_of(spark, wh, name, buckets)
    staged.append(typed.select(*staged.schema.names))
    touched = before.buckets_of(typed)
    accepted = staged.read(touched).join(refused_batches(spark, wh), "extract_id", "left_anti")
    kept, winners = kept_and_winners(before.read(touched), accepted, TABLE_KEYS[name], TABLE_SCHEMAS[name].names)
    stored_table(spark, wh, name, buckets).replace(winners, touched, as_they_lie=kept)
    return touched


def update_marts(
    spark: SparkSession, wh: Warehouse, current: CurrentTable, buckets: int, touched: set[Bucket] = frozenset(),
    session_ids: DataFrame | None = None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> set[Bucket]:
    """Bring the marts up to date for the touched buckets and for changed payments and rates."""
    return mart_upkeep.follow_changes(
        spark, wh.marts, *[stored_table(spark, wh, name, buckets) for name in (SESSIONS_TABLE, EVENTS_TABLE)],
        current("payments"), current("exchange_rates"), touched, session_ids, bucket_seconds)


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The unioned stream of lines back into session and event extracts."""
    meta = [c for c, *_ in S.EXTRACT_META]
    sessions = lines.where(F.col("entity") == extracts.SESSIONS).select(*meta, *S.SESSION_FIELDS)
    events = lines.where(F.col("entity") == extracts.EVENTS).select(*meta, *S.EVENT_FIELDS)
    return sessions, events


def whole_batches(spark: SparkSession, wh: Warehouse, lines: DataFrame, batch_id: int) -> DataFrame:
    """Land the lines of a micro-batch and return every line landed so far of
    the staged batches they belong to.  The batches' id range limits the scan."""
    new = table_store.store(lines, wh.landed(batch_id))
    ids = new.select("extract_id").distinct()
    low, high = ids.agg(F.min("extract_id"), F.max("extract_id")).first()
    if low is None:
        return new
    landed = spark.read.schema(lines.schema).parquet(wh.landed("*"))
    return landed.where(F.col("extract_id").between(low, high)).join(ids, "extract_id", "left_semi").select(*lines.columns)


def make_batch_handler(
    spark: SparkSession, wh: Warehouse, current: CurrentTable,
    buckets: int | None = None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
):
    """The ``foreachBatch`` function of the load; ``buckets`` defaults to the
    warehouse's own layout."""
    if buckets is None:
        buckets = stored_buckets(spark, wh)

    def handle(lines: DataFrame, batch_id: int) -> None:
        lines = whole_batches(spark, wh, lines, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sx, ex = split_lines(lines)
            qpath = wh.quarantine(batch_id)
            found = table_store.store(
                quality.extract_quarantine(sx, ex, current("site_pages")), f"{qpath}/batches")
            table_store.write_table(quality.quarantined_rows(sx, found), f"{qpath}/session_rows")
            table_store.write_table(quality.quarantined_rows(ex, found), f"{qpath}/event_rows")
            refused = found.select("extract_id").distinct()
            verdicts = lines.select("extract_id").distinct().join(
                refused.withColumn("refused", F.lit(True)), "extract_id", "left").select(
                "extract_id", F.coalesce("refused", F.lit(False)).alias("refused"),
                F.lit(batch_id).cast("long").alias("judged"))
            table_store.write_table(verdicts, wh.verdicts(batch_id))
            typed = extracts.cast_sessions(sx)
            touched = set.union(*together(
                spark, lambda: apply_staged(spark, wh, SESSIONS_TABLE, typed, buckets),
                lambda: apply_staged(spark, wh, EVENTS_TABLE, extracts.cast_events(ex), buckets)))
            update_marts(spark, wh, current, buckets, touched, typed, bucket_seconds)
        finally:
            lines.unpersist()

    return handle


def extract_stream(
    spark: SparkSession, session_path: str, event_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Both extract tables as one stream of lines with an ``entity`` column;
    optionally at most ``max_files_per_trigger`` new files per table per
    micro-batch.  A path is a Parquet file, a folder of part files or a pattern."""

    def read(schema: S.T.StructType, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(fs.stream_pattern(path))

    return extracts.entity_lines(read(S.SESSION_EXTRACTS, session_path),
                                 read(S.EVENT_EXTRACTS, event_path))


def start_session_load(
    spark: SparkSession,
    session_path: str,
    event_path: str,
    warehouse_root: str,
    sessions: DataFrame,
    events: DataFrame,
    current: CurrentTable,
    once: bool = True,
    max_files_per_trigger: int | None = None,
    buckets: int | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
):
    """Start the load.  ``once`` processes everything landed so far and stops
    (``availableNow``); otherwise it runs every ten minutes.  ``sessions`` and
    ``events`` seed the warehouse on the first run only; ``buckets`` (user
    buckets per project) is then fixed for the warehouse's lifetime and, when
    not given, follows the size of the events table."""
    wh = Warehouse(warehouse_root.rstrip("/"))
    buckets = seed(spark, wh, sessions, events, buckets)
    stream = extract_stream(spark, session_path, event_path, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(
        make_batch_handler(spark, wh, current, buckets, bucket_seconds))
        .option("checkpointLocation", wh.checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=TEN_MINUTES)
    return writer.start()


def run_session_load(spark: SparkSession, session_path: str, event_path: str, warehouse_root: str,
                     current: CurrentTable, **kwargs) -> Warehouse:
    """Run the load once over everything landed and wait for it.  When nothing
    new had landed, the marts still follow changed payments and rates."""
    query = start_session_load(spark, session_path, event_path, warehouse_root, current=current, **kwargs)
    query.awaitTermination()
    wh = Warehouse(warehouse_root.rstrip("/"))
    if query.lastProgress is None or not query.lastProgress["numInputRows"]:
        update_marts(spark, wh, current, stored_buckets(spark, wh),
                     bucket_seconds=kwargs.get("bucket_seconds", DEFAULT_BUCKET_SECONDS))
    return wh


def final_sessions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return stored_table(spark, wh, SESSIONS_TABLE).read()


def final_events(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return stored_table(spark, wh, EVENTS_TABLE).read()


def final_mart(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    return mart_upkeep.read_mart(spark, wh.marts, name)

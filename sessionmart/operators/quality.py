"""Checks on staged extracts, run before anything is written.

Parquet enforces no constraint, so each database constraint of the
warehouse becomes a query that returns the offending lines: missing required
fields, values that do not fit their column, keys repeated within a batch and
events pointing at unknown pages.  A batch (one ``extract_id`` across both
extract tables) with any offending line is refused whole.

Every check is a narrow projection or a single aggregation keyed by batch;
none collects a batch into one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.text_rules import EVENT_RULES, SESSION_RULES, parse_int32, parse_timestamp, problem
from .extracts import EVENTS, SESSIONS, cast_sessions, distinct_lines, project_tag

NULL_FIELD = "null_field"
BAD_VALUE = "bad_value"
REPEATED_KEY = "repeated_key"
UNKNOWN_PAGE = "unknown_page"

# Length of the slice each staged batch claims to cover.
SLICE_MINUTES = 10


def _per_entity(session_extracts: DataFrame, event_extracts: DataFrame, fn) -> DataFrame:
    return fn(session_extracts, SESSIONS, SESSION_RULES).unionByName(
        fn(event_extracts, EVENTS, EVENT_RULES))


def not_null_violations(session_extracts: DataFrame, event_extracts: DataFrame) -> DataFrame:
    """One row per (entity, extract_id, line_no, column_name) whose required
    field is NULL.  Empty text, spaces and 'NA' are values."""

    def one(df: DataFrame, entity: str, rules: dict[str, str]) -> DataFrame:
        missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in rules]))
        return distinct_lines(df).select(
            F.lit(entity).alias("entity"), "extract_id", "line_no",
            F.explode(missing).alias("column_name"))

    return _per_entity(session_extracts, event_extracts, one)


def domain_violations(session_extracts: DataFrame, event_extracts: DataFrame) -> DataFrame:
    """One row per (entity, extract_id, line_no, column_name) whose present
    value breaks its rule, with the reason: too_long, not_integer,
    out_of_range, not_boolean or not_timestamp."""

    def one(df: DataFrame, entity: str, rules: dict[str, str]) -> DataFrame:
        checks = F.array(*[
            F.struct(F.lit(f).alias("column_name"), problem(f, rules).alias("reason"))
            for f in rules])
        broken = F.filter(checks, lambda c: c["reason"].isNotNull())
        return distinct_lines(df).select(
            F.lit(entity).alias("entity"), "extract_id", "line_no",
            F.inline(broken))

    return _per_entity(session_extracts, event_extracts, one)


def _keyed_lines(df: DataFrame, entity: str) -> DataFrame:
    return distinct_lines(df).select(
        F.lit(entity).alias("entity"), "extract_id", "line_no", "connection_id",
        parse_int32("user_id").alias("user_id"), parse_int32("id").alias("id"),
    ).where(F.col("user_id").isNotNull() & F.col("id").isNotNull())


def duplicate_keys(session_extracts: DataFrame, event_extracts: DataFrame) -> DataFrame:
    """Keys (user_id, id), read as integers, carried by more than one line of
    the same batch and entity, with the number of such lines."""

    def one(df: DataFrame, entity: str, _rules) -> DataFrame:
        return (
            _keyed_lines(df, entity)
            .groupBy("entity", "extract_id", "user_id", "id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("connection_id").alias("_conn"))
            .where(F.col("n") > 1)
            .select("entity", "extract_id", project_tag("_conn").alias("project"),
                    "user_id", "id", "n")
        )

    return _per_entity(session_extracts, event_extracts, one)


def orphan_events(event_extracts: DataFrame, pages: DataFrame) -> DataFrame:
    """Staged event lines whose integer page_id is not a known page.  The page
    table is a small dimension; the planner broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise."""
    lines = distinct_lines(event_extracts).select(
        "extract_id", "line_no", parse_int32("page_id").alias("page_id")
    ).where(F.col("page_id").isNotNull())
    known = pages.select(F.col("id").alias("_page"))
    return lines.join(known, F.col("page_id") == F.col("_page"), "left_anti")


def batch_info(session_extracts: DataFrame, event_extracts: DataFrame) -> DataFrame:
    """One row per extract_id with its connection and cut-off time."""
    cols = ["extract_id", "connection_id", "extracted_at"]
    return (
        session_extracts.select(*cols).unionByName(event_extracts.select(*cols))
        .groupBy("extract_id")
        .agg(F.min("connection_id").alias("connection_id"),
             F.min("extracted_at").alias("extracted_at"))
    )


def _line_flags(df: DataFrame, entity: str, rules: dict[str, str]) -> DataFrame:
    """One row per distinct line with how often it was delivered, whether any required
    field is missing, whether any present value breaks its rule, and the integer key
    (and page id for events) where valid.  The texts are judged before the shuffle,
    which carries only what was found."""
    has_null = F.lit(False)
    has_bad = F.lit(False)
    for f in rules:
        has_null = has_null | F.col(f).isNull()
        has_bad = has_bad | problem(f, rules).isNotNull()
    page = parse_int32("page_id") if "page_id" in rules else F.lit(None).cast("long")
    found = df.select(
        *S.LINE_KEY, has_null.alias("has_null"), has_bad.alias("has_bad"),
        parse_int32("user_id").alias("user_id"), parse_int32("id").alias("id"), page.alias("page_id"))
    return found.groupBy(F.lit(entity).alias("entity"), *S.LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("has_null", "has_bad", "user_id", "id", "page_id")])


REASONS = (NULL_FIELD, BAD_VALUE, REPEATED_KEY, UNKNOWN_PAGE)


def checked_batches(
    session_extracts: DataFrame, event_extracts: DataFrame, pages: DataFrame
) -> DataFrame:
    """One row per staged batch: its connection and cut-off time, its distinct
    session and event lines, whether it was delivered more than once, and for each
    reason in ``REASONS`` the number of lines that refuse the batch for it.

    Everything is counted in one pass: lines, then the keys within a batch, then
    batches, so each extract table is deduplicated once."""
    known = pages.select(F.col("id").alias("page_id"), F.lit(True).alias("is_known")).distinct()
    lines = _line_flags(session_extracts, SESSIONS, SESSION_RULES).unionByName(
        _line_flags(event_extracts, EVENTS, EVENT_RULES)).join(known, "page_id", "left")
    has_unknown = F.col("page_id").isNotNull() & F.col("is_known").isNull()
    keys = lines.groupBy("entity", "extract_id", "user_id", "id").agg(
        F.count(F.lit(1)).alias("lines"), F.max("copies").alias("copies"),
        F.count_if("has_null").alias(NULL_FIELD), F.count_if("has_bad").alias(BAD_VALUE),
        F.count_if(has_unknown).alias(UNKNOWN_PAGE))
    is_repeated = F.col("user_id").isNotNull() & F.col("id").isNotNull() & (F.col("lines") > 1)

    def lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    batches = keys.groupBy("extract_id").agg(
        lines_where(F.col("entity") == SESSIONS).alias("session_rows"),
        lines_where(F.col("entity") == EVENTS).alias("event_rows"),
        (F.max("copies") > 1).alias("redelivered"), lines_where(is_repeated).alias(REPEATED_KEY),
        *[F.sum(reason).alias(reason) for reason in (NULL_FIELD, BAD_VALUE, UNKNOWN_PAGE)])
    return batch_info(session_extracts, event_extracts).join(batches, "extract_id")


def is_accepted() -> Column:
    """Whether a row of ``checked_batches`` has no refusing line."""
    return reduce(and_, (F.col(reason) == 0 for reason in REASONS))


def extract_quarantine(
    session_extracts: DataFrame, event_extracts: DataFrame, pages: DataFrame
) -> DataFrame:
    """One row per (extract_id, reason) that refuses the batch, with the
    number of distinct lines (both tables together) that cause it."""
    counts = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("offending_rows")) for r in REASONS])
    return checked_batches(session_extracts, event_extracts, pages).select(
        "extract_id", "connection_id", "extracted_at", F.inline(F.filter(counts, lambda c: c["offending_rows"] > 0)))


def batch_reasons(quarantine: DataFrame) -> DataFrame:
    """extract_id -> sorted reasons, one row per refused batch."""
    return quarantine.groupBy("extract_id").agg(
        F.array_sort(F.collect_set("reason")).alias("reasons"))


def quarantined_rows(extracts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The staged rows of refused batches, unchanged, with the batch's reasons.
    Reasons are at most four per batch, so the join side stays small."""
    return extracts.join(batch_reasons(quarantine), "extract_id")


def late_extract_rows(session_extracts: DataFrame, event_extracts: DataFrame) -> DataFrame:
    """Staged lines whose own valid time (updated_at of sessions, created_at of
    events) is outside (extracted_at - 10 minutes, extracted_at]."""

    def one(df: DataFrame, entity: str, field: str) -> DataFrame:
        lower = F.col("extracted_at") - F.expr(f"INTERVAL {SLICE_MINUTES} MINUTES")
        rows = distinct_lines(df).select(
            F.lit(entity).alias("entity"), "extract_id", "line_no",
            parse_timestamp(field).alias("row_time"), "extracted_at")
        kind = (F.when(F.col("row_time") <= lower, F.lit("late"))
                .when(F.col("row_time") > F.col("extracted_at"), F.lit("future")))
        return rows.where(F.col("row_time").isNotNull()).withColumn("kind", kind).where(
            F.col("kind").isNotNull()
        ).withColumn("lag_seconds", F.timestamp_diff("SECOND", "row_time", "extracted_at"))

    return one(session_extracts, SESSIONS, "updated_at").unionByName(
        one(event_extracts, EVENTS, "created_at"))


def stale_session_updates(sessions: DataFrame, session_extracts: DataFrame) -> DataFrame:
    """Typed staged session versions older than a version already stored or
    staged earlier (by extracted_at, extract_id, line_no) for the same key.

    The running maximum is a window per session key; a key's versions are the
    few rows it was staged with, so each window group stays small.
    """
    typed = cast_sessions(session_extracts)
    stored = sessions.select(*S.SESSION_KEY, F.col("updated_at").alias("_stored_at"))
    earlier = (Window.partitionBy(*S.SESSION_KEY)
               .orderBy("extracted_at", "extract_id", "line_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    newest = F.greatest(F.col("_stored_at"), F.max("updated_at").over(earlier))
    return (
        typed.join(stored, S.SESSION_KEY, "left")
        .withColumn("newest_seen", newest)
        .where(F.col("updated_at") < F.col("newest_seen"))
        .select("extract_id", "line_no", *S.SESSION_KEY, "updated_at", "newest_seen")
    )

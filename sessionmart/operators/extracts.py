"""Staged extracts: project tags, redelivery, and typing of the text fields.

A staged batch is one ``extract_id`` of one connection.  A batch may be
delivered twice; copies have the same ``(extract_id, line_no)`` and identical
values, so one row per line is kept wherever lines are counted or cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.text_rules import ENTITY_RULES, EVENT_RULES, SESSION_RULES, parsed, problem

SESSIONS = "sessions"
EVENTS = "events"


def project_tag(connection_id: Column | str = "connection_id") -> Column:
    """The project tag: the first ten characters of the connection id, exactly
    (case and trailing underscore kept; a shorter id is taken whole)."""
    c = F.col(connection_id) if isinstance(connection_id, str) else connection_id
    return F.substring(c, 1, S.PROJECT_TAG_LENGTH)


def distinct_lines(extracts: DataFrame) -> DataFrame:
    """One row per (extract_id, line_no): redelivered copies collapse."""
    return extracts.dropDuplicates(S.LINE_KEY)


def union_projects(session_extracts: DataFrame) -> DataFrame:
    """Every staged session row, copies included, tagged with its project."""
    return session_extracts.select(project_tag().alias("project"), *session_extracts.columns)


def tag_project(session_extracts: DataFrame, event_extracts: DataFrame) -> DataFrame:
    """One row per connection id: its project tag, number of batches in both
    tables, and whether another connection yields the same tag."""
    ids = session_extracts.select("connection_id", "extract_id").unionByName(
        event_extracts.select("connection_id", "extract_id"))
    per_connection = ids.groupBy("connection_id").agg(
        F.count_distinct("extract_id").alias("batches")
    ).withColumn("project", project_tag())
    # One row per connection, so this window is as small as the connection list.
    sharing = F.count(F.lit(1)).over(Window.partitionBy("project"))
    return per_connection.select(
        "connection_id", "project", "batches", (sharing > 1).alias("collides"))


def _cast(extracts: DataFrame, rules: dict[str, str], typed: S.T.StructType) -> DataFrame:
    all_valid = F.lit(True)
    for field in rules:
        all_valid = all_valid & F.col(field).isNotNull() & problem(field, rules).isNull()
    columns = []
    for f in typed.fields:
        if f.name == "project":
            columns.append(project_tag().alias("project"))
        elif f.name in rules:
            columns.append(parsed(f.name, rules).cast(f.dataType).alias(f.name))
        else:
            columns.append(F.col(f.name).cast(f.dataType))
    return distinct_lines(extracts).where(all_valid).select(*columns)


CAST_SESSION_SCHEMA = S.T.StructType(
    [S.T.StructField(n, t) for n, t in (
        ("extract_id", S.LONG), ("line_no", S.INT), ("extracted_at", S.NTZ), ("project", S.STRING),
        ("user_id", S.LONG), ("id", S.LONG), ("active", S.BOOL), ("page_name", S.STRING),
        ("last_activity_at", S.NTZ), ("created_at", S.NTZ), ("updated_at", S.NTZ))])
CAST_EVENT_SCHEMA = S.T.StructType(
    [S.T.StructField(n, t) for n, t in (
        ("extract_id", S.LONG), ("line_no", S.INT), ("extracted_at", S.NTZ), ("project", S.STRING),
        ("user_id", S.LONG), ("id", S.LONG), ("event_name", S.STRING), ("page_id", S.LONG),
        ("created_at", S.NTZ))])


def cast_sessions(session_extracts: DataFrame) -> DataFrame:
    """Typed, project-tagged session rows, one per distinct line whose seven
    fields are all present and valid; other lines of the batch stay."""
    return _cast(session_extracts, SESSION_RULES, CAST_SESSION_SCHEMA)


def cast_events(event_extracts: DataFrame) -> DataFrame:
    """Typed, project-tagged event rows, one per distinct line whose five
    fields are all present and valid; page existence is not checked here."""
    return _cast(event_extracts, EVENT_RULES, CAST_EVENT_SCHEMA)


def entity_lines(session_extracts: DataFrame, event_extracts: DataFrame) -> DataFrame:
    """Both extract tables as one long table of lines with an ``entity``
    column; fields absent from an entity are NULL.  Used by the checks that
    treat a batch as its session and event lines together."""
    fields = list(dict.fromkeys([*SESSION_RULES, *EVENT_RULES]))

    def wide(df: DataFrame, entity: str) -> DataFrame:
        return df.select(
            F.lit(entity).alias("entity"), *[c for c, *_ in S.EXTRACT_META],
            *[(F.col(f) if f in df.columns else F.lit(None).cast("string")).alias(f) for f in fields],
        )

    return wide(session_extracts, SESSIONS).unionByName(wide(event_extracts, EVENTS))


def entity_rules(entity: str) -> dict[str, str]:
    return ENTITY_RULES[entity]

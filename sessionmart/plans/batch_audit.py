"""Per-batch accounting of the staged extracts: size, redelivery, acceptance,
and how many sessions each accepted batch inserts or updates when batches are
applied in order of ``extracted_at`` then ``extract_id``.

The insert/update split needs no sequential replay: a session key is
inserted by the first accepted batch that carries it, unless the stored
table already has it; every other accepted batch carrying it updates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators.extracts import cast_sessions, project_tag
from ..operators.quality import is_accepted

K = S.SESSION_KEY


def load_batch_audit(sessions: DataFrame, session_extracts: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per staged batch.  ``checked`` is what ``quality.checked_batches`` says of
    the extracts, read several times here, so pass a stored copy."""
    keys = (
        cast_sessions(session_extracts)
        .join(checked.where(is_accepted()).select("extract_id"), "extract_id")
        .select("extract_id", "extracted_at", *K).distinct()
    )
    stored = sessions.select(*K).distinct().withColumn("_stored", F.lit(True))
    first = keys.groupBy(*K).agg(
        F.min(F.struct("extracted_at", "extract_id")).alias("_first"))
    inserted = (
        first.join(stored, K, "left").where(F.col("_stored").isNull())
        .groupBy(F.col("_first.extract_id").alias("extract_id"))
        .agg(F.count(F.lit(1)).alias("inserted_sessions"))
    )
    touched = keys.groupBy("extract_id").agg(F.count(F.lit(1)).alias("_keys"))

    zero = F.lit(0).cast("long")
    return (
        checked.join(touched, "extract_id", "left")
        .join(inserted, "extract_id", "left")
        .select(
            "extract_id", "connection_id", project_tag().alias("project"), "extracted_at",
            "session_rows", "event_rows", "redelivered", is_accepted().alias("accepted"),
            F.coalesce("inserted_sessions", zero).alias("inserted_sessions"),
            (F.coalesce("_keys", zero) - F.coalesce("inserted_sessions", zero)).alias(
                "updated_sessions"),
        )
    )

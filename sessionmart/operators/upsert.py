"""Keyed upsert of staged rows into a stored table.

The incoming row wins unconditionally, even when its own timestamps are
older than the stored row's; nothing is deleted.  When one key arrives on
several staged lines, the line staged last wins: the latest
``extracted_at``, then the largest ``extract_id``, then the largest
``line_no``.  That triple is the row's *version*.

Only the staged rows are ranked, so:

* applying the same batch twice changes nothing (equal versions, equal rows);
* the order in which batches are added to the staged rows does not matter;
* a key with many versions is reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .likely_rows import split_likely

VERSION_COLUMNS = ("extracted_at", "extract_id", "line_no")
#: Size of the filter for changed keys: 15 million keys still spare four of five stored rows the shuffle.
CHANGED_KEYS_ROWS = 1 << 20


def latest_per_key(batch: DataFrame, key: Sequence[str], columns: Sequence[str],
                   version: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """One row per key, the staged line with the highest version; returns ``columns``."""
    others = [c for c in columns if c not in key]
    best = F.max(F.struct(*version, *[F.col(c).alias(f"value_{c}") for c in others]))
    return batch.groupBy(*key).agg(best.alias("best")).select(
        *[F.col(c) if c in key else F.col(f"best.value_{c}").alias(c) for c in columns])


def kept_and_winners(target: DataFrame, batch: DataFrame, key: Sequence[str],
                     columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of a table that an upsert leaves as they are, and the staged rows that it brings in.
    The batch is reduced to its winners first, so the table is neither sorted
    nor aggregated: its rows with a changed key are left out.  Only rows that
    may have one are shuffled to find these."""
    winners = latest_per_key(batch, key, columns)
    changed = winners.select(*key)
    untouched, others = split_likely(target.select(*columns), changed, key, CHANGED_KEYS_ROWS)
    # An anti join would be moved before the filter and shuffle every row again.
    met = others.join(changed.withColumn("_is_changed", F.lit(True)), [*key], "left")
    kept = untouched.union(met.where("_is_changed is null").select(*columns))
    return kept, winners


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Upsert staged rows into a table; returns ``columns``."""
    kept, winners = kept_and_winners(target, batch, key, columns)
    return kept.union(winners)

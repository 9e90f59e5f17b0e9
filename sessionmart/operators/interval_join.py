"""Equi-join plus closed time interval, without comparing all pairs of a key.

Sessions are paired with their user's events or payments when the point in
time falls inside the session.  A plain equi-join on (project, user_id)
compares every session of a user with every row of that user; for a heavy
account that is sessions x rows comparisons in one task.  Here time is cut
into fixed buckets: each interval is repeated once per bucket it touches,
each point is tagged with its single bucket, and the join key gains the
bucket.  A pair is produced exactly once (a point has one bucket) and only
rows sharing a bucket are compared, so the work per task is bounded by how
busy one user is within one bucket, and adaptive execution can still split a
hot (key, bucket) partition.  Intervals of over a month are rare; they take
buckets of ten years, so that none is repeated more than about a thousand times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import time_bucket, whole_epoch_seconds

# One hour: sessions last minutes to hours, so an interval spans few buckets.
DEFAULT_BUCKET_SECONDS = 3600

# Longest interval that takes the narrow buckets, and the width of the others.
LONGEST_NARROW_SECONDS = 31 * 86400
WIDE_BUCKET_SECONDS = 3652 * 86400

_BUCKET = "_time_bucket"


def bucket_spans(df: DataFrame, start: str, end: str, bucket_seconds: int) -> DataFrame:
    """One row per (interval row, bucket it touches); empty intervals
    (``end < start``) produce no rows."""
    buckets = F.when(
        F.col(end) >= F.col(start),
        F.sequence(time_bucket(start, bucket_seconds), time_bucket(end, bucket_seconds)),
    )
    return df.withColumn(_BUCKET, F.explode(buckets))


def interval_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    at: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Pair each interval row with every point row of equal ``keys`` whose
    ``at`` lies in ``[start, end]``, both ends inclusive.

    Column names other than ``keys`` must not clash between the two sides.
    """
    long = whole_epoch_seconds(end) - whole_epoch_seconds(start) > LONGEST_NARROW_SECONDS

    def paired(some: DataFrame, width: int) -> DataFrame:
        tagged = points.withColumn(_BUCKET, time_bucket(at, width))
        return (
            bucket_spans(some, start, end, width).join(tagged, [*keys, _BUCKET])
            .where(F.col(at).between(F.col(start), F.col(end)))
            .drop(_BUCKET)
        )

    return paired(intervals.where(~long), bucket_seconds).union(
        paired(intervals.where(long), WIDE_BUCKET_SECONDS))


def interval_totals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str],
    start: str,
    end: str,
    at: str,
    values: dict[str, Column],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``row_key`` and the sum of each of ``values`` over the points in each interval.

    No interval meets its points.  What lies in an interval is what lies before
    its end less what lies before its start, and both are read off running sums
    over the key's time line.  These are built in two levels: within each time
    bucket, where the ends stand among the points, and over the totals of a
    key's buckets.  A busy key is thus spread over as many tasks as it has
    buckets.  Bounds are inclusive; an interval whose end lies before its start
    holds nothing.  Intervals of one ``row_key`` are added up, and those without
    a point have sums of 0.  Decimal sums are exact while a key's total has no
    more than 34 digits, the fraction included.
    """
    names = [*values]
    zero = [F.lit(0).alias(n) for n in names]
    bounds = intervals.where(F.col(end) >= F.col(start)).select(*keys, F.struct(*row_key).alias("_row"), F.inline(F.array(
        F.struct(F.col(start).alias("_at"), F.lit(0).alias("_order")), F.struct(F.col(end).alias("_at"), F.lit(2).alias("_order")))))
    line = points.select(*keys, F.lit(None).alias("_row"), F.col(at).alias("_at"), F.lit(1).alias("_order"),
                         *[value.alias(n) for n, value in values.items()]).unionByName(bounds.select("*", *zero))
    line = line.withColumn(_BUCKET, time_bucket("_at", bucket_seconds))
    bucket = [*keys, _BUCKET]
    # At one instant, starts come before the points and ends after them.
    within = Window.partitionBy(*bucket).orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    read_off = line.select(*bucket, "_row", "_order", *[F.sum(n).over(within).alias(n) for n in names]).where("_row is not null")
    before = line.groupBy(*bucket).agg(*[F.sum(n).alias(n) for n in names]).select(
        *bucket, *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_before_{n}") for n in names])
    # Both levels are summed as rows of their own: adding two wide decimals would cost digits.
    signed = lambda c, n: F.when(F.col("_order") == 0, -F.col(c)).otherwise(F.col(c)).alias(n)
    levels = F.array(F.struct(*[signed(n, n) for n in names]), F.struct(*[signed(f"_before_{n}", n) for n in names]))
    return (read_off.join(before, bucket).select("_row", F.inline(levels)).groupBy("_row")
            .agg(*[F.sum(n).alias(n) for n in names]).select("_row.*", *names))


def running_max(line: DataFrame, keys: Sequence[str], at: str, value: Column, name: str,
                with_current: bool = True, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Adds ``name``: the largest ``value`` so far on the key's time line.

    It is taken over all rows up to the same instant, or, without the current row, over
    those sorted before it.  As in ``interval_totals``, rows are only sorted within a time
    bucket, and one row a bucket carries on what came earlier, so a busy key is spread
    over as many tasks as it has buckets.
    """
    line = line.withColumn(_BUCKET, time_bucket(at, bucket_seconds)).withColumn("_value", value)
    bucket = [*keys, _BUCKET]
    within = Window.partitionBy(*bucket).orderBy(at)
    within = (within.rangeBetween(Window.unboundedPreceding, Window.currentRow) if with_current
              else within.rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = line.groupBy(*bucket).agg(F.max("_value").alias("_most")).select(
        *bucket, F.max("_most").over(earlier).alias("_before"))
    return (line.withColumn("_within", F.max("_value").over(within)).join(before, bucket)
            .withColumn(name, F.greatest("_within", "_before")).drop(_BUCKET, "_value", "_within", "_before"))


def points_outside(intervals: DataFrame, points: DataFrame, keys: Sequence[str], start: str, end: str, at: str) -> DataFrame:
    """The rows of ``points`` that lie in no interval of equal ``keys``, bounds inclusive.

    A point lies in one exactly when, of the intervals that have started by then, the
    latest end is not before it.  So no interval meets its points."""
    starts = intervals.select(*keys, F.col(start).alias(at), F.col(end).alias("_end"))
    line = points.withColumn("_is_point", F.lit(True)).unionByName(starts, allowMissingColumns=True)
    return running_max(line, keys, at, F.col("_end"), "_latest_end").where(
        F.col("_is_point") & (F.col("_latest_end").isNull() | (F.col("_latest_end") < F.col(at)))).select(*points.columns)


def interval_self_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    ident: str,
    start: str,
    end: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Pairs (a, b) of rows with equal ``keys`` and ``a.ident < b.ident`` whose
    closed spans intersect.

    Two spans intersect exactly when one starts inside the other, so the starts
    are joined as points; of a pair, the later start counts (at a tie, the
    larger ident's), which gives each pair once.  Returns keys, ``<ident>_a``,
    ``<ident>_b``, ``overlap_start`` and ``overlap_end``.
    """
    rows = intervals.where(F.col(end) >= F.col(start)).select(*keys, ident, start, end)
    starts = rows.select(*keys, *[F.col(c).alias(f"_{c}") for c in (ident, start, end)])
    this, other = F.col(ident), F.col(f"_{ident}")
    return (
        interval_join(rows, starts, keys, start, end, f"_{start}", bucket_seconds)
        .where((this != other) & ((F.col(start) < F.col(f"_{start}")) | (this < other)))
        .select(*keys, F.least(this, other).alias(f"{ident}_a"), F.greatest(this, other).alias(f"{ident}_b"),
                F.col(f"_{start}").alias("overlap_start"),
                F.least(F.col(end), F.col(f"_{end}")).alias("overlap_end"))
    )

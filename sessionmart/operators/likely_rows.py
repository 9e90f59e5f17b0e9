"""Splits a table by a filter of bounded size, so that an exact join shuffles few of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of 64 bits in the filter, at most; its size has this bound whatever the data.
FILTER_ROWS = 1 << 17


def split_likely(docs: DataFrame, ids: DataFrame, key: str | Sequence[str] = "doc_id", rows: int = FILTER_ROWS,
                 ) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose ``key`` (a column or several) is surely not in ``ids``, and the others.

    A bit table of fixed size is broadcast and tested against each row, so that
    only the others have to be shuffled in an exact join.  The more ids there
    are, the more rows are among the others without need.
    """
    key = [key] if isinstance(key, str) else [*key]

    def place(names: Sequence[str]) -> tuple[Column, Column]:
        hashed = F.xxhash64(*names)
        return F.pmod(hashed, F.lit(rows)).alias("place"), F.pmod(F.shiftright(hashed, 20), F.lit(64)).cast("int").alias("bit")

    bits = ids.select(*place(key)).groupBy("place").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
    # Columns are numbered meanwhile, so that no name of ``docs`` clashes.
    numbered = docs.toDF(*map(str, range(len(docs.columns))))
    tested = numbered.select("*", *place([str(docs.columns.index(name)) for name in key])).join(F.broadcast(bits), "place", "left")
    is_set = "(shiftrightunsigned(bits, bit) & 1) = 1"
    return tuple(tested.where(those).select(*numbered.columns).toDF(*docs.columns)
                 for those in (f"coalesce(not {is_set}, true)", is_set))


def likely_in(docs: DataFrame, ids: DataFrame, key: str | Sequence[str] = "doc_id", rows: int = FILTER_ROWS) -> DataFrame:
    """The rows of ``docs`` whose ``key`` may be in ``ids``."""
    return split_likely(docs, ids, key, rows)[1]

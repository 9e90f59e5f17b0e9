"""Intermediate tables and joins that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.likely_rows import likely_in, split_likely
from ..runtime import new_work_dir

__all__ = ["bound", "in_small_batches", "likely_in", "split_likely", "stored"]

#: Bytes of a batch that Spark hands to Python.
BATCH_BYTES = 1 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same rows, for a function in Python that gets them in batches of about ``BATCH_BYTES``.

    Spark limits batches by rows alone unless told otherwise, so the longer the
    texts, the more memory each task takes, several times over: in the executor,
    in the Python worker and for what comes back.  A limit that the session has
    already stays.
    """
    conf = df.sparkSession.conf
    if not conf.get(_BATCH_LIMIT, None):
        conf.set(_BATCH_LIMIT, str(BATCH_BYTES))
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared work folder and read it back.

    Later steps then depend on files that survive the loss of any executor,
    not on the plan that made them.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]

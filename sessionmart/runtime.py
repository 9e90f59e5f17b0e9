"""Session settings and the shared work folder.

Jobs that write (stores, staging files, stream checkpoints) put their output
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder
is shared by all executors, so written tables and checkpoints survive the
loss of any executor.  Only when the setting is absent (a laptop or a test)
is a fresh local folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings this library relies on: ANSI casts, a fixed UTC session zone so
# that no NTZ value is ever shifted, and adaptive execution for skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Partition folder names are read back as written text (a project tag of
    # digits stays text); readers that need other types pass a schema.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``RECOMMENDED_CONF`` to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, makes a new local folder and registers it, which is only
    suitable for single-machine runs and tests; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="sessionmart-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def together(spark: SparkSession, *jobs: Callable) -> list:
    """Run Spark jobs that do not depend on each other at the same time, so that
    small ones do not leave the cluster idle in turn; returns their results.
    All have ended before an error of one of them is raised."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path

"""Session settings the library relies on, and where it may write."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
import uuid
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Settings every job needs: UTC clocks (surrogate keys hash the text form of
# timestamps, so it must not depend on the machine), micro-second parquet
# timestamps (min/max statistics let watermark filters skip row groups), and
# adaptive execution for skewed keys and partition coalescing. Coalescing
# stops at 64 KB partitions: a partitioned write of a small table then still
# spreads its many date folders over several tasks, while large tables are
# sized by the advisory partition size as usual.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key even where a later join on the same key must shuffle again.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Merges shuffle rows by stored partition and join them on the key within it,
    # so the result is written as it lies; by default Spark would scatter each
    # partition by key again, over as many files as there are tasks.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

# In local mode there is no cluster to spread folder listing over; listing
# the partition folders on the driver is several times faster than a job.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` (and, in local mode, :data:`LOCAL_SETTINGS`)."""
    settings = dict(SESSION_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        settings.update(LOCAL_SETTINGS)
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only when the session has
    none (a local test session) is a fresh folder made and registered as the
    checkpoint directory, so ``DataFrame.checkpoint`` works too.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="lodgeflow-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`shared_dir` for one job's tables."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def few_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A table of a few rows that travels with the plan, so no Python worker has to start for it.

    Times without a zone are in local time.
    """

    def column(i: int) -> pa.Array:
        values = [row[i] for row in rows]
        return pa.array([v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in values])

    return spark.createDataFrame(pa.table([column(i) for i in range(len(schema))], names=schema.fieldNames()), schema)


@cache
def send_library(application: str) -> None:
    """Let the Python workers of an application import this library where only the driver has it installed."""
    package = Path(__file__).resolve().parent
    archive = f"{tempfile.mkdtemp(prefix='library-')}/{package.name}"
    zipped = shutil.make_archive(archive, "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(zipped)

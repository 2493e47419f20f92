"""Where jobs write, and how: replaceable tables in a shared folder.

Jobs write under a workspace folder on storage every executor sees. It is
``bidseq.workspace`` when set, else ``<spark.checkpoint.dir>/bidseq``. When
neither is set and Spark runs in local mode (tests, laptops), a fresh temporary
folder is created and registered as the checkpoint folder; on a cluster that
case is an error, since a machine-local folder would lose work with its node.

Every write goes to a folder of its own and is then named as the table's latest
version. A rerun after a stop never appends twice, and a result that was returned
earlier stays readable whatever runs next. Reading the table back cuts the lineage.
"""

from __future__ import annotations

import logging
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("bidseq")

WORKSPACE_CONF = "bidseq.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a temporary one in local mode only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="bidseq-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def workspace(spark: SparkSession, *parts: str) -> str:
    base = spark.conf.get(WORKSPACE_CONF, None) or os.path.join(checkpoint_dir(spark), "bidseq")
    return os.path.join(base, *parts)


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return that version read back."""
    out = df if partitions is None else df.coalesce(partitions)
    version = new_version(path)
    out.write.parquet(version)
    name_latest(df.sparkSession, path, version)
    return df.sparkSession.read.parquet(version)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table that :func:`write_table` wrote."""
    return spark.read.parquet(latest_version(spark, path))


def new_version(path: str) -> str:
    """A folder under ``path`` that nothing was written to yet."""
    return os.path.join(path, f"version-{uuid.uuid4().hex}")


def name_latest(spark: SparkSession, path: str, version: str) -> None:
    """From now on ``version``, which is complete, is what readers of ``path`` get."""
    line = f"{time.time_ns()} {version}"  # versions are only ever added, so there is one to read at any time
    spark.createDataFrame([(line,)], "line string").coalesce(1).write.mode("append").text(os.path.join(path, "latest"))


def latest_version(spark: SparkSession, path: str) -> str:
    """The version named last; an error if there is none."""
    return spark.read.text(os.path.join(path, "latest")).agg(F.max("value")).first()[0].split(" ", 1)[1]


def write_csv(df: DataFrame, path: str) -> str:
    """Write the newest version of the headered CSV files (no index column) at ``path`` and return its folder."""
    version = new_version(path)
    df.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(version)
    name_latest(df.sparkSession, path, version)
    return version


def report(message: str, *args) -> None:
    log.info(message, *args)
    print(message % args if args else message)

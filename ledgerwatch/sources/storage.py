"""Locations for tables that jobs write.

Jobs write only below the shared folder the cluster names as its checkpoint
directory (`spark.checkpoint.dir`, or the one set on the SparkContext), so
every executor can read what another wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the session must name one (`spark.checkpoint.dir`); only a
    single-machine session (`local` master) without one gets a fresh
    temporary folder, since there every task sees the same disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's table below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` into a fresh folder and read it back, so that it is computed once and no executor needs to keep it."""
    path = new_table_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table `name` from a warehouse folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def session_like(spark: SparkSession) -> SparkSession:
    """A new session with the settings of `spark`, for runs that need some of their own."""
    other = spark.newSession()
    for key, value in spark.conf.getAll.items() - other.conf.getAll.items():
        other.conf.set(key, value)
    return other


def list_without_jobs(session: SparkSession, path: str) -> None:
    """Let `session` look up files below `path` itself if it is on a disk, where that is quicker than starting a job."""
    if mounted_path(session, path) is not None:
        session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """`path` as the operating system knows it, or None if it lies in another kind of store."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(place).toUri().getPath() if files.getUri().getScheme() == "file" else None


def partition_folder(column: str, value: str | None) -> str:
    """The folder `column=value` in which Spark looks for rows with this value."""
    if not value:  # Spark stores empty texts as nulls
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    return f"{column}=" + re.sub(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda c: f"%{ord(c[0]):02X}", value)

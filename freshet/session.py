"""Where jobs keep state: the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. A
    local session without it uses the SparkContext's checkpoint folder, made
    here (as a fresh temporary folder) when that is unset too; the setting
    itself is fixed at start-up and cannot be changed afterwards.
    """
    root = spark.conf.get(_CONF, None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="freshet-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, below the shared work root."""
    return f"{work_root(spark)}/freshet/{job}/{uuid.uuid4().hex}"


def new_database(spark: SparkSession, job: str) -> str:
    """Create a database for one run of ``job``, stored below the work root."""
    name = f"freshet_{job}_{uuid.uuid4().hex[:12]}"
    location = f"{work_root(spark)}/freshet/databases/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the work root and read it back.

    This cuts lineage in storage that outlives executors, and later scans get
    column pruning and filter push-down.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

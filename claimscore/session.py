"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from real sizes,
# splits skewed sort-merge partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "claimscore", shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own session."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only when
    none is set and Spark runs in local mode is a fresh local folder made and
    set; on a cluster a missing setting is an error, since a folder on one
    machine is not seen by the executors and is lost with that machine.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="claimscore-")
        sc.setCheckpointDir(base)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The stable output folder of a job over one source folder.

    Stable, so that a rerun after a stop replaces the earlier output, and an
    incremental job resumes it and reads only what has arrived since. The
    name depends on the source's path alone, on every kind of storage.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/claimscore/{job}/{digest}"

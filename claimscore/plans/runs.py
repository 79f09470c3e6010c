"""Run folders: each run of a job writes a fresh folder, and a run log names the current one.

Nothing is ever removed or overwritten. A run writes its tables under
``<job root>/run=<id>/`` and, once every table is written, appends one row to
``<job root>/_runs``. Readers take the latest logged run, so a rerun replaces
the output readers see, and a run stopped half-way is never seen. Old run
folders are left for the operator's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

RUNS_SCHEMA = StructType(
    [
        StructField("run", StringType(), False),
        StructField("finished", TimestampType(), False),
    ]
)


def new_run(job_root: str) -> str:
    """A fresh, never used folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job_root.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def write_new(df: DataFrame, path: str) -> None:
    """Write a table to a path that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)


def finish_run(spark: SparkSession, job_root: str, run_dir: str) -> None:
    """Record a run as complete; it becomes the current output."""
    row = [(run_dir, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{job_root.rstrip('/')}/_runs")


def latest_run(spark: SparkSession, job_root: str) -> str | None:
    """The folder of the last completed run, or None before the first one."""
    try:
        runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{job_root.rstrip('/')}/_runs")
    except AnalysisException:
        return None
    top = runs.orderBy(F.col("finished").desc(), F.col("run").desc()).limit(1).collect()
    return top[0]["run"] if top else None

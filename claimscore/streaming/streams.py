"""Structured Streaming jobs over settlement lines and payments.

Neither stream drops late data: a settlement line settled years after its
period must still update its claim. A watermark would bound the state but
drop those lines, and an unbounded in-memory state store would hold one entry
per claim ever seen. So each micro-batch is reduced to partial aggregates and
added to a :class:`~claimscore.plans.delta_table.DeltaTable` under the batch
id, without touching what earlier batches wrote. The stream checkpoint fixes
which files make up each batch id, and a batch id in the table's log is
skipped, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Scope
from claimscore.operators.claims import CLAIM_COLUMNS, partial_claims
from claimscore.operators.scope import in_scope_lines
from claimscore.plans.delta_table import DeltaTable
from claimscore.plans.upsert import claims_table
from claimscore.sources.schemas import PAYMENTS, SETTLEMENTS


def stream_source(base_dir: str, name: str) -> str:
    """Stream source path of a table: its folder of files, or its single file as a glob."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


# Batches after which a stream combines its parts, so that reading the table stays cheap.
COMPACT_AFTER = 100


def _run(stream: DataFrame, table: DeltaTable, to_partial: Callable[[DataFrame], DataFrame], checkpoint: str) -> None:
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        if table.pending([batch_id]):
            table.add(to_partial(batch).withColumn("unit", F.lit(batch_id)), [batch_id])
            table.compact(COMPACT_AFTER)

    writer = stream.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def settlement_stream_rollup(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    scope: Scope = DEFAULT.scope,
) -> DataFrame:
    """Roll a stream of settlement files up to claims and return the claims table.

    Runs until the files present are processed (``availableNow``); a rerun
    picks up only files that arrived since.
    """
    reader = spark.readStream.schema(SETTLEMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = in_scope_lines(reader.parquet(source), scope)
    table = claims_table(spark, f"{root}/table")
    _run(stream, table, partial_claims, f"{root}/checkpoint")
    return table.read().select(*CLAIM_COLUMNS)


PAYMENT_TOTALS_COLUMNS = ("file_id", "payment_count", "total_amount", "last_payment_date")


def combine_payment_totals(partials: DataFrame) -> DataFrame:
    """Merge per-file partial totals into one row per file."""
    return partials.groupBy("file_id").agg(
        F.sum("payment_count").cast("bigint").alias("payment_count"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
        F.max("last_payment_date").alias("last_payment_date"),
    )


def partial_payment_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("payment_count"),
        F.sum("payment_amount").cast("decimal(28,2)").alias("total_amount"),
        F.max("payment_date").alias("last_payment_date"),
    )


def payment_totals_table(spark: SparkSession, root: str) -> DeltaTable:
    """Per-file payment totals under ``root``."""
    schema = partial_payment_totals(spark.createDataFrame([], PAYMENTS)).schema
    return DeltaTable(spark, root, schema, combine_payment_totals)


def payment_stream_totals(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    scope: Scope = DEFAULT.scope,
) -> DataFrame:
    """Running totals of group-protection payments per claim file from a payments stream."""
    reader = spark.readStream.schema(PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).where(
        (F.col("app_code") == scope.app_code) & (F.col("carrier_code") == scope.carrier_code)
    )
    table = payment_totals_table(spark, f"{root}/table")
    _run(stream, table, partial_payment_totals, f"{root}/checkpoint")
    return table.read().select(*PAYMENT_TOTALS_COLUMNS)


PAYMENT_STREAM_TOTALS_SQL = """
SELECT file_id, count(*) AS payment_count, CAST(sum(payment_amount) AS DECIMAL(28,2)) AS total_amount,
  max(payment_date) AS last_payment_date
FROM payments WHERE app_code = 13 AND carrier_code = 14 GROUP BY file_id
"""

"""Monthly maintenance of the claims table from newly arrived settlement partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Scope
from claimscore.operators.claims import CLAIM_COLUMNS, combine_claims, partial_claims
from claimscore.operators.scope import in_scope_lines
from claimscore.plans.delta_table import DeltaTable
from claimscore.sources.schemas import SETTLEMENTS
from claimscore.sources.tables import read_table


def claims_table(spark: SparkSession, root: str) -> DeltaTable:
    """The claims table under ``root``."""
    empty = combine_claims(partial_claims(spark.createDataFrame([], SETTLEMENTS)))
    return DeltaTable(spark, root, empty.select(*CLAIM_COLUMNS).schema, combine_claims)


def add_partitions(
    table: DeltaTable, settlements: DataFrame, partitions: list[int], scope: Scope = DEFAULT.scope
) -> list[int]:
    """Add the in-scope lines of the settlement months not added yet, and return those months.

    The month filter is pushed into the scan, so a run reads only the new months and writes only their totals.
    """
    pending = [p for p in table.pending(partitions) if p != scope.excluded_partition]
    if pending:
        lines = in_scope_lines(settlements.where(F.col("partition_month").isin(pending)), scope)
        table.add(partial_claims(lines.withColumn("unit", F.col("partition_month")), "unit"), pending)
    return pending


def arrived_partitions(settlements: DataFrame) -> list[int]:
    """The partition months present, in ascending order; one small distinct scan."""
    rows = settlements.select("partition_month").distinct().collect()
    return sorted(r["partition_month"] for r in rows)


def run_monthly_upsert(
    spark: SparkSession,
    base_dir: str,
    root: str,
    partitions: list[int] | None = None,
    scope: Scope = DEFAULT.scope,
) -> DataFrame:
    """Add the arrived settlement months that the claims table lacks, and return the table.

    A first run adds every month there is, a later one those that arrived
    since, in whatever order; each is a version of its own. A restart skips the months in the log.
    """
    settlements = read_table(spark, base_dir, "settlements")
    table = claims_table(spark, root)
    add_partitions(table, settlements, arrived_partitions(settlements) if partitions is None else partitions, scope)
    return table.read().select(*CLAIM_COLUMNS)

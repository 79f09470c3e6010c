"""Scope filters on settlement lines, claim files and payments.

Each filter is a plain predicate on bare columns, so Catalyst pushes it into
the Parquet scan (row-group skipping on ``partition_month`` and the codes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Scope


def select_partitions(
    settlements: DataFrame,
    excluded: int | None = DEFAULT.scope.excluded_partition,
    only: int | None = None,
) -> DataFrame:
    """Keep one partition (``only``) or drop one (``excluded``)."""
    df = settlements
    if only is not None:
        df = df.where(F.col("partition_month") == only)
    if excluded is not None:
        df = df.where(F.col("partition_month") != excluded)
    return df


def select_book(df: DataFrame, scope: Scope = DEFAULT.scope, snapshot: int | None = None) -> DataFrame:
    """Keep the group-protection book, optionally in one snapshot."""
    cond = (F.col("app_code") == scope.app_code) & (F.col("carrier_code") == scope.carrier_code)
    if snapshot is not None:
        cond = (F.col("partition_month") == snapshot) & cond
    return df.where(cond)


def scope_claims(settlements: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """Keep closed lines that are not delegated; a NULL in either drops the line."""
    return settlements.where(
        (F.col("status") == scope.closed_status) & (F.col("handling_type") != scope.excluded_handling)
    )


def exclude_contracts(
    settlements: DataFrame,
    denied: tuple[str, ...] = DEFAULT.scope.denied_contracts,
    denied_table: DataFrame | None = None,
) -> DataFrame:
    """Drop lines without a contract and lines of denied contracts.

    A short deny list is an ``IN`` predicate pushed to the scan; a long one
    given as a table (column ``contract_id``) is a left anti join, left to
    Spark to broadcast or shuffle by its size.
    """
    cond = F.col("contract_id").isNotNull()
    if denied:
        cond = cond & ~F.col("contract_id").isin(*denied)
    kept = settlements.where(cond)
    if denied_table is not None:
        ids = denied_table.select("contract_id").where(F.col("contract_id").isNotNull()).distinct()
        kept = kept.join(ids, "contract_id", "left_anti").select(*settlements.columns)
    return kept


def in_scope(scope: Scope = DEFAULT.scope) -> Column:
    """Whether a settlement line is one of :func:`in_scope_lines`, to mark lines rather than drop them."""
    return F.coalesce(
        (F.col("partition_month") != scope.excluded_partition)
        & (F.col("status") == scope.closed_status)
        & (F.col("handling_type") != scope.excluded_handling)
        & ~F.col("contract_id").isin(*scope.denied_contracts),
        F.lit(False),
    )


def in_scope_lines(settlements: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """Settlement lines that feed the claims: partition, status, handling and contract filters."""
    return exclude_contracts(
        scope_claims(select_partitions(settlements, scope.excluded_partition), scope),
        scope.denied_contracts,
    )


def scope_funnel(settlements: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """Lines and distinct claim ids left after each cumulative scope filter.

    One pass over the table: each step is a flag, and the counts are
    conditional aggregates, so no filter is evaluated twice and the table is
    read once. Distinct claim ids come from one row per claim id holding its
    deepest step, which keeps them exact; claim ids spread evenly over tasks.
    """
    partition_ok = F.col("partition_month") != scope.excluded_partition
    status_ok = F.col("status") == scope.closed_status
    handling_ok = F.col("handling_type") != scope.excluded_handling
    contract_ok = F.col("contract_id").isNotNull()
    if scope.denied_contracts:
        contract_ok = contract_ok & ~F.col("contract_id").isin(*scope.denied_contracts)
    depth = (
        F.when(~F.coalesce(partition_ok, F.lit(False)), 1)
        .when(~F.coalesce(status_ok, F.lit(False)), 2)
        .when(~F.coalesce(handling_ok, F.lit(False)), 3)
        .when(~F.coalesce(contract_ok, F.lit(False)), 4)
        .otherwise(5)
    )
    steps = [("all", 1), ("partition", 2), ("status", 3), ("handling", 4), ("contract", 5)]
    # One row per claim id: its deepest step and its lines surviving each step.
    per_claim = (
        settlements.select("claim_id", depth.alias("depth"))
        .groupBy("claim_id")
        .agg(
            F.max("depth").alias("depth"),
            *[F.count(F.when(F.col("depth") >= order, 1)).alias(f"l_{order}") for _, order in steps],
        )
    )
    totals = per_claim.agg(
        *[F.sum(f"l_{order}").alias(f"l_{order}") for _, order in steps],
        *[F.count(F.when(F.col("depth") >= order, 1)).alias(f"c_{order}") for _, order in steps],
    )
    stack = ", ".join(f"'{name}', {order}, l_{order}, c_{order}" for name, order in steps)
    return totals.selectExpr(f"stack({len(steps)}, {stack}) AS (step, step_order, line_count, claim_count)").select(
        "step",
        F.col("step_order").cast("int").alias("step_order"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.col("claim_count").cast("bigint").alias("claim_count"),
    )


SELECT_PARTITIONS_SQL = "SELECT * FROM settlements WHERE partition_month <> 202012"

SELECT_BOOK_FILES_SQL = (
    "SELECT * FROM claim_files WHERE partition_month = 202104 AND app_code = 13 AND carrier_code = 14"
)

SELECT_BOOK_PAYMENTS_SQL = "SELECT * FROM payments WHERE app_code = 13 AND carrier_code = 14"

SCOPE_CLAIMS_SQL = "SELECT * FROM settlements WHERE status = 'CLOS' AND handling_type <> 'DEL'"

EXCLUDE_CONTRACTS_SQL = (
    "SELECT * FROM settlements WHERE contract_id IS NOT NULL AND contract_id NOT IN ('10000003', '10000005')"
)

SCOPE_FUNNEL_SQL = """
WITH s AS (
  SELECT claim_id,
    partition_month <> 202012 AS p,
    coalesce(partition_month <> 202012 AND status = 'CLOS', false) AS st,
    coalesce(partition_month <> 202012 AND status = 'CLOS' AND handling_type <> 'DEL', false) AS h,
    coalesce(partition_month <> 202012 AND status = 'CLOS' AND handling_type <> 'DEL'
      AND contract_id IS NOT NULL AND contract_id NOT IN ('10000003', '10000005'), false) AS c
  FROM settlements
)
SELECT 'all' AS step, 1 AS step_order, count(*) AS line_count, count(DISTINCT claim_id) AS claim_count FROM s
UNION ALL SELECT 'partition', 2, count(*), count(DISTINCT claim_id) FROM s WHERE p
UNION ALL SELECT 'status', 3, count(*), count(DISTINCT claim_id) FROM s WHERE st
UNION ALL SELECT 'handling', 4, count(*), count(DISTINCT claim_id) FROM s WHERE h
UNION ALL SELECT 'contract', 5, count(*), count(DISTINCT claim_id) FROM s WHERE c
"""

"""Settlement lines rolled up to one row per claim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Scope
from claimscore.functions.columns import CLAIM_KEY
from claimscore.operators.scope import in_scope_lines

CLAIM_COLUMNS = (
    *CLAIM_KEY,
    "first_period_start",
    "first_period_end",
    "gross_total",
    "paid_days",
    "net_total",
)


def partial_claims(lines: DataFrame, *also: str) -> DataFrame:
    """Roll settlement lines up by the nine claim columns (and the columns ``also``), without any scope filter.

    The totals are sums and the periods minima, so partial results of disjoint
    sets of lines combine exactly with :func:`combine_claims`. Spark combines
    them map-side before the shuffle, and the key includes the claim id, so a
    hot person or contract does not land in one task.
    """
    return lines.groupBy(*also, *CLAIM_KEY).agg(
        F.min("period_start").alias("first_period_start"),
        F.min("period_end").alias("first_period_end"),
        F.sum("gross_amount").alias("gross_total"),
        F.sum(F.datediff("period_end", "period_start").cast("bigint")).alias("paid_days"),
        F.sum("net_amount").alias("net_total"),
    )


def combine_claims(partials: DataFrame) -> DataFrame:
    """Merge partial claim rollups that share a key into one row per claim."""
    return partials.groupBy(*CLAIM_KEY).agg(
        F.min("first_period_start").alias("first_period_start"),
        F.min("first_period_end").alias("first_period_end"),
        F.sum("gross_total").cast("decimal(28,2)").alias("gross_total"),
        F.sum("paid_days").alias("paid_days"),
        F.sum("net_total").cast("decimal(28,2)").alias("net_total"),
    )


def rollup_claims(settlements: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """In-scope settlement lines rolled up to claims.

    A claim is a distinct group of the nine claim columns; NULLs group like
    values. Its first period is the earliest start and the earliest end, its
    totals are the sums of the amounts and of the period lengths in days.
    """
    return partial_claims(in_scope_lines(settlements, scope))


CLAIMS_CTE = """claims AS (
  SELECT claim_id, contract_id, guarantee_code, handling_type, loss_date, last_name, first_name,
    birth_date, risk_code,
    min(period_start) AS first_period_start, min(period_end) AS first_period_end,
    CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gross_total,
    CAST(sum(CAST(period_end - period_start AS BIGINT)) AS BIGINT) AS paid_days,
    CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_total
  FROM settlements
  WHERE partition_month <> 202012 AND status = 'CLOS' AND handling_type <> 'DEL'
    AND contract_id IS NOT NULL AND contract_id NOT IN ('10000003', '10000005')
  GROUP BY ALL
)"""

ROLLUP_CLAIMS_SQL = f"WITH {CLAIMS_CTE} SELECT * FROM claims"


def _month_index(year: Column, month: Column) -> Column:
    return year * 12 + month


def late_settlements(settlements: DataFrame, scope: Scope = DEFAULT.scope, late_months: int = 12) -> DataFrame:
    """Per claim, its lines settled long after their period ended.

    A line is late when its settlement month is more than ``late_months``
    months after the month its period ends. Reported per claim (the nine claim
    columns, in scope as for the rollup): the last period end, the last
    settlement month, the number of late lines, the largest lag in months and
    whether any line is late. Late re-settlement of old claims is a review
    signal, and it is why a settlement month can change claims of past years.
    """
    lines = in_scope_lines(settlements, scope)
    lag = _month_index(F.floor(F.col("partition_month") / 100), F.col("partition_month") % 100) - _month_index(
        F.year("period_end"), F.month("period_end")
    )
    return (
        lines.withColumn("_lag", lag.cast("int"))
        .groupBy(*CLAIM_KEY)
        .agg(
            F.max("period_end").alias("last_period_end"),
            F.max("partition_month").alias("last_settled_month"),
            F.count(F.when(F.col("_lag") > late_months, 1)).alias("late_lines"),
            F.max("_lag").alias("max_lag_months"),
        )
        .withColumn("is_late", F.col("late_lines") > 0)
    )


LATE_SETTLEMENTS_SQL = """
WITH lines AS (
  SELECT *, CAST((partition_month // 100) * 12 + partition_month % 100
                 - (year(period_end) * 12 + month(period_end)) AS INTEGER) AS lag
  FROM settlements
  WHERE partition_month <> 202012 AND status = 'CLOS' AND handling_type <> 'DEL'
    AND contract_id IS NOT NULL AND contract_id NOT IN ('10000003', '10000005')
)
SELECT claim_id, contract_id, guarantee_code, handling_type, loss_date, last_name, first_name, birth_date,
  risk_code, max(period_end) AS last_period_end, max(partition_month) AS last_settled_month,
  count(*) FILTER (WHERE lag > 12) AS late_lines, max(lag) AS max_lag_months,
  count(*) FILTER (WHERE lag > 12) > 0 AS is_late
FROM lines GROUP BY ALL
"""

"""Unbroken absences of each insured person, across claims and contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Scope
from claimscore.functions.columns import PERSON, person_known
from claimscore.operators.scope import in_scope_lines


def absence_spells(settlements: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """Each longest run of days that a person's paid lines cover, whatever their claims and contracts.

    Shows absences that go on under a new claim. The runs are found on one row
    for each first day of a person's periods, so even a placeholder person has no more rows in
    a task than there are days; the lines then join their run by that day.
    """
    paid = in_scope_lines(settlements, scope).where(
        person_known() & (F.col("gross_amount") > 0) & (F.col("period_end") >= F.col("period_start"))
    )
    starts = paid.groupBy(*PERSON, "period_start").agg(F.max("period_end").alias("_end"))
    by_start = Window.partitionBy(*PERSON).orderBy("period_start")
    covered_until = F.max("_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = covered_until.isNull() | (F.col("period_start") > F.date_add(covered_until, 1))
    spells = starts.withColumn("_opens", F.when(opens, F.col("period_start"))).select(
        *PERSON, "period_start", F.max("_opens").over(by_start).alias("first_day")
    )
    lines = paid.join(spells, [*PERSON, "period_start"])
    return (
        lines.groupBy(*PERSON, "first_day")
        .agg(
            F.max("period_end").alias("last_day"),
            F.count_distinct("claim_id").alias("claim_count"),
            F.count_distinct("contract_id").alias("contract_count"),
            F.sum("gross_amount").cast("decimal(28,2)").alias("gross_total"),
        )
        .select(
            *PERSON,
            "first_day",
            "last_day",
            (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("spell_days"),
            "claim_count",
            "contract_count",
            "gross_total",
        )
    )


ABSENCE_SPELLS_SQL = """
WITH paid AS (
  SELECT * FROM settlements
  WHERE partition_month <> 202012 AND status = 'CLOS' AND handling_type <> 'DEL'
    AND contract_id IS NOT NULL AND contract_id NOT IN ('10000003', '10000005')
    AND last_name IS NOT NULL AND first_name IS NOT NULL AND birth_date IS NOT NULL
    AND gross_amount > 0 AND period_end >= period_start
), days AS (
  SELECT DISTINCT last_name, first_name, birth_date, CAST(unnest(generate_series(period_start, period_end, INTERVAL 1 DAY)) AS DATE) AS day
  FROM paid
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY last_name, first_name, birth_date ORDER BY day) AS INTEGER) AS run FROM days
), spells AS (
  SELECT last_name, first_name, birth_date, min(day) AS first_day, max(day) AS last_day, count(*) AS spell_days
  FROM runs GROUP BY last_name, first_name, birth_date, run
)
SELECT s.*, count(DISTINCT p.claim_id) AS claim_count, count(DISTINCT p.contract_id) AS contract_count,
  CAST(sum(p.gross_amount) AS DECIMAL(28,2)) AS gross_total
FROM spells s JOIN paid p ON p.last_name = s.last_name AND p.first_name = s.first_name AND p.birth_date = s.birth_date
  AND p.period_start BETWEEN s.first_day AND s.last_day
GROUP BY ALL
"""

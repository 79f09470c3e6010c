"""How many scored rows each rule would flag at every possible threshold, to choose the thresholds by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscore.functions.columns import PERSON, person_known
from claimscore.operators.enrich import ENRICHED_CTE, HEADCOUNT_CTE, TIMELINED_PREFIX
from claimscore.operators.rules import join_person_rules


def recurrence_tolerances(claims: DataFrame) -> DataFrame:
    """Per known person and loss date, the smallest tolerance that makes an earlier claim a yearly recurrence.

    Whether a gap matches depends on its place in a year of 365 days, so of all
    earlier dates at the same place only the first is needed: a person has at most
    365 of them, however many claims there are, and no two claims are paired.
    """
    day = F.unix_date("loss_date")
    dates = claims.where(person_known() & F.col("loss_date").isNotNull()).select(*PERSON, "loss_date").distinct()
    firsts = (
        dates.groupBy(*PERSON, F.pmod(day, F.lit(365)).alias("place"))
        .agg(F.min(day).alias("first"))
        .groupBy(*PERSON)
        .agg(F.collect_list(F.struct("place", "first")).alias("_firsts"))
    )
    # Recurrences lie 366 or more days back and are centred on 365 k + 2 days.
    earlier = F.filter("_firsts", lambda x: x["first"] <= day - 366)
    off = F.transform(earlier, lambda x: F.pmod(day - 2 - x["place"], F.lit(365)))
    nearest = F.array_min(F.transform(off, lambda d: F.least(d, 365 - d)))
    return dates.join(firsts, list(PERSON)).select(*PERSON, "loss_date", nearest.alias("tolerance"))


def rule_threshold_curve(rows: DataFrame, claims: DataFrame) -> DataFrame:
    """Per rule and threshold, the scored rows flagged at that threshold and their share of all rows.

    The threshold of a row is the smallest that flags it: a day more than the
    days since the contract's start or amendment, one member more than the
    headcount, or the smallest tolerance of a yearly recurrence. A row without one is never flagged.
    """
    def days_since(date: str) -> Column:
        days = F.datediff("loss_date", date)
        return F.when(days >= 0, days + 1)

    per_rule = {
        "inception": days_since("effective_date"),
        "amendment": days_since("amended_date"),
        "small_group": F.col("headcount") + 1,
        "recurrence": F.col("_r_tolerance"),
    }
    named = [F.struct(F.lit(rule).alias("rule"), t.cast("long").alias("threshold")) for rule, t in per_rule.items()]
    counts = (
        join_person_rules(rows, recurrence_tolerances(claims))
        .select(F.inline(F.array(*named)))
        .groupBy("rule", "threshold")
        .agg(F.count("*").alias("n"))
    )
    by_rule = Window.partitionBy("rule")
    flagged = F.sum("n").over(by_rule.orderBy(F.col("threshold").asc_nulls_last()))
    return (
        counts.select("rule", "threshold", flagged.alias("flagged_rows"), F.sum("n").over(by_rule).alias("_rows"))
        .where("threshold IS NOT NULL")
        .select("rule", "threshold", "flagged_rows", (F.col("flagged_rows") / F.col("_rows")).alias("flagged_share"))
    )


RULE_THRESHOLD_CURVE_SQL = f"""
WITH {TIMELINED_PREFIX}, {HEADCOUNT_CTE}, {ENRICHED_CTE}, needed AS (
  SELECT 'inception' AS rule, loss_date - effective_date + 1 AS threshold FROM enriched WHERE loss_date >= effective_date
  UNION ALL SELECT 'amendment', loss_date - amended_date + 1 FROM enriched WHERE loss_date >= amended_date
  UNION ALL SELECT 'small_group', headcount + 1 FROM enriched
  UNION ALL SELECT 'recurrence', (
    SELECT min(t) FROM claims h, range(0, 183) AS tolerances(t)
    WHERE h.last_name = c.last_name AND h.first_name = c.first_name AND h.birth_date = c.birth_date
      AND c.loss_date - h.loss_date >= 366 AND (c.loss_date - h.loss_date - 2 + t) % 365 <= 2 * t
  ) FROM enriched c
), counted AS (
  SELECT rule, CAST(threshold AS BIGINT) AS threshold, count(*) AS n FROM needed WHERE threshold IS NOT NULL GROUP BY ALL
), summed AS (
  SELECT rule, threshold, CAST(sum(n) OVER (PARTITION BY rule ORDER BY threshold) AS BIGINT) AS flagged_rows FROM counted
)
SELECT *, flagged_rows / (SELECT count(*) FROM enriched) AS flagged_share FROM summed
"""

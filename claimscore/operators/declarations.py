"""Scores of claims as they are declared, from what the same member declared until then.

Settlements arrive months after a claim is declared, and only for claims that
are closed in the end. Declarations cover every claim from its first day, so
these scores can be had before anything is paid. A claim never counts what is
declared after it, so its score stays as it was on its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Thresholds
from claimscore.functions.columns import is_yearly_recurrence
from claimscore.operators.rules import bucketed, recurrence_probes, score_column


def first_declarations(declarations: DataFrame) -> DataFrame:
    """The first declaration of each claim: the earliest, one without a date last, then the smallest id."""
    columns = [c for c in declarations.columns if c != "claim_id"]
    order = F.struct(F.col("declared_date").isNull(), "declared_date", "declaration_id")
    first = declarations.groupBy("claim_id").agg(F.min_by(F.struct(*columns), order).alias("_first"))
    return first.select("claim_id", "_first.*")


def declared_so_far(claims: DataFrame) -> DataFrame:
    """Per member and declaration date: contracts declared so far, and claims declared so far in that month.

    Claims and newly seen contracts are counted per date first, so that a member's
    running totals go over dates, however many claims the member has.
    """
    dated = claims.where("member_id IS NOT NULL AND declared_date IS NOT NULL")
    contracts = dated.where("contract_id IS NOT NULL").groupBy("member_id", "contract_id")
    new = contracts.agg(F.min("declared_date").alias("declared_date"))
    daily = (
        dated.select("member_id", "declared_date", F.lit(1).alias("claims"), F.lit(0).alias("contracts"))
        .unionByName(new.select("member_id", "declared_date", F.lit(0).alias("claims"), F.lit(1).alias("contracts")))
        .groupBy("member_id", "declared_date")
        .agg(F.sum("claims").alias("claims"), F.sum("contracts").alias("contracts"))
        .repartition("member_id")
    )
    by_member = Window.partitionBy("member_id").orderBy("declared_date")
    by_month = Window.partitionBy("member_id", F.trunc("declared_date", "month")).orderBy("declared_date")
    return daily.select(
        "member_id",
        "declared_date",
        F.sum("contracts").over(by_member).cast("int").alias("contract_count"),
        F.sum("claims").over(by_month).alias("month_count"),
    )


def declared_recurrences(claims: DataFrame, tolerance: int) -> DataFrame:
    """Per member, loss date and declaration date: the claims declared so far whose loss is about whole years earlier."""
    keys = ("member_id", "declared_date")
    dated = claims.where("member_id IS NOT NULL AND declared_date IS NOT NULL AND loss_date IS NOT NULL")
    dates = dated.groupBy(*keys, "loss_date").agg(F.count("*").alias("claims"))
    first = dated.groupBy("member_id").agg(F.unix_date(F.min("loss_date")).alias("first_day"))
    probes = recurrence_probes(dates.join(first, "member_id"), tolerance, keys)
    earlier = bucketed(dates.select("member_id", "claims", *[F.col(c).alias(f"_{c}") for c in ("loss_date", "declared_date")]),
                       tolerance, "_loss_date")
    matches = probes.join(earlier, ["member_id", "_bucket"]).where(
        (F.col("_declared_date") <= F.col("declared_date"))
        & is_yearly_recurrence(F.datediff("loss_date", "_loss_date"), tolerance)
    )
    return matches.groupBy(*keys, "loss_date").agg(F.sum("claims").alias("recurrence_count"))


def score_declarations(declarations: DataFrame, thresholds: Thresholds = DEFAULT.thresholds) -> DataFrame:
    """Every declared claim with the score it had on the day of its first declaration.

    The score is the member's contracts so far plus the claim's yearly
    recurrences; NULL without a member. A claim without a declaration date has
    no history and counts its own contract alone.
    """
    claims = first_declarations(declarations)
    own = F.when(F.col("member_id").isNotNull(), F.col("contract_id").isNotNull().cast("int"))
    scored = (
        claims.join(declared_so_far(claims), ["member_id", "declared_date"], "left")
        .join(declared_recurrences(claims, thresholds.recurrence_tolerance), ["member_id", "declared_date", "loss_date"], "left")
        .withColumns(
            {
                "contract_count": F.coalesce("contract_count", own),
                "recurrence_count": F.coalesce("recurrence_count", F.lit(0)).cast("int"),
                "month_count": F.coalesce("month_count", F.lit(0)).cast("long"),
            }
        )
    )
    return scored.select(
        "claim_id", "declaration_id", "contract_id", "member_id", "loss_date", "declared_date",
        "contract_count", "recurrence_count", "month_count",
        (F.col("month_count") > thresholds.burst_limit).alias("is_burst"),
        score_column().alias("score"),
    )


SCORE_DECLARATIONS_SQL = """
WITH firsts AS (
  SELECT * FROM declarations
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY declared_date NULLS LAST, declaration_id) = 1
), pairs AS (
  SELECT c.claim_id, h.claim_id AS other_id, h.contract_id, h.declared_date, c.declared_date AS own_date,
    c.loss_date - h.loss_date AS gap
  FROM firsts c JOIN firsts h ON h.member_id = c.member_id AND (h.declared_date <= c.declared_date OR h.claim_id = c.claim_id)
), counted AS (
  SELECT claim_id, count(DISTINCT contract_id) AS contracts,
    count(*) FILTER (WHERE other_id <> claim_id AND gap >= 366 AND (gap - 2 + 30) % 365 <= 60) AS recurrences,
    count(*) FILTER (WHERE date_trunc('month', declared_date) = date_trunc('month', own_date)) AS in_month
  FROM pairs GROUP BY claim_id
)
SELECT f.claim_id, declaration_id, contract_id, member_id, loss_date, declared_date,
  CAST(contracts AS INTEGER) AS contract_count, CAST(coalesce(recurrences, 0) AS INTEGER) AS recurrence_count,
  coalesce(in_month, 0) AS month_count, coalesce(in_month, 0) > 3 AS is_burst,
  CAST(contracts + recurrences AS INTEGER) AS score
FROM firsts f LEFT JOIN counted c ON c.claim_id = f.claim_id
"""

"""Summary reports over the claims, the scores and the enrichment.

Every report is one grouped aggregate whose partial results combine map-side,
so a hot group (the large employer contract, the placeholder person) is
reduced in every task before the shuffle. Distinct counts are exact: Spark
plans them as a second grouping keyed by the counted value, which spreads
evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscore.config import DEFAULT
from claimscore.functions.columns import CLAIM_KEY, PERSON, person_known
from claimscore.operators.claims import CLAIMS_CTE
from claimscore.operators.enrich import (
    EMPLOYER_CTE,
    ENRICHED_CTE,
    FILES_CONTRACTS_CTE,
    GUARANTEED_CTE,
    HEADCOUNT_CTE,
    TIMELINED_PREFIX,
    select_book_files,
    select_book_payments,
)
from claimscore.operators.rules import FRAUD_SCORE_SQL


def activity_claims_summary(employer_rows: DataFrame) -> DataFrame:
    """Distinct claims and rows per employer activity code."""
    return employer_rows.groupBy("activity_code").agg(
        F.count_distinct("claim_id").alias("claim_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def approx_persons_per_contract(claims: DataFrame) -> DataFrame:
    """Distinct insured persons with claims per contract.

    Counted exactly: a per-group sketch costs kilobytes for every contract,
    while most contracts have a handful of persons; the exact distinct count
    is a two-step aggregate that is cheaper and spreads a large contract over
    tasks by person.
    """
    return claims.groupBy("contract_id").agg(
        F.count_distinct(*PERSON).cast("bigint").alias("approx_persons")
    )


def paid_days_quantiles(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of paid days per guarantee code.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with a
    rank error of at most 1/accuracy of the group size.
    """
    pct = F.percentile_approx("paid_days", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        claims.where(F.col("paid_days").isNotNull())
        .groupBy("guarantee_code")
        .agg(F.count(F.lit(1)).alias("claim_count"), pct.alias("_q"))
        .select(
            "guarantee_code",
            "claim_count",
            *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


def orphan_claim_files(book_files: DataFrame, settlements: DataFrame) -> DataFrame:
    """Distinct book claim files whose claim id has no settlement line at all.

    The settlement side is reduced to distinct claim ids map-side before the
    anti join.
    """
    known = settlements.select("claim_id").distinct()
    return (
        book_files.select("file_id", "claim_id", "contract_id")
        .distinct()
        .join(known, "claim_id", "left_anti")
        .select("file_id", "claim_id", "contract_id")
    )


def claim_id_length_profile(claim_files: DataFrame, snapshot: int = DEFAULT.scope.snapshot) -> DataFrame:
    """Rows and distinct claim ids per claim id length in the snapshot."""
    return (
        claim_files.where(F.col("partition_month") == snapshot)
        .groupBy(F.length("claim_id").alias("id_length"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("claim_id").alias("distinct_ids"))
    )


def payment_totals_per_claim(claim_files: DataFrame, contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct payments and their total per (contract, claim, loss date, payment loss date).

    Files are reduced to their distinct join and key columns and payments to
    distinct rows before the join, so each (group, payment) pair occurs once
    and no post-join deduplication is needed.
    """
    files = (
        select_book_files(claim_files)
        .join(contracts.select("contract_id", "partition_month"), ["contract_id", "partition_month"], "left_semi")
        .select("file_id", "contract_id", "app_code", "carrier_code", "claim_id", "loss_date")
        .distinct()
    )
    paid = select_book_payments(payments).distinct()
    joined = files.join(paid, ["file_id", "contract_id", "app_code", "carrier_code"], "inner")
    return joined.groupBy("contract_id", "claim_id", "loss_date", "payment_loss_date").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_amount").cast("decimal(28,2)").alias("total_paid"),
    )


def rule_firing_summary(scored: DataFrame) -> DataFrame:
    """How many scored rows each rule flags."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("recurrence_count") > 0, 1)).alias("recurrence_rows"),
        F.count(F.when(F.col("contract_count") > 1, 1)).alias("multi_contract_rows"),
        F.count(F.when(F.col("inception_points") == 1, 1)).alias("inception_rows"),
        F.count(F.when(F.col("amendment_points") == 1, 1)).alias("amendment_rows"),
        F.count(F.when(F.col("small_group_points") == 1, 1)).alias("small_group_rows"),
        F.count(F.when(F.col("score").isNull(), 1)).alias("null_score_rows"),
    )


def score_distribution(scored: DataFrame) -> DataFrame:
    """Claims per score value and their share of all claims.

    The distribution has one row per score value, so the total is a window
    over that handful of rows.
    """
    per_score = scored.groupBy("score").agg(F.count(F.lit(1)).alias("claim_count"))
    total = F.sum("claim_count").over(Window.partitionBy())
    return per_score.select("score", "claim_count", (F.col("claim_count") / total).alias("share"))


def top_scored_claims(scored: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-scoring claims, ties broken by the claim columns.

    The sort and limit plan as a per-partition top-k merged once, so only
    ``k`` rows per task leave the executors.
    """
    order = [F.col("score").desc()] + [F.col(c).asc_nulls_first() for c in CLAIM_KEY]
    top = scored.where(F.col("score").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *CLAIM_KEY, "recurrence_count", "contract_count", "score")


def contract_claim_summary(claims: DataFrame, headcount: DataFrame) -> DataFrame:
    """Claims, persons, amounts and headcount per contract."""
    per_contract = claims.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_distinct(*PERSON).cast("bigint").alias("person_count"),
        F.sum("gross_total").cast("decimal(38,2)").alias("gross_total"),
        F.sum("net_total").cast("decimal(38,2)").alias("net_total"),
        F.sum("paid_days").alias("paid_days"),
    )
    return per_contract.join(headcount, "contract_id", "left").select(
        "contract_id", "claim_count", "person_count", "gross_total", "net_total", "paid_days", "headcount"
    )


def person_risk_profile(scored: DataFrame) -> DataFrame:
    """Per known person: claims, contracts, recurrences, top score and loss date range."""
    return (
        scored.where(person_known())
        .groupBy(*PERSON)
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.max("contract_count").cast("int").alias("contract_count"),
            F.sum("recurrence_count").cast("bigint").alias("recurrence_total"),
            F.max("score").cast("int").alias("max_score"),
            F.min("loss_date").alias("first_loss_date"),
            F.max("loss_date").alias("last_loss_date"),
        )
    )


def monthly_claims_by_event(guaranteed: DataFrame) -> DataFrame:
    """Claims, amounts and paid days per loss month and event kind."""
    return guaranteed.groupBy(F.trunc("loss_date", "month").alias("loss_month"), "event_kind").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("gross_total").cast("decimal(38,2)").alias("gross_total"),
        F.sum("net_total").cast("decimal(38,2)").alias("net_total"),
        F.sum("paid_days").alias("paid_days"),
    )


# Reference SQL ---------------------------------------------------------------------------------


ACTIVITY_CLAIMS_SUMMARY_SQL = f"""
WITH {TIMELINED_PREFIX}, {EMPLOYER_CTE}
SELECT activity_code, count(DISTINCT claim_id) AS claim_count, count(*) AS row_count
FROM employer GROUP BY activity_code
"""

APPROX_PERSONS_PER_CONTRACT_SQL = f"""
WITH {CLAIMS_CTE}
SELECT contract_id, CAST(count(DISTINCT CASE WHEN last_name IS NOT NULL AND first_name IS NOT NULL
    AND birth_date IS NOT NULL THEN (last_name, first_name, birth_date) END) AS BIGINT) AS approx_persons
FROM claims GROUP BY contract_id
"""

ORPHAN_CLAIM_FILES_SQL = """
SELECT DISTINCT file_id, claim_id, contract_id FROM claim_files f
WHERE partition_month = 202104 AND app_code = 13 AND carrier_code = 14
  AND NOT EXISTS (SELECT 1 FROM settlements s WHERE s.claim_id = f.claim_id)
"""

CLAIM_ID_LENGTH_PROFILE_SQL = """
SELECT CAST(length(claim_id) AS INTEGER) AS id_length, count(*) AS row_count, count(DISTINCT claim_id) AS distinct_ids
FROM claim_files WHERE partition_month = 202104 GROUP BY length(claim_id)
"""

PAYMENT_TOTALS_PER_CLAIM_SQL = f"""
WITH {FILES_CONTRACTS_CTE}, joined AS (
  SELECT DISTINCT fc.contract_id, fc.claim_id, fc.loss_date, p.payment_loss_date,
    p.payment_id, p.file_id, p.app_code, p.carrier_code, p.payment_date, p.payment_amount
  FROM files_contracts fc JOIN (SELECT * FROM payments WHERE app_code = 13 AND carrier_code = 14) p
    ON fc.file_id = p.file_id AND fc.contract_id = p.contract_id
   AND fc.app_code = p.app_code AND fc.carrier_code = p.carrier_code
)
SELECT contract_id, claim_id, loss_date, payment_loss_date, count(*) AS payment_count,
  CAST(sum(payment_amount) AS DECIMAL(28,2)) AS total_paid
FROM joined GROUP BY contract_id, claim_id, loss_date, payment_loss_date
"""


def _fraud_sql(select: str) -> str:
    """A statement over the fraud scores, given as the CTE ``fraud``."""
    return f"WITH fraud AS ({FRAUD_SCORE_SQL})\n{select}"


SCORE_DISTRIBUTION_SQL = _fraud_sql(
    "SELECT score, count(*) AS claim_count, count(*) / sum(count(*)) OVER () AS share FROM fraud GROUP BY score"
)

TOP_SCORED_CLAIMS_SQL = _fraud_sql(
    """SELECT CAST(row_number() OVER (ORDER BY score DESC, claim_id NULLS FIRST, contract_id NULLS FIRST,
    guarantee_code NULLS FIRST, handling_type NULLS FIRST, loss_date NULLS FIRST, last_name NULLS FIRST,
    first_name NULLS FIRST, birth_date NULLS FIRST, risk_code NULLS FIRST) AS INTEGER) AS rank,
  claim_id, contract_id, guarantee_code, handling_type, loss_date, last_name, first_name, birth_date, risk_code,
  recurrence_count, contract_count, score
FROM fraud WHERE score IS NOT NULL
ORDER BY rank LIMIT 100"""
)

PERSON_RISK_PROFILE_SQL = _fraud_sql(
    """SELECT last_name, first_name, birth_date, count(*) AS claim_count,
  CAST(max(contract_count) AS INTEGER) AS contract_count, CAST(sum(recurrence_count) AS BIGINT) AS recurrence_total,
  CAST(max(score) AS INTEGER) AS max_score, min(loss_date) AS first_loss_date, max(loss_date) AS last_loss_date
FROM fraud WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND birth_date IS NOT NULL
GROUP BY last_name, first_name, birth_date"""
)


CONTRACT_CLAIM_SUMMARY_SQL = f"""
WITH {CLAIMS_CTE}, {HEADCOUNT_CTE}, per_contract AS (
  SELECT contract_id, count(*) AS claim_count,
    CAST(count(DISTINCT CASE WHEN last_name IS NOT NULL AND first_name IS NOT NULL AND birth_date IS NOT NULL
      THEN (last_name, first_name, birth_date) END) AS BIGINT) AS person_count,
    CAST(sum(gross_total) AS DECIMAL(38,2)) AS gross_total, CAST(sum(net_total) AS DECIMAL(38,2)) AS net_total,
    CAST(sum(paid_days) AS BIGINT) AS paid_days
  FROM claims GROUP BY contract_id
)
SELECT p.*, h.headcount FROM per_contract p LEFT JOIN headcount h ON p.contract_id = h.contract_id
"""

MONTHLY_CLAIMS_BY_EVENT_SQL = f"""
WITH {CLAIMS_CTE}, {GUARANTEED_CTE}
SELECT CAST(date_trunc('month', loss_date) AS DATE) AS loss_month, event_kind, count(*) AS claim_count,
  CAST(sum(gross_total) AS DECIMAL(38,2)) AS gross_total, CAST(sum(net_total) AS DECIMAL(38,2)) AS net_total,
  CAST(sum(paid_days) AS BIGINT) AS paid_days
FROM guaranteed GROUP BY ALL
"""

CHECK_ROW_COUNT_SQL = f"""
WITH {TIMELINED_PREFIX}, {HEADCOUNT_CTE}, {ENRICHED_CTE},
before AS (SELECT count(*) AS n FROM claims), stages AS (
  SELECT 'guarantee' AS stage, 0 AS o, count(*) AS n FROM guaranteed
  UNION ALL SELECT 'timeline', 1, count(*) FROM timelined
  UNION ALL SELECT 'headcount', 2, count(*) FROM enriched
  UNION ALL SELECT 'scoring', 3, count(*) FROM enriched
)
SELECT s.stage, b.n AS rows_before, s.n AS rows_after, b.n = s.n AS passed
FROM stages s, before b ORDER BY s.o
"""

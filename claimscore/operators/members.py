"""Claims seen by the insured member who declared them, instead of by name and birth date.

A member id stays the same however a name is spelled, so it tells homonyms and
the people behind a placeholder name apart and joins the spellings of one
person. A claim's member comes from its declarations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Thresholds
from claimscore.functions.columns import CLAIM_KEY, PERSON
from claimscore.operators.claims import CLAIMS_CTE
from claimscore.operators.enrich import HEADCOUNT_CTE, contract_headcount, with_headcount
from claimscore.operators.rules import FRAUD_SCORE_SQL, fraud_score, person_rules, score_column, with_rules


def claim_members(declarations: DataFrame) -> DataFrame:
    """The member of each claim whose declarations name exactly one."""
    named = declarations.where("claim_id IS NOT NULL").groupBy("claim_id")
    members = named.agg(F.min("member_id").alias("member_id"), F.max("member_id").alias("_other"))
    return members.where("member_id = _other").drop("_other")


def member_score_comparison(
    claims: DataFrame, declarations: DataFrame, thresholds: Thresholds = DEFAULT.thresholds
) -> DataFrame:
    """Each claim's score by name and birth date beside its score by member.

    A difference shows a score that rests on homonyms, a placeholder name or a
    spelling. For the second score the member id takes the place of the person's
    columns, so both follow the same rules.
    """
    names = {c: f"_{c}" for c in PERSON}
    scored = fraud_score(claims, thresholds).withColumnsRenamed(names)
    scored = scored.withColumnsRenamed({c: f"_{c}" for c in ("contract_count", "recurrence_count", "score")})

    def by_member(rows: DataFrame) -> DataFrame:
        known = F.col("member_id").isNotNull()
        return rows.join(claim_members(declarations), "claim_id", "left").withColumns(
            {
                "last_name": F.col("member_id"),
                "first_name": F.when(known, F.lit("")),
                "birth_date": F.when(known, F.lit("1900-01-01").cast("date")),
            }
        )

    rules = person_rules(by_member(claims.drop(*PERSON)), thresholds, calendar=False, lists=False, recurrence="count")
    rows = with_rules(by_member(scored), rules, ["recurrence_count", "contract_count"], thresholds)
    return rows.select(
        *[F.col(names.get(c, c)).alias(c) for c in CLAIM_KEY],
        "member_id",
        *[F.col(f"_{c}").alias(c) for c in ("contract_count", "recurrence_count", "score")],
        F.col("contract_count").alias("member_contract_count"),
        F.col("recurrence_count").alias("member_recurrence_count"),
        score_column().alias("member_score"),
    )


def claims_outside_membership(claims: DataFrame, declarations: DataFrame, memberships: DataFrame) -> DataFrame:
    """Claims under a contract in which their declared member is not enrolled, with the contracts that do enrol the member.

    A claim declared for several members is judged for each of them. A contract
    without a headcount has no member list to judge by.
    """
    declared = declarations.select("claim_id", "member_id").where("member_id IS NOT NULL").distinct()
    enrolled = memberships.select("contract_id", "member_id").where("member_id IS NOT NULL")
    outside = claims.join(declared, "claim_id").join(enrolled, ["contract_id", "member_id"], "left_anti")
    elsewhere = enrolled.groupBy("member_id").agg(F.sort_array(F.collect_set("contract_id")).alias("enrolled_contracts"))
    return with_headcount(outside, contract_headcount(memberships)).join(elsewhere, "member_id", "left").select(
        *CLAIM_KEY,
        "member_id",
        "gross_total",
        "net_total",
        "paid_days",
        "headcount",
        F.coalesce("enrolled_contracts", F.array().cast("array<string>")).alias("enrolled_contracts"),
    )


_MEMBER_CTE = """members AS (
  SELECT claim_id, min(member_id) AS member_id FROM declarations GROUP BY claim_id HAVING count(DISTINCT member_id) = 1
)"""

MEMBER_SCORE_COMPARISON_SQL = f"""
WITH by_name AS ({FRAUD_SCORE_SQL}), {CLAIMS_CTE}, {_MEMBER_CTE}, owned AS (
  SELECT c.*, m.member_id FROM claims c LEFT JOIN members m ON c.claim_id = m.claim_id
), hist AS (
  SELECT DISTINCT member_id, claim_id, loss_date, guarantee_code FROM owned WHERE member_id IS NOT NULL AND loss_date IS NOT NULL
), counted AS (
  SELECT o.*, CASE WHEN member_id IS NOT NULL THEN
      CAST((SELECT count(DISTINCT h.contract_id) FROM owned h WHERE h.member_id = o.member_id) AS INTEGER) END AS contracts,
    CAST((SELECT count(*) FROM hist h WHERE h.member_id = o.member_id AND o.loss_date - h.loss_date >= 366
      AND (o.loss_date - h.loss_date - 2 + 30) % 365 <= 60) AS INTEGER) AS recurrences
  FROM owned o
)
SELECT {", ".join(f"c.{k}" for k in CLAIM_KEY)}, c.member_id, n.contract_count, n.recurrence_count, n.score,
  c.contracts AS member_contract_count, c.recurrences AS member_recurrence_count,
  CAST(c.contracts + c.recurrences AS INTEGER) AS member_score
FROM counted c JOIN by_name n ON {" AND ".join(f"c.{k} IS NOT DISTINCT FROM n.{k}" for k in CLAIM_KEY)}
"""

CLAIMS_OUTSIDE_MEMBERSHIP_SQL = f"""
WITH {CLAIMS_CTE}, {HEADCOUNT_CTE}, declared AS (
  SELECT DISTINCT claim_id, member_id FROM declarations WHERE member_id IS NOT NULL
)
SELECT {", ".join(f"c.{k}" for k in CLAIM_KEY)}, d.member_id, c.gross_total, c.net_total, c.paid_days, h.headcount,
  coalesce((SELECT list_sort(list(DISTINCT m.contract_id)) FROM memberships m WHERE m.member_id = d.member_id), [])
    AS enrolled_contracts
FROM claims c JOIN declared d ON c.claim_id = d.claim_id LEFT JOIN headcount h ON h.contract_id = c.contract_id
WHERE NOT EXISTS (SELECT 1 FROM memberships m WHERE m.member_id = d.member_id AND m.contract_id = c.contract_id)
"""

"""Per-person views of the claims.

A person is (last_name, first_name, birth_date), compared exactly. These
functions group the claims by person; the rules in :mod:`claimscore.operators.rules`
build on the compact per-person-and-date table :func:`person_dates`, whose size
per person is bounded by the number of distinct loss dates, however many
claims a placeholder identity collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscore.functions.columns import PERSON, person_known
from claimscore.operators.claims import CLAIMS_CTE


def person_claims(claims: DataFrame) -> DataFrame:
    """Each person's distinct (claim, loss date, guarantee), sorted by date, claim, guarantee."""
    ordered = F.struct("loss_date", "claim_id", "guarantee_code")
    return (
        claims.groupBy(*PERSON)
        .agg(F.sort_array(F.collect_set(ordered)).alias("_sorted"))
        .select(
            *PERSON,
            F.transform(
                "_sorted",
                lambda x: F.struct(
                    x["claim_id"].alias("claim_id"),
                    x["loss_date"].alias("loss_date"),
                    x["guarantee_code"].alias("guarantee_code"),
                ),
            ).alias("claims"),
            F.size("_sorted").alias("claim_count"),
        )
    )


def person_contract_history(claims: DataFrame) -> DataFrame:
    """Each person's distinct (claim, loss date, guarantee, contract), sorted on those fields."""
    item = F.struct("claim_id", "loss_date", "guarantee_code", "contract_id")
    return claims.groupBy(*PERSON).agg(F.sort_array(F.collect_set(item)).alias("history"))


def person_contracts(claims: DataFrame) -> DataFrame:
    """Each person's sorted distinct contracts and their number."""
    return (
        claims.groupBy(*PERSON)
        .agg(F.sort_array(F.collect_set("contract_id")).alias("contracts"))
        .select(*PERSON, "contracts", F.size("contracts").alias("contract_count"))
    )


def person_dates(claims: DataFrame) -> DataFrame:
    """One row per known person and loss date (a NULL date included).

    ``n_rows`` counts claims rows and ``n_triples`` distinct (claim, guarantee)
    pairs at that date. Both groupings combine map-side, and the first one is
    keyed by claim id, so a hot person is spread over tasks until it is
    reduced to one row per date.
    """
    known = claims.where(person_known())
    triples = known.groupBy(*PERSON, "loss_date", "claim_id", "guarantee_code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return triples.groupBy(*PERSON, "loss_date").agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.sum("rows").alias("n_rows"),
    )


def dated_triples(claims: DataFrame) -> DataFrame:
    """Distinct (person, claim, loss date, guarantee) with a known person and date."""
    return (
        claims.where(person_known() & F.col("loss_date").isNotNull())
        .select(*PERSON, "claim_id", "loss_date", "guarantee_code")
        .distinct()
    )


def person_contract_firsts(claims: DataFrame) -> DataFrame:
    """One row per known person and contract with its earliest dated claim.

    ``first`` is the smallest (loss date, claim, guarantee) of the contract's
    claims with a loss date, a NULL guarantee first; NULL when none is dated.
    """
    return (
        claims.where(person_known())
        .groupBy(*PERSON, "contract_id")
        .agg(
            F.min(
                F.when(
                    F.col("loss_date").isNotNull(),
                    F.struct("loss_date", "claim_id", "guarantee_code"),
                )
            ).alias("first")
        )
    )


KNOWN_PERSON_SQL = "last_name IS NOT NULL AND first_name IS NOT NULL AND birth_date IS NOT NULL"

PERSON_CLAIMS_SQL = f"""
WITH {CLAIMS_CTE}, items AS (
  SELECT DISTINCT last_name, first_name, birth_date, claim_id, loss_date, guarantee_code FROM claims
)
SELECT last_name, first_name, birth_date,
  list({{'claim_id': claim_id, 'loss_date': loss_date, 'guarantee_code': guarantee_code}}
       ORDER BY loss_date NULLS FIRST, claim_id NULLS FIRST, guarantee_code NULLS FIRST) AS claims,
  CAST(count(*) AS INTEGER) AS claim_count
FROM items GROUP BY last_name, first_name, birth_date
"""

PERSON_CONTRACT_HISTORY_SQL = f"""
WITH {CLAIMS_CTE}, items AS (
  SELECT DISTINCT last_name, first_name, birth_date, claim_id, loss_date, guarantee_code, contract_id FROM claims
)
SELECT last_name, first_name, birth_date,
  list({{'claim_id': claim_id, 'loss_date': loss_date, 'guarantee_code': guarantee_code, 'contract_id': contract_id}}
       ORDER BY claim_id NULLS FIRST, loss_date NULLS FIRST, guarantee_code NULLS FIRST, contract_id NULLS FIRST)
    AS history
FROM items GROUP BY last_name, first_name, birth_date
"""

PERSON_CONTRACTS_SQL = f"""
WITH {CLAIMS_CTE}
SELECT last_name, first_name, birth_date,
  coalesce(list_sort(list(DISTINCT contract_id) FILTER (WHERE contract_id IS NOT NULL)), []) AS contracts,
  CAST(count(DISTINCT contract_id) AS INTEGER) AS contract_count
FROM claims GROUP BY last_name, first_name, birth_date
"""

"""Enrichment of claims with guarantee, contract, payment, membership and employer data.

Join strategy. The guarantee and company tables are small code lists; each is
broadcast once a row count proves it small (see
:func:`claimscore.operators.lookup.broadcast_if_small`). Every other
dimension grows with the data, so no broadcast is forced: Spark broadcasts
it when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
and AQE re-plans at run time from the real size; otherwise it is a sort-merge join, where AQE splits skewed
partitions of the claims side (the large employer contract). Dimensions are
aggregated or deduplicated before they are joined, so a join never fans out
and then collapses again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Scope
from claimscore.functions.columns import CLAIM_KEY, event_kind
from claimscore.operators.claims import CLAIMS_CTE
from claimscore.operators.lookup import broadcast_if_small
from claimscore.operators.scope import select_book

FILE_COLUMNS = ("file_id", "claim_id", "contract_id", "loss_date", "app_code", "carrier_code", "partition_month")
CONTRACT_COLUMNS = ("management_mode", "effective_date", "amended_date", "company_id")
TIMELINE_KEY = (
    "contract_id",
    "claim_id",
    "management_mode",
    "effective_date",
    "amended_date",
    "loss_date",
    "payment_loss_date",
)
TIMELINE_COLUMNS = (
    "management_mode",
    "effective_date",
    "amended_date",
    "payment_loss_date",
    "inception_delay",
    "amendment_delay",
)


# Guarantees -----------------------------------------------------------------


def classify_event(guarantees: DataFrame) -> DataFrame:
    """Each guarantee with its risk nature, event kind and label."""
    return guarantees.select(
        "guarantee_code",
        "risk_nature",
        event_kind(F.col("guarantee_code")).alias("event_kind"),
        "guarantee_label",
    )


def with_guarantee(claims: DataFrame, guarantees: DataFrame) -> DataFrame:
    """Claims with risk nature, event kind and label; NULL for an unknown code.

    The lookup has one row per code; once its size is checked it is broadcast
    and the claims are not shuffled.
    """
    lookup = broadcast_if_small(classify_event(guarantees))
    return claims.join(lookup, "guarantee_code", "left").select(
        *claims.columns, "risk_nature", "event_kind", "guarantee_label"
    )


# Claim files, contracts and payments ------------------------------------------


def select_book_files(claim_files: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """Group-protection claim files of the snapshot."""
    return select_book(claim_files, scope, snapshot=scope.snapshot)


def select_book_payments(payments: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """Payments of the group-protection book."""
    return select_book(payments, scope)


def files_with_contracts(files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each claim file paired with its contract rows of the same snapshot (inner).

    The files' snapshot filter carries over the equality on
    ``partition_month``, so Catalyst also prunes the contracts scan to it.
    """
    return files.join(contracts, ["contract_id", "partition_month"], "inner").select(
        *FILE_COLUMNS, *CONTRACT_COLUMNS
    )


def files_with_payments(files_contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """Each contracted claim file paired with its payments; unpaid files drop out."""
    return files_contracts.join(
        payments.select("file_id", "contract_id", "app_code", "carrier_code", "payment_id", "payment_loss_date"),
        ["file_id", "contract_id", "app_code", "carrier_code"],
        "inner",
    ).select(*FILE_COLUMNS, *CONTRACT_COLUMNS, "payment_id", "payment_loss_date")


def with_company(files_payments: DataFrame, companies: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """Paid claim files with the company name of the snapshot (left join).

    Companies have at most one row per company and snapshot, so the row count
    does not change; the lookup is broadcast once its size is checked.
    """
    lookup = companies.where(F.col("partition_month") == scope.snapshot).select("company_id", "company_name")
    return files_payments.join(broadcast_if_small(lookup), "company_id", "left").select(
        *files_payments.columns, "company_name"
    )


def _timeline_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        *TIMELINE_KEY,
        F.datediff("loss_date", "effective_date").cast("double").alias("inception_delay"),
        F.datediff("loss_date", "amended_date").cast("double").alias("amendment_delay"),
    )


def claim_timeline(files_payments: DataFrame) -> DataFrame:
    """Distinct timeline rows of paid claim files, with delays since the contract dates.

    The delays are functions of the key, so they are computed once per
    distinct key instead of averaged over repeated rows.
    """
    return _timeline_rows(files_payments.select(*TIMELINE_KEY).distinct())


def timeline_from_tables(
    claim_files: DataFrame, contracts: DataFrame, payments: DataFrame, scope: Scope = DEFAULT.scope
) -> DataFrame:
    """The claim timeline built straight from the tables, without the fan-out.

    Equal to ``claim_timeline(with_company(files_with_payments(...)))``: the
    company join is a left join on a unique key whose columns the timeline
    drops, and every side is reduced to its distinct join and output columns
    before joining, so a file with ten payments under one loss date joins once.
    """
    files = (
        select_book_files(claim_files, scope)
        .select("file_id", "claim_id", "contract_id", "loss_date", "app_code", "carrier_code", "partition_month")
        .distinct()
    )
    snapshot_contracts = (
        contracts.where(F.col("partition_month") == scope.snapshot)
        .select("contract_id", "partition_month", "management_mode", "effective_date", "amended_date")
        .distinct()
    )
    paid = (
        select_book_payments(payments, scope)
        .select("file_id", "contract_id", "app_code", "carrier_code", "payment_loss_date")
        .distinct()
    )
    joined = files.join(snapshot_contracts, ["contract_id", "partition_month"], "inner").join(
        paid, ["file_id", "contract_id", "app_code", "carrier_code"], "inner"
    )
    return _timeline_rows(joined.select(*TIMELINE_KEY).distinct())


def with_timeline(claims: DataFrame, timeline: DataFrame) -> DataFrame:
    """Claims with contract dates and delays from each matching timeline row (left join)."""
    return claims.join(timeline, ["contract_id", "claim_id", "loss_date"], "left").select(
        *claims.columns, *TIMELINE_COLUMNS
    )


def latest_contract_dates(contracts: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """Latest effective and amended date of each contract in the snapshot, taken independently."""
    return (
        contracts.where(F.col("partition_month") == scope.snapshot)
        .groupBy("contract_id")
        .agg(F.max("effective_date").alias("effective_date"), F.max("amended_date").alias("amended_date"))
    )


def with_latest_contract_dates(claims: DataFrame, latest: DataFrame) -> DataFrame:
    """Claims with their contract's latest dates and the days from the loss to them."""
    return claims.join(latest, "contract_id", "left").select(
        *claims.columns,
        "effective_date",
        "amended_date",
        F.datediff("effective_date", "loss_date").alias("inception_delay"),
        F.datediff("amended_date", "loss_date").alias("amendment_delay"),
    )


# Memberships -------------------------------------------------------------------


def contract_headcount(memberships: DataFrame) -> DataFrame:
    """Enrolment rows with a member per contract, repeats included."""
    return memberships.groupBy("contract_id").agg(F.count("member_id").alias("headcount"))


def with_headcount(rows: DataFrame, headcount: DataFrame) -> DataFrame:
    """Rows with their contract's headcount; NULL when the contract has no enrolment row."""
    return rows.join(headcount, "contract_id", "left").select(*rows.columns, "headcount")


# Employer ----------------------------------------------------------------------


def distinct_portfolio_units(portfolio: DataFrame) -> DataFrame:
    """Distinct contract, legal unit (first nine characters of the establishment) and postal code."""
    return portfolio.select(
        "contract_id",
        F.substring("establishment_id", 1, 9).alias("legal_unit_id"),
        "postal_code",
    ).distinct()


def with_portfolio(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Rows with each legal unit and postal code of their contract (left join; may multiply)."""
    return rows.join(units, "contract_id", "left").select(*rows.columns, "legal_unit_id", "postal_code")


def distinct_registry(registry: DataFrame) -> DataFrame:
    return registry.select("legal_unit_id", "activity_code", "created_date").distinct()


def with_registry(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows with the register activity and creation date of their legal unit (left join; may multiply)."""
    return rows.join(distinct_registry(registry), "legal_unit_id", "left").select(
        *rows.columns, "activity_code", "created_date"
    )


def registry_by_unit(registry: DataFrame) -> DataFrame:
    """The business register collapsed to one row per legal unit."""
    return registry.groupBy("legal_unit_id").agg(
        F.array_sort(F.collect_set("activity_code")).alias("activity_codes"),
        F.min("created_date").alias("first_created_date"),
        F.count(F.lit(1)).alias("row_count"),
    )


def claim_employers(claims: DataFrame, portfolio: DataFrame, registry: DataFrame) -> DataFrame:
    """Each claim with its employer's legal units, postal codes and register data as sorted lists.

    The lists are built once per contract before the join, so there stays one
    row per claim. They are empty where there is nothing to list.
    """
    units = distinct_portfolio_units(portfolio).join(registry_by_unit(registry), "legal_unit_id", "left")
    employers = units.groupBy("contract_id").agg(
        F.sort_array(F.collect_set("legal_unit_id")).alias("legal_unit_ids"),
        F.sort_array(F.collect_set("postal_code")).alias("postal_codes"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("activity_codes")))).alias("activity_codes"),
        F.min("first_created_date").alias("first_created_date"),
    )
    lists = [
        F.coalesce(name, F.array().cast("array<string>")).alias(name)
        for name in ("legal_unit_ids", "postal_codes", "activity_codes")
    ]
    return claims.join(employers, "contract_id", "left").select(*CLAIM_KEY, *lists, "first_created_date")


# Reference SQL -------------------------------------------------------------------

CLASSIFY_EVENT_SQL = """
SELECT guarantee_code, risk_nature,
  CASE WHEN guarantee_code IN ('ITTA', 'ITT_AT', 'ITTA_HPR', 'ITTA_PRO') THEN 'work_accident'
       WHEN guarantee_code IN ('ITTM', 'ITTM_HPR', 'ITTM_PRO') THEN 'sick_leave'
       ELSE 'other' END AS event_kind,
  guarantee_label
FROM guarantees
"""

GUARANTEED_CTE = f"""guaranteed AS (
  SELECT c.*, g.risk_nature, g.event_kind, g.guarantee_label
  FROM claims c LEFT JOIN ({CLASSIFY_EVENT_SQL}) g ON c.guarantee_code = g.guarantee_code
)"""

FILES_CONTRACTS_CTE = """files_contracts AS (
  SELECT f.file_id, f.claim_id, f.contract_id, f.loss_date, f.app_code, f.carrier_code, f.partition_month,
    k.management_mode, k.effective_date, k.amended_date, k.company_id
  FROM claim_files f JOIN contracts k
    ON f.contract_id = k.contract_id AND f.partition_month = k.partition_month
  WHERE f.partition_month = 202104 AND f.app_code = 13 AND f.carrier_code = 14
)"""

FILES_PAYMENTS_CTE = """files_payments AS (
  SELECT fc.*, p.payment_id, p.payment_loss_date
  FROM files_contracts fc JOIN (SELECT * FROM payments WHERE app_code = 13 AND carrier_code = 14) p
    ON fc.file_id = p.file_id AND fc.contract_id = p.contract_id
   AND fc.app_code = p.app_code AND fc.carrier_code = p.carrier_code
)"""

WITH_COMPANY_CTE = """with_company AS (
  SELECT fp.*, c.company_name
  FROM files_payments fp LEFT JOIN (SELECT * FROM companies WHERE partition_month = 202104) c
    ON fp.company_id = c.company_id
)"""

TIMELINE_CTE = """timeline AS (
  SELECT contract_id, claim_id, management_mode, effective_date, amended_date, loss_date, payment_loss_date,
    avg(CAST(loss_date - effective_date AS DOUBLE)) AS inception_delay,
    avg(CAST(loss_date - amended_date AS DOUBLE)) AS amendment_delay
  FROM with_company
  GROUP BY contract_id, claim_id, management_mode, effective_date, amended_date, loss_date, payment_loss_date
)"""

TIMELINED_CTE = """timelined AS (
  SELECT g.*, t.management_mode, t.effective_date, t.amended_date, t.payment_loss_date,
    t.inception_delay, t.amendment_delay
  FROM guaranteed g LEFT JOIN timeline t
    ON g.contract_id = t.contract_id AND g.claim_id = t.claim_id AND g.loss_date = t.loss_date
)"""

HEADCOUNT_CTE = """headcount AS (
  SELECT contract_id, count(member_id) AS headcount FROM memberships GROUP BY contract_id
)"""

ENRICHED_CTE = """enriched AS (
  SELECT t.*, h.headcount FROM timelined t LEFT JOIN headcount h ON t.contract_id = h.contract_id
)"""

UNITS_CTE = """units AS (
  SELECT DISTINCT contract_id, substring(establishment_id, 1, 9) AS legal_unit_id, postal_code FROM portfolio
)"""

EMPLOYER_CTE = f"""{UNITS_CTE}, with_units AS (
  SELECT t.*, u.legal_unit_id, u.postal_code FROM timelined t LEFT JOIN units u ON t.contract_id = u.contract_id
), employer AS (
  SELECT w.*, r.activity_code, r.created_date
  FROM with_units w LEFT JOIN (SELECT DISTINCT legal_unit_id, activity_code, created_date FROM registry) r
    ON w.legal_unit_id = r.legal_unit_id
)"""

LATEST_CONTRACT_DATES_SQL = """
SELECT contract_id, max(effective_date) AS effective_date, max(amended_date) AS amended_date
FROM contracts WHERE partition_month = 202104 GROUP BY contract_id
"""

CONTRACT_HEADCOUNT_SQL = f"WITH {HEADCOUNT_CTE} SELECT * FROM headcount"

DISTINCT_PORTFOLIO_UNITS_SQL = f"WITH {UNITS_CTE} SELECT * FROM units"

REGISTRY_BY_UNIT_SQL = """
SELECT legal_unit_id,
  coalesce(list_sort(list_distinct(list(activity_code) FILTER (WHERE activity_code IS NOT NULL))), []) AS activity_codes,
  min(created_date) AS first_created_date, count(*) AS row_count
FROM registry GROUP BY legal_unit_id
"""

WITH_GUARANTEE_SQL = f"""
WITH {CLAIMS_CTE}, {GUARANTEED_CTE}
SELECT * FROM guaranteed
"""

FILES_WITH_CONTRACTS_SQL = f"WITH {FILES_CONTRACTS_CTE} SELECT * FROM files_contracts"

FILES_WITH_PAYMENTS_SQL = f"WITH {FILES_CONTRACTS_CTE}, {FILES_PAYMENTS_CTE} SELECT * FROM files_payments"

WITH_COMPANY_SQL = f"WITH {FILES_CONTRACTS_CTE}, {FILES_PAYMENTS_CTE}, {WITH_COMPANY_CTE} SELECT * FROM with_company"

CLAIM_TIMELINE_SQL = (
    f"WITH {FILES_CONTRACTS_CTE}, {FILES_PAYMENTS_CTE}, {WITH_COMPANY_CTE}, {TIMELINE_CTE} SELECT * FROM timeline"
)

TIMELINED_PREFIX = (
    f"{CLAIMS_CTE}, {GUARANTEED_CTE}, {FILES_CONTRACTS_CTE}, {FILES_PAYMENTS_CTE}, {WITH_COMPANY_CTE}, "
    f"{TIMELINE_CTE}, {TIMELINED_CTE}"
)

WITH_TIMELINE_SQL = f"WITH {TIMELINED_PREFIX} SELECT * FROM timelined"

WITH_HEADCOUNT_SQL = f"WITH {TIMELINED_PREFIX}, {HEADCOUNT_CTE}, {ENRICHED_CTE} SELECT * FROM enriched"

WITH_PORTFOLIO_SQL = f"""
WITH {TIMELINED_PREFIX}, {UNITS_CTE}
SELECT t.*, u.legal_unit_id, u.postal_code FROM timelined t LEFT JOIN units u ON t.contract_id = u.contract_id
"""

WITH_REGISTRY_SQL = f"WITH {TIMELINED_PREFIX}, {EMPLOYER_CTE} SELECT * FROM employer"

WITH_LATEST_CONTRACT_DATES_SQL = f"""
WITH {CLAIMS_CTE}, {GUARANTEED_CTE}, latest AS ({LATEST_CONTRACT_DATES_SQL})
SELECT g.*, l.effective_date, l.amended_date,
  CAST(l.effective_date - g.loss_date AS INTEGER) AS inception_delay,
  CAST(l.amended_date - g.loss_date AS INTEGER) AS amendment_delay
FROM guaranteed g LEFT JOIN latest l ON g.contract_id = l.contract_id
"""

CLAIM_EMPLOYERS_SQL = f"""
WITH {CLAIMS_CTE}, {UNITS_CTE}, pairs AS (
  SELECT u.contract_id, u.legal_unit_id, u.postal_code, r.activity_code, r.created_date
  FROM units u LEFT JOIN registry r ON u.legal_unit_id = r.legal_unit_id
), employers AS (
  SELECT contract_id, list_sort(list(DISTINCT legal_unit_id)) AS legal_unit_ids,
    list_sort(list(DISTINCT postal_code) FILTER (WHERE postal_code IS NOT NULL)) AS postal_codes,
    list_sort(list(DISTINCT activity_code) FILTER (WHERE activity_code IS NOT NULL)) AS activity_codes,
    min(created_date) AS first_created_date
  FROM pairs GROUP BY contract_id
)
SELECT {", ".join(f"c.{k}" for k in CLAIM_KEY)}, coalesce(legal_unit_ids, []) AS legal_unit_ids,
  coalesce(postal_codes, []) AS postal_codes, coalesce(activity_codes, []) AS activity_codes, first_created_date
FROM claims c LEFT JOIN employers e ON c.contract_id = e.contract_id
"""

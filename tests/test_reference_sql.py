"""Each query with a fixed result equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from claimscore.operators import (
    absences, claims, contract_history, declarations, enrich, history, members, quality, reconcile, register, reports,
    rules, scope, thresholds,
)
from claimscore.plans import monthly, queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

CASES = {
    "select_partitions": scope.SELECT_PARTITIONS_SQL,
    "select_book_files": scope.SELECT_BOOK_FILES_SQL,
    "select_book_payments": scope.SELECT_BOOK_PAYMENTS_SQL,
    "scope_claims": scope.SCOPE_CLAIMS_SQL,
    "exclude_contracts": scope.EXCLUDE_CONTRACTS_SQL,
    "scope_funnel": scope.SCOPE_FUNNEL_SQL,
    "rollup_claims": claims.ROLLUP_CLAIMS_SQL,
    "late_settlements": claims.LATE_SETTLEMENTS_SQL,
    "classify_event": enrich.CLASSIFY_EVENT_SQL,
    "with_guarantee": enrich.WITH_GUARANTEE_SQL,
    "files_with_contracts": enrich.FILES_WITH_CONTRACTS_SQL,
    "files_with_payments": enrich.FILES_WITH_PAYMENTS_SQL,
    "with_company": enrich.WITH_COMPANY_SQL,
    "claim_timeline": enrich.CLAIM_TIMELINE_SQL,
    "with_timeline": enrich.WITH_TIMELINE_SQL,
    "latest_contract_dates": enrich.LATEST_CONTRACT_DATES_SQL,
    "with_latest_contract_dates": enrich.WITH_LATEST_CONTRACT_DATES_SQL,
    "contract_headcount": enrich.CONTRACT_HEADCOUNT_SQL,
    "with_headcount": enrich.WITH_HEADCOUNT_SQL,
    "distinct_portfolio_units": enrich.DISTINCT_PORTFOLIO_UNITS_SQL,
    "with_portfolio": enrich.WITH_PORTFOLIO_SQL,
    "with_registry": enrich.WITH_REGISTRY_SQL,
    "registry_by_unit": enrich.REGISTRY_BY_UNIT_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "duplicate_settlement_lines": quality.DUPLICATE_SETTLEMENT_LINES_SQL,
    "contract_date_anomalies": quality.CONTRACT_DATE_ANOMALIES_SQL,
    "check_row_count": reports.CHECK_ROW_COUNT_SQL,
    "rule_firing_summary": rules.RULE_FIRING_SUMMARY_SQL,
    "person_claims": history.PERSON_CLAIMS_SQL,
    "person_contract_history": history.PERSON_CONTRACT_HISTORY_SQL,
    "person_contracts": history.PERSON_CONTRACTS_SQL,
    "annual_recurrence": rules.ANNUAL_RECURRENCE_SQL,
    "recurrence_evidence": rules.RECURRENCE_EVIDENCE_SQL,
    "recurrence_pairs": rules.RECURRENCE_PAIRS_SQL,
    "contract_multiplicity": rules.CONTRACT_MULTIPLICITY_SQL,
    "other_contract_evidence": rules.OTHER_CONTRACT_EVIDENCE_SQL,
    "fraud_score": rules.FRAUD_SCORE_SQL,
    "same_day_claims": rules.SAME_DAY_CLAIMS_SQL,
    "nearby_claims": rules.NEARBY_CLAIMS_SQL,
    "exact_anniversary": rules.EXACT_ANNIVERSARY_SQL,
    "near_anniversary": rules.NEAR_ANNIVERSARY_SQL,
    "monthly_burst": rules.MONTHLY_BURST_SQL,
    "inception_proximity": rules.INCEPTION_PROXIMITY_SQL,
    "amendment_proximity": rules.AMENDMENT_PROXIMITY_SQL,
    "small_group": rules.SMALL_GROUP_SQL,
    "weighted_score": rules.WEIGHTED_SCORE_SQL,
    "activity_claims_summary": reports.ACTIVITY_CLAIMS_SUMMARY_SQL,
    "approx_persons_per_contract": reports.APPROX_PERSONS_PER_CONTRACT_SQL,
    "orphan_claim_files": reports.ORPHAN_CLAIM_FILES_SQL,
    "claim_id_length_profile": reports.CLAIM_ID_LENGTH_PROFILE_SQL,
    "payment_totals_per_claim": reports.PAYMENT_TOTALS_PER_CLAIM_SQL,
    "score_distribution": reports.SCORE_DISTRIBUTION_SQL,
    "top_scored_claims": reports.TOP_SCORED_CLAIMS_SQL,
    "contract_claim_summary": reports.CONTRACT_CLAIM_SUMMARY_SQL,
    "person_risk_profile": reports.PERSON_RISK_PROFILE_SQL,
    "monthly_claims_by_event": reports.MONTHLY_CLAIMS_BY_EVENT_SQL,
    "claim_employers": enrich.CLAIM_EMPLOYERS_SQL,
    "claim_payment_reconciliation": reconcile.CLAIM_PAYMENT_RECONCILIATION_SQL,
    "double_paid_days": reconcile.DOUBLE_PAID_DAYS_SQL,
    "timeline_match_outcome": reconcile.TIMELINE_MATCH_OUTCOME_SQL,
    "contract_history": contract_history.CONTRACT_HISTORY_SQL,
    "settlement_quarantine": monthly.SETTLEMENT_QUARANTINE_SQL,
    "absence_spells": absences.ABSENCE_SPELLS_SQL,
    "claim_register": register.CLAIM_REGISTER_SQL,
    "member_score_comparison": members.MEMBER_SCORE_COMPARISON_SQL,
    "claims_outside_membership": members.CLAIMS_OUTSIDE_MEMBERSHIP_SQL,
    "declaration_scoring_job": declarations.SCORE_DECLARATIONS_SQL,
    "rule_threshold_curve": thresholds.RULE_THRESHOLD_CURVE_SQL,
    "monthly_score_changes": monthly.MONTHLY_SCORE_CHANGES_SQL,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    base = data_dir(request.param)
    return base, duck_for(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, folder, name):
    base, con = folder
    df = getattr(queries, name)(spark, base)
    assert_same_rows(df, con, CASES[name])


def test_scored_claims_equal_reference_sql_apart_from_text(spark, folder):
    base, con = folder
    df = queries.scored_claims(spark, base)
    assert df.where("explanation IS NULL").count() == 0
    assert_same_rows(df.drop("explanation"), con, rules.SCORED_CLAIMS_WITHOUT_TEXT_SQL)


def test_paid_days_quantiles_within_rank_tolerance(spark, folder):
    base, con = folder
    got = {r["guarantee_code"]: r for r in queries.paid_days_quantiles(spark, base).collect()}
    values = con.sql(
        f"WITH {claims.CLAIMS_CTE} SELECT guarantee_code, list(paid_days ORDER BY paid_days) AS v "
        "FROM claims WHERE paid_days IS NOT NULL GROUP BY guarantee_code"
    ).fetchall()
    assert len(values) == len(got)
    for code, v in values:
        row = got[code]
        n = len(v)
        assert row["claim_count"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            x = row[name]
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            # Some rank of x lies within 1% of n of the exact rank q * n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (code, name)

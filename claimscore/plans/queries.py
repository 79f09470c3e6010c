"""Every query of the library as a function of (spark, base_dir).

``base_dir`` is the folder holding the input tables as ``<name>.parquet``.
Each function returns a DataFrame; the job functions also write their tables
into the job's folder under the shared working folder (see
:func:`claimscore.session.job_dir`).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from claimscore.config import DEFAULT
from claimscore.operators import claims as claims_ops
from claimscore.operators import (
    absences, declarations, enrich, history, identity, members, reconcile, register, reports, rules, scope, thresholds,
)
from claimscore.operators.claims import rollup_claims as _rollup
from claimscore.operators.contract_history import contract_history as _contract_history
from claimscore.operators.explain import claim_summary_column
from claimscore.operators.quality import check_unique as _check_unique
from claimscore.operators.quality import contract_date_anomalies as _contract_date_anomalies
from claimscore.operators.quality import duplicate_settlement_lines as _duplicate_settlement_lines
from claimscore.plans import export, jobs, monthly, pseudonyms, upsert
from claimscore.plans.runs import finish_run, new_run, write_new
from claimscore.session import job_dir
from claimscore.sources.tables import load_tables
from claimscore.streaming import streams


def _claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rollup(load_tables(spark, base_dir).settlements, DEFAULT.scope)


def _staged_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """The claims, written once to a fresh folder in the shared working folder and read back.

    For queries that read the claims in more than one branch (per-person
    tables, then the join back to each claim): Spark pushes each branch's own
    filters into its scan, so the branches never share one roll-up and would
    each scan and shuffle the settlements again. Reading the written table
    keeps the settlements to one scan and one shuffle, and a lost executor
    recomputes from the table instead of from the settlements.
    """
    return _staged(spark, base_dir, "claims", _claims(spark, base_dir))


def _staged(spark: SparkSession, base_dir: str, name: str, lazy: DataFrame) -> DataFrame:
    """``lazy`` written to a fresh folder under the shared working folder, read back."""
    path = f"{new_run(job_dir(spark, 'staged_' + name, base_dir))}/{name}"
    write_new(lazy, path)
    return spark.read.schema(lazy.schema).parquet(path)


def _guaranteed(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return enrich.with_guarantee(_claims(spark, base_dir), t.guarantees)


def _timelined(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return jobs.timelined_claims(t, _claims(spark, base_dir))


def _enriched(spark: SparkSession, base_dir: str, claims: DataFrame | None = None) -> DataFrame:
    t = load_tables(spark, base_dir)
    return jobs.enriched_claims(t, _claims(spark, base_dir) if claims is None else claims)


def _files_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    fc = enrich.files_with_contracts(enrich.select_book_files(t.claim_files), t.contracts)
    return enrich.files_with_payments(fc, enrich.select_book_payments(t.payments))


# Scope -------------------------------------------------------------------------------------


def select_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return scope.select_partitions(load_tables(spark, base_dir).settlements)


def select_book_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.select_book_files(load_tables(spark, base_dir).claim_files)


def select_book_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.select_book_payments(load_tables(spark, base_dir).payments)


def scope_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return scope.scope_claims(load_tables(spark, base_dir).settlements)


def exclude_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return scope.exclude_contracts(load_tables(spark, base_dir).settlements)


def scope_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return scope.scope_funnel(load_tables(spark, base_dir).settlements)


# Claims and enrichment ----------------------------------------------------------------------


def rollup_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return _claims(spark, base_dir)


def classify_event(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.classify_event(load_tables(spark, base_dir).guarantees)


def with_guarantee(spark: SparkSession, base_dir: str) -> DataFrame:
    return _guaranteed(spark, base_dir)


def files_with_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return enrich.files_with_contracts(enrich.select_book_files(t.claim_files), t.contracts)


def files_with_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _files_payments(spark, base_dir)


def with_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.with_company(_files_payments(spark, base_dir), load_tables(spark, base_dir).companies)


def claim_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return enrich.timeline_from_tables(t.claim_files, t.contracts, t.payments)


def with_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return _timelined(spark, base_dir)


def latest_contract_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.latest_contract_dates(load_tables(spark, base_dir).contracts)


def with_latest_contract_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return enrich.with_latest_contract_dates(_guaranteed(spark, base_dir), enrich.latest_contract_dates(t.contracts))


def contract_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.contract_headcount(load_tables(spark, base_dir).memberships)


def with_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    return _enriched(spark, base_dir)


def distinct_portfolio_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.distinct_portfolio_units(load_tables(spark, base_dir).portfolio)


def with_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return enrich.with_portfolio(_timelined(spark, base_dir), enrich.distinct_portfolio_units(t.portfolio))


def with_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return jobs.employer_claims(t, _claims(spark, base_dir))


def registry_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.registry_by_unit(load_tables(spark, base_dir).registry)


# Checks ---------------------------------------------------------------------------------------


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return _check_unique(_claims(spark, base_dir))


def duplicate_settlement_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _duplicate_settlement_lines(load_tables(spark, base_dir).settlements)


def contract_date_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return _contract_date_anomalies(t.contracts, t.settlements)


def check_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    claims = _staged_claims(spark, base_dir)
    timelined = _staged(spark, base_dir, "timelined", jobs.timelined_claims(t, claims))
    return jobs.stage_row_counts(t, claims=claims, timelined=timelined)


# Person views and rules -------------------------------------------------------------------------


def person_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.person_claims(_claims(spark, base_dir))


def person_contract_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.person_contract_history(_claims(spark, base_dir))


def person_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.person_contracts(_claims(spark, base_dir))


def annual_recurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.annual_recurrence(_staged_claims(spark, base_dir))


def recurrence_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.recurrence_evidence(_staged_claims(spark, base_dir))


def recurrence_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.recurrence_pairs(_staged_claims(spark, base_dir))


def contract_multiplicity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.contract_multiplicity(_staged_claims(spark, base_dir))


def other_contract_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.other_contract_evidence(_staged_claims(spark, base_dir))


def inception_proximity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.inception_proximity(_timelined(spark, base_dir))


def amendment_proximity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.amendment_proximity(_timelined(spark, base_dir))


def small_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.small_group(_enriched(spark, base_dir))


def fraud_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.fraud_score(_staged_claims(spark, base_dir))


def same_day_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.same_day_claims(_staged_claims(spark, base_dir))


def nearby_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.nearby_claims(_staged_claims(spark, base_dir))


def exact_anniversary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.exact_anniversary(_staged_claims(spark, base_dir))


def near_anniversary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.near_anniversary(_staged_claims(spark, base_dir))


def monthly_burst(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.monthly_burst(_staged_claims(spark, base_dir))


def weighted_score(spark: SparkSession, base_dir: str) -> DataFrame:
    claims = _staged_claims(spark, base_dir)
    return rules.weighted_score(_enriched(spark, base_dir, claims), claims)


def claim_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _guaranteed(spark, base_dir)
    return g.select(
        "claim_id", "contract_id", "guarantee_code", "loss_date", "last_name", "first_name",
        "guarantee_label", claim_summary_column().alias("summary"),
    )


def scored_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lazy scored claims, not written."""
    return _scored(spark, base_dir, _staged_claims(spark, base_dir))


def _scored(spark: SparkSession, base_dir: str, claims: DataFrame) -> DataFrame:
    return jobs.score_claims(jobs.enriched_claims(load_tables(spark, base_dir), claims), claims)


def explain_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_claims(spark, base_dir).select(
        "claim_id", "contract_id", "guarantee_code", "loss_date", "last_name", "first_name",
        "payment_loss_date", "score", "explanation",
    )


# Jobs -------------------------------------------------------------------------------------------


def claim_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "claim_scoring_job", base_dir)
    return jobs.run_claim_scoring_job(spark, base_dir, out).output


def enriched_claims_build(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "enriched_claims_build", base_dir)
    return jobs.run_enriched_claims_build(spark, base_dir, out).output


def employer_enrichment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "employer_enrichment_job", base_dir)
    return jobs.run_employer_enrichment_job(spark, base_dir, out).output


def scored_claims_export(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "scored_claims_export", base_dir)
    return export.export_scored_claims(spark, scored_claims(spark, base_dir), out).csv


# Reports ------------------------------------------------------------------------------------------


def activity_claims_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.activity_claims_summary(with_registry(spark, base_dir))


def approx_persons_per_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_persons_per_contract(_claims(spark, base_dir))


def paid_days_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.paid_days_quantiles(_claims(spark, base_dir))


def orphan_claim_files(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return reports.orphan_claim_files(enrich.select_book_files(t.claim_files), t.settlements)


def claim_id_length_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.claim_id_length_profile(load_tables(spark, base_dir).claim_files)


def payment_totals_per_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return reports.payment_totals_per_claim(t.claim_files, t.contracts, t.payments)


def rule_firing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rule_firing_summary(scored_claims(spark, base_dir))


def rule_threshold_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    claims = _staged_claims(spark, base_dir)
    return thresholds.rule_threshold_curve(_enriched(spark, base_dir, claims), claims)


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.score_distribution(fraud_score(spark, base_dir))


def top_scored_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_scored_claims(fraud_score(spark, base_dir))


def contract_claim_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return reports.contract_claim_summary(_claims(spark, base_dir), enrich.contract_headcount(t.memberships))


def person_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.person_risk_profile(fraud_score(spark, base_dir))


def monthly_claims_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_claims_by_event(_guaranteed(spark, base_dir))


# Incremental and streaming ----------------------------------------------------------------------


def claims_monthly_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "claims_monthly_upsert", base_dir)
    return upsert.run_monthly_upsert(spark, base_dir, root)


def settlement_stream_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "settlement_stream_rollup", base_dir)
    return streams.settlement_stream_rollup(spark, streams.stream_source(base_dir, "settlements"), root)


def payment_stream_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "payment_stream_totals", base_dir)
    return streams.payment_stream_totals(spark, streams.stream_source(base_dir, "payments"), root)


# Spelling-insensitive identities ------------------------------------------------------------------


def person_identity_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.person_identity_variants(_staged_claims(spark, base_dir))


def normalized_contract_multiplicity(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.normalized_contract_multiplicity(_staged_claims(spark, base_dir))


def late_settlements(spark: SparkSession, base_dir: str) -> DataFrame:
    return claims_ops.late_settlements(load_tables(spark, base_dir).settlements)


# Reviews of claims, payments and contracts --------------------------------------------------------


def claim_employers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return enrich.claim_employers(_claims(spark, base_dir), t.portfolio, t.registry)


def claim_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return reconcile.claim_payment_reconciliation(t.claim_files, t.payments, t.settlements)


def double_paid_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile.double_paid_days(load_tables(spark, base_dir).settlements)


def timeline_match_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return reconcile.timeline_match_outcome(_claims(spark, base_dir), t.claim_files, t.contracts, t.payments)


def contract_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contract versions, written as the job's current table."""
    out = job_dir(spark, "contract_history", base_dir)
    run_dir = new_run(out)
    history_rows = _contract_history(load_tables(spark, base_dir).contracts)
    write_new(history_rows, f"{run_dir}/history")
    finish_run(spark, out, run_dir)
    return spark.read.schema(history_rows.schema).parquet(f"{run_dir}/history")


def claim_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """The register of all claims, written as the job's current table."""
    t, out = load_tables(spark, base_dir), job_dir(spark, "claim_register", base_dir)
    run_dir = new_run(out)
    rows = register.claim_register(t.claim_files, t.settlements)
    write_new(rows, f"{run_dir}/register")
    finish_run(spark, out, run_dir)
    return spark.read.schema(rows.schema).parquet(f"{run_dir}/register")


def declaration_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every declared claim scored from what its member declared until then, written as the job's current table."""
    out = job_dir(spark, "declaration_scoring_job", base_dir)
    run_dir = new_run(out)
    scored = declarations.score_declarations(load_tables(spark, base_dir).declarations)
    write_new(scored, f"{run_dir}/scored_declarations")
    finish_run(spark, out, run_dir)
    return spark.read.schema(scored.schema).parquet(f"{run_dir}/scored_declarations")


def absence_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return absences.absence_spells(load_tables(spark, base_dir).settlements)


def member_score_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return members.member_score_comparison(_staged_claims(spark, base_dir), load_tables(spark, base_dir).declarations)


def claims_outside_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return members.claims_outside_membership(_claims(spark, base_dir), t.declarations, t.memberships)


def settlement_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly.run_settlement_quarantine(spark, base_dir, job_dir(spark, "settlement_quarantine", base_dir))


def monthly_score_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly.run_monthly_score_changes(spark, base_dir, job_dir(spark, "monthly_score_changes", base_dir))


def pseudonymised_scores_export(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """The scored claims without names; tokens are stable from run to run under the same ``secret``.

    The tokens take the place of names and birth dates before the claims are
    first written, so that no file of the job holds them. Without a secret a new
    one is drawn and forgotten, so the tokens link rows of this export only.
    """
    out = job_dir(spark, "pseudonymised_scores_export", base_dir)
    unnamed = pseudonyms.with_tokens(_claims(spark, base_dir), secret or secrets.token_hex(32))
    claims = _staged(spark, base_dir, "unnamed_claims", unnamed)
    return pseudonyms.export_pseudonymised(_scored(spark, base_dir, claims), out)

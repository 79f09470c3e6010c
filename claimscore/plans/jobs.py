"""The batch jobs: enriched master table, employer enrichment and fraud scoring.

The stage functions are lazy ``DataFrame -> DataFrame`` compositions. The
``run_*`` functions execute a job: they write each stage that is read more
than once as a Parquet table in a fresh run folder under the job's root
(which cuts the lineage, so a lost executor recomputes from the table rather
than from the raw scans), run the checks as single aggregate passes over the
written tables, and then log the run as the job's current output (see
:mod:`claimscore.plans.runs`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, JobConfig
from claimscore.operators.claims import rollup_claims
from claimscore.operators.enrich import (
    contract_headcount,
    distinct_portfolio_units,
    timeline_from_tables,
    with_guarantee,
    with_headcount,
    with_portfolio,
    with_registry,
    with_timeline,
)
from claimscore.operators.explain import explanation_column
from claimscore.operators.quality import check_row_count, check_unique, row_count_report
from claimscore.operators.rules import (
    amendment_points,
    crowded_dates,
    inception_points,
    person_rules,
    score_column,
    small_group_points,
    with_rules,
)
from claimscore.plans.runs import finish_run, new_run, write_new
from claimscore.sources.tables import Tables, load_tables

SCORED_COLUMNS = (
    "claim_id",
    "contract_id",
    "guarantee_code",
    "handling_type",
    "loss_date",
    "last_name",
    "first_name",
    "birth_date",
    "risk_code",
    "first_period_start",
    "first_period_end",
    "gross_total",
    "paid_days",
    "net_total",
    "risk_nature",
    "event_kind",
    "guarantee_label",
    "management_mode",
    "effective_date",
    "amended_date",
    "payment_loss_date",
    "inception_delay",
    "amendment_delay",
    "headcount",
    "recurrence_count",
    "has_recurrence",
    "contract_count",
    "inception_points",
    "amendment_points",
    "small_group_points",
    "score",
    "explanation",
)


# Lazy stages ----------------------------------------------------------------------------


def timelined_claims(tables: Tables, claims: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Claims with guarantee data and, where a paid claim file matches, contract dates."""
    guaranteed = with_guarantee(claims, tables.guarantees)
    timeline = timeline_from_tables(tables.claim_files, tables.contracts, tables.payments, config.scope)
    return with_timeline(guaranteed, timeline)


def enriched_claims(tables: Tables, claims: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """The master table: timelined claims with their contract headcount."""
    return with_headcount(timelined_claims(tables, claims, config), contract_headcount(tables.memberships))


def employer_claims(tables: Tables, claims: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Timelined claims with each legal unit, postal code and register row of their employer."""
    rows = timelined_claims(tables, claims, config)
    return with_registry(with_portfolio(rows, distinct_portfolio_units(tables.portfolio)), tables.registry)


def score_claims(enriched: DataFrame, claims: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Master rows with the rule columns, the score and the explanation.

    The person rules come from the claims (one row per claim) and are joined
    to the master rows once, on person and loss date.
    """
    th, w = config.thresholds, config.weights
    table = person_rules(claims, th, calendar=False, contracts=True, recurrence="evidence")
    names = ["recurrence_count", "evidence", "contract_count", "others"]
    rows = with_rules(enriched, table, names, th, crowded_dates(claims))
    scored = rows.withColumns(
        {
            "inception_delay": F.datediff("effective_date", "loss_date"),
            "amendment_delay": F.datediff("amended_date", "loss_date"),
            "has_recurrence": F.col("recurrence_count") > 0,
            "inception_points": inception_points(th, w),
            "amendment_points": amendment_points(th, w),
            "small_group_points": small_group_points(th, w),
            "score": score_column(),
        }
    )
    return scored.withColumn("explanation", explanation_column()).select(*SCORED_COLUMNS)


def stage_row_counts(
    tables: Tables,
    config: JobConfig = DEFAULT,
    claims: DataFrame | None = None,
    timelined: DataFrame | None = None,
) -> DataFrame:
    """Row counts of the guarantee, timeline, headcount and scoring stages against the claims.

    ``claims`` and ``timelined`` are the rolled-up and the timelined claims
    when they are already written; by default they are built from the inputs.
    Each later stage is built on the previous one, as in the job.
    """
    if claims is None:
        claims = rollup_claims(tables.settlements, config.scope)
    if timelined is None:
        timelined = timelined_claims(tables, claims, config)
    guaranteed = with_guarantee(claims, tables.guarantees)
    enriched = with_headcount(timelined, contract_headcount(tables.memberships))
    scored = score_claims(enriched, claims, config)
    return check_row_count(
        claims,
        [("guarantee", guaranteed), ("timeline", timelined), ("headcount", enriched), ("scoring", scored)],
    )


# Running the jobs ---------------------------------------------------------------------------


def _write(df: DataFrame, path: str) -> None:
    write_new(df, path)


def _read(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path)


@dataclass(frozen=True)
class JobResult:
    output: DataFrame
    checks: DataFrame
    output_path: str


def _unique_report(stage: str, df: DataFrame) -> DataFrame:
    return check_unique(df).select(F.lit(stage).alias("stage"), "*")


def run_enriched_claims_build(
    spark: SparkSession,
    base_dir: str,
    output_dir: str,
    config: JobConfig = DEFAULT,
    write_row_counts: bool = True,
    run_dir: str | None = None,
) -> JobResult:
    """Write the claims and the master table, with uniqueness and row-count reports.

    ``output_dir`` is the job's root; the tables go to a fresh run folder
    (``run_dir`` when given), logged as current once written.
    """
    tables = load_tables(spark, base_dir)
    own_run = run_dir is None
    run_dir = new_run(output_dir) if own_run else run_dir
    claims_path, master_path = f"{run_dir}/claims", f"{run_dir}/master"
    claims_lazy = rollup_claims(tables.settlements, config.scope)
    _write(claims_lazy, claims_path)
    claims = _read(spark, claims_path, claims_lazy)

    timelined_lazy = timelined_claims(tables, claims, config)
    _write(timelined_lazy, f"{run_dir}/timelined")
    timelined = _read(spark, f"{run_dir}/timelined", timelined_lazy)
    master_lazy = with_headcount(timelined, contract_headcount(tables.memberships))
    _write(master_lazy, master_path)
    master = _read(spark, master_path, master_lazy)

    guaranteed = with_guarantee(claims, tables.guarantees)
    unique = _unique_report("rollup", claims).unionByName(_unique_report("guarantee", guaranteed))
    unique_rows = unique.collect()
    rows_before = unique_rows[0]["row_count"]
    report = row_count_report(
        spark,
        rows_before,
        [("guarantee", unique_rows[1]["row_count"]), ("timeline", timelined.count()), ("headcount", master.count())],
    )
    if write_row_counts:
        _write(report, f"{run_dir}/checks/row_count")
    _write(spark.createDataFrame(unique_rows, unique.schema), f"{run_dir}/checks/unique")
    if own_run:
        finish_run(spark, output_dir, run_dir)
    return JobResult(master, report, master_path)


def run_claim_scoring_job(
    spark: SparkSession, base_dir: str, output_dir: str, config: JobConfig = DEFAULT
) -> JobResult:
    """The whole job: claims, master table, checks, scores; a rerun replaces the current output."""
    run_dir = new_run(output_dir)
    built = run_enriched_claims_build(spark, base_dir, output_dir, config, write_row_counts=False, run_dir=run_dir)
    claims_lazy = rollup_claims(load_tables(spark, base_dir).settlements, config.scope)
    claims = _read(spark, f"{run_dir}/claims", claims_lazy)
    scored_path = f"{run_dir}/scored"
    scored_lazy = score_claims(built.output, claims, config)
    _write(scored_lazy, scored_path)
    scored = _read(spark, scored_path, scored_lazy)
    before = built.checks.collect()
    rows_before = before[0]["rows_before"]
    report = row_count_report(
        spark,
        rows_before,
        [(r["stage"], r["rows_after"]) for r in before] + [("scoring", scored.count())],
    )
    _write(report, f"{run_dir}/checks/row_count")
    finish_run(spark, output_dir, run_dir)
    return JobResult(scored, report, scored_path)


def run_employer_enrichment_job(
    spark: SparkSession, base_dir: str, output_dir: str, config: JobConfig = DEFAULT
) -> JobResult:
    """Write the employer-enriched claims as their own table."""
    tables = load_tables(spark, base_dir)
    claims = rollup_claims(tables.settlements, config.scope)
    run_dir = new_run(output_dir)
    path = f"{run_dir}/employer"
    lazy = employer_claims(tables, claims, config)
    _write(lazy, path)
    out = _read(spark, path, lazy)
    finish_run(spark, output_dir, run_dir)
    checks = _unique_report("employer", out)
    return JobResult(out, checks, path)

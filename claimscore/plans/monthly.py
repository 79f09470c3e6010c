"""Jobs around a new month of settlements: sorting out unusable lines and listing changed scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from claimscore.config import DEFAULT, JobConfig
from claimscore.functions.columns import CLAIM_KEY, PERSON, person_known
from claimscore.operators.lookup import broadcast_if_small
from claimscore.operators.rules import FRAUD_SCORE_SQL, fraud_score
from claimscore.operators.scope import in_scope_lines
from claimscore.plans.runs import finish_run, new_run, write_new
from claimscore.sources.tables import load_tables


def with_issues(settlements: DataFrame, guarantees: DataFrame) -> DataFrame:
    """Settlement lines with ``issues``: what keeps each from being scored properly, in alphabetical order."""
    codes = guarantees.select(F.col("guarantee_code").alias("_code")).distinct()
    lines = settlements.join(broadcast_if_small(codes), F.col("guarantee_code") == F.col("_code"), "left")
    checks = {
        "backward_period": F.col("period_end") < F.col("period_start"),
        "no_contract": F.col("contract_id").isNull(),
        "no_loss_date": F.col("loss_date").isNull(),
        "no_period_end": F.col("period_end").isNull(),
        "no_person": ~person_known(),
        "unknown_guarantee": F.col("_code").isNull(),
    }
    issues = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in checks.items()]))
    return lines.select(*settlements.columns, issues.alias("issues"))


def run_settlement_quarantine(spark: SparkSession, base_dir: str, output_dir: str) -> DataFrame:
    """Write the usable lines, the quarantined lines and the line count per issue; return the quarantined lines.

    Both tables are written in one pass, as ``lines/usable=true`` and
    ``lines/usable=false``, so that every line is in exactly one of them.
    """
    tables, run_dir = load_tables(spark, base_dir), new_run(output_dir)
    lines = with_issues(tables.settlements, tables.guarantees)
    usable = F.size("issues") == 0
    lines.withColumn("usable", usable).write.mode("errorifexists").partitionBy("usable").parquet(f"{run_dir}/lines")
    written = spark.read.schema(StructType([*lines.schema.fields, StructField("usable", BooleanType())])).parquet(
        f"{run_dir}/lines"
    )
    quarantined = written.where("NOT usable").drop("usable")
    counts = quarantined.select(F.explode("issues").alias("issue")).groupBy("issue").agg(F.count("*").alias("line_count"))
    write_new(counts, f"{run_dir}/issue_counts")
    finish_run(spark, output_dir, run_dir)
    return quarantined


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Claims of ``after`` that are missing in ``before`` or have another score there; NULL keys are equal."""
    both = before.select(*CLAIM_KEY, "score", F.lit(False).alias("_now")).union(
        after.select(*CLAIM_KEY, "score", F.lit(True).alias("_now"))
    )
    compared = both.groupBy(*CLAIM_KEY).agg(
        F.bool_and("_now").alias("is_new"),
        F.max(F.when(~F.col("_now"), F.col("score"))).alias("previous_score"),
        F.max(F.when(F.col("_now"), F.col("score"))).alias("score"),
    )
    return compared.where(F.col("is_new") | ~F.col("score").eqNullSafe(F.col("previous_score")))


def claims_to_rescore(lines: DataFrame, month: Column) -> DataFrame:
    """The claims whose score the lines of ``month`` can add or change, and whether each ``was_there`` before.

    A score depends on the claims of one person, so these are all claims of the
    persons with a line in that month. Without a full name and birth date a claim has
    no person, and only its own new lines count. Other lines are dropped before they are rolled up.
    """
    new = lines.where(F.col("partition_month") == month)
    persons = new.where(person_known()).select(*PERSON).distinct()
    unnamed = new.where(~person_known()).select("claim_id").distinct()
    touched = lines.where(person_known()).join(persons, list(PERSON), "left_semi").unionByName(
        lines.where(~person_known()).join(unnamed, "claim_id", "left_semi")
    )
    return touched.groupBy(*CLAIM_KEY).agg((F.min("partition_month") < month).alias("was_there"))


def run_monthly_score_changes(
    spark: SparkSession, base_dir: str, output_dir: str, config: JobConfig = DEFAULT
) -> DataFrame:
    """Write and return the claims that the newest settlement month adds or scores differently.

    Each month has a folder of its own, where a rerun replaces the current
    list. Lines only ever add to a person's claims, so no claim disappears.
    """
    lines = in_scope_lines(load_tables(spark, base_dir).settlements, config.scope)
    month = lines.agg(F.max("partition_month")).first()[0]
    run_month = F.lit(month).cast("int")
    month_dir = f"{output_dir}/month={month}"
    run_dir = new_run(month_dir)
    lazy = claims_to_rescore(lines, run_month)
    write_new(lazy, f"{run_dir}/claims")
    claims = spark.read.schema(lazy.schema).parquet(f"{run_dir}/claims")
    before = fraud_score(claims.where("was_there"), config.thresholds)
    changes = score_changes(before, fraud_score(claims, config.thresholds)).select(
        *CLAIM_KEY, run_month.alias("run_month"), "is_new", "previous_score", "score"
    )
    write_new(changes, f"{run_dir}/changes")
    finish_run(spark, month_dir, run_dir)
    return spark.read.schema(changes.schema).parquet(f"{run_dir}/changes")


SETTLEMENT_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT s.*, string_split(concat_ws(',',
    CASE WHEN period_end < period_start THEN 'backward_period' END,
    CASE WHEN contract_id IS NULL THEN 'no_contract' END,
    CASE WHEN loss_date IS NULL THEN 'no_loss_date' END,
    CASE WHEN period_end IS NULL THEN 'no_period_end' END,
    CASE WHEN last_name IS NULL OR first_name IS NULL OR birth_date IS NULL THEN 'no_person' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM guarantees g WHERE g.guarantee_code = s.guarantee_code)
         THEN 'unknown_guarantee' END), ',') AS issues
  FROM settlements s
) WHERE issues <> ['']
"""

_EARLIER_SQL = "settlements AS (SELECT * FROM main.settlements WHERE partition_month < (SELECT run_month FROM run))"
_SAME_CLAIM_SQL = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in CLAIM_KEY)

MONTHLY_SCORE_CHANGES_SQL = f"""
WITH run AS (
  SELECT max(partition_month) AS run_month FROM settlements
  WHERE partition_month <> 202012 AND status = 'CLOS' AND handling_type <> 'DEL'
    AND contract_id IS NOT NULL AND contract_id NOT IN ('10000003', '10000005')
), now AS ({FRAUD_SCORE_SQL}), earlier AS ({FRAUD_SCORE_SQL.replace("WITH ", f"WITH {_EARLIER_SQL}, ", 1)})
SELECT {", ".join(f"a.{k}" for k in CLAIM_KEY)}, (SELECT run_month FROM run) AS run_month,
  b.claim_id IS NULL AS is_new, b.score AS previous_score, a.score
FROM now a LEFT JOIN earlier b ON {_SAME_CLAIM_SQL}
WHERE b.claim_id IS NULL OR b.score IS DISTINCT FROM a.score
"""

"""Data-quality checks between the stages of the job.

Each check is a single aggregate pass that returns a small report DataFrame;
the job decides whether a failed check stops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Scope
from claimscore.functions.columns import CLAIM_KEY
from claimscore.operators.claims import CLAIMS_CTE
from claimscore.operators.scope import in_scope_lines


def check_unique(df: DataFrame, key: str = "claim_id") -> DataFrame:
    """One row: rows, distinct keys (NULL counts as one), keys on several rows, and whether all are unique.

    Counted from one row per key with its row count: a map-side combined
    aggregate keyed by the (evenly spread) key, then a one-row total.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count(F.when(F.col("n") > 1, 1)).cast("bigint").alias("duplicated_keys"),
    ).select(
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "distinct_keys",
        "duplicated_keys",
        (F.coalesce("row_count", F.lit(0)) == F.col("distinct_keys")).alias("passed"),
    )


def duplicate_settlement_lines(settlements: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """Per claim, the in-scope settlement lines that repeat exactly, and what the copies add.

    The claims sum every line, repeats included, so each extra copy of a line
    adds its amounts and its period days to the claim's totals once more. One
    row per claim (the nine claim columns of the roll-up) with at least one
    repeated line: ``repeated_lines`` distinct lines that occur more than once,
    ``extra_copies`` the occurrences beyond the first, and the gross, net and
    paid days those extra copies add. Lines are equal when every column is,
    NULLs included, as for DISTINCT.

    Both aggregations combine map-side: the first is keyed by the whole line
    and the second by the claim, so a hot person or contract never gathers in
    one task.
    """
    lines = in_scope_lines(settlements, scope)
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    extra = F.col("_n") - 1
    return copies.groupBy(*CLAIM_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("repeated_lines"),
        F.sum(extra).cast("bigint").alias("extra_copies"),
        F.sum(extra * F.col("gross_amount")).cast("decimal(28,2)").alias("extra_gross"),
        F.sum(extra * F.col("net_amount")).cast("decimal(28,2)").alias("extra_net"),
        F.sum(extra * F.datediff("period_end", "period_start")).cast("bigint").alias("extra_paid_days"),
    )


def contract_date_anomalies(
    contracts: DataFrame, settlements: DataFrame, scope: Scope = DEFAULT.scope
) -> DataFrame:
    """Contracts of the snapshot whose dates would mislead the contract-date rules.

    The inception and amendment rules compare each loss with the contract's
    dates, so a contract whose amendment precedes its start, whose start
    follows its first in-scope loss, or which holds several amended dates in
    one snapshot flags claims for its data rather than for their timing. One
    row per such contract: ``snapshot_rows`` and ``amended_dates`` (distinct,
    non-NULL) in the snapshot, ``amended_before_effective`` when some row's
    amended date is before its effective date, the earliest
    ``effective_date``, the earliest in-scope ``first_loss_date`` and
    ``effective_after_first_loss``.

    Both sides are one row per contract after map-side combined aggregates
    (the losses straight from the in-scope lines, without the claim roll-up),
    so the join is one-to-one and a large contract never gathers its lines in
    one task.
    """
    per_contract = (
        contracts.where(F.col("partition_month") == scope.snapshot)
        .groupBy("contract_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("snapshot_rows"),
            F.count_distinct("amended_date").cast("bigint").alias("amended_dates"),
            F.coalesce(F.max(F.col("amended_date") < F.col("effective_date")), F.lit(False)).alias(
                "amended_before_effective"
            ),
            F.min("effective_date").alias("effective_date"),
        )
    )
    losses = in_scope_lines(settlements, scope).groupBy("contract_id").agg(F.min("loss_date").alias("first_loss_date"))
    late_start = F.coalesce(F.col("effective_date") > F.col("first_loss_date"), F.lit(False))
    return (
        per_contract.join(losses, "contract_id", "left")
        .withColumn("effective_after_first_loss", late_start)
        .where((F.col("amended_dates") > 1) | F.col("amended_before_effective") | F.col("effective_after_first_loss"))
        .select(
            "contract_id",
            "snapshot_rows",
            "amended_dates",
            "amended_before_effective",
            "effective_date",
            "first_loss_date",
            "effective_after_first_loss",
        )
    )


def row_count_report(spark: SparkSession, rows_before: int, stages: list[tuple[str, int]]) -> DataFrame:
    """One row per stage comparing its row count with the claims count."""
    data = [(name, int(rows_before), int(after), int(after) == int(rows_before)) for name, after in stages]
    return spark.createDataFrame(data, "stage string, rows_before bigint, rows_after bigint, passed boolean")


def check_row_count(before: DataFrame, stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per stage comparing its row count with ``before``'s, as one lazy plan.

    Each count is a one-row aggregate; the counts are stacked with a union and
    the claims count is spread to every stage row by a window over those few
    rows, so the report is computed in a single job when it is collected.
    """
    counts = before.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("string").alias("stage"), F.lit(-1).alias("_order"), "n"
    )
    for order, (name, df) in enumerate(stages):
        counts = counts.unionByName(
            df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), F.lit(order).alias("_order"), "n")
        )
    everything = Window.partitionBy()
    rows_before = F.max(F.when(F.col("_order") == -1, F.col("n"))).over(everything)
    return (
        counts.select("stage", "_order", rows_before.alias("rows_before"), F.col("n").alias("rows_after"))
        .where(F.col("_order") >= 0)
        .select(
            "stage",
            F.col("rows_before").cast("bigint").alias("rows_before"),
            F.col("rows_after").cast("bigint").alias("rows_after"),
            (F.col("rows_before") == F.col("rows_after")).alias("passed"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


CHECK_UNIQUE_SQL = f"""
WITH {CLAIMS_CTE}, per_key AS (SELECT claim_id, count(*) AS n FROM claims GROUP BY claim_id)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_keys,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys,
  coalesce(sum(n), 0) = count(*) AS passed
FROM per_key
"""

DUPLICATE_SETTLEMENT_LINES_SQL = """
WITH lines AS (
  SELECT * FROM settlements
  WHERE partition_month <> 202012 AND status = 'CLOS' AND handling_type <> 'DEL'
    AND contract_id IS NOT NULL AND contract_id NOT IN ('10000003', '10000005')
), copies AS (
  SELECT *, count(*) AS n FROM lines GROUP BY ALL
)
SELECT claim_id, contract_id, guarantee_code, handling_type, loss_date, last_name, first_name, birth_date,
  risk_code,
  CAST(count(*) AS BIGINT) AS repeated_lines,
  CAST(sum(n - 1) AS BIGINT) AS extra_copies,
  CAST(sum((n - 1) * gross_amount) AS DECIMAL(28,2)) AS extra_gross,
  CAST(sum((n - 1) * net_amount) AS DECIMAL(28,2)) AS extra_net,
  CAST(sum((n - 1) * (period_end - period_start)) AS BIGINT) AS extra_paid_days
FROM copies WHERE n > 1
GROUP BY ALL
"""

CONTRACT_DATE_ANOMALIES_SQL = """
WITH per AS (
  SELECT contract_id, count(*) AS snapshot_rows, count(DISTINCT amended_date) AS amended_dates,
    coalesce(bool_or(amended_date < effective_date), false) AS amended_before_effective,
    min(effective_date) AS effective_date
  FROM contracts WHERE partition_month = 202104 GROUP BY contract_id
), losses AS (
  SELECT contract_id, min(loss_date) AS first_loss_date FROM settlements
  WHERE partition_month <> 202012 AND status = 'CLOS' AND handling_type <> 'DEL'
    AND contract_id IS NOT NULL AND contract_id NOT IN ('10000003', '10000005')
  GROUP BY contract_id
), flagged AS (
  SELECT p.contract_id, CAST(p.snapshot_rows AS BIGINT) AS snapshot_rows,
    CAST(p.amended_dates AS BIGINT) AS amended_dates, p.amended_before_effective, p.effective_date,
    l.first_loss_date, coalesce(p.effective_date > l.first_loss_date, false) AS effective_after_first_loss
  FROM per p LEFT JOIN losses l ON p.contract_id = l.contract_id
)
SELECT * FROM flagged WHERE amended_dates > 1 OR amended_before_effective OR effective_after_first_loss
"""

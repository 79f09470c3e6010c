"""A settlement month that is delivered again: replaced in the claims table, with a list of the claims this changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Scope
from claimscore.functions.columns import CLAIM_KEY
from claimscore.operators.claims import partial_claims
from claimscore.operators.scope import in_scope_lines
from claimscore.plans.delta_table import DeltaTable
from claimscore.plans.runs import finish_run, latest_run, new_run, write_new

_TOTALS = {"gross": "gross_total", "net": "net_total", "paid_days": "paid_days"}
_PERIODS = ("first_period_start", "first_period_end")


def claim_changes(kept: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Claims that differ once the partial totals ``before`` give way to ``after``.

    ``kept`` holds the partial totals of all other months. Only those of claims
    with a line in either delivery are read on, and one grouping gives both sides:
    each total is summed once over what counts before and once over what counts after.
    """
    touched = before.select("claim_id").union(after.select("claim_id")).distinct()
    rows = (
        kept.join(touched, "claim_id", "left_semi").withColumns({"_before": F.lit(True), "_after": F.lit(True)})
        .unionByName(before.withColumns({"_before": F.lit(True), "_after": F.lit(False)}))
        .unionByName(after.withColumns({"_before": F.lit(False), "_after": F.lit(True)}))
    )

    def totals(side: str) -> list[Column]:
        sums = [F.sum(F.when(F.col(f"_{side}"), F.col(c))) for c in _TOTALS.values()]
        sums = [s.cast(kept.schema[c].dataType) for s, c in zip(sums, _TOTALS.values())]
        first = [F.min(F.when(F.col(f"_{side}"), F.col(c))).alias(f"_{c}_{side}") for c in _PERIODS]
        return [*[s.alias(f"{name}_{side}") for s, name in zip(sums, _TOTALS)], *first]

    compared = rows.groupBy(*CLAIM_KEY).agg(
        F.max("_before").alias("_was"), F.max("_after").alias("_is"), *totals("before"), *totals("after")
    )
    same = F.lit(True)
    for name in [*_TOTALS, *[f"_{c}" for c in _PERIODS]]:
        same = same & F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    change = F.when(~F.col("_was"), "added").when(~F.col("_is"), "removed").when(~same, "changed")
    return compared.withColumn("change", change).where("change IS NOT NULL").select(
        *CLAIM_KEY, "change", *[f"{name}_{side}" for name in _TOTALS for side in ("before", "after")]
    )


def correct_month(
    table: DeltaTable, delivery: DataFrame, month: int, output_dir: str, scope: Scope = DEFAULT.scope
) -> DataFrame:
    """Replace ``month`` in the claims table by the lines of ``delivery``; write and return the claims that changes.

    The list is finished before the table takes the new delivery, so after a stop
    between the two a rerun finds the same changes. A delivery that changes nothing,
    such as the same one once more, leaves the table and the month's last list as they are.
    """
    lines = in_scope_lines(delivery.where(F.col("partition_month") == month), scope)
    written = table.write(partial_claims(lines.withColumn("unit", F.col("partition_month")), "unit"), [month])
    lazy = claim_changes(
        table.rows(table.parts(without=month)), table.rows([table.unit_folder(month)]), table.rows([written[month]])
    ).withColumn("run_month", F.lit(month).cast("int"))
    columns = [*CLAIM_KEY, "run_month", *[c for c in lazy.columns if c not in (*CLAIM_KEY, "run_month")]]
    spark, month_dir = delivery.sparkSession, f"{output_dir}/month={month}"
    run_dir, last = new_run(month_dir), latest_run(spark, month_dir)
    write_new(lazy.select(*columns), f"{run_dir}/changes")
    changes = spark.read.schema(lazy.select(*columns).schema).parquet(f"{run_dir}/changes")
    if last and changes.isEmpty():
        return spark.read.schema(changes.schema).parquet(f"{last}/changes")
    finish_run(spark, month_dir, run_dir)
    table.commit(written)
    return changes

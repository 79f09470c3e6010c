"""Checks of what was settled against what was paid, against other claims and against the claim files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Scope
from claimscore.functions.columns import CLAIM_KEY, PERSON, person_known
from claimscore.operators.claims import CLAIMS_CTE
from claimscore.operators.enrich import select_book_files, select_book_payments
from claimscore.operators.scope import in_scope_lines


def claim_payment_reconciliation(
    claim_files: DataFrame, payments: DataFrame, settlements: DataFrame, scope: Scope = DEFAULT.scope
) -> DataFrame:
    """Per claim of the book's files: its settled totals, the payments of its files and their difference.

    All settlement lines of the claim count, repeated ones too, as they may be
    what explains a difference; each payment counts once. Totals without
    anything to sum are NULL.
    """
    files = select_book_files(claim_files, scope).select("claim_id", "file_id", "contract_id").distinct()
    once = select_book_payments(payments, scope).select("payment_id", "file_id", "contract_id", "payment_amount").distinct()
    paid = (
        files.join(once, ["file_id", "contract_id"])
        .groupBy("claim_id")
        .agg(F.count("*").alias("payment_count"), F.sum("payment_amount").alias("paid_total"))
    )
    settled = settlements.groupBy("claim_id").agg(
        F.count("*").alias("line_count"),
        F.sum("gross_amount").alias("settled_gross"),
        F.sum("net_amount").alias("settled_net"),
    )
    claims = files.select("claim_id").distinct().join(settled, "claim_id", "left").join(paid, "claim_id", "left")
    return claims.select(
        "claim_id",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "settled_gross",
        "settled_net",
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        "paid_total",
        (F.col("paid_total") - F.col("settled_net")).cast("decimal(28,2)").alias("difference"),
    )


def _days_in(periods: Column) -> Column:
    """Distinct days in an array of (first day, day after the last)."""
    start = F.struct(F.lit(None).cast("date").alias("until"), F.lit(0).cast("bigint").alias("days"))

    def add(so_far: Column, period: Column) -> Column:
        new = F.datediff(period["end"], F.greatest(period["start"], so_far["until"]))
        return F.struct(
            F.greatest(period["end"], so_far["until"]).alias("until"),
            (so_far["days"] + F.greatest(new, F.lit(0))).alias("days"),
        )

    return F.aggregate(F.sort_array(periods), start, add)["days"]


def _stretches(periods: Column, bounds: Column) -> Column:
    """The stretches (first day, days) between successive ``bounds`` that the periods cover, each once."""

    def between(period: Column) -> Column:
        first, after = (F.array_position(bounds, period[side]).cast("int") for side in ("start", "end"))
        return F.sequence(first, after - 1)

    def stretch(i: Column) -> Column:
        day = F.get(bounds, i - 1)
        return F.struct(day.alias("day"), F.datediff(F.get(bounds, i), day).alias("days"))

    return F.transform(F.array_distinct(F.flatten(F.transform(periods, between))), stretch)


def double_paid_days(settlements: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """Per claim, the days it was paid for and those that another claim of the same person was paid for too.

    A person's time is cut where any of its paid periods begins or ends, so that
    all days between two cuts are alike and a long period costs no more than a short one.
    Claims then meet per person and stretch, which spreads a placeholder person over
    as many groups; rows that can meet no other are spread by their claim id.
    """
    is_paid = (F.col("gross_amount") > 0) & (F.col("period_end") > F.col("period_start"))
    lines = in_scope_lines(settlements, scope)
    period = F.when(is_paid, F.struct(F.col("period_start").alias("start"), F.col("period_end").alias("end")))
    claims = lines.groupBy(*CLAIM_KEY).agg(F.collect_set(period).alias("_periods"))
    cuts = lines.where(is_paid & person_known()).select(*PERSON, F.explode(F.array("period_start", "period_end")).alias("_cut"))
    bounds = cuts.groupBy(*PERSON).agg(F.sort_array(F.collect_set("_cut")).alias("_bounds"))
    claims = claims.join(bounds, list(PERSON), "left")
    days = claims.select(
        *CLAIM_KEY,
        F.coalesce(_days_in(F.col("_periods")), F.lit(0)).alias("covered_days"),
        F.explode_outer(F.when(person_known(), _stretches(F.col("_periods"), F.col("_bounds")))).alias("_stretch"),
    ).select(*CLAIM_KEY, "covered_days", F.col("_stretch.day").alias("_day"), F.col("_stretch.days").alias("_days"))
    meets = F.col("_day").isNotNull()
    group = (*PERSON, "_day", "_apart")
    days = days.withColumn("_apart", F.when(meets, F.lit(0)).otherwise(F.xxhash64("claim_id"))).repartition(*group)

    def claims_alike(*columns: str) -> Column:
        return F.count("*").over(Window.partitionBy(*group, *columns))

    other_claims = claims_alike() - claims_alike("claim_id")
    elsewhere = other_claims - claims_alike("contract_id") + claims_alike("claim_id", "contract_id")
    compared = days.withColumns({"_other": other_claims, "_elsewhere": elsewhere})

    def days_where(found: Column) -> Column:
        return F.coalesce(F.sum(F.when(found, F.col("_days"))), F.lit(0)).cast("bigint")

    return compared.groupBy(*CLAIM_KEY).agg(
        F.max("covered_days").cast("bigint").alias("covered_days"),
        days_where(F.col("_other") > 0).alias("double_paid_days"),
        days_where(F.col("_elsewhere") > 0).alias("other_contract_days"),
    )


# What a claim file must fulfil, in order, to give its claim contract dates; named for what is wrong if none does.
OUTCOMES = ("no_file", "other_book", "other_contract", "no_contract", "unpaid", "other_loss_date", "matched")


def timeline_match_outcome(
    claims: DataFrame,
    claim_files: DataFrame,
    contracts: DataFrame,
    payments: DataFrame,
    scope: Scope = DEFAULT.scope,
) -> DataFrame:
    """Each claim with ``matched``, or the first condition that none of its claim files fulfils.

    Every file gets the number of conditions that it fulfils in a row; the
    file that gets furthest decides.
    """
    known = contracts.where(F.col("partition_month") == scope.snapshot).select("contract_id").distinct()
    paid = select_book_payments(payments, scope).select("file_id", "contract_id").distinct()
    files = (
        claim_files.where(F.col("partition_month") == scope.snapshot)
        .join(known.withColumn("_known", F.lit(True)), "contract_id", "left")
        .join(paid.withColumn("_paid", F.lit(True)), ["file_id", "contract_id"], "left")
        .select(
            F.col("claim_id").alias("_claim_id"),
            ((F.col("app_code") == scope.app_code) & (F.col("carrier_code") == scope.carrier_code)).alias("_book"),
            F.col("contract_id").alias("_contract_id"),
            F.col("loss_date").alias("_loss_date"),
            "_known",
            "_paid",
        )
        .distinct()
    )
    conditions = [
        F.col("_claim_id").isNotNull(),
        F.col("_book"),
        F.col("_contract_id") == F.col("contract_id"),
        F.col("_known"),
        F.col("_paid"),
        F.col("_loss_date") == F.col("loss_date"),
    ]
    reached = F.lit(len(conditions))
    for place in reversed(range(len(conditions))):
        reached = F.when(conditions[place], reached).otherwise(F.lit(place))
    joined = claims.select(*CLAIM_KEY).join(files, F.col("claim_id") == F.col("_claim_id"), "left")
    names = F.array(*map(F.lit, OUTCOMES))
    return joined.groupBy(*CLAIM_KEY).agg(F.max(reached).alias("_reached")).select(
        *CLAIM_KEY, F.get(names, F.col("_reached")).alias("outcome")
    )


CLAIM_PAYMENT_RECONCILIATION_SQL = """
WITH files AS (
  SELECT DISTINCT claim_id, file_id, contract_id FROM claim_files
  WHERE partition_month = 202104 AND app_code = 13 AND carrier_code = 14
), paid AS (
  SELECT claim_id, count(*) AS payment_count, sum(amount) AS paid_total FROM (
    SELECT f.claim_id, p.payment_id, any_value(p.payment_amount) AS amount
    FROM files f JOIN payments p ON p.file_id = f.file_id AND p.contract_id = f.contract_id
    WHERE p.app_code = 13 AND p.carrier_code = 14 GROUP BY ALL
  ) GROUP BY claim_id
), settled AS (
  SELECT claim_id, count(*) AS line_count, sum(gross_amount) AS settled_gross, sum(net_amount) AS settled_net
  FROM settlements GROUP BY claim_id
)
SELECT c.claim_id, coalesce(line_count, 0) AS line_count, CAST(settled_gross AS DECIMAL(28,2)) AS settled_gross,
  CAST(settled_net AS DECIMAL(28,2)) AS settled_net, coalesce(payment_count, 0) AS payment_count,
  CAST(paid_total AS DECIMAL(28,2)) AS paid_total, CAST(paid_total - settled_net AS DECIMAL(28,2)) AS difference
FROM (SELECT DISTINCT claim_id FROM files) c
LEFT JOIN settled s ON s.claim_id = c.claim_id LEFT JOIN paid p ON p.claim_id = c.claim_id
"""

_KEYS_SQL = ", ".join(f"c.{k}" for k in CLAIM_KEY)
_SAME_CLAIM_SQL = " AND ".join(f"d.{k} IS NOT DISTINCT FROM c.{k}" for k in CLAIM_KEY)
_OTHER_SQL = (
    "SELECT 1 FROM days o WHERE o.last_name = d.last_name AND o.first_name = d.first_name "
    "AND o.birth_date = d.birth_date AND o.day = d.day AND o.claim_id <> d.claim_id"
)

DOUBLE_PAID_DAYS_SQL = f"""
WITH {CLAIMS_CTE}, days AS (
  SELECT DISTINCT {", ".join(CLAIM_KEY)},
    CAST(unnest(generate_series(period_start, period_end - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM settlements
  WHERE partition_month <> 202012 AND status = 'CLOS' AND handling_type <> 'DEL'
    AND contract_id IS NOT NULL AND contract_id NOT IN ('10000003', '10000005')
    AND gross_amount > 0 AND period_end > period_start
), flagged AS (
  SELECT d.*, EXISTS ({_OTHER_SQL}) AS is_double, EXISTS ({_OTHER_SQL} AND o.contract_id <> d.contract_id) AS elsewhere
  FROM days d
)
SELECT {_KEYS_SQL}, count(d.day) AS covered_days, count(*) FILTER (WHERE is_double) AS double_paid_days,
  count(*) FILTER (WHERE elsewhere) AS other_contract_days
FROM claims c LEFT JOIN flagged d ON {_SAME_CLAIM_SQL}
GROUP BY {_KEYS_SQL}
"""

_FILE_SQL = "SELECT 1 FROM files f WHERE f.claim_id = c.claim_id"
_BOOK_SQL = f"{_FILE_SQL} AND f.app_code = 13 AND f.carrier_code = 14"
_CONTRACT_SQL = f"{_BOOK_SQL} AND f.contract_id = c.contract_id"
_KNOWN_SQL = f"{_CONTRACT_SQL} AND f.is_known"
_PAID_SQL = f"{_KNOWN_SQL} AND f.is_paid"

TIMELINE_MATCH_OUTCOME_SQL = f"""
WITH {CLAIMS_CTE}, files AS (
  SELECT f.*,
    EXISTS (SELECT 1 FROM contracts k WHERE k.contract_id = f.contract_id AND k.partition_month = 202104) AS is_known,
    EXISTS (SELECT 1 FROM payments p WHERE p.file_id = f.file_id AND p.contract_id = f.contract_id
            AND p.app_code = 13 AND p.carrier_code = 14) AS is_paid
  FROM claim_files f WHERE f.partition_month = 202104
)
SELECT {_KEYS_SQL}, CASE
    WHEN NOT EXISTS ({_FILE_SQL}) THEN 'no_file'
    WHEN NOT EXISTS ({_BOOK_SQL}) THEN 'other_book'
    WHEN NOT EXISTS ({_CONTRACT_SQL}) THEN 'other_contract'
    WHEN NOT EXISTS ({_KNOWN_SQL}) THEN 'no_contract'
    WHEN NOT EXISTS ({_PAID_SQL}) THEN 'unpaid'
    WHEN NOT EXISTS ({_PAID_SQL} AND f.loss_date = c.loss_date) THEN 'other_loss_date'
    ELSE 'matched' END AS outcome
FROM claims c
"""

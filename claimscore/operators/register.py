"""One register of all claims, settled or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscore.config import DEFAULT, Scope
from claimscore.operators.enrich import select_book_files
from claimscore.operators.scope import in_scope


def claim_register(claim_files: DataFrame, settlements: DataFrame, scope: Scope = DEFAULT.scope) -> DataFrame:
    """Every claim that has a file of the book or a settlement line, with its files, contracts, totals and status.

    Some files carry the claim id with extra leading zeros, so ids are compared
    without them. ``scoring_status`` tells whether the claim is scored, has
    only lines outside the scores' scope, or was never settled.
    """
    claim = F.regexp_replace("claim_id", "^0+(?=.)", "").alias("claim_id")
    files = select_book_files(claim_files, scope).where("claim_id IS NOT NULL").groupBy(claim)
    files = files.agg(
        F.collect_set("file_id").alias("file_ids"), F.collect_set("contract_id").alias("_contracts"), F.min("loss_date").alias("_loss")
    )
    lines = settlements.withColumn("_in_scope", in_scope(scope)).groupBy(claim).agg(
        F.count("*").alias("line_count"),
        F.sum("gross_amount").cast("decimal(28,2)").alias("gross_total"),
        F.sum("net_amount").cast("decimal(28,2)").alias("net_total"),
        F.collect_set("contract_id").alias("_settled_contracts"),
        F.min("loss_date").alias("_settled_loss"),
        F.bool_or("_in_scope").alias("_in_scope"),
    )
    none = F.array().cast("array<string>")
    contracts = F.array_union(F.coalesce("_contracts", none), F.coalesce("_settled_contracts", none))
    status = F.when(F.col("_in_scope"), "scored").when(F.col("line_count") > 0, "out_of_scope").otherwise("unsettled")
    return files.join(lines, "claim_id", "full").select(
        "claim_id",
        F.sort_array(F.coalesce("file_ids", none)).alias("file_ids"),
        F.sort_array(contracts).alias("contract_ids"),
        F.least("_loss", "_settled_loss").alias("loss_date"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "gross_total",
        "net_total",
        status.alias("scoring_status"),
    )


CLAIM_REGISTER_SQL = """
WITH files AS (
  SELECT *, CASE WHEN ltrim(claim_id, '0') = '' AND claim_id <> '' THEN '0' ELSE ltrim(claim_id, '0') END AS claim
  FROM claim_files WHERE partition_month = 202104 AND app_code = 13 AND carrier_code = 14 AND claim_id IS NOT NULL
), lines AS (
  SELECT *, CASE WHEN ltrim(claim_id, '0') = '' AND claim_id <> '' THEN '0' ELSE ltrim(claim_id, '0') END AS claim,
    coalesce(partition_month <> 202012 AND status = 'CLOS' AND handling_type <> 'DEL'
      AND contract_id IS NOT NULL AND contract_id NOT IN ('10000003', '10000005'), false) AS in_scope
  FROM settlements
), both_inputs AS (
  SELECT claim, file_id, contract_id, loss_date, NULL AS gross, NULL AS net, NULL AS in_scope FROM files
  UNION ALL SELECT claim, NULL, contract_id, loss_date, gross_amount, net_amount, in_scope FROM lines
)
SELECT claim AS claim_id, coalesce(list_sort(list(DISTINCT file_id) FILTER (WHERE file_id IS NOT NULL)), []) AS file_ids,
  coalesce(list_sort(list(DISTINCT contract_id) FILTER (WHERE contract_id IS NOT NULL)), []) AS contract_ids,
  min(loss_date) AS loss_date, count(in_scope) AS line_count,
  CAST(sum(gross) AS DECIMAL(28,2)) AS gross_total, CAST(sum(net) AS DECIMAL(28,2)) AS net_total,
  CASE WHEN bool_or(in_scope) THEN 'scored' WHEN count(in_scope) > 0 THEN 'out_of_scope' ELSE 'unsettled' END AS scoring_status
FROM both_inputs GROUP BY claim
"""

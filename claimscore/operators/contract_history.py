"""Monthly contract snapshots turned into a history of contract versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION = ("contract_id", "management_mode", "effective_date", "amended_date", "company_id")


def contract_history(contracts: DataFrame) -> DataFrame:
    """Each version of a contract with the months of each unbroken run of snapshots that hold it.

    A version is a distinct row apart from its snapshot month; NULLs are equal.
    Months without any snapshot break no run, so runs are found on the
    snapshots' places in order. Only the list of distinct months, which the
    calendar bounds, is ordered as a whole.
    """
    rows = contracts.select(*VERSION, "partition_month").distinct()
    months = contracts.select("partition_month").distinct()
    in_order = Window.orderBy("partition_month")
    places = months.select(
        "partition_month",
        F.row_number().over(in_order).alias("_place"),
        F.lead("partition_month").over(in_order).isNull().alias("_latest"),
    )
    nth = F.row_number().over(Window.partitionBy(*VERSION).orderBy("_place"))
    return (
        rows.join(places, "partition_month")
        .withColumn("_run", F.col("_place") - nth)
        .groupBy(*VERSION, "_run")
        .agg(
            F.min("partition_month").alias("from_month"),
            F.max("partition_month").alias("to_month"),
            F.bool_or("_latest").alias("is_current"),
        )
        .drop("_run")
    )


CONTRACT_HISTORY_SQL = """
WITH months AS (
  SELECT partition_month, row_number() OVER (ORDER BY partition_month) AS place
  FROM (SELECT DISTINCT partition_month FROM contracts)
), versions AS (
  SELECT DISTINCT c.*, m.place FROM contracts c JOIN months m ON c.partition_month = m.partition_month
), starts AS (
  SELECT *, lag(place) OVER w IS DISTINCT FROM place - 1 AS is_start FROM versions
  WINDOW w AS (PARTITION BY contract_id, management_mode, effective_date, amended_date, company_id ORDER BY place)
), runs AS (
  SELECT *, count(*) FILTER (WHERE is_start) OVER w AS run FROM starts
  WINDOW w AS (PARTITION BY contract_id, management_mode, effective_date, amended_date, company_id ORDER BY place)
)
SELECT contract_id, management_mode, effective_date, amended_date, company_id,
  min(partition_month) AS from_month, max(partition_month) AS to_month,
  max(partition_month) = (SELECT max(partition_month) FROM contracts) AS is_current
FROM runs GROUP BY contract_id, management_mode, effective_date, amended_date, company_id, run
"""

"""Physical plan properties: no Python evaluation, one person exchange for all windows, pruned scans."""

from __future__ import annotations

import re

from claimscore.plans import queries
from tests.conftest import data_dir


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_in_the_jvm(spark):
    plan = executed(queries.scored_claims(spark, data_dir("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_calendar_windows_share_one_person_exchange(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = executed(queries.weighted_score(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.split("\n")
    windows = [i for i, line in enumerate(lines) if re.search(r"\bWindow \[", line)]
    assert len(windows) >= 5
    # No exchange between the windows, and the first one below them is the person partitioning.
    assert not any("Exchange" in line for line in lines[windows[0] : windows[-1]])
    below = next(line for line in lines[windows[-1] :] if "Exchange" in line)
    assert "REPARTITION_BY_COL" in below and "loss_date" not in below.split("REPARTITION_BY_COL")[0]


def test_scope_filters_reach_the_scan(spark):
    plan = executed(queries.rollup_claims(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(partition_month)" in scan
    assert "gross_amount" in scan and "payment" not in scan


def test_snapshot_filter_reaches_contracts_scan(spark):
    plan = executed(queries.files_with_contracts(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "contracts.parquet" in line]
    assert scans and "EqualTo(partition_month,202104)" in scans[0]



def test_rule_queries_scan_the_settlements_once(spark):
    # The claims are written once and read back, so the returned plan reads the
    # written claims, never the settlements themselves.
    for build in (queries.fraud_score, queries.weighted_score, queries.check_row_count):
        plan = executed(build(spark, data_dir("sf0.001")))
        assert "settlements.parquet" not in plan
        assert "FileScan parquet" in plan


def test_lookup_is_broadcast_only_below_its_row_limit(spark):
    from claimscore.operators.lookup import broadcast_if_small

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        facts = spark.range(1000).selectExpr("id % 10 AS code", "id")
        lookup = spark.range(10).selectExpr("id AS code", "id * 2 AS label")
        small = executed(facts.join(broadcast_if_small(lookup, max_rows=10), "code", "left"))
        large = executed(facts.join(broadcast_if_small(lookup, max_rows=9), "code", "left"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large


def test_rule_table_is_not_shuffled_again_for_the_join_back(spark):
    # The rule table meets the recurrence counts on the join-back keys, so its
    # join result already has the distribution the join back to the claims needs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = executed(queries.fraud_score(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    assert not re.search(r"Exchange hashpartitioning\(_p_last_name", plan)


def test_contract_lists_are_built_by_person_and_month(spark):
    # A placeholder identity's lists are spread over the months of its claims.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plans = [executed(build(spark, data_dir("sf0.001"))) for build in (queries.other_contract_evidence, queries.scored_claims)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for plan in plans:
        lines = plan.split("\n")
        lists = [i for i, line in enumerate(lines) if "collect_list(item" in line and "Window [" in line]
        assert len(lists) == 1
        below = next(line for line in lines[lists[0] :] if "Exchange" in line)
        assert re.search(r"hashpartitioning\(last_name#\d+, first_name#\d+, birth_date#\d+, _m#\d+", below)
        assert not any("collect_set(contract_id" in line or "collect_list(contract_id" in line for line in lines)

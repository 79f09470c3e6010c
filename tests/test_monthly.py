"""Hand-derived cases of the monthly jobs, the reconciliation and the pseudonymised export.

All claims and persons are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from claimscore.operators.reconcile import double_paid_days
from claimscore.plans import queries
from claimscore.plans.monthly import claims_to_rescore
from claimscore.plans.pseudonyms import with_tokens, without_persons
from claimscore.session import work_dir
from claimscore.sources.schemas import SETTLEMENTS
from tests.fixtures import settlement, write_tables


def test_double_paid_days_of_two_claims_that_overlap_by_three_days(spark):
    lines = [
        settlement("1", "A", "2020-01-01", start="2020-01-01", end="2020-01-11"),
        settlement("1", "A", "2020-01-01", start="2020-01-01", end="2020-01-11"),
        settlement("2", "B", "2020-01-08", start="2020-01-08", end="2020-01-10"),
        settlement("3", "A", "2020-01-10", start="2020-01-10", end="2020-01-12"),
        settlement("4", "C", "2020-01-01", last=None, start="2020-01-01", end="2020-01-11"),
        settlement("5", "C", "2020-01-01", start="2020-01-01", end="2020-01-11", gross="-5.00"),
    ]
    got = double_paid_days(spark.createDataFrame(lines, SETTLEMENTS))
    rows = {r["claim_id"]: (r["covered_days"], r["double_paid_days"], r["other_contract_days"]) for r in got.collect()}
    assert rows == {"1": (10, 3, 2), "2": (2, 2, 2), "3": (2, 1, 0), "4": (10, 0, 0), "5": (0, 0, 0)}


def test_periods_without_end_are_counted_in_full(spark):
    lines = [
        settlement("1", "A", "2020-01-01", start="2020-01-01", end="9999-12-31"),
        settlement("1", "A", "2020-01-01", start="2019-12-30", end="2020-01-03"),
        settlement("2", "B", "2020-01-08", start="2020-01-08", end="9999-12-30"),
    ]
    got = double_paid_days(spark.createDataFrame(lines, SETTLEMENTS))
    assert "sequence(period_start" not in got._jdf.queryExecution().toString()
    rows = {r["claim_id"]: (r["covered_days"], r["double_paid_days"], r["other_contract_days"]) for r in got.collect()}
    after = (dt.date(9999, 12, 30) - dt.date(2020, 1, 8)).days
    assert rows == {"1": (after + 10, after, after), "2": (after, after, after)}


def test_score_changes_list_new_claims_and_the_claims_they_raise(spark, tmp_path):
    lines = [
        settlement("1", "A", "2019-01-01", partition=202101),
        settlement("2", "B", "2019-06-01", partition=202102),
        settlement("3", "C", "2019-06-01", last="ROE", partition=202101),
    ]
    base = write_tables(spark, str(tmp_path / "in"), {"settlements": lines})
    for _ in range(2):
        got = {r["claim_id"]: (r["run_month"], r["is_new"], r["previous_score"], r["score"])
               for r in queries.monthly_score_changes(spark, base).collect()}
        assert got == {"1": (202102, False, 1, 2), "2": (202102, True, None, 2)}


def test_only_persons_with_new_lines_are_scored_again(spark):
    # Made-up claims: ROE and the unnamed claim 4 have nothing new in the last month.
    lines = [
        settlement("1", "A", "2019-01-01", partition=202101),
        settlement("2", "B", "2019-06-01", partition=202102),
        settlement("3", "C", "2019-06-01", last="ROE", partition=202101),
        settlement("4", "C", "2019-06-01", last=None, partition=202101),
        settlement("5", "C", "2019-06-01", last=None, partition=202102),
        settlement("5", "C", "2019-06-01", last=None, partition=202101),
    ]
    found = claims_to_rescore(spark.createDataFrame(lines, SETTLEMENTS), F.lit(202102))
    assert {(r["claim_id"], r["was_there"]) for r in found.collect()} == {("1", True), ("2", False), ("5", True)}
    plan = found._jdf.queryExecution().optimizedPlan().toString().split("\n")
    grouped = next(i for i, line in enumerate(plan) if "Aggregate" in line)
    assert any("LeftSemi" in line for line in plan[grouped:]) and not any("LeftSemi" in line for line in plan[:grouped])


def test_tokens_follow_the_person_and_the_secret(spark):
    people = [("ab", "c", "1980-01-01"), ("a", "bc", "1980-01-01"), ("ab", "c", "1980-01-01"), ("ab", None, "1980-01-01")]
    rows = spark.createDataFrame(people, "last_name string, first_name string, birth_date string")
    rows = rows.withColumns({"birth_date": F.to_date("birth_date"), "explanation": F.lit("ab c"), "score": F.lit(1)})

    def tokens(secret: str) -> list:
        found = without_persons(with_tokens(rows, secret))
        assert found.columns == ["person_token", "score"]
        return [r["person_token"] for r in found.collect()]

    one, other = tokens("made-up secret"), tokens("another one")
    assert one == tokens("made-up secret")
    assert one[0] == one[2] != one[1] and one[3] is None
    assert not {*one[:3]} & {*other[:3]}


def test_the_pseudonymised_export_writes_no_name_birth_date_or_secret(spark, tmp_path):
    # Made-up persons and secret, spelled so that they can't occur by chance.
    lines = [
        settlement("1", "A", "2019-01-01", last="ZORBLATT", first="Quendolin", birth="1961-02-03"),
        settlement("2", "B", "2020-01-03", last="ZORBLATT", first="Quendolin", birth="1961-02-03"),
        settlement("3", "A", "2019-01-01", last="VEXIMUND", first=None, birth="1961-02-03"),
    ]
    base = write_tables(spark, str(tmp_path / "in"), {"settlements": lines})
    folder = work_dir(spark).removeprefix("file://")

    def files() -> set[str]:
        return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}

    before = files()
    got = {r["claim_id"]: (r["person_token"], r["score"]) for r in queries.pseudonymised_scores_export(spark, base, "wobbly-secret").collect()}
    assert got["1"][0] == got["2"][0] and got["3"] == (None, None) and (got["1"][1], got["2"][1]) == (2, 3)
    written = [f for f in files() - before if f.endswith(".parquet")]
    assert len(written) >= 2
    for file in files() - before:
        text = str(pq.read_table(file).to_pylist()) if file.endswith(".parquet") else open(file, errors="replace").read()
        for secret in ("ZORBLATT", "Quendolin", "VEXIMUND", "1961", "datetime.date(1961", "wobbly-secret"):
            assert secret not in text, file

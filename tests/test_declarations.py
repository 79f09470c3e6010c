"""Hand-derived scores of declared claims; members and claims are made up for the tests."""

from __future__ import annotations

import datetime as dt

from claimscore.operators.declarations import score_declarations
from claimscore.sources.schemas import DECLARATIONS


def declared(number, claim, contract, member, loss, day):
    dates = [dt.date.fromisoformat(d) if d else None for d in (loss, day)]
    return (number, claim, contract, member, *dates)


ROWS = [
    declared(1, "a", "X", "m", "2018-01-10", "2018-02-01"),
    declared(2, "b", "Y", "m", "2019-01-12", "2019-02-01"),
    declared(3, "b", "Z", "n", "2019-01-12", "2019-03-01"),  # a second declaration of b
    declared(4, "c", "X", "m", "2017-01-09", "2019-02-01"),  # an old loss declared late
    declared(5, "d", None, "m", "2019-01-12", None),
    declared(6, "e", "X", None, "2019-01-12", "2019-02-01"),
]


def scores(spark, rows):
    found = score_declarations(spark.createDataFrame(rows, DECLARATIONS)).collect()
    return {r["claim_id"]: (r["contract_count"], r["recurrence_count"], r["month_count"], r["score"]) for r in found}


def test_a_claim_counts_what_its_member_declared_until_then(spark):
    assert scores(spark, ROWS) == {
        "a": (1, 0, 1, 1),
        "b": (2, 2, 2, 4),
        "c": (2, 0, 2, 2),
        "d": (0, 0, 0, 0),
        "e": (None, 0, 0, None),
    }


def test_later_declarations_leave_earlier_scores_unchanged(spark):
    until_2018 = [r for r in ROWS if r[5] and r[5].year <= 2018]
    all_scores = scores(spark, ROWS)
    assert scores(spark, until_2018) == {"a": all_scores["a"]}

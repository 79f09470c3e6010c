"""Hand-derived expected values for the scoring rules and the enrichment edge cases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from claimscore.functions.columns import is_yearly_recurrence
from claimscore.plans import queries
from tests.fixtures import D, book_file, contract, payment, settlement, write_tables


@pytest.fixture(scope="module")
def scoring_dir(spark):
    # Made-up persons A, B and C (C has no birth date) on contracts K1, K2, K3.
    settlements = [
        settlement("c1", "K1", "2017-03-10", last="ALPHA", first="Ann"),
        settlement("c2", "K1", "2018-03-10", last="ALPHA", first="Ann"),
        settlement("c3", "K2", "2019-03-20", last="ALPHA", first="Ann"),
        settlement("c4", "K3", "2019-12-30", last="BRAVO", first="Bob"),
        settlement("c5", "K3", "2020-06-01", last="CHARLIE", first="Cy", birth=None),
    ]
    files = [book_file(c, k, d) for c, k, d in [("c1", "K1", "2017-03-10"), ("c2", "K1", "2018-03-10"), ("c3", "K2", "2019-03-20")]]
    contracts = [contract("K1", "2017-03-01", "2018-03-01"), contract("K2", "2015-01-01", "2019-06-01")]
    payments = [payment(f"P{c}", f"F{c}", k, d) for c, k, d in [("c1", "K1", "2017-03-10"), ("c2", "K1", "2018-03-10"), ("c3", "K2", "2019-03-20")]]
    memberships = [("K1", "m1"), ("K1", "m2"), ("K2", "m3"), ("K2", "m4"), ("K2", "m5")]
    folder = tempfile.mkdtemp(prefix="claimscore-golden-")
    return write_tables(
        spark,
        folder,
        {
            "settlements": settlements,
            "claim_files": files,
            "contracts": contracts,
            "payments": payments,
            "memberships": memberships,
        },
    )


def test_end_to_end_scores(spark, scoring_dir):
    rows = {r["claim_id"]: r for r in queries.scored_claims(spark, scoring_dir).collect()}
    expected = {
        # claim: recurrence_count, contract_count, inception, amendment, small group, score
        "c1": (0, 2, 1, 0, 1, 2),
        "c2": (0, 2, 1, 1, 1, 2),
        "c3": (2, 2, 1, 0, 0, 4),
        "c4": (0, 1, 0, 0, 0, 1),
        "c5": (0, None, 0, 0, 0, None),
    }
    assert set(rows) == set(expected)
    for claim, values in expected.items():
        r = rows[claim]
        got = (
            r["recurrence_count"],
            r["contract_count"],
            r["inception_points"],
            r["amendment_points"],
            r["small_group_points"],
            r["score"],
        )
        assert got == values, claim
        assert r["explanation"] is not None


def test_recurrence_evidence_lists_newest_first(spark, scoring_dir):
    rows = {r["claim_id"]: r for r in queries.recurrence_evidence(spark, scoring_dir).collect()}
    assert [e["claim_id"] for e in rows["c3"]["evidence"]] == ["c2", "c1"]
    assert rows["c2"]["evidence"] == []


def test_other_contracts_include_later_and_list_earlier(spark, scoring_dir):
    rows = {r["claim_id"]: r for r in queries.other_contract_evidence(spark, scoring_dir).collect()}
    assert [(o["contract_id"], o["claim_id"]) for o in rows["c3"]["others"]] == [("K1", "c1")]
    assert rows["c1"]["others"] == []


def test_header_prints_calendar_year(spark, scoring_dir):
    rows = {r["claim_id"]: r for r in queries.scored_claims(spark, scoring_dir).collect()}
    assert "30-12-2019" in rows["c4"]["explanation"]
    assert "K1" in rows["c3"]["explanation"] and "c2" in rows["c3"]["explanation"]
    text = rows["c3"]["explanation"]
    # The claim itself, then other contracts with their claim, then earlier claims, newest first.
    places = [text.index(part) for part in ["c3", "K1", "c1", "Yearly recurrence", "c2"]]
    assert places == sorted(places)


MATCH = [366, 397, 702, 730, 762, 1067, 1127]
NO_MATCH = [0, 1, 30, 337, 364, 365, 398, 701, 763, 1066, 1128, -366, -400]


def test_recurrence_band_boundaries(spark):
    df = spark.createDataFrame([(g,) for g in MATCH + NO_MATCH], "gap int")
    got = {r["gap"]: r["m"] for r in df.select("gap", is_yearly_recurrence(F.col("gap"), 30).alias("m")).collect()}
    assert all(got[g] for g in MATCH)
    assert not any(got[g] for g in NO_MATCH)


def test_recurrence_boundaries_through_the_band_join(spark):
    base = dt.date(2012, 1, 1)
    lines = [settlement("x0", "K1", base.isoformat())]
    for i, gap in enumerate(MATCH + [g for g in NO_MATCH if g > 0]):
        lines.append(settlement(f"x{i + 1}", "K1", (base + dt.timedelta(days=gap)).isoformat()))
    folder = write_tables(spark, tempfile.mkdtemp(prefix="claimscore-bands-"), {"settlements": lines})
    pairs = queries.recurrence_pairs(spark, folder).where("earlier_claim_id = 'x0'").collect()
    assert sorted(r["gap_days"] for r in pairs) == sorted(MATCH)


@pytest.fixture(scope="module")
def edge_dir(spark):
    # Made-up edge cases, one per claim id.
    s = [
        settlement("n1", "K1", "2020-01-05", status=None),
        settlement("n2", "K1", "2020-01-05", handling=None),
        settlement("n3", None, "2020-01-05"),
        settlement("n4", "K1", "2020-01-05", status="clos"),
        settlement("p1", "K1", "2020-01-01", start="2020-01-01", end="2020-01-10", last="PER"),
        settlement("p1", "K1", "2020-01-01", start="2020-01-11", end="2020-01-31", last="PER"),
        settlement("d1", "K1", "2020-02-01", last="DUP"),
        settlement("d1", "K1", "2020-02-01", last="DUP"),
        settlement("g1", "K1", "2020-03-01", guarantee="ITTM", last="TWO"),
        settlement("g1", "K1", "2020-03-01", guarantee="ITTA", last="TWO"),
        settlement("u1", "K1", "2020-04-01", guarantee="ZZZ", last="UNK"),
        settlement("t1", "K2", "2020-05-01", last="TWOPAY"),
        settlement("e29", "K4", "2020-05-01", last="EFF"),
        settlement("e30", "K5", "2020-05-01", last="EFF"),
        settlement("nd", "K1", None, last="NODATE"),
    ]
    files = [
        book_file("t1", "K2", "2020-05-01"),
        book_file("e29", "K4", "2020-05-01"),
        book_file("e30", "K5", "2020-05-01"),
        book_file("u1", "K1", "2020-04-01"),
    ]
    contracts = [
        contract("K1", "2019-01-01", None),
        contract("K2", "2019-01-01", None),
        contract("K4", "2020-05-30", None),
        contract("K5", "2020-05-31", None),
    ]
    payments = [
        payment("pa", "Ft1", "K2", "2020-05-01"),
        payment("pb", "Ft1", "K2", "2020-05-03"),
        payment("pc", "Fe29", "K4", "2020-05-01"),
        payment("pd", "Fe30", "K5", "2020-05-01"),
    ]
    memberships = [("K1", "m1"), ("K1", "m1"), ("K1", None), ("K2", None)]
    portfolio = [("K1", "12345678900011", "75001"), ("K1", "98765432100011", "75002")]
    folder = tempfile.mkdtemp(prefix="claimscore-edges-")
    return write_tables(
        spark,
        folder,
        {
            "settlements": s,
            "claim_files": files,
            "contracts": contracts,
            "payments": payments,
            "memberships": memberships,
            "portfolio": portfolio,
        },
    )


def test_scope_drops_nulls_and_lower_case(spark, edge_dir):
    ids = {r["claim_id"] for r in queries.rollup_claims(spark, edge_dir).collect()}
    assert not ids & {"n1", "n2", "n3", "n4"}


def test_rollup_periods_and_repeats(spark, edge_dir):
    rows = {r["claim_id"]: r for r in queries.rollup_claims(spark, edge_dir).collect() if r["claim_id"] in ("p1", "d1")}
    assert rows["p1"]["paid_days"] == 29
    assert rows["p1"]["first_period_end"] == D("2020-01-10")
    assert rows["d1"]["gross_total"] == 200


def test_two_guarantees_fail_uniqueness(spark, edge_dir):
    report = queries.check_unique(spark, edge_dir).collect()[0]
    assert report["passed"] is False and report["duplicated_keys"] == 1


def test_unknown_guarantee_has_no_event_kind(spark, edge_dir):
    rows = [r for r in queries.with_guarantee(spark, edge_dir).collect() if r["claim_id"] == "u1"]
    assert rows[0]["event_kind"] is None
    kinds = {r["guarantee_code"]: r["event_kind"] for r in queries.classify_event(spark, edge_dir).collect()}
    assert kinds["ITTA"] == "work_accident" and kinds["INV1"] == "other"


def test_timeline_edges(spark, edge_dir):
    rows = queries.with_timeline(spark, edge_dir).collect()
    by_claim: dict[str, list] = {}
    for r in rows:
        by_claim.setdefault(r["claim_id"], []).append(r)
    assert len(by_claim["t1"]) == 2
    assert by_claim["u1"][0]["effective_date"] is None
    report = {r["stage"]: r for r in queries.check_row_count(spark, edge_dir).collect()}
    assert report["guarantee"]["passed"] and not report["timeline"]["passed"]


def test_inception_threshold(spark, edge_dir):
    rows = {r["claim_id"]: r for r in queries.inception_proximity(spark, edge_dir).collect()}
    assert rows["e29"]["inception_points"] == 1 and rows["e29"]["inception_delay"] == 29
    assert rows["e30"]["inception_points"] == 0


def test_headcount_counts_member_rows(spark, edge_dir):
    counts = {r["contract_id"]: r["headcount"] for r in queries.contract_headcount(spark, edge_dir).collect()}
    assert counts == {"K1": 2, "K2": 0}
    flags = {r["claim_id"]: r for r in queries.small_group(spark, edge_dir).collect()}
    assert flags["t1"]["small_group_points"] == 1
    assert flags["e29"]["headcount"] is None and flags["e29"]["small_group_points"] == 0


def test_two_legal_units_give_two_rows(spark, edge_dir):
    rows = [r for r in queries.with_portfolio(spark, edge_dir).collect() if r["claim_id"] == "d1"]
    assert sorted(r["legal_unit_id"] for r in rows) == ["123456789", "987654321"]


def test_null_loss_date_scores_without_error(spark, edge_dir):
    rows = {r["claim_id"]: r for r in queries.fraud_score(spark, edge_dir).collect()}
    assert rows["nd"]["recurrence_count"] == 0 and rows["nd"]["contract_count"] == 1


def test_same_day_claim_on_other_contract_is_listed(spark):
    lines = [
        settlement("a", "K1", "2020-01-01"),
        settlement("b", "K2", "2020-01-01"),
        settlement("c", "K2", "2019-01-01", guarantee=None),
        settlement("d", "K3", "2021-01-01"),
    ]
    folder = write_tables(spark, tempfile.mkdtemp(prefix="claimscore-same-day-"), {"settlements": lines})
    rows = {r["claim_id"]: r for r in queries.other_contract_evidence(spark, folder).collect()}
    assert [(o["contract_id"], o["claim_id"]) for o in rows["a"]["others"]] == [("K2", "c")]
    assert [(o["contract_id"], o["claim_id"]) for o in rows["b"]["others"]] == [("K1", "a")]
    assert [o["contract_id"] for o in rows["d"]["others"]] == ["K1", "K2"]


def test_claim_summary_names_every_field(spark, scoring_dir):
    rows = {r["claim_id"]: r["summary"] for r in queries.claim_summary(spark, scoring_dir).collect()}
    text = rows["c4"]
    places = [text.index(part) for part in ["c4", "K3", "30-12-2019", "Sick leave cover", "BRAVO", "Bob"]]
    assert places == sorted(places) and all(t is not None for t in rows.values())


def test_summary_prints_a_placeholder_for_missing_values(spark):
    lines = [settlement("z1", "K1", None, guarantee="DC", first=None)]
    folder = write_tables(spark, tempfile.mkdtemp(prefix="claimscore-summary-"), {"settlements": lines})
    text = queries.claim_summary(spark, folder).collect()[0]["summary"]
    assert text == 'Claim z1 on contract K1: loss of -, guarantee "-", insured DOE, -.'

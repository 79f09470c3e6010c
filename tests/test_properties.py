"""Person rules against a brute-force model, on generated claims with a hot identity.

The generator draws many claims for a few persons (one of them owns most
claims, like a placeholder identity), with repeated dates, NULL parts and
NULL guarantees. The model computes every rule by comparing each claim with
every other claim of its person, which is the definition; the library must
give the same answer with its windows and band join, whatever the number of
shuffle partitions.
"""

from __future__ import annotations

from dataclasses import replace
import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscore.functions.columns import CLAIM_KEY
from claimscore.config import DEFAULT
from claimscore.operators import rules
from claimscore.operators.claims import partial_claims
from claimscore.sources.schemas import SETTLEMENTS
from tests.fixtures import settlement

PERSONS = [("HOT", "X", "1900-01-01"), ("AMY", "A", "1970-05-05"), ("BEN", "B", None), ("amy", "A", "1970-05-05")]


def make_lines(seed: int, n: int) -> list[tuple]:
    rnd = random.Random(seed)
    start = dt.date(2012, 1, 1)
    lines = []
    for i in range(n):
        last, first, birth = PERSONS[0] if rnd.random() < 0.6 else rnd.choice(PERSONS[1:])
        day = rnd.choice([0, 1, 3, 365, 366, 380, 397, 398, 730, 731, 1067, 1100, 1500, 2000, 2010, 2011])
        day += rnd.choice([0, 0, 0, 2])
        loss = None if rnd.random() < 0.05 else (start + dt.timedelta(days=day)).isoformat()
        lines.append(
            settlement(
                f"c{rnd.randrange(n // 2)}",
                f"K{rnd.randrange(5)}",
                loss,
                last=last,
                first=first,
                birth=birth,
                guarantee=rnd.choice(["ITTM", "ITTA", None]),
            )
        )
    return lines


def claims_of(spark, lines) -> DataFrame:
    return partial_claims(spark.createDataFrame(lines, SETTLEMENTS))


def model(claims: list[dict]) -> dict[tuple, dict]:
    """Every rule by pairwise comparison within each person."""
    by_person = defaultdict(list)
    for c in claims:
        if c["last_name"] is not None and c["first_name"] is not None and c["birth_date"] is not None:
            by_person[(c["last_name"], c["first_name"], c["birth_date"])].append(c)
    out = {}
    for c in claims:
        key = tuple(c[k] for k in CLAIM_KEY)
        person = (c["last_name"], c["first_name"], c["birth_date"])
        mates = by_person.get(person, []) if None not in person else []
        a = c["loss_date"]
        res = {"contract_count": len({m["contract_id"] for m in mates}) if mates else None}
        dated = [m for m in mates if m["loss_date"] is not None] if a is not None else []
        triples = {(m["claim_id"], m["loss_date"], m["guarantee_code"]) for m in dated}
        matches = [t for t in triples if (a - t[1]).days >= 366 and ((a - t[1]).days - 2 + 30) % 365 <= 60]
        res["recurrence_count"] = len(matches)
        res["evidence"] = [
            (t[0], t[1], t[2])
            for t in sorted(matches, key=lambda t: (t[1], t[0], "" if t[2] is None else "~" + t[2]), reverse=True)
        ]
        quads = {(m["claim_id"], m["loss_date"], m["guarantee_code"], m["contract_id"]) for m in dated}
        own = (c["claim_id"], a, c["guarantee_code"], c["contract_id"])
        per_contract = {}
        for q in quads:
            if q == own or q[1] > a or q[3] == c["contract_id"]:
                continue
            rank = (q[1], q[0], "" if q[2] is None else "~" + q[2])
            if q[3] not in per_contract or rank < per_contract[q[3]][0]:
                per_contract[q[3]] = (rank, q)
        res["others"] = [(k, v[1][0], v[1][1], v[1][2]) for k, v in sorted(per_contract.items())]
        others_rows = [m for m in dated if m is not c]
        res["same_day_count"] = sum(1 for m in others_rows if m["loss_date"] == a)
        res["nearby_count"] = sum(1 for m in dated if 1 <= abs((m["loss_date"] - a).days) <= 3)
        res["anniversary_count"] = sum(
            1 for m in dated if (m["loss_date"].month, m["loss_date"].day) == (a.month, a.day) and m["loss_date"].year != a.year
        )
        res["near_anniversary_count"] = sum(
            1
            for m in dated
            if m["loss_date"].month == a.month and m["loss_date"].year != a.year and 1 <= abs(m["loss_date"].day - a.day) <= 3
        )
        res["month_count"] = sum(1 for m in dated if (m["loss_date"].year, m["loss_date"].month) == (a.year, a.month))
        out[key] = res
    return out


NAMES = [
    "recurrence_count",
    "evidence",
    "contract_count",
    "others",
    "same_day_count",
    "nearby_count",
    "anniversary_count",
    "near_anniversary_count",
    "month_count",
]


def library(claims: DataFrame) -> dict[tuple, dict]:
    table = rules.person_rules(claims, calendar=True, contracts=True, recurrence="evidence")
    rows = rules.with_rules(claims.select(*CLAIM_KEY), table, NAMES).collect()
    out = {}
    for r in rows:
        res = {n: r[n] for n in NAMES}
        res["evidence"] = [tuple(e) for e in r["evidence"]]
        res["others"] = [tuple(o) for o in r["others"]]
        out[tuple(r[k] for k in CLAIM_KEY)] = res
    return out


@pytest.mark.parametrize("seed,n,partitions", [(1, 60, 8), (2, 200, 3), (3, 400, 16)])
def test_person_rules_match_brute_force(spark, seed, n, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        claims = claims_of(spark, make_lines(seed, n))
        expected = model([r.asDict() for r in claims.collect()])
        got = library(claims)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got.keys() == expected.keys()
    for key in expected:
        assert got[key] == expected[key], key


@pytest.mark.parametrize("tolerance", [0, 100, 150])
def test_recurrences_at_other_tolerances(spark, tolerance):
    claims = claims_of(spark, make_lines(4, 200))
    rows = [r.asDict() for r in claims.collect()]
    thresholds = replace(DEFAULT.thresholds, recurrence_tolerance=tolerance)
    table = rules.person_rules(claims, thresholds, recurrence="evidence")
    got = rules.with_rules(claims.select(*CLAIM_KEY), table, ["recurrence_count"]).collect()
    for r in got:
        person = (r["last_name"], r["first_name"], r["birth_date"])
        earlier = {
            (m["claim_id"], m["loss_date"], m["guarantee_code"])
            for m in rows
            if None not in person and (m["last_name"], m["first_name"], m["birth_date"]) == person
            if r["loss_date"] and m["loss_date"] and (gap := (r["loss_date"] - m["loss_date"]).days) >= 366
            and (gap - 2 + tolerance) % 365 <= 2 * tolerance
        }
        assert r["recurrence_count"] == len(earlier), r


def test_later_claim_never_changes_earlier_results(spark):
    lines = make_lines(7, 150)
    claims = claims_of(spark, lines)
    before = library(claims)
    later = settlement("late", "K9", "2030-01-01", last="HOT", first="X", birth="1900-01-01")
    after = library(claims_of(spark, lines + [later]))
    for key, res in before.items():
        assert after[key]["recurrence_count"] == res["recurrence_count"]
        assert after[key]["evidence"] == res["evidence"]
        assert after[key]["others"] == res["others"]


def test_hot_identity_is_reduced_to_one_row_per_date(spark):
    """Thousands of claims of one placeholder person become one row per loss date."""
    base = dt.date(2015, 1, 1)
    dates = [base + dt.timedelta(days=d) for d in (0, 1, 2, 370, 371, 740, 1100, 1461)]
    lines = [
        settlement(f"h{i}", f"K{i % 40}", dates[i % len(dates)].isoformat(), last="UNKNOWN", first="UNKNOWN", birth="1900-01-01")
        for i in range(4000)
    ]
    claims = claims_of(spark, lines)
    table = rules.person_rules(claims, calendar=True, contracts=True, recurrence="count")
    assert table.count() == len(dates)
    got = {r["loss_date"]: r for r in table.collect()}
    per_date = {d: sum(1 for i in range(4000) if dates[i % len(dates)] == d) for d in dates}
    for a in dates:
        expected = sum(n for b, n in per_date.items() if (a - b).days >= 366 and ((a - b).days - 2 + 30) % 365 <= 60)
        assert (got[a]["recurrence_count"] or 0) == expected
        assert got[a]["contract_count"] == 40


def test_claims_of_a_crowded_date_are_dealt_out_to_several_tasks(spark):
    # Each claim of the placeholder lists its other contracts, so a date with many of its claims is much work.
    lines = [settlement(f"c{i}", f"K{i}", "2020-01-01" if i % 2 else "2021-02-01", last="HOT") for i in range(80)]
    claims = claims_of(spark, lines + [settlement("d", "K1", "2020-01-01"), settlement("e", "K2", None, last="HOT")])
    table = rules.person_rules(claims, calendar=False)
    crowded = rules.crowded_dates(claims, listed=400)
    assert rules.crowded_dates(claims) is None and sorted(r["_parts"] for r in crowded.collect()) == [8, 8]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        names = ["evidence", "others", "contract_count"]
        got = rules.with_rules(claims, table, names, crowded=crowded)
        tasks = got.where("last_name = 'HOT' AND loss_date = '2020-01-01'").select(F.spark_partition_id()).distinct().count()
        assert tasks > 1
        assert sorted(got.collect(), key=repr) == sorted(rules.with_rules(claims, table, names).collect(), key=repr)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)

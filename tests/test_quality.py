"""Repeated settlement lines: hand-built lines with exact copies, near copies and out-of-scope copies."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from claimscore.plans import queries
from tests.fixtures import D, contract, settlement, write_tables


def test_duplicate_settlement_lines(spark):
    # Made-up claims. c1 has a line three times and a reversal line with no net
    # amount and a backwards period twice; c2's person has no last name; c3 is
    # open; c4's two lines differ only in their settlement month; c5 is on a
    # denied contract.
    line_a = settlement("c1", "K1", "2020-01-01", start="2020-01-01", end="2020-01-11")
    line_b = settlement("c1", "K1", "2020-01-01", start="2020-03-01", end="2020-03-05")
    line_c = settlement("c1", "K1", "2020-01-01", start="2020-02-01", end="2020-01-25", gross="-40.00", net=None)
    unnamed = settlement("c2", "K2", "2020-05-01", last=None, start="2020-05-01", end="2020-05-11")
    open_line = settlement("c3", "K2", "2020-06-01", status="OUV")
    resettled = [settlement("c4", "K2", "2020-07-01", partition=p) for p in (202101, 202102)]
    denied = settlement("c5", "10000003", "2020-08-01")
    rows = [line_a] * 3 + [line_b] + [line_c] * 2 + [unnamed] * 2 + [open_line] * 2 + resettled + [denied] * 2
    folder = write_tables(spark, tempfile.mkdtemp(prefix="claimscore-dupes-"), {"settlements": rows})

    got = {r["claim_id"]: r for r in queries.duplicate_settlement_lines(spark, folder).collect()}

    assert sorted(got) == ["c1", "c2"]
    c1 = got["c1"]
    assert (c1["repeated_lines"], c1["extra_copies"]) == (2, 3)
    assert c1["extra_gross"] == Decimal("160.00")
    assert c1["extra_net"] == Decimal("180.00")
    assert c1["extra_paid_days"] == 2 * 10 - 7
    c2 = got["c2"]
    assert c2["last_name"] is None
    assert (c2["repeated_lines"], c2["extra_copies"], c2["extra_gross"], c2["extra_paid_days"]) == (
        1,
        1,
        Decimal("100.00"),
        10,
    )


def test_contract_date_anomalies(spark):
    # Made-up contracts. K1 is amended before it starts; K2 has two amended
    # dates in the snapshot (a third row in an older snapshot does not count);
    # K3 starts after its first in-scope loss; K4 starts after a loss that is
    # out of scope only; K5 repeats one amended date next to a NULL one; K6 has
    # no claims.
    contracts = [
        contract("K1", "2019-01-01", "2018-06-01"),
        contract("K2", "2015-01-01", "2016-01-01"),
        contract("K2", "2015-01-01", "2017-01-01"),
        contract("K2", "2015-01-01", "2014-01-01", snapshot=202101),
        contract("K3", "2020-03-01", None),
        contract("K4", "2020-06-01", None),
        contract("K5", "2015-01-01", "2016-01-01"),
        contract("K5", "2015-01-01", "2016-01-01"),
        contract("K5", "2015-01-01", None),
        contract("K6", "2015-01-01", None),
    ]
    settlements = [
        settlement("c1", "K1", "2019-05-01"),
        settlement("c3", "K3", "2020-02-15"),
        settlement("c3b", "K3", "2020-04-15"),
        settlement("c4", "K4", "2020-07-01"),
        settlement("c4b", "K4", "2020-01-01", status="OUV"),
        settlement("c5", "K5", "2016-05-01"),
    ]
    folder = write_tables(
        spark,
        tempfile.mkdtemp(prefix="claimscore-contract-dates-"),
        {"contracts": contracts, "settlements": settlements},
    )

    got = {r["contract_id"]: r for r in queries.contract_date_anomalies(spark, folder).collect()}

    assert sorted(got) == ["K1", "K2", "K3"]
    assert got["K1"]["amended_before_effective"] and not got["K1"]["effective_after_first_loss"]
    assert (got["K2"]["snapshot_rows"], got["K2"]["amended_dates"]) == (2, 2)
    assert not got["K2"]["amended_before_effective"] and got["K2"]["first_loss_date"] is None
    assert got["K3"]["effective_after_first_loss"]
    assert (got["K3"]["effective_date"], got["K3"]["first_loss_date"]) == (D("2020-03-01"), D("2020-02-15"))

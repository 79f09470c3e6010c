"""Spelling-insensitive identities against a Python model of the same normalisation."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

from claimscore.operators.identity import normalized_contract_multiplicity, person_identity_variants
from claimscore.operators.claims import partial_claims
from claimscore.sources.schemas import SETTLEMENTS
from tests.fixtures import D, settlement


def loose(name: str) -> str:
    base = "".join(ch for ch in unicodedata.normalize("NFD", name) if not unicodedata.combining(ch))
    return base.replace("-", " ").strip().casefold()


# Made-up spellings of a few insured persons.
LINES = [
    settlement("a1", "K1", "2020-01-01", last="DUPRÉ", first="Élodie"),
    settlement("a2", "K2", "2020-02-01", last="dupré", first="élodie"),
    settlement("a3", "K3", "2020-03-01", last=unicodedata.normalize("NFD", "DUPRÉ"), first="Élodie "),
    settlement("b1", "K1", "2020-01-01", last="MARTIN-LEROY", first="Jean"),
    settlement("b2", "K4", "2020-01-05", last="MARTIN LEROY", first="Jean"),
    settlement("c1", "K1", "2020-01-01", last="DUPRÉ", first="Élodie", birth="1990-01-01"),
    settlement("n1", "K5", "2020-01-01", last=None, first="Jean"),
]


def test_variants_match_model(spark):
    claims = partial_claims(spark.createDataFrame(LINES, SETTLEMENTS))
    rows = person_identity_variants(claims).collect()
    groups = defaultdict(set)
    for line in LINES:
        if line[7] is not None and line[8] is not None and line[9] is not None:
            groups[(loose(line[7]), loose(line[8]), line[9])].add((line[7], line[8]))
    assert sorted(r["variant_count"] for r in rows) == sorted(len(v) for v in groups.values())
    dupre = next(r for r in rows if r["variant_count"] == 3)
    assert dupre["contract_count"] == 3 and dupre["claim_count"] == 3
    assert dupre["last_name"] == min(v[0] for v in groups[(loose("DUPRÉ"), loose("Élodie"), D("1980-01-01"))])


def test_hidden_contracts(spark):
    claims = partial_claims(spark.createDataFrame(LINES, SETTLEMENTS))
    rows = {r["claim_id"]: r for r in normalized_contract_multiplicity(claims).collect()}
    assert (rows["a1"]["contract_count"], rows["a1"]["normalized_contract_count"]) == (1, 3)
    assert rows["b2"]["hidden_contracts"] == 1
    assert rows["c1"]["hidden_contracts"] == 0
    assert rows["n1"]["contract_count"] is None and rows["n1"]["hidden_contracts"] is None

"""Fingerprints against the exact shingle sets of small made-up texts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from claimscore.llm import fingerprints as fp
from tests.llm.texts import ODD, documents, some_words


def shingles(text: str | None, n: int = 5) -> set:
    words = [w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def texts() -> list:
    base = some_words(1, 3000)
    mixed = [" ".join(base[:a] + some_words(a + b, b)) for a, b in ((3000, 0), (2000, 1000), (1000, 2000), (100, 0), (40, 60), (2, 0))]
    return [*ODD, *mixed, mixed[0].upper(), " ".join(some_words(9, 60_000)), " ".join(["same"] * 500)]


def test_estimates_are_near_the_exact_shares(spark):
    given = texts()
    docs = fp.with_fingerprint(documents(spark, given).withColumn("fingerprint", F.lit(1)))
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "fingerprint"]
    pairs = docs.alias("a").join(docs.alias("b"), F.lit(True)).where("a.doc_id IS NOT NULL AND b.doc_id IS NOT NULL")
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    found = pairs.select("a.doc_id", "b.doc_id", fp.resemblance(a, b), fp.containment(a, b), fp.shingle_count(a)).collect()
    assert len(found) == len(given) ** 2
    for i, j, alike, inside, count in found:
        one, other = shingles(given[i]), shingles(given[j])
        assert alike == pytest.approx(len(one & other) / len(one | other) if one | other else 1, abs=0.16)
        assert count == pytest.approx(len(one), rel=0.3)
        if inside is not None:
            sampled = min(len(one), fp.SIZE * len(one) / max(1, len(one | other)))
            assert inside == pytest.approx(len(one & other) / len(one) if one else 1, abs=2 / max(1, sampled) ** 0.5)
        if max(len(one), len(other)) < 64:
            assert alike == pytest.approx(len(one & other) / len(one | other) if one | other else 1)


def test_equal_texts_and_odd_texts(spark):
    rows = fp.with_fingerprint(documents(spark, [*texts(), *texts()])).withColumn("w", fp.written(F.col("fingerprint"))).collect()
    by_id, n = {r.doc_id: r for r in rows}, len(texts())
    assert all(by_id[i].w == by_id[n + i].w for i in range(n))
    assert by_id[None].w == by_id[0].w == by_id[1].w == "" and len(by_id[4].w) == 16
    assert by_id[len(ODD)].w == by_id[len(ODD) + 6].w and len(by_id[len(ODD)].w) == 16 * fp.SIZE
    assert all(r.fingerprint == sorted(set(r.fingerprint)) for r in rows)


def test_merged_fingerprints_equal_those_of_all_shingles(spark):
    rows = [(i % 3 if i % 7 else None, t) for i, t in enumerate([*texts(), *texts()])]
    parts = fp.with_fingerprint(spark.createDataFrame([*rows, (9, None)], "part int, text string"), size=32)
    merged = {r.part: r.fingerprint for r in fp.merged_fingerprints(parts, ["part"], size=32).collect()}
    hashes: dict = {}
    for r in fp.with_fingerprint(parts, size=1 << 30).collect():
        hashes.setdefault(r.part, set()).update(r.fingerprint)
    assert merged == {part: sorted(own)[:32] for part, own in hashes.items()} and merged[9] == []


def test_no_documents(spark):
    none = fp.with_fingerprint(documents(spark, []).where("false"))
    assert none.collect() == [] and fp.merged_fingerprints(none, ["source"]).collect() == []

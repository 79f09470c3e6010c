"""Vector codes and codebooks against plain Lloyd rounds over all vectors."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from claimscore.llm.codebooks import build_tree, compress_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(vectors: list[list], parts: int, entries: int, rounds: int, scale: int):
    """Codes, errors and codebooks of vectors given in the order of their ids, with whole numbers of any size."""
    width = -(-len(vectors[0]) // parts)
    whole = [[math.floor(Fraction(float(np.float32(x))) * scale) for x in v] + [0] * (width * parts - len(v)) for v in vectors]
    cut = [[v[p * width : (p + 1) * width] for v in whole] for p in range(parts)]
    books = [[list(v) for v in own[:entries]] for own in cut]

    def apart(v, e):
        return sum((a - b) ** 2 for a, b in zip(v, e))

    def assign():
        return [[min(range(len(books[p])), key=lambda e: (apart(v, books[p][e]), e)) for v in cut[p]] for p in range(parts)]

    for _ in range(rounds):
        for p, codes in enumerate(assign()):
            for e in range(len(books[p])):
                if own := [v for v, code in zip(cut[p], codes) if code == e]:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    codes = assign()
    errors = [sum(apart(cut[p][i], books[p][codes[p][i]]) for p in range(parts)) for i in range(len(vectors))]
    return [list(c) for c in zip(*codes)], errors, books


def check(spark, vectors, n_files=3, **given):
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(n_files)
    found, books = compress_vectors(table, **given)
    codes, errors, wanted = plain_codes(vectors, **({"parts": 8, "entries": 16, "rounds": 6, "scale": 4096} | given))
    assert books.tolist() == wanted
    got = {r.vec_id: r for r in found.collect()}
    assert [(got[i].code, got[i].error, got[i].label) for i in range(len(vectors))] == [(c, e, i % 3) for i, (c, e) in enumerate(zip(codes, errors))]


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    close = rng.normal(size=(12, 16))[rng.integers(0, 12, 700)] + 0.02 * rng.normal(size=(700, 16))
    check(spark, np.concatenate([close, rng.normal(size=(200, 16)), close[:50]]).astype(np.float32).tolist())


def test_ties_few_vectors_and_uneven_parts(spark):
    rng = np.random.default_rng(5)
    check(spark, rng.integers(-2, 3, size=(300, 6)).tolist(), parts=4, entries=5, rounds=3, scale=1)
    check(spark, rng.normal(size=(11, 8)).tolist(), parts=8, entries=16, rounds=2)
    check(spark, [[0.5, -0.5]] * 40, parts=2, entries=4, rounds=2)


def test_whole_nodes_are_assigned_by_their_sum():
    rng = np.random.default_rng(6)
    entries = rng.integers(-4000, 4000, size=(16, 8))
    points = entries[rng.integers(0, 16, 4096)] + rng.integers(-60, 60, size=(4096, 8))
    runs = [np.concatenate(x) for x in zip(*nearest(build_tree(points, 8), entries))]
    assert (runs[1] - runs[0]).sum() == 4096 and len(runs[0]) < 1000
    best = ((points[:, None] - entries) ** 2).sum(2).argmin(1)
    for e in range(16):
        assert runs[2][runs[3] == e].sum(0).tolist() == points[best == e].sum(0).tolist()


def test_odd_rows(spark):
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0], [1e30, -1e30]]
    rows = [(i, v, None) for i, v in enumerate([[1.0, 2.0], *odd, [1.0, 2.0]])] + [(None, [1.0, 2.5], 1), (0, [1.0, 2.0], 2)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS code", "1 AS `a.b`", "'y' AS vector")
    found, _ = compress_vectors(table, parts=2, entries=2)
    assert found.columns == ["vec_id", "label", "a.b", "vector", "code", "error"]
    assert sorted((-1 if r.vec_id is None else r.vec_id) for r in found.collect()) == [-1, 0, 0, 7, 8]
    assert compress_vectors(table.where("false"))[0].collect() == []
    assert compress_vectors(table.where("vec_id BETWEEN 1 AND 5"))[0].collect() == []

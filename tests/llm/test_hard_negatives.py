"""Hard negatives against all scores of small made-up tables."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from claimscore.llm.hard_negatives import SortedLists, best_in_windows, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain(rows: list[tuple], every: int, scale: int) -> list[tuple]:
    whole = [(i, [math.floor(float(np.float32(x)) * scale) for x in v], label) for i, v, label in rows]
    out = []
    for at, (anchor, q, label) in enumerate(whole):
        if anchor is None or anchor % every:
            continue
        scored = [(-sum(a * b for a, b in zip(q, v)), i is None, i or 0, own) for k, (i, v, own) in enumerate(whole) if k != at]
        for score, none, positive, _ in sorted(x for x in scored if x[3] == label)[:5]:
            fit = sorted(x for x in scored if x[3] != label and 80 * -score <= 100 * -x[0] <= 100 * -score)[:5]
            names = [(None if x[1] else x[2], -x[0]) for x in fit]
            out += [(anchor, None if none else positive, r + 1, i, -score, s) for r, (i, s) in enumerate(names)]
    return out


def check(spark, rows, every=10, scale=256, **given):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % every == 0, scale=scale, **given)
    assert found.columns == COLUMNS
    key = lambda r: tuple((x is None, x or 0) for x in r)
    got, wanted = sorted(map(tuple, found.collect()), key=key), sorted(plain(rows, every, scale), key=key)
    assert got == wanted
    return got


def test_equals_all_scores(spark):
    rng = np.random.default_rng(7)
    near = rng.normal(size=(20, 16))[rng.integers(0, 20, 900)] + 0.3 * rng.normal(size=(900, 16))
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(near.astype(np.float32))]
    for block_rows in (16_384, 100):
        assert check(spark, rows, block_rows=block_rows)


def test_ties_and_repeated_rows(spark):
    rng = np.random.default_rng(8)
    rows = [(int(rng.integers(0, 150)), v.tolist(), i % 3) for i, v in enumerate(rng.integers(-2, 3, size=(400, 5)).astype(float))]
    check(spark, [*rows, *rows[:30], (None, [1.0] * 5, 1), *[(1000 + i, [2.0] * 5, i % 2) for i in range(300)]], scale=1, block_rows=150)


def test_searches_end_before_all_rows_are_met():
    rng = np.random.default_rng(9)
    rows = np.floor(rng.normal(size=(8000, 4)) * 50)
    rows[:40] = 4 * 50
    lists, anchors = SortedLists(rows), np.full((3, 4), 50.0)
    depths: list[int] = []
    met = lists.met
    lists.met = lambda up, down, depth: depths.append(depth) or met(up, down, depth)
    low, high = np.array([[-(10**9)]] * 3), np.array([[10**9]] * 3)
    found = list(best_in_windows(anchors, lists, np.ones((3, 8000), bool), low, high, 5))
    assert sorted(np.concatenate([f[2] for f in found]).tolist()) == sorted(list(range(5)) * 3) and max(depths) < 1000


def test_odd_rows(spark):
    odd = [(0, None, 1), (10, [None, 1.0], 1), (20, [float("nan"), 1.0], 1), (30, [1.0, 1.0], None), (40, [float("inf"), 1.0], 1)]
    plainly = [(50, [1.0, 1.0], 1), (51, [1.0, 1.0], 1), (52, [1.0, 0.9], 2), (53, [2.0], 2), (54, [], 2), (60, [0.0, 0.0], 1)]
    table = spark.createDataFrame([*odd, *plainly], SCHEMA).selectExpr("*", "1 AS row", "2 AS anchor")
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).where("anchor_id = 50 AND positive_id = 51").collect()
    assert [(r.rank, r.negative_id) for r in found] == [(1, 53), (2, 52)]
    assert mine_hard_negatives(table.where("false"), F.lit(True)).collect() == []
    assert mine_hard_negatives(table, F.lit(False)).collect() == []

"""Vector links and groups against the full matrix of cosines."""

from __future__ import annotations

import numpy as np

from claimscore.llm.vectors import Tiles, deal_blocks, near_duplicate_vectors
from tests.llm.test_simhash import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_equal_all_cosines(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    close = centres[rng.integers(0, 30, 500)] + rng.normal(size=(500, 24)) * rng.choice([0.05, 0.2, 0.25], (500, 1))
    matrix = np.concatenate([close, rng.normal(size=(200, 24)), close[:40], close[:40], 3 * close[50:60]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(matrix)]
    n = len(rows)
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0]]
    docs = spark.createDataFrame([*rows, *((n + i, v, 0) for i, v in enumerate(odd)), (None, rows[0][1], 0)], SCHEMA)
    unit = matrix.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    links = near.sum(1)
    links[(near[0]) | (np.arange(n) == 0)] += 1
    wanted = smallest_reachable(list(range(n)), list(zip(*np.nonzero(near))))
    for tile_rows, block_rows in ((64, 16_384), (4096, 16_384), (256, 100)):
        got = {r.vec_id: r for r in near_duplicate_vectors(docs, tile_rows=tile_rows, block_rows=block_rows).collect()}
        assert {i: got[i].n_links for i in range(n)} == dict(enumerate(links.tolist()))
        assert {i: got[i].component_id for i in range(n)} == wanted
        assert [(got[n + i].n_links, got[n + i].component_id) for i in range(6)] == [(0, n + i) for i in range(6)]
        assert got[n + 7].component_id == n + 6 and got[n + 7].n_links == 1
        assert got[None].component_id == wanted[0] and len(got) == n + len(odd) + 1


def test_tasks_stay_small_where_tiles_reach_most_vectors(spark):
    unit = np.random.default_rng(5).normal(size=(3000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rows = spark.createDataFrame([(v.tolist(), i, 1) for i, v in enumerate(unit)], "vector array<double>, node long, copies long")
    tiles = Tiles(unit, 4)
    assert np.bincount(tiles.within(unit @ tiles.axes, 0.3163)[1]).max() > 2000
    dealt = deal_blocks(rows, spark.sparkContext.broadcast(tiles), 0.3163, block_rows=200).toPandas()
    tasks = dealt.groupby(["tile", "first", "second"])
    assert tasks.size().max() < 2 * 200 * 1.3
    met = []
    for (_, first, second), task in tasks:
        left, right = (task.node[side].to_numpy() for side in (task.leads, task.leads if first == second else ~task.leads))
        one, other = np.meshgrid(left, right)
        once = one < other if first == second else one != other
        met.append(np.minimum(one, other)[once] * 3000 + np.maximum(one, other)[once])
    met = np.concatenate(met)
    assert len(np.unique(met)) == len(met) > 1_000_000
    near = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))
    assert np.isin(near @ [3000, 1], met).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).count() == 0
    only_null = spark.createDataFrame([(1, None, 0)], SCHEMA)
    assert near_duplicate_vectors(only_null.selectExpr("*", "1 AS node")).collect() == [(1, 0, 1)]

"""Near-duplicate vectors by cosine, compared tile by tile in the order of their principal axes.

An orthogonal turn towards the principal axes keeps all products and puts most
of each vector's length into the first components. Vectors are dealt to tiles by
those components, and a tile is compared with the vectors that can be within
reach of it. Those can be most of the table, so both are cut into blocks and
each task compares two blocks. A pair's product is first summed over the leading components; the
rest is at most the product of the two remaining lengths, which ends most
comparisons early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscore.llm.components import connected_components, spanning_links
from claimscore.session import work_dir

_ROWS_AT_ONCE, _COLUMNS_AT_ONCE = 512, 4096
_LEADING = (8, 16, 32)
# Vectors that are dealt to tiles at once, and rows sent in one batch.
_DEALT_AT_ONCE, _SENT_AT_ONCE = 512, 8192
_DENSE = 0.05
# Products this close to the threshold are decided on the given vectors.
_ROUNDING = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Tiles:
    """Principal axes and a tree of median cuts along them, both fitted on a sample.

    The sample decides how even the tiles are, never which pairs are found.
    """

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1] if len(sample) else np.eye(sample.shape[1])
        self.cuts = np.zeros((2**depth - 1, 2))
        self.depth = depth
        turned, groups = sample @ self.axes, [np.arange(len(sample))]
        for node in range(len(self.cuts)):
            own = turned[groups[node]]
            axis = int(np.argmax(np.ptp(np.quantile(own, [0.1, 0.9], axis=0), axis=0))) if len(own) > 1 else 0
            cut = float(np.median(own[:, axis])) if len(own) else 0.0
            self.cuts[node] = axis, cut
            low = own[:, axis] < cut if len(own) else np.zeros(0, bool)
            groups += [groups[node][low], groups[node][~low]]

    def within(self, turned: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (row, tile, whether it is the row's own) with the tile at most ``reach`` away on every cut axis."""
        row, node, home = np.arange(len(turned)), np.zeros(len(turned), np.int64), np.ones(len(turned), bool)
        for _ in range(self.depth):
            axis, cut = self.cuts[node].T
            past = turned[row, axis.astype(np.int64)] - cut
            side, also = past >= 0, np.abs(past) <= reach
            node = np.concatenate([2 * node + 1 + side, (2 * node + 2 - side)[also]])
            row, home = np.concatenate([row, row[also]]), np.concatenate([home, np.zeros(also.sum(), bool)])
        return row, node - len(self.cuts), home


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (i, j) of two turned unit matrices whose product reaches ``threshold``, nearly: within rounding."""
    low, width = threshold - _ROUNDING, a.shape[1]
    stops = [*[s for s in _LEADING if s < width], width]
    rest_a, rest_b = (np.sqrt(np.cumsum((m * m)[:, ::-1], axis=1)[:, ::-1]) for m in (a, b))
    for at in range(0, len(a), _ROWS_AT_ONCE):
        rows = a[at : at + _ROWS_AT_ONCE]
        product, done = rows[:, : stops[0]] @ b[:, : stops[0]].T, stops[0]
        bound = np.outer(rest_a[at : at + len(rows), done], rest_b[:, done]) if done < width else 0.0
        alive = product + bound >= low
        if done < width and alive.mean() > _DENSE:
            alive = product + rows[:, done:] @ b[:, done:].T >= low
            done = width
        i, j = np.nonzero(alive)
        dot = product[i, j]
        for stop in stops[1:] if done < width else []:
            dot += np.einsum("ij,ij->i", rows[i, done:stop], b[j, done:stop])
            done = stop
            keep = dot + (rest_a[at + i, done] * rest_b[j, done] if done < width else 0.0) >= low
            i, j, dot = i[keep], j[keep], dot[keep]
        yield at + i, j


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    tile_rows: int = 4096,
    sample_rows: int = 20_000,
    block_rows: int = 16_384,
) -> DataFrame:
    """Each vector's id with its links and group at a cosine of ``threshold`` or more.

    Adds ``n_links`` (other rows linked directly) and ``component_id`` (smallest id
    of the rows that links connect) to the id. Vectors that are null, empty or
    zero, or hold a null or non-finite component, link with nothing, and
    vectors of different lengths never link. Equal vectors are compared once. Repeated ids
    stay separate rows; a row without an id gets its group's smallest id.
    ``tile_rows`` sets the size of a tile and ``sample_rows`` bounds the sample on which
    the tiles are fitted. A task holds two blocks of about ``block_rows`` vectors at most.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("vector"))
    usable = F.expr(
        "size(vector) > 0 AND forall(vector, x -> coalesce(NOT isnan(x) AND abs(x) < double('inf'), false))"
        " AND exists(vector, x -> x != 0)"
    )
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    sizes = {r[0]: r[1] for r in distinct.groupBy(F.size("vector")).count().collect()}
    found = None
    for width, n in sizes.items():
        own = distinct.where(F.size("vector") == width)
        links = _links(own, width, n, threshold, tile_rows, sample_rows, block_rows)
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = found.checkpoint()
    groups = connected_components(found.where("node != low").select("node", "low"))
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    named = distinct.join(counts, "node", "left").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select(
        "vector", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.join(named, "vector", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _fit_tiles(distinct: DataFrame, width: int, n: int, tile_rows: int, sample_rows: int) -> Tiles:
    sample = distinct.select("vector").sample(min(1.0, sample_rows / n), seed=7).limit(2 * sample_rows).toArrow()
    depth = max(0, int(np.ceil(np.log2(n / tile_rows))))
    return Tiles(_unit(_matrix(sample.column(0))) if len(sample) else np.zeros((0, width)), depth)


def deal_blocks(distinct: DataFrame, tiles: Broadcast[Tiles], reach: float, block_rows: int) -> DataFrame:
    """``distinct`` (vector, node, copies) sent to each task (``tile``, ``first``, ``second``) that compares it.

    A tile's own vectors and its visitors, those of earlier tiles within ``reach``, are cut
    into blocks of about ``block_rows``. Each block of own vectors meets itself, the
    later ones and all blocks of visitors; ``leads`` marks the rows of the first block.
    """

    def placed(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for at in range(0, len(vectors), _DEALT_AT_ONCE):
            turned = _unit(_matrix(vectors[at : at + _DEALT_AT_ONCE])) @ tiles.value.axes
            row, tile, home = tiles.value.within(turned, reach)
            own = np.zeros(len(turned), np.int64)
            own[row[home]] = tile[home]
            ahead = tile >= own[row]
            yield at + row[ahead], tile[ahead], home[ahead]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, len(tiles.value.cuts) + 1), np.int64)
        for batch in batches:
            for _, tile, home in placed(batch.column(0)):
                np.add.at(seen, (home.astype(np.int64), tile), 1)
        columns = [np.arange(seen.shape[1], dtype=np.int32), seen[1], seen[0]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tile", "own", "visitors"])

    counts = distinct.select("vector").mapInArrow(count, "tile int, own long, visitors long")
    counts = counts.groupBy("tile").agg(F.sum("own"), F.sum("visitors")).orderBy("tile").toPandas()
    blocks = -(-counts.iloc[:, 1:].to_numpy(np.int64) // block_rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixed = batch.column(1).to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            for row, tile, home in placed(batch.column(0)):
                own, visitors = blocks[tile].T
                block = mixed[row].astype(np.int64) % np.where(home, own, visitors) + np.where(home, 0, own)
                met = np.where(home, own + visitors, own)
                copy = np.repeat(np.arange(len(row)), met)
                other = np.arange(len(copy)) - np.repeat(np.cumsum(met) - met, met)
                row, tile, block = row[copy], tile[copy], block[copy]
                new = np.stack([tile, np.minimum(block, other), np.maximum(block, other)]).astype(np.int32)
                leads = block <= other
                for at in range(0, len(row), _SENT_AT_ONCE):
                    cut = slice(at, at + _SENT_AT_ONCE)
                    columns = [*batch.take(pa.array(row[cut])).columns, *(pa.array(c[cut]) for c in new), pa.array(leads[cut])]
                    yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "tile", "first", "second", "leads"])

    rows = distinct.select("vector", "node", "copies")
    sent = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(send, f"{sent}, tile int, first int, second int, leads boolean")


def _links(
    distinct: DataFrame, width: int, n: int, threshold: float, tile_rows: int, sample_rows: int, block_rows: int
) -> DataFrame:
    """Per task and vector: ``n`` rows linked to it there and ``low``, a vector that stands for its links."""
    tiles = distinct.sparkSession.sparkContext.broadcast(_fit_tiles(distinct, width, n, tile_rows, sample_rows))
    # Two unit vectors with this cosine are so far apart at most.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + _ROUNDING

    def compare(task: pa.Table) -> pa.Table:
        node, copies = task.column("node").to_numpy(), task.column("copies").to_numpy()
        leads = task.column("leads").to_numpy()
        order, n_first = np.argsort(~leads, kind="stable"), int(leads.sum())
        node, copies = node[order], copies[order]
        one_block = task.column("first")[0] == task.column("second")[0]
        unit = _unit(_matrix(task.column("vector")))[order]
        turned = unit @ tiles.value.axes
        links, group = np.zeros(len(node), np.int64), np.arange(len(node))
        for at in range(0 if one_block else n_first, len(node), _COLUMNS_AT_ONCE):
            for i, j in linked_pairs(turned[:n_first], turned[at : at + _COLUMNS_AT_ONCE], threshold):
                j = j + at
                once = i < j
                i, j = i[once], j[once]
                product = np.einsum("ij,ij->i", turned[i], turned[j])
                close = np.flatnonzero(np.abs(product - threshold) <= _ROUNDING)
                keep = product >= threshold
                keep[close] = np.einsum("ij,ij->i", unit[i[close]], unit[j[close]]) >= threshold
                i, j = i[keep], j[keep]
                for one, other in ((i, j), (j, i)):
                    links += np.bincount(one, copies[other], len(node)).astype(np.int64)
                apart = group[i] != group[j]
                if apart.any():
                    moved, to = spanning_links(group[i[apart]], group[j[apart]])
                    into = np.arange(len(node))
                    into[moved] = to
                    group = into[group]
        stands = np.full(len(node), np.iinfo(np.int64).max)
        np.minimum.at(stands, group, node)
        stands = stands[group]
        some = links > 0
        return pa.table({"node": node[some], "low": stands[some], "n": links[some]})

    dealt = deal_blocks(distinct, tiles, reach, block_rows)
    return dealt.groupBy("tile", "first", "second").applyInArrow(compare, "node long, low long, n long")

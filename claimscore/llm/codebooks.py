"""Vectors compressed to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are refined by Lloyd's rounds over all vectors, in integers, so the result doesn't
depend on how the table is split. Vectors are cut into blocks, and each block keeps a tree over
its parts, made once, with the bounds and the sum of every node. A round takes that tree and a tree over
the entries down together: the bounds on the distance between two nodes rule entries out, a node
that is left with one entry is added by its sum, and only what stays open at the leaves is
compared part by part. Tasks return one sum for each entry, so nothing but codebooks reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from claimscore.session import work_dir

_BLOCK_ROWS, _LEAF = 4096, 16
_NEVER = np.iinfo(np.int64).max
_PACKED = pa.list_(pa.struct([(name, pa.binary()) for name in ("order", "points", "nodes")]))
_USABLE = "size(vector) > 0 AND forall(vector, x -> coalesce(NOT isnan(x) AND abs(x) < double('inf'), false))"


@dataclass
class Tree:
    """A balanced tree: node j of a level covers rows n * j // nodes to n * (j + 1) // nodes of ``points``."""

    order: np.ndarray
    points: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # low, high and sum of each node, from the root


def _starts(n: int, nodes: int) -> np.ndarray:
    return n * np.arange(nodes + 1) // nodes


def build_tree(points: np.ndarray, depth: int, real: int | None = None) -> Tree:
    """A tree of ``depth`` levels below the root; rows from ``real`` on are fillers and bound nothing."""
    n, order = len(points), np.arange(len(points))
    far = 4 * _limit(points.shape[1])
    low, high = points.copy(), points.copy()
    low[n if real is None else real :], high[n if real is None else real :] = far, -far
    for level in range(depth):
        starts = _starts(n, 1 << level)
        wide = np.maximum.reduceat(high[order], starts[:-1]) - np.minimum.reduceat(low[order], starts[:-1])
        node = np.repeat(np.arange(1 << level), np.diff(starts))
        order = order[np.lexsort((low[order, wide.argmax(1)[node]], node))]
    leaves = _starts(n, 1 << depth)[:-1]
    at = np.minimum.reduceat(low[order], leaves), np.maximum.reduceat(high[order], leaves), np.add.reduceat(points[order], leaves)
    levels = [at]
    for _ in range(depth):
        low, high, total = levels[0]
        levels.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), total[::2] + total[1::2]))
    return Tree(order, points[order], levels)


def _limit(width: int) -> int:
    """Components are held within this, so that squared distances of ``width`` components stay within 64 bits."""
    return isqrt((1 << 62) // width) // 4


def nearest(tree: Tree, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, sum, nearest entry) of runs of the tree's points; equal distances go to the lower entry."""
    n, k = len(tree.points), len(entries)
    depth = (k - 1).bit_length()
    filled = np.concatenate([entries, np.zeros(((1 << depth) - k, entries.shape[1]), np.int64)])
    book = build_tree(filled, depth, real=k)
    nodes, alive = np.zeros(1, np.int64), np.ones((1, 1), bool)
    for level in range(max(depth, len(tree.levels) - 1) + 1):
        own = min(level, len(tree.levels) - 1)
        low, high, total = (x[nodes] for x in tree.levels[own])
        entry_low, entry_high, _ = book.levels[min(level, depth)]
        gap = np.maximum(np.maximum(entry_low - high[:, None], low[:, None] - entry_high), 0)
        span = np.maximum(entry_high - low[:, None], high[:, None] - entry_low)
        least, most = (gap * gap).sum(2), np.where(alive, (span * span).sum(2), _NEVER)
        alive &= least <= most.min(1)[:, None]
        if level >= depth:
            # Against the likeliest entry, another is ruled out if it is farther even at the node's best corner.
            best = book.points[most.argmin(1)]
            apart = book.points - best[:, None]
            corner = np.maximum(low[:, None] * apart, high[:, None] * apart).sum(2)
            alive &= (best * best).sum(1)[:, None] - (book.points**2).sum(1) + 2 * corner >= 0
            sure = alive.sum(1) == 1
            starts = _starts(n, 1 << own)
            yield starts[nodes[sure]], starts[nodes[sure] + 1], total[sure], book.order[alive[sure].argmax(1)]
            nodes, alive = nodes[~sure], alive[~sure]
        if own < len(tree.levels) - 1:
            nodes, alive = np.stack([2 * nodes, 2 * nodes + 1], 1).ravel(), np.repeat(alive, 2, axis=0)
        if level < depth:
            alive = np.repeat(alive, 2, axis=1)
    starts = _starts(n, 1 << (len(tree.levels) - 1))
    sizes = starts[nodes + 1] - starts[nodes]
    rows = np.arange(sizes.sum()) + np.repeat(starts[nodes] - np.cumsum(sizes) + sizes, sizes)
    points, open_to = tree.points[rows], np.zeros((len(nodes), len(filled)), bool)
    open_to[:, book.order] = alive
    distance = (filled * filled).sum(1) - 2 * np.einsum("ij,kj->ik", points, filled)
    yield rows, rows + 1, points, np.where(np.repeat(open_to, sizes, axis=0), distance, _NEVER).argmin(1)


def _integers(vectors: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Vectors (rows, parts, components) as integers; the last part is filled up with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    width = -(-flat.shape[1] // parts)
    limit = _limit(width * parts)
    whole = np.clip(np.floor(flat * scale), -limit, limit).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, width * parts - flat.shape[1]))).reshape(len(whole), parts, width)


def _packed(tree: Tree) -> dict[str, bytes]:
    low, high, total = (np.concatenate(x) for x in zip(*tree.levels))
    return {"order": tree.order.astype(np.int32).tobytes(), "points": tree.points.astype(np.int32).tobytes(), "nodes": np.stack([low, high, total]).tobytes()}


def _unpacked(order: bytes, points: bytes, nodes: bytes, width: int) -> Tree:
    low, high, total = np.frombuffer(nodes, np.int64).reshape(3, -1, width)
    cuts = [(1 << level) - 1 for level in range((len(low) + 1).bit_length())]
    levels = [(low[a:b], high[a:b], total[a:b]) for a, b in zip(cuts, cuts[1:])]
    return Tree(np.frombuffer(order, np.int32), np.frombuffer(points, np.int32).reshape(-1, width).astype(np.int64), levels)


def compress_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (part, entry, component) that they refer to.

    The first result has the other columns of ``vectors`` and ``code`` (an entry's number for each part,
    from 0) and ``error`` (squared distance between the vector and its code's entries), which replace
    columns of the same names. A component x counts as floor(scale * x), within 64-bit squares. The
    codebooks start from the vectors of the ``entries`` smallest ids; with fewer vectors there are fewer
    entries. Left out are vectors that are null or empty, hold a null or non-finite component, or are of
    another length than that of the smallest id. Repeated ids stay separate rows.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    carried = [F.col(f"`{c}`") for c in vectors.columns if c not in (embedding, "code", "error")]
    usable = vectors.select(F.col(f"`{embedding}`").alias("vector"), F.col(f"`{vec_id}`").alias("id"), F.struct(*carried).alias("row"))
    usable = usable.where(_USABLE)
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow().column(0)
    seeds = [v for v in first.to_pylist() if len(v) == len(first[0])] if len(first) else [[0.0] * parts]
    books = _integers(pa.array(seeds), scale, parts).transpose(1, 0, 2)
    width, row_type = books.shape[2], usable.schema["row"].dataType

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK_ROWS):
                block = batch.slice(at, _BLOCK_ROWS)
                points, depth = _integers(block.column(0), scale, parts), max(0, (len(block) // _LEAF).bit_length() - 1)
                trees = [_packed(build_tree(np.ascontiguousarray(points[:, p]), depth)) for p in range(parts)]
                rows = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column(1))
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees], _PACKED)], ["rows", "trees"])

    packed = StructType([StructField(name, BinaryType()) for name in ("order", "points", "nodes")])
    blocks = StructType().add("rows", ArrayType(row_type)).add("trees", ArrayType(packed))
    forest = usable.where(F.size("vector") == len(seeds[0])).select("vector", "row")
    forest = forest.mapInArrow(plant, blocks).checkpoint()

    def trees_of(batch: pa.RecordBatch) -> Iterator[tuple[int, list[Tree]]]:
        for i, packed in enumerate(batch.column("trees")):
            yield i, [_unpacked(**t, width=width) for t in packed.as_py()]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            for _, trees in trees_of(batch):
                for p, tree in enumerate(trees):
                    for start, stop, summed, entry in nearest(tree, books[p]):
                        np.add.at(total[p], entry, np.column_stack([summed, stop - start]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "total"])

    for _ in range(rounds):
        found = forest.select("trees").mapInArrow(sums, "slot long, total long").groupBy("slot").agg(F.sum("total")).toPandas()
        total = np.zeros(books.shape[0] * books.shape[1] * (width + 1), np.int64)
        total[found.iloc[:, 0].to_numpy()] = found.iloc[:, 1].to_numpy()
        total = total.reshape(*books.shape[:2], width + 1)
        count = total[..., width:]
        books = np.where(count > 0, total[..., :width] // np.maximum(count, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in trees_of(batch):
                code, error = np.zeros((len(trees[0].points), parts), np.int32), np.zeros(len(trees[0].points), np.int64)
                for p, tree in enumerate(trees):
                    for start, stop, _, entry in nearest(tree, books[p]):
                        rows = np.arange((stop - start).sum()) + np.repeat(start - np.cumsum(stop - start) + stop - start, stop - start)
                        code[tree.order[rows], p] = np.repeat(entry, stop - start)
                    apart = tree.points - books[p][code[tree.order, p]]
                    error[tree.order] += (apart * apart).sum(1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(code) + 1, dtype=np.int32) * parts), pa.array(code.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("rows")[i].values, lists, pa.array(error)], ["row", "code", "error"])

    coded = StructType().add("row", row_type).add("code", ArrayType(IntegerType())).add("error", LongType())
    return forest.mapInArrow(encode, coded).select("row.*", "code", "error"), books

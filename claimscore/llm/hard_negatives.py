"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Anchors and rows are cut into blocks of bounded size, and each task searches one block of rows for one
block of anchors. It keeps a list of its rows for every component, sorted by that component, and follows
each list from the end that suits the sign of the anchor's component. Rows met on the way are scored in
whole numbers. What hasn't been met can't score above the sum of the products reached so far, so an
anchor is done once that threshold falls strictly below the last score that each of its windows keeps.
A first pass finds the positives, whose scores set the windows of the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscore.session import work_dir

_ANCHORS_AT_ONCE, _FIRST_DEPTH, _DEEPER = 128, 64, 4
_NONE = np.iinfo(np.int64).min
_MAX_ROWS = 1 << 16


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes, out = np.diff(lists.offsets.to_numpy()), np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class SortedLists:
    """Rows with one list for each component, sorted by it."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        order = rows.argsort(axis=0, kind="stable")
        self.values = np.take_along_axis(rows, order, axis=0)
        self.place = np.empty(order.shape, np.int32)
        np.put_along_axis(self.place, order, np.arange(len(rows), dtype=np.int32)[:, None], axis=0)

    def met(self, up: np.ndarray, down: np.ndarray, depth: int) -> np.ndarray:
        """(anchor, row): whether one of the anchor's lists has come to the row."""
        ends = np.hstack([self.place >= len(self.rows) - depth, self.place < depth]).astype(np.float32)
        return np.hstack([up, down]).astype(np.float32) @ ends.T > 0


def best_in_windows(
    anchors: np.ndarray, lists: SortedLists, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, window, row, score) of the ``k`` best allowed rows with low <= score <= high in each window.

    ``low`` and ``high`` have a column for each window of an anchor. Equal scores go to the earlier row.
    """
    n, going = len(lists.rows), np.arange(len(anchors))
    keys = np.full((len(anchors), n), _NONE)
    seen, depth = np.zeros(keys.shape, bool), min(_FIRST_DEPTH, n)
    while len(going):
        own = anchors[going]
        new = lists.met(own > 0, own < 0, depth) & ~seen[going] if depth < n else ~seen[going]
        seen[going] |= new
        some = np.flatnonzero((new & allowed[going]).any(0))
        # A score and the row's place in one number, which sorts as the results do.
        scores = (own @ lists.rows[some].T).astype(np.int64) * _MAX_ROWS + (_MAX_ROWS - 1 - some)
        keys[np.ix_(going, some)] = np.where((new & allowed[going])[:, some], scores, keys[np.ix_(going, some)])
        ranked = ~np.sort(~keys[going], axis=1)
        threshold = np.maximum(own, 0) @ lists.values[n - depth] + np.minimum(own, 0) @ lists.values[depth - 1]
        done, found = np.full(len(going), True), []
        for w in range(low.shape[1]):
            first = (ranked >= (high[going, w, None] + 1) * _MAX_ROWS).sum(1)
            at = first[:, None] + np.arange(k)
            best = np.where(at < n, np.take_along_axis(ranked, np.minimum(at, n - 1), axis=1), _NONE)
            best[best < low[going, w, None] * _MAX_ROWS] = _NONE
            last = np.where(best[:, -1] == _NONE, low[going, w], best[:, -1] // _MAX_ROWS)
            done &= (threshold < last) | (low[going, w] > high[going, w])
            found.append(best)
        done |= seen[going].all(1) | (depth == n)
        for w, best in enumerate(found):
            i, j = np.nonzero((best != _NONE) & done[:, None])
            yield going[i], np.full(len(i), w), _MAX_ROWS - 1 - best[i, j] % _MAX_ROWS, best[i, j] // _MAX_ROWS
        going, depth = going[~done], min(n, depth * _DEEPER)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    vec_id: str = "vec_id",
    label: str = "label",
    embedding: str = "embedding",
    block_rows: int = 16_384,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a share of the positive's score.

    A score is the inner product of the two vectors, whose components x count as floor(scale * x). An
    anchor's positives are the ``positives`` best other rows of its label. A negative scores between the two
    ``percent`` of the positive. Equal scores are ordered by id. Returns anchor_id, positive_id, rank (of the negative,
    from 1), negative_id, positive_score, negative_score; a positive without negatives has no row.

    Rows without a label or vector, or with a null or non-finite component, take no part. Missing components
    of shorter vectors count as zeros, and extreme ones are held within the range of exact products. Repeated ids stay
    separate rows, each with results of its own. ``block_rows`` (32,768 at most) bounds the anchors and rows of a task.
    """
    work_dir(vectors.sparkSession)
    usable = vectors.select(
        F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("vector"), is_anchor.alias("anchor")
    ).where("label IS NOT NULL AND forall(vector, x -> coalesce(NOT isnan(x) AND abs(x) < double('inf'), false))")
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    limit = isqrt((1 << 45) // width)
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))).cast("int"))
    rows = usable.withColumn("vector", whole).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = (max(1, -(-x // min(block_rows, _MAX_ROWS // 2))) for x in (n, n_anchors))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """``table`` in blocks, a copy of each for every block of the other side."""
        block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
        copies = table.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return copies.toDF(*copies.columns)  # both sides come from one table; new columns keep them apart

    candidates = dealt(rows.select("row", "id", "label", "vector"), "rows", row_blocks, "anchors", anchor_blocks)

    def search(anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The best ``k`` rows of each block of rows in every window (low, high) of each anchor."""

        def find(left: pa.Table, right: pa.Table) -> pa.Table:
            right = right.sort_by([("id", "ascending"), ("row", "ascending")])
            found: list[list[np.ndarray]] = [[] for _ in range(4)]
            if len(left) and len(right):
                lists, own = SortedLists(_matrix(right.column("vector"), width)), _matrix(left.column("vector"), width)
                labels = pd.factorize(np.concatenate([t.column("label").to_numpy() for t in (left, right)]))[0]
                row, anchor_row = right.column("row").to_numpy(), left.column("row").to_numpy()
                windows = left.column("windows").to_pylist()
                most = max(map(len, windows))
                low, high = (np.array([[x[side] for x in w] + [fill] * (most - len(w)) for w in windows]) for side, fill in (("low", 1), ("high", 0)))
                for at in range(0, len(left), _ANCHORS_AT_ONCE):
                    cut = slice(at, at + _ANCHORS_AT_ONCE)
                    alike = labels[: len(left)][cut, None] == labels[len(left) :]
                    allowed = alike & (anchor_row[cut, None] != row) if same_label else ~alike
                    for anchor, window, j, score in best_in_windows(own[cut], lists, allowed, low[cut], high[cut], k):
                        for column, values in zip(found, (anchor_row[cut][anchor], window, j, score)):
                            column.append(values)
            anchor, window, j, score = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in found)
            names = ["anchor", "window", "id", "row", "score"]
            return pa.table([anchor, window.astype(np.int32), right.column("id").take(pa.array(j)), right.column("row").take(pa.array(j)), score], names)

        asked = dealt(anchors, "anchors", anchor_blocks, "rows", row_blocks)
        pairs = asked.groupBy("anchors", "rows").cogroup(candidates.groupBy("anchors", "rows"))
        id_type = rows.schema["id"].dataType.simpleString()
        best = pairs.applyInArrow(find, f"anchor long, window int, id {id_type}, row long, score long")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = rows.where("anchor").select("row", "id", "label", "vector")
    widest = F.array(F.struct(F.lit(-(1 << 46)).alias("low"), F.lit(1 << 46).alias("high")))
    near = search(anchors.withColumn("windows", widest), True, positives).checkpoint()
    score, (least, most) = F.col("score"), percent
    window = F.struct("rank", F.ceil(score * least / 100).alias("low"), F.floor(score * most / 100).alias("high"), "id", "score")
    windows = near.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(window)).alias("windows"))
    asked = anchors.join(windows, "row")
    hard = search(asked, False, negatives)
    positive = F.get("windows", F.col("window"))
    return hard.join(asked.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), "windows"), "anchor").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )

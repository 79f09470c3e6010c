"""Connected components of a link table, computed by joins and aggregates alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscore.session import work_dir


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its group) that connect the same nodes as a-b."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, low = spanning_links(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(low, pa.int64())], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (a long, b long) with its component's smallest node.

    Returns (node, component). Alternating large-star and small-star steps move
    each link towards the smallest node around it, so the number of rounds grows
    with the logarithm of the longest chain. A hub's neighbours are never
    gathered: each step takes a minimum per node, combined before the shuffle,
    and joins it back, where adaptive execution splits a hub's rows. Each round
    is checkpointed in the shared folder, which cuts the lineage. Nulls and
    links of a node to itself are left out.
    """
    work_dir(links.sparkSession)
    plain = links.toDF("a", "b").where("a != b").mapInArrow(_shorten, "a long, b long")
    stars, before = plain.distinct().checkpoint(), None
    while True:
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        stars = (
            small.select("a", F.col("low").alias("b"))
            .union(small.where("b != low").select("b", "low"))
            .distinct()
            .checkpoint()
        )
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )

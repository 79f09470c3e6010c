"""SimHash fingerprints of texts and the groups of texts whose fingerprints are close.

Close fingerprints are found by joining a binary trie with itself: pairs of
nodes are walked together from the root, each step adds the bits in which the
two branches differ, and a pair is dropped as soon as it exceeds the allowed
distance. The top of the trie is walked once to cut it into parts of similar
size; each part is then joined in one task, with the fingerprints of other parts
that are still within the distance of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscore.llm.components import connected_components, spanning_links
from claimscore.session import work_dir

BITS = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_SLICE = 1 << 16
_PAIRS_AT_ONCE = 1 << 21


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text: bit i is 1 if it is 1 in over half of the shingle hashes.

    A-Z are lower-cased, words are split at ASCII white space, and a shingle's
    hash is the XXH64 (seed 42) of its words joined by a space. Repeated shingles
    count each time. A text with fewer words is one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _SLICE):
        spans = zip(starts[at : at + _SLICE], ends[at : at + _SLICE])
        hashes = np.array([digest(joined[s:e], 42) for s, e in spans], ">u8").view(np.uint8).reshape(-1, 8)
        counts = np.bincount((hashes + np.arange(0, 2048, 256)).ravel(), minlength=2048).reshape(8, 256)
        ones += (counts @ _BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed long, ``simhash``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("simhash", fingerprints(F.col(text)))


def _cut_trie(prints: DataFrame, part_rows: int) -> list[tuple[int, int]]:
    """Prefixes (bits, length) that cut the trie into parts of at most ``part_rows`` fingerprints.

    Each pass counts the fingerprints of every part that is still too large by
    their next bits. From 2 ** 30 fingerprints on parts grow with their number, so that at
    most 2 ** 14 are too large in any pass; many of them are cut by four bits
    instead of eight, and the driver never receives more than 2 ** 18 counts.
    """
    parts: list[tuple[int, int]] = []
    large, depth = [0], 0

    def split(prefix: int, length: int, counts: dict[int, int]) -> list[int]:
        if sum(counts.values()) <= part_rows:
            parts.append((prefix, length))
            return []
        if length == depth:
            return [prefix]
        below: tuple[dict, dict] = ({}, {})
        for value, n in counts.items():
            below[value >> (depth - length - 1) & 1][value] = n
        return split(2 * prefix, length + 1, below[0]) + split(2 * prefix + 1, length + 1, below[1])

    while large:
        inside = prints.where(F.shiftrightunsigned("simhash", BITS - depth).isin(large)) if depth else prints
        bits = min(8 if len(large) <= 1 << 10 else 4, BITS - depth)
        depth += bits
        prefix = F.shiftrightunsigned("simhash", BITS - depth).alias("prefix")
        counts = {r[0] % (1 << depth): r[1] for r in inside.groupBy(prefix).count().collect()}
        part_rows = max(part_rows, sum(counts.values()) >> 14)
        under: dict[int, dict[int, int]] = {prefix: {} for prefix in large}
        for value, n in counts.items():
            under[value >> bits][value] = n
        large = [p for prefix, own in under.items() for p in split(prefix, depth - bits, own)]
    return parts


def _top_nodes(parts: list[tuple[int, int]]) -> np.ndarray:
    """The two children of each inner node above the parts; part p is stored as -1 - p."""
    children = [[0, 0]]
    for p, (prefix, length) in enumerate(parts):
        node = 0
        for left in range(length - 1, -1, -1):
            side = prefix >> left & 1
            if not left:
                children[node][side] = -1 - p
            elif not children[node][side]:
                children[node][side] = len(children)
                children.append([0, 0])
            node = children[node][side]
    return np.array(children, np.int64)


def _parts_near(top: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (row, part, differing bits) where the part's prefix is within ``max_bits`` of the row's value."""
    row, node, diff = np.arange(len(values)), np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    found = []
    for depth in range(BITS):
        bit = (values[row] >> np.uint64(BITS - 1 - depth) & np.uint64(1)).astype(np.int64)
        more = diff < max_bits
        node = np.concatenate([top[node, bit], top[node[more], 1 - bit[more]]])
        row, diff = np.concatenate([row, row[more]]), np.concatenate([diff, diff[more] + 1])
        ended = node < 0
        found.append((row[ended], -1 - node[ended], diff[ended]))
        row, node, diff = row[~ended], node[~ended], diff[~ended]
        if not len(row):
            break
    return tuple(np.concatenate(x) for x in zip(*found))


def close_pairs(values: np.ndarray, own: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of sorted distinct ``values`` (uint64) at most ``max_bits`` apart.

    At least one row of a pair is ``own``. Node pairs are walked together from
    the root, and a pair is left when its branches differ in too many bits or
    hold no own row. A node of two or more rows is a number in its level's
    table; a node of one row r is stored as -1 - r, so that the tables stay as
    small as the rows.
    """
    n, levels = len(values), []
    if n < 2:
        return
    absent = n + 1
    owned = np.concatenate([[0], np.cumsum(own)])
    starts, ends = np.zeros(1, np.int64), np.full(1, n)
    while len(starts):
        bit = np.uint64(BITS - 1 - len(levels))
        prefix = values[starts] >> bit | np.uint64(1)
        middle = np.clip(np.searchsorted(values, prefix << bit), starts, ends)
        sides = np.stack([starts, middle, middle, ends], 1).reshape(-1, 2)
        size = sides[:, 1] - sides[:, 0]
        inner = size > 1
        children = np.where(size == 1, -1 - sides[:, 0], absent)
        children[inner] = np.arange(inner.sum())
        levels.append((children.reshape(-1, 2), owned[ends] > owned[starts]))
        starts, ends = sides[inner].T
    levels.append((np.zeros((1, 2), np.int64), np.zeros(1, bool)))

    def child(depth: int, node: np.ndarray, side: int) -> np.ndarray:
        row = -1 - np.minimum(node, -1)
        same = (values[row] >> np.uint64(BITS - 1 - depth) & np.uint64(1)) == side
        return np.where(node < 0, np.where(same, node, absent), levels[depth][0][np.maximum(node, 0), side])

    def has_own(depth: int, node: np.ndarray) -> np.ndarray:
        return np.where(node < 0, own[-1 - np.minimum(node, -1)], levels[depth][1][np.maximum(node, 0)])

    waiting = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        depth, a, b, diff = waiting.pop()
        a0, a1, b0, b1 = (child(depth, node, side) for node in (a, b) for side in (0, 1))
        more = diff < max_bits
        crossed = more & (a != b)
        a = np.concatenate([a0, a1, a0[more], a1[crossed]])
        b = np.concatenate([b0, b1, b1[more], b0[crossed]])
        diff = np.concatenate([diff, diff, diff[more] + 1, diff[crossed] + 1])
        there = (a != absent) & (b != absent) & ~((a == b) & (a < 0))
        a, b, diff = a[there], b[there], diff[there]
        ours = has_own(depth + 1, a) | has_own(depth + 1, b)
        a, b, diff = a[ours], b[ours], diff[ours]
        ended = (a < 0) & (b < 0)
        left, right = -1 - a[ended], -1 - b[ended]
        near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
        if near.any():
            yield left[near], right[near]
        a, b, diff = a[~ended], b[~ended], diff[~ended]
        for at in range(0, len(a), _PAIRS_AT_ONCE):
            cut = slice(at, at + _PAIRS_AT_ONCE)
            waiting.append((depth + 1, a[cut], b[cut], diff[cut]))


def close_links(prints: DataFrame, max_bits: int, part_rows: int = 1 << 16) -> DataFrame:
    """Links (a long, b long) that connect all distinct ``simhash`` values within ``max_bits``.

    Each part of the trie keeps a spanning set of the links found in it, so
    groups stay connected as by all links. ``part_rows`` sets the task size only.
    """
    parts = _cut_trie(prints, part_rows)
    if len(parts) < 2:
        parts = [(0, 1), (1, 1)]
    top = prints.sparkSession.sparkContext.broadcast(_top_nodes(parts))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch.column(0).to_numpy()
            for at in range(0, len(signed), 4096):
                some = signed[at : at + 4096]
                row, part, diff = _parts_near(top.value, some.view(np.uint64), max_bits)
                home = np.zeros(len(some), np.int64)
                home[row[diff == 0]] = part[diff == 0]
                ahead = part >= home[row]
                columns = [part[ahead].astype(np.int32), some[row[ahead]], diff[ahead] == 0]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "simhash", "own"])

    def join(part: pa.Table) -> pa.Table:
        values = part.column("simhash").to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, own = values[order], part.column("own").to_numpy()[order]
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for left, right in close_pairs(values, own, max_bits):
            found = values[left].view(np.int64), values[right].view(np.int64)
            a, b = spanning_links(np.concatenate([a, found[0]]), np.concatenate([b, found[1]]))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    sent = prints.select("simhash").mapInArrow(send, "part int, simhash long, own boolean")
    return sent.groupBy("part").applyInArrow(join, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Each row's id and ``simhash`` with ``component_id``, the smallest id of its group.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked, and a
    group holds all rows that links connect. Equal fingerprints are compared
    once, however many rows hold them. Rows with a null text count as empty,
    rows without an id get their group's smallest id, and repeated rows stay.
    """
    return _grouped_rows(docs, shingle_words, max_bits, text, doc_id).drop("component")


def _grouped_rows(docs: DataFrame, shingle_words: int, max_bits: int, text: str, doc_id: str) -> DataFrame:
    """The rows of ``near_duplicate_groups`` with ``component``, which no two groups share."""
    work_dir(docs.sparkSession)
    rows = with_fingerprint(docs.select(doc_id, text), shingle_words, text).select(doc_id, "simhash").checkpoint()
    prints = rows.groupBy("simhash").agg(F.min(doc_id).alias("first_id")).checkpoint()
    linked = connected_components(close_links(prints, max_bits))
    groups = prints.join(linked, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "component").select("simhash", "component_id", "component")
    return rows.join(named, "simhash").select(doc_id, "simhash", "component_id", "component")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` (doc_id, text and more) with one row of each near-duplicate group: that of the smallest id.

    Where that id has several rows in the group one of them stays. Rows of one id with
    different texts can be in different groups, each of which keeps a row. A row
    without an id stays, as it can't be named in a group.
    """
    groups = _grouped_rows(docs, shingle_words, max_bits, "text", "doc_id")
    rows_of_id = groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    chosen = rows_of_id.where("n > 1 OR doc_id = first").select("doc_id", "n").checkpoint()
    kept = docs.where("doc_id IS NULL").union(
        docs.join(chosen.where("n = 1").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    )
    repeated = chosen.where("n > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():
        return kept
    leading = groups.where("doc_id = component_id").join(repeated, "doc_id", "left_semi")
    leading = leading.groupBy("component").agg(F.min("doc_id").alias("doc_id"), F.min("simhash").alias("simhash"))
    several = docs.join(repeated, "doc_id", "left_semi").select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    several = with_fingerprint(several, shingle_words)
    several = several.join(leading, ["doc_id", "simhash"], "left_semi").dropDuplicates(["doc_id", "simhash"])
    return kept.union(several.select("row.*"))

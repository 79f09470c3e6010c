"""SimHash groups against fingerprints and links made by comparing all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from claimscore.llm import simhash
from claimscore.llm.components import connected_components
from tests.llm.texts import ODD, documents, some_words


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids: list, linked) -> dict:
    low = {i: i for i in ids}
    while True:
        before = dict(low)
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_groups_equal_all_pairs(spark):
    rng, texts = random.Random(5), list(ODD)
    for seed in range(12):
        words = some_words(seed, 300)
        texts.append(" ".join(words))
        for _ in range(6):
            changed = list(words)
            changed[rng.randrange(300)] = "new"
            texts += [" ".join(changed)] * rng.choice([1, 1, 3])
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: got[i].simhash % 2**64 for i in prints} == prints
    linked = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: got[i].component_id for i in prints} == smallest_reachable(list(prints), linked)
    assert got[None].component_id == 0 and len(got) == len(texts) + 1


def test_no_rows_and_clashing_names(spark):
    none = documents(spark, []).where("false").selectExpr("*", "1 AS simhash", "2 AS component_id", "3 AS part")
    assert simhash.near_duplicate_groups(none).count() == 0


def clustered_prints(seed: int, n: int) -> np.ndarray:
    """Fingerprints of which many share long prefixes or differ in a few bits."""
    rng = np.random.default_rng(seed)
    bases = rng.integers(0, 2**63, n // 10, dtype=np.uint64)
    values = rng.choice(bases, n)
    for _ in range(3):
        values ^= np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64)
    return np.unique(np.concatenate([values, bases, np.uint64(2**64 - 1) - np.arange(40, dtype=np.uint64)]))


def test_trie_pairs_equal_all_pairs():
    for bits in (0, 1, 2, 4):
        values = clustered_prints(bits, 600)
        own = np.arange(len(values)) % 3 > 0
        found = [p for a, b in simhash.close_pairs(values, own, bits) for p in zip(a.tolist(), b.tolist())]
        i, j = np.triu_indices(len(values), 1)
        near = (np.bitwise_count(values[i] ^ values[j]) <= bits) & (own[i] | own[j])
        assert len(found) == len(set(found))
        assert {tuple(sorted(p)) for p in found} == set(zip(i[near].tolist(), j[near].tolist()))


def test_links_do_not_depend_on_the_cut(spark):
    values = clustered_prints(9, 800)
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "simhash long")
    i, j = np.triu_indices(len(values), 1)
    near = np.bitwise_count(values[i] ^ values[j]) <= 2
    signed = values.view(np.int64).tolist()
    wanted = smallest_reachable(signed, [(signed[a], signed[b]) for a, b in zip(i[near], j[near])])
    for rows in (10, 10_000):
        groups = {r.node: r.component for r in connected_components(simhash.close_links(prints, 2, rows)).collect()}
        assert {v: groups.get(v, v) for v in signed} == wanted


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 300)] + [(1000, i) for i in range(1001, 1400)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 301)}, **{i: 1000 for i in range(1000, 1400)}}


def test_the_trie_is_cut_into_parts_that_hold_every_fingerprint_once(spark):
    # 1,500 prefixes of 16 bits with three fingerprints each, which differ in their last bits only.
    values = [prefix * 43 << 48 | last for prefix in range(1500) for last in (0, 1, 2)]
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    parts = simhash._cut_trie(spark.createDataFrame(signed, "simhash long"), 2)
    inside = Counter((v >> 64 - length, length) for v in values for length in {length for _, length in parts})
    assert sum(inside[part] for part in parts) == len(values) and all(inside[part] <= 2 for part in parts)

"""Benchmark passages against a search that compares every window with every position."""

from __future__ import annotations

import re

from claimscore.llm.decontaminate import find_benchmark_passages
from tests.llm.texts import ODD, documents, some_words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[i : i + size]:
                    hit.update(range(at, at + size))
                    found |= {str(item_id)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_hits_equal_plain_search(spark):
    a, b = some_words(1, 40), some_words(2, 14)
    items = [(3, " ".join(a)), (20, ", ".join(b).upper()), (5, "Short ITEM"), (6, None), (7, "?!"), (None, " ".join(a[5:20]))]
    items += [(3, " ".join(a)), (8, "été 漢字")]
    texts = [
        *ODD,
        "Before: " + " -- ".join(a[3:25]) + ". After",
        " ".join(a[:9]),
        " ".join([*a[:10], "x", *b, *b[4:]]),
        "short item, short\nitem; shorts item",
        "Été ÉTÉ 漢字 été 漢字",
        " ".join(b * 200),
    ]
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(texts) + 1 and got[None].n_words == 0
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].n_hit, got[i].items) == plain_search(text, items)
        marked = " ".join(text[s.start : s.end] for s in got[i].spans)
        assert len(plain_words(marked)) == got[i].n_hit
    assert texts[len(ODD)][got[len(ODD)].spans[0].start :].startswith(a[3])
    # Several automata, one after the other, find the same.
    in_parts = find_benchmark_passages(docs, benchmark, part_mb=0.0002)
    assert in_parts.columns == found.columns and {r.doc_id: r for r in in_parts.collect()} == got


def test_empty_tables_and_clashing_columns(spark):
    docs = documents(spark, ["one two"]).selectExpr("*", "'x' AS items", "1 AS n_hit")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_passages(docs, none).collect()] == [0, 0]
    assert find_benchmark_passages(docs.where("false"), none).count() == 0

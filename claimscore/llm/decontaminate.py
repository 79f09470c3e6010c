"""Passages of benchmark items inside texts, found by one scan with an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscore.session import work_dir

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def normal_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def _spaced(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def _windows(items: list, window: int) -> dict[str, tuple[int, set[str]]]:
    """Each window's spaced text with its word count and the ids of the items that hold it."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = normal_words(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            ids = found.setdefault(_spaced(words[at : at + size]), (size, set()))[1]
            if item_id is not None:
                ids.add(str(item_id))
    return found


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", part_mb: float = 4
) -> DataFrame:
    """``docs`` with the words that benchmark items share with each text.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of ``window``
    consecutive item words; a shorter item counts as one window), ``items`` (ids
    of the items found, sorted) and ``spans`` (the runs of hit words as start
    and end positions in the original text). ``benchmark`` has item_id and text;
    a null text has no words, and an item without an id marks words but is not
    listed. Columns of ``docs`` with the names of the new ones are replaced.

    An automaton takes up to a hundred times the room of its items' texts, on the
    driver and in every task. So items are dealt into parts of about ``part_mb`` of text,
    each with an automaton of its own, and the texts are scanned by one part after the other. An item is never cut.
    """
    work_dir(docs.sparkSession)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, items = max(1, math.ceil(size / (part_mb * 1e6))), benchmark.select("item_id", "text").distinct()
    found = docs.drop(*_FOUND_TYPE.names)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _scan_part(found.checkpoint() if part else found, _windows(own, window), text)
    return found


def _scan(automaton: ahocorasick.Automaton, text: str | None, earlier: dict | None) -> dict:
    """What an automaton finds in a text, together with what ``earlier`` ones found."""
    words = normal_words(text)
    found = earlier or {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    spaced = _spaced(words)
    matches = list(automaton.iter(spaced)) if words and len(automaton) else []
    if not matches:
        return found
    gaps = np.flatnonzero(np.frombuffer(spaced.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(gaps, [end for end, _ in matches])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, last - [size for _, (size, _) in matches], 1)
    np.add.at(edges, last, -1)
    hit = np.cumsum(edges)[:-1] > 0
    places = [m.span() for m in _WORD.finditer(text)]
    for span in found["spans"]:
        hit[bisect_left(places, (span["start"],)) : bisect_left(places, (span["end"],))] = True
    turns = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    runs = zip(turns[::2].tolist(), turns[1::2].tolist())
    return {
        "n_words": len(words),
        "n_hit": int(hit.sum()),
        "items": sorted(set(found["items"]).union(*(ids for _, (_, ids) in matches))),
        "spans": [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs],
    }


def _scan_part(docs: DataFrame, windows: dict[str, tuple[int, set[str]]], text: str) -> DataFrame:
    """``docs`` scanned for some items' windows; what earlier scans found stands in its last columns."""
    sent = docs.sparkSession.sparkContext.broadcast(windows)
    again = docs.columns[-len(_FOUND_TYPE) :] == _FOUND_TYPE.names
    at, kept = docs.columns.index(text), docs.columns[: -len(_FOUND_TYPE)] if again else docs.columns

    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for spaced, found in sent.value.items():
            automaton.add_word(spaced, found)
        if len(automaton):
            automaton.make_automaton()
        for batch in batches:
            before = batch.select(_FOUND_TYPE.names).to_pylist() if again else repeat(None)
            rows = [_scan(automaton, t, found) for t, found in zip(batch.column(at).to_pylist(), before)]
            columns = [*batch.columns[: len(kept)], *pa.array(rows, _FOUND_TYPE).flatten()]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *_FOUND_TYPE.names])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema[: len(kept)])
    return docs.mapInArrow(scan_all, f"{schema}, {FOUND}")


_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_FOUND_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN_TYPE))]
)

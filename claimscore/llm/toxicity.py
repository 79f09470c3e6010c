"""Toxic spans tagged by a linear-chain conditional random field, and document scores from its marginals.

Labels exist for whole documents only. Word features that explain the toxic
documents and hardly occur in others turn them into labelled tokens, on which
the field is trained.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
_WINDOW = 16
# A text is judged by this many of its likeliest words, so that length does not count.
_SUREST = 3
# So many different words explain a toxic text before it no longer calls for more.
_EXPLAINED = 3
_ODDS = (1e-12, 1e12)
# Longer words, as in texts without spaces, hardly repeat and would fill a worker's memory.
_LONGEST_CACHED = 64


def word_features(word: str) -> list[str]:
    """The lower-cased word and its beginnings, which inflected forms share."""
    word = word.lower()
    return [f"={word}", *(word[:n] for n in range(4, 9) if len(word) >= n)]


class Tagger(NamedTuple):
    """Log weights of the toxic tag: per feature, for any word, and per pair of neighbouring tags.

    ``scale`` turns the log of the expected number of toxic words into a document's log odds.
    """

    features: dict[str, float]
    bias: float
    turns: np.ndarray
    scale: tuple[float, float] = (0.0, 1.0)

    def odds(self, word: str) -> float:
        log_odds = self.bias + sum(self.features.get(f, 0.0) for f in word_features(word))
        return math.exp(min(25.0, max(-25.0, log_odds)))


def toxic_features(texts: list[str], toxic: list[int], least_docs: int = 4, ratio: float = 10.0) -> set[str]:
    """Features that explain the toxic texts: in turn the one found in most texts that are not explained enough.

    A feature counts if ``least_docs`` different toxic texts have it and its share of
    the toxic texts is ``ratio`` times that of the others. Taking features in turn
    keeps out the other words of a toxic text that has many copies.
    """
    docs_of, seen = defaultdict(set), set()
    for at, text in enumerate(texts):
        if text not in seen:
            seen.add(text)
            for feature in {f for w in set(_WORD.findall(text)) for f in word_features(w)}:
                docs_of[feature].add(at)
    is_toxic = {at for at, y in enumerate(toxic) if y}
    least = ratio * len(is_toxic) / max(1, len(texts) - len(is_toxic))
    useful = {f: own & is_toxic for f, own in docs_of.items() if len(own) >= least_docs}
    useful = {
        f: own for f, own in useful.items() if len(own) >= max(least_docs, least * (len(docs_of[f]) - len(own) + 0.5))
    }
    chosen: set[str] = set()
    explained: Counter = Counter()
    while useful:
        best = max(useful, key=lambda f: (len(useful[f]), len(docs_of[f]), -len(f), f))
        chosen.add(best)
        explained.update(useful[best])
        done = {at for at in useful[best] if explained[at] == _EXPLAINED}
        useful = {
            f: rest
            for f, own in useful.items()
            if len(rest := own - done) >= least_docs and not f.lstrip("=").startswith(best) and not best.startswith(f)
        }
    return chosen | {f for f in docs_of if f[0] == "=" and chosen & set(word_features(f[1:]))}


def messages(odds: np.ndarray, turns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many sequences at once, each as odds of tag 1.

    ``odds`` has one row per sequence, longest first, and holds each word's own odds of
    tag 1; ``turns`` the factors of neighbouring tags. As there are two tags, each message is one ratio.
    """
    ahead, back = odds.copy(), np.ones_like(odds)
    active = np.searchsorted(-lengths, -np.arange(odds.shape[1]), "left")
    for t in range(1, odds.shape[1]):
        n, before = active[t], ahead[: active[t], t - 1]
        ahead[:n, t] = np.clip(odds[:n, t] * (turns[0, 1] + before * turns[1, 1]) / (turns[0, 0] + before * turns[1, 0]), *_ODDS)
    for t in range(odds.shape[1] - 2, -1, -1):
        n, after = active[t + 1], odds[: active[t + 1], t + 1] * back[: active[t + 1], t + 1]
        back[:n, t] = np.clip((turns[1, 0] + after * turns[1, 1]) / (turns[0, 0] + after * turns[0, 1]), *_ODDS)
    return ahead, back


def marginals(odds: np.ndarray, turns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The probability of tag 1 at each place of each sequence."""
    ahead, back = messages(odds, turns, lengths)
    return ahead * back / (1 + ahead * back)


def expected_pairs(
    odds: np.ndarray, turns: np.ndarray, ahead: np.ndarray, back: np.ndarray, inside: np.ndarray | float = 1.0
) -> np.ndarray:
    """The expected number of neighbouring places with each pair of tags; ``inside`` is 0 for places past a sequence's end."""
    left, right = ahead[:, :-1], odds[:, 1:] * back[:, 1:]
    joint = np.stack([turns[0, 0] + 0 * left, turns[0, 1] * right, turns[1, 0] * left, turns[1, 1] * left * right])
    return (joint / joint.sum(axis=0) * inside).sum(axis=(1, 2)).reshape(2, 2)


def train(windows: list[list[str]], marks: list[np.ndarray], steps: int = 150, penalty: float = 1e-3) -> Tagger:
    """Fit the field to windows of words and their tags by gradient ascent on the tags' likelihood."""
    order = sorted(range(len(windows)), key=lambda i: -len(windows[i]))
    windows, lengths = [windows[i] for i in order], np.array([len(windows[i]) for i in order])
    inside = np.arange(lengths[0]) < lengths[:, None]
    places, tags = np.flatnonzero(inside), np.zeros(inside.shape, int)
    tags[inside] = np.concatenate([marks[i] for i in order])
    number: dict[str, int] = {}
    rows, columns = [], []
    for at, word in zip(places.tolist(), (w for window in windows for w in window)):
        for feature in word_features(word):
            rows.append(at)
            columns.append(number.setdefault(feature, len(number)))
    rows, columns = np.array(rows), np.array(columns)
    weights, bias, turns = np.zeros(len(number)), -2.0, np.zeros((2, 2))
    size = len(tags)
    moments = [np.zeros(len(number)), np.zeros(1), np.zeros((2, 2))]
    left, right, both = tags[:, :-1], tags[:, 1:], inside[:, 1:]
    observed = np.array([[((left == a) & (right == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(steps):
        own = bias + np.bincount(rows, weights[columns], tags.size).reshape(tags.shape)
        odds, factors = np.exp(np.clip(own, -25, 25)), np.exp(turns)
        ahead, back = messages(odds, factors, lengths)
        miss = ((tags - ahead * back / (1 + ahead * back)) * inside).ravel()
        slopes = [
            np.bincount(columns, miss[rows], len(number)) / size - penalty * weights,
            np.array([miss.sum() / size]),
            (observed - expected_pairs(odds, factors, ahead, back, both)) / size - penalty * turns,
        ]
        for moment, slope in zip(moments, slopes):
            moment += slope * slope
        step = [0.5 * s / np.sqrt(m + 1e-9) for s, m in zip(slopes, moments)]
        weights, bias, turns = weights + step[0], bias + float(step[1][0]), turns + step[2]
    features = {f: float(weights[i]) for f, i in number.items() if abs(weights[i]) > 1e-3}
    return Tagger(features, bias, turns)


def tag(tagger: Tagger, texts: list[str | None], known: dict[str, float], cached: int = 300_000) -> tuple[np.ndarray, list]:
    """The expected number of toxic words among the likeliest of each text, and its toxic spans.

    ``known`` remembers the odds of up to ``cached`` words from call to call.
    """
    words = [_WORD.findall(t) if t else [] for t in texts]
    expected, spans = np.zeros(len(texts)), [[] for _ in texts]
    # Texts of similar length share one matrix.
    order = sorted((i for i, w in enumerate(words) if w), key=lambda i: -len(words[i]))
    while order:
        longest = len(words[order[0]])
        n = next((k for k, i in enumerate(order) if len(words[i]) < longest // 2 or k * longest > 1 << 21), len(order))
        n = max(n, 1)
        group, order = order[:n], order[n:]
        lengths, odds = np.array([len(words[i]) for i in group]), np.zeros((n, longest))
        for row, i in enumerate(group):
            own = list(map(known.get, words[i]))
            if None in own:
                if len(known) > cached:
                    known.clear()
                new = {w: tagger.odds(w) for w, o in zip(words[i], own) if o is None}
                known.update((w, o) for w, o in new.items() if len(w) <= _LONGEST_CACHED)
                own = [new[w] if o is None else o for w, o in zip(words[i], own)]
            odds[row, : len(own)] = own
        p = marginals(odds, np.exp(tagger.turns), lengths)
        for row, i in enumerate(group):
            own = p[row, : lengths[row]]
            expected[i] = np.sort(own)[-_SUREST:].sum()
            if own.max() > 0.5:
                places = [m.span() for m in _WORD.finditer(texts[i])]
                turns = np.flatnonzero(np.diff(np.concatenate([[0], own > 0.5, [0]])))
                spans[i] = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(turns[::2], turns[1::2])]
    return expected, spans


def document_scores(tagger: Tagger, expected: np.ndarray) -> np.ndarray:
    """Probabilities that texts are toxic, from their expected numbers of toxic words."""
    start, slope = tagger.scale
    return 1 / (1 + np.exp(-np.clip(start + slope * np.log(expected + 0.01), -30, 30)))


def calibrated(tagger: Tagger, expected: np.ndarray, toxic: np.ndarray, steps: int = 30) -> Tagger:
    """The tagger with the scale that fits the labels of whole texts best, by logistic regression."""
    x, weights, prior = np.column_stack([np.ones(len(toxic)), np.log(expected + 0.01)]), np.array([0.0, 1.0]), 1e-2
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x.T * (guess * (1 - guess))) @ x + prior * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, x.T @ (toxic - guess) - prior * weights), -1, 1)
    return tagger._replace(scale=(float(weights[0]), max(0.0, float(weights[1]))))


def spread_windows(marks: list[np.ndarray], most: int) -> list[tuple[int, int]]:
    """(text, start) of at most ``most`` windows with toxic words and as many others.

    ``marks`` tells each text's toxic words. Every text gives one window before any gives another.
    """
    rng, found = np.random.default_rng(0), ([], [])
    for at, own in enumerate(marks):
        given = [0, 0]
        for start in rng.permutation(np.arange(0, len(own), _WINDOW)).tolist():
            kind = int(own[start : start + _WINDOW].any())
            found[kind].append((given[kind], at, start))
            given[kind] += 1
    return [(at, start) for windows in found for _, at, start in sorted(windows)[:most]]


def fit_tagger(
    docs: DataFrame, labels: DataFrame, toxic_docs: int = 2000, clean_docs: int = 3000, most_windows: int = 10_000
) -> Tagger | None:
    """Train on the texts of at most ``toxic_docs`` toxic and ``clean_docs`` other labelled documents.

    ``labels`` has doc_id and toxic (1 or 0); rows with a null are ignored, and of
    several labels for one id the highest counts. The field is trained on at most
    ``most_windows`` short passages with toxic words and as many without, dealt evenly
    over the texts. Without both labels, or
    without words that tell them apart, there is no tagger.
    """
    known = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = [known.where(F.col("toxic") == y).orderBy(*order).limit(n) for y, n in ((1, toxic_docs), (0, clean_docs))]
    texts = docs.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id").dropna().distinct()
    texts = texts.select("text", "toxic").toPandas()
    chosen = toxic_features(texts.text.tolist(), texts.toxic.tolist())
    if not chosen:
        return None
    marks = [
        np.array([bool(toxic) and not chosen.isdisjoint(word_features(w)) for w in _WORD.findall(text)], bool)
        for text, toxic in zip(texts.text, texts.toxic)
    ]
    starts = defaultdict(list)
    for at, start in spread_windows(marks, most_windows):
        starts[at].append(start)
    windows, tags = [], []
    for at, own in starts.items():
        words = _WORD.findall(texts.text[at])
        windows += [words[start : start + _WINDOW] for start in own]
        tags += [marks[at][start : start + _WINDOW] for start in own]
    tagger = train(windows, tags)
    return calibrated(tagger, tag(tagger, texts.text.tolist(), {})[0], texts.toxic.to_numpy())


def with_toxicity(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``, replacing columns with these names.

    The score follows from the marginals of all words of the whole text. Spans are the
    runs of words that are more likely toxic than not, with start and end
    positions in the text. A text without words scores as one without
    toxic words; if there is no tagger, every text has score 0 and no spans.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    at, names = docs.columns.index(text), [*docs.columns, "toxicity", "toxic_spans"]
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            texts = batch.column(at).to_pylist()
            scores, spans = np.zeros(len(texts)), [[] for _ in texts]
            if sent.value:
                expected, spans = tag(sent.value, texts, known)
                scores = document_scores(sent.value, expected)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(spans, spans_type)], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, toxicity double, toxic_spans array<struct<start:int,end:int>>")

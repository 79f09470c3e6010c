"""Quality of texts by importance resampling over hashed n-grams.

Two generative models count hashed n-grams of words and of their shapes: one over texts that
are labelled good, one over the whole raw corpus. A text's weight is the ratio
of its probabilities under both. Weights decide which texts are kept and, with
Gumbel noise, which are drawn for a sample.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_RUN = re.compile(r"(.)\1+", re.DOTALL)
_BINS = 1024
# Longer words, as in texts without spaces, hardly repeat and would fill a worker's memory.
_LONGEST_CACHED = 64
_PLAIN_SHAPES = {signs: zlib.crc32(signs.encode()) for signs in ("a", "A", "Aa")}


class HashedNgrams:
    """Hashes of single words and of neighbouring pairs, by what they say and by their shapes.

    Words are taken in lower case. A shape has one sign for each run of capitals,
    other letters, digits or a repeated mark, and notes whether the word repeats
    the one before it. Shapes have the first ``buckets`` numbers, words the next
    ``buckets``. Codes are remembered for up to ``cached`` words.
    """

    def __init__(self, buckets: int, cached: int = 300_000) -> None:
        self.buckets, self.cached, self.known = buckets, cached, {}

    def _shape(self, word: str) -> int:
        if word.isalpha() and word[1:].islower():
            return _PLAIN_SHAPES["Aa" if word[0].isupper() else "a"]
        if word.isascii() and word.isalpha() and word.isupper():
            return _PLAIN_SHAPES["A"]
        signs = "".join("A" if c.isupper() else "a" if c.isalpha() else "9" if c.isdigit() else c for c in word)
        return zlib.crc32(_RUN.sub(r"\1", signs).encode("utf-8", "replace"))

    def _code(self, word: str) -> int:
        return self._shape(word) << 32 | zlib.crc32(word.lower().encode("utf-8", "replace"))

    def _hashes(self, one: np.ndarray) -> np.ndarray:
        two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
        both = np.concatenate([one, two]) * np.uint64(0xD6E8FEB86659FD93)
        return (both >> np.uint64(32)).astype(np.int64) % self.buckets

    def of(self, text: str | None) -> np.ndarray:
        words = _TOKEN.findall(text or "")
        if not words:
            return np.zeros(0, np.int64)
        codes = list(map(self.known.get, words))
        if None in codes:
            if len(self.known) > self.cached:
                self.known = {}
            new = {w: self._code(w) for w, c in zip(words, codes) if c is None}
            self.known.update((w, c) for w, c in new.items() if len(w) <= _LONGEST_CACHED)
            codes = [new[w] if c is None else c for w, c in zip(words, codes)]
        codes = np.array(codes, np.uint64)
        shapes = (codes >> np.uint64(32)) * np.uint64(2)
        shapes[1:] += codes[1:] == codes[:-1]
        return np.concatenate([self._hashes(shapes), self._hashes(codes & np.uint64(0xFFFFFFFF)) + self.buckets])


def log_ratios(docs: DataFrame, good_ids: set, buckets: int, text: str, doc_id: str) -> np.ndarray:
    """Per n-gram number: the log of its share in the good texts over its share in all texts."""
    good = docs.sparkSession.sparkContext.broadcast(good_ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, raw, target = HashedNgrams(buckets), np.zeros(2 * buckets, np.int64), np.zeros(2 * buckets, np.int64)
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = ngrams.of(value)
                np.add.at(raw, found, 1)
                if key in good.value:
                    np.add.at(target, found, 1)
        seen = np.flatnonzero(raw)
        columns = [pa.array(x, pa.int64()) for x in (seen, raw[seen], target[seen])]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "raw", "target"])

    counts = docs.select(doc_id, text).mapInArrow(count, "bucket long, raw long, target long")
    counts = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    shares = np.ones((2, 2 * buckets))
    shares[:, counts.bucket] += counts[["target", "raw"]].to_numpy().T
    target, raw = np.log(shares / shares.sum(axis=1, keepdims=True))
    return target - raw


def _cut(scored: DataFrame) -> float:
    """The weight that best parts good from bad labels, in the middle of the gap around it."""
    edge = F.round("log_weight", 3).alias("edge")
    counts = scored.groupBy(edge).agg(F.sum("quality").alias("good"), F.count("*").alias("n")).orderBy("edge").toPandas()
    if counts.good.sum() in (0, counts.n.sum()):
        return float("-inf")
    wrong = counts.good.cumsum().shift(1, fill_value=0) + (counts.n - counts.good)[::-1].cumsum()[::-1]
    best = int(np.argmin(wrong.to_numpy()))
    return float((counts.edge[best] + counts.edge[max(best - 1, 0)]) / 2)


def _kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key``, by counts in ever finer bins; the last few keys are read as they are."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above, inside = 0, keys.count()
    while inside > _BINS and high > low:
        width = (high - low) / _BINS
        part = keys.where(F.col("key").between(low, high))
        bin_ = F.least(F.floor((F.col("key") - low) / width), F.lit(_BINS - 1)).alias("bin")
        counts = part.groupBy(bin_).agg(F.count("*"), F.min("key"), F.max("key")).collect()
        for _, n, least, most in sorted(counts, reverse=True):
            if above + n >= k:
                low, high, inside = least, most, n
                break
            above += n
    if high == low:
        return low
    return sorted((r[0] for r in keys.where(F.col("key").between(low, high)).collect()), reverse=True)[k - above - 1]


class QualityModel(NamedTuple):
    """The log ratio of each n-gram bucket and the weight above which a text is kept."""

    log_ratio: np.ndarray
    cut: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    labelled_docs: int = 20_000,
    buckets: int = 1 << 14,
    text: str = "text",
    doc_id: str = "doc_id",
) -> QualityModel:
    """Fit both models on ``docs`` and the cut on ``labels`` (doc_id, quality 1 good or 0 bad).

    The target model and the cut use at most ``labelled_docs`` texts of each label;
    the raw model counts every text. Labels with a null are ignored, and of
    several labels for one id the lowest counts. Without labels of both kinds
    nothing is cut.
    """
    known = labels.select(F.col(doc_id).alias("id"), "quality").dropna().groupBy("id").agg(F.min("quality").alias("quality"))
    order = [F.xxhash64("id"), F.col("id")]
    good, bad = (known.where(F.col("quality") == q).orderBy(*order).limit(labelled_docs).toPandas() for q in (1, 0))
    ratio = log_ratios(docs, set(good.id), buckets, text, doc_id)
    if not len(good) or not len(bad):
        return QualityModel(ratio, float("-inf"))
    sample = docs.sparkSession.createDataFrame(pd.concat([good, bad]), "id long, quality int")
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
    return QualityModel(ratio, _cut(with_weight(labelled, QualityModel(ratio, 0.0))))


def with_weight(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``log_weight`` and ``kept``, replacing columns with these names.

    ``log_weight`` is the mean log ratio of a text's n-grams, so that long texts
    don't outweigh others. ``kept`` says that it lies above the model's cut; a
    text without words (empty or null too) has nothing to judge, weighs 0 and is not kept.
    """
    ratio = docs.sparkSession.sparkContext.broadcast(model.log_ratio)

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ngrams = HashedNgrams(len(ratio.value) // 2)
        for texts in batches:
            found = map(ngrams.of, texts)
            yield pd.Series([float(ratio.value[f].mean()) if len(f) else 0.0 for f in found], dtype="float64")

    return docs.withColumn("log_weight", weigh(F.col(text))).withColumn(
        "kept", (F.col("log_weight") > model.cut) & F.coalesce(F.col(text).rlike(r"[\p{L}\p{N}]"), F.lit(False))
    )


def with_sample(
    weighed: DataFrame, share: float, seed: int = 0, doc_id: str = "doc_id", typical_ngrams: float = 100.0
) -> DataFrame:
    """``weighed`` with ``sampled``: the Gumbel top-k among its kept rows, k being ``share`` of them.

    This draws without replacement, each row in proportion to its weight. As ``log_weight``
    is a mean, it is taken ``typical_ngrams`` times: every text weighs as a passage of so
    many n-grams, whatever its length. More of them favour the best texts more. Noise
    comes from the id, so repeated rows are drawn together, and rows that tie
    with the last one are drawn too. ``weighed`` is read several times: give
    it written or checkpointed.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    key = F.col("log_weight") * typical_ngrams - F.log(-F.log(uniform))
    keys = weighed.where("kept").select(key.alias("key"))
    k = round(share * keys.count())
    return weighed.withColumn("sampled", F.col("kept") & (key >= (_kth_largest(keys, k) if k else float("inf"))))

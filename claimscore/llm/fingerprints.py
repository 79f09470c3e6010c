"""Document fingerprints: the smallest hashes among a text's shingles.

Two fingerprints tell how much of their texts is alike, how much of one text
is in the other, and how many different shingles a text has, without the texts.
Fingerprints of parts merge into the fingerprint of the whole. Everything here
is made of Spark's own functions, so nothing leaves the JVM.

A fingerprint is an ascending array of at most ``size`` different hashes. The
estimates err by about 1 / sqrt(size); texts with fewer shingles than that are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5
_NOT_WORDS = r"[^\p{L}\p{N}]+"


def _bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, size)


def fingerprint(text: Column, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest hashes of a text's shingles of ``shingle_words`` words.

    Words are runs of letters and digits, whatever their case. A text of fewer
    words is one shingle; a text without words, or null, has an empty fingerprint.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORDS), lambda w: w != "")

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (shingle_words - 1), F.lit(1)))
        shingles = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, shingle_words)))
        return F.when(F.size(w) > 0, _smallest(F.array_distinct(shingles), size)).otherwise(F.array().cast("array<bigint>"))

    return _bound(words, hashes)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two texts without words."""

    def shared(union: Column) -> Column:
        both = F.array_intersect(union, F.array_intersect(a, b))
        return F.when(F.size(union) > 0, F.size(both) / F.size(union)).otherwise(F.lit(1.0))

    return _bound(_smallest(F.array_union(a, b), size), shared)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has no words.

    It rests on those of the union's smallest hashes that are the first text's, so it is coarse for a text far
    shorter than the second, and null if there are none.
    """

    def contained(union: Column) -> Column:
        own = F.array_intersect(union, a)
        share = F.when(F.size(own) > 0, F.size(F.array_intersect(own, b)) / F.size(own))
        return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(share)

    return _bound(_smallest(F.array_union(a, b), size), contained)


def shingle_count(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles; exact if there are fewer than ``size``."""
    largest = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / largest)


def written(sketch: Column) -> Column:
    """A fingerprint as text: 16 hex digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def merged_fingerprints(parts: DataFrame, by: list[str], sketch: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each group of ``parts``: that of all its texts together.

    Shingles that cross from one part to the next are not in it. Null keys form a group. Each
    task first keeps the smallest hashes of every group it holds, so a group of any size is merged
    from at most ``size`` hashes a task. A group without hashes has an empty fingerprint.
    """
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(by)]
    names = [f"_key{i}" for i in range(len(by))]
    hashes = parts.select(*keys, F.explode_outer(sketch).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*names).orderBy(F.col("_hash").asc_nulls_last()))
    kept = hashes.withColumn("_rank", rank).where(F.col("_rank") <= size)
    merged = kept.groupBy(*names).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))
    return merged.select(*[F.col(n).alias(c) for n, c in zip(names, by)], sketch)


def with_fingerprint(
    docs: DataFrame, text: str = "text", to: str = "fingerprint", size: int = SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``docs`` with the fingerprint of each whole text in the column ``to``, replacing a column of that name."""
    return docs.withColumn(to, fingerprint(F.col(text), size, shingle_words))

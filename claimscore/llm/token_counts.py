"""Token counts of whole texts for a SentencePiece BPE model, without a shuffle."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# A pre-token: a run of spaces with the run of other characters after it.
_PRETOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Longer pre-tokens, as in texts without spaces, hardly repeat and would fill a worker's memory.
_LONGEST_CACHED = 64


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _lengths(model: sentencepiece.SentencePieceProcessor, pretokens: list[str]) -> list[int]:
    """Tokens of each pre-token; the model itself puts a space before what it is given."""
    return [len(ids) or 1 for ids in model.encode([p[1:] for p in pretokens], num_threads=1)]


def token_count(spark: SparkSession, text: str = "text", model_path: str | None = None, cached: int = 300_000) -> Column:
    """The number of tokens of a text column; a null text has none.

    No piece of the model reaches from a word into the next space, so a text's
    count is the sum over its pre-tokens. Lengths come from two tiers: a table
    of the words that are pieces of the model (its size is the vocabulary's),
    broadcast to all tasks, and for other words a cache in each worker, which
    encodes a miss once and starts anew after ``cached`` words; very long ones are not kept. The model must
    leave texts as they are but for the space it puts in front; one that doesn't is refused.
    """
    with open(model_path or default_model(), "rb") as file:
        proto = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    pieces = [model.id_to_piece(i) for i in range(len(model)) if not model.is_control(i) and not model.is_byte(i)]
    if model.normalize(" ﬁ  A\n") != f"{SPACE * 2}ﬁ{SPACE * 2}A\n" or any(
        re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces
    ):
        raise ValueError("the model changes texts or has pieces that cross a space")
    words = [p for p in pieces if p[0] == SPACE]
    frequent = spark.sparkContext.broadcast(dict(zip(words, _lengths(model, words))))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, known = sentencepiece.SentencePieceProcessor(model_proto=proto), dict(frequent.value)
        first = len(known)
        for texts in batches:
            counts = []
            for text in texts:
                pretokens = _PRETOKEN.findall(f"{SPACE}{text.replace(' ', SPACE)}") if text else []
                lengths = list(map(known.get, pretokens))
                if None in lengths:
                    missed = list({p for p, n in zip(pretokens, lengths) if n is None})
                    if len(known) > first + cached:
                        known = dict(frequent.value)
                    new = dict(zip(missed, _lengths(model, missed)))
                    known.update((p, n) for p, n in new.items() if len(p) <= _LONGEST_CACHED)
                    lengths = (new[p] if n is None else n for p, n in zip(pretokens, lengths))
                counts.append(sum(lengths))
            yield pd.Series(counts, dtype="int64")

    return count(F.col(text))


def with_token_counts(docs: DataFrame, text: str = "text", limit: int = 4096, model_path: str | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty. Columns with these names are replaced.
    """
    counted = docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    counted = counted.withColumn("n_tokens", token_count(docs.sparkSession, text, model_path))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

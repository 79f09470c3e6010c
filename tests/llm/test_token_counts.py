"""Token counts against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import sentencepiece

from claimscore.llm.token_counts import default_model, with_token_counts
from tests.conftest import data_dir
from tests.llm.texts import ODD, documents

# Made-up texts with special strings, spaces of all kinds and the model's own space sign.
TRICKY = ["</s><s> <unk>", "  two  spaces  ", "▁a▁▁b ▁", "a\n\n  b\r\n\tc", "<0x41>", "👩‍👩‍👧 é", " " * 40 + "x"]


def test_counts_equal_whole_encoding(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    real = [r.text for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("text").limit(300).collect()]
    texts = [*ODD, *TRICKY, *real]
    docs = documents(spark, texts).selectExpr("*", "'x' AS n_tokens")
    got = {r.doc_id: r for r in with_token_counts(docs, limit=100).collect()}
    assert {i: got[i].n_tokens for i in range(len(texts))} == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}
    assert all(got[i].n_bytes == len((t or "").encode()) for i, t in enumerate(texts))
    assert all(r.over_limit == (r.n_tokens > 100) for r in got.values()) and got[None].n_tokens == 0
    assert with_token_counts(docs.where("false")).count() == 0

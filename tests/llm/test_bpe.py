"""Ids and decoded texts against the tokenizer's own on whole texts."""

from __future__ import annotations

import hashlib

from tokenizers import Tokenizer

from claimscore.llm.bpe import default_tokenizer, encode_and_decode
from tests.conftest import data_dir
from tests.llm.texts import ODD, documents

# Made-up texts with special tokens, contractions and white space of all kinds.
TRICKY = [
    "a<|endoftext|>b <|endoftext|> c<|endoftext|><|endoftext|>\n",
    "<|endoftext|", "it's  we'll\n\n  x\t\ty  ", "a\xa0  b　 c  d \x1c\x1d e\x1f f", "!\x1c!", "👩‍👩‍👧 é ３４",
]


def test_ids_and_texts_equal_whole_encoding(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.no_truncation()
    real = [r.text for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("text").limit(200).collect()]
    texts = [*ODD, *TRICKY, *real]
    docs = documents(spark, texts).selectExpr("*", "1 AS block", "2 AS ids").repartition(3)
    for block_chars, known_words in ((1000, 20), (1 << 25, 1 << 20)):
        rows = encode_and_decode(docs, block_chars=block_chars, known_words=known_words).collect()
        got = {r.doc_id: r for r in rows}
        assert len(rows) == len(texts) + 1 and got[None].n_tokens == 0
        for i, text in enumerate(texts):
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert got[i].ids == ids and got[i].n_tokens == len(ids), text
            assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False) == (text or "")
            assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_and_decode(docs.where("false"), full=False).count() == 0

"""Result columns of the queries over the test tables, one row for each document."""

from __future__ import annotations

import hashlib

import pytest

from claimscore.llm import queries
from tests.conftest import data_dir
from tests.llm.test_pii import plain_spans
from tests.llm.test_simhash import plain_fingerprint

COLUMNS = {
    "simhash_groups": "doc_id fingerprint component_id",
    "document_toxicity": "doc_id held_out score predicted toxic_spans",
    "byte_bpe_round_trip": "doc_id n_tokens ids_sha256 decoded_sha256",
    "benchmark_overlap": "doc_id n_words n_hit n_items items_sha256 contaminated",
    "document_token_counts": "doc_id n_bytes n_tokens over_limit",
    "document_quality": "doc_id log_weight kept sampled",
    "personal_data_spans": "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    "document_licenses": "doc_id text_license line_licenses",
}


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()}


@pytest.mark.parametrize("name", COLUMNS)
def test_every_document_has_a_row(spark, texts, name):
    found = getattr(queries, name)(spark, data_dir("sf0.001"))
    rows = {r.doc_id: r for r in found.collect()}
    assert found.columns == COLUMNS[name].split() and set(rows) == set(texts)
    if name == "simhash_groups":
        assert all(r.fingerprint == f"{plain_fingerprint(texts[i]):016x}" for i, r in rows.items())
    if name == "personal_data_spans":
        kinds = ("email", "ip", "card", "phone")
        for i, r in rows.items():
            base = plain_spans(texts[i])
            written = ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in base)
            assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
            assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for _, k, _ in base) for n in range(4)]


def test_vectors_and_conversations(spark):
    vectors = queries.embedding_near_duplicates(spark, data_dir("sf0.001"))
    assert vectors.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert vectors.count() == spark.read.parquet(f"{data_dir('sf0.001')}/embeddings.parquet").count()
    assert queries.speaker_perspectives(spark, data_dir("sf0.001")).count() > 0

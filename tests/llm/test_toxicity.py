"""The tagger's sums against all tag sequences, and its scores on held-out documents."""

from __future__ import annotations

from itertools import product

import numpy as np

from claimscore.llm import toxicity
from tests.conftest import data_dir
from tests.llm.texts import ODD, documents


def test_marginals_equal_sums_over_all_tag_sequences():
    rng = np.random.default_rng(2)
    odds, turns, lengths = rng.gamma(1, 2, (3, 6)), rng.gamma(1, 1, (2, 2)), np.array([6, 4, 1])
    got = toxicity.marginals(odds, turns, lengths)
    pairs = np.zeros((2, 2))
    for row, n in enumerate(lengths):
        total, ones = 0.0, np.zeros(n)
        for tags in product((0, 1), repeat=int(n)):
            weight = np.prod([odds[row, t] for t in range(n) if tags[t]]) * np.prod([turns[a, b] for a, b in zip(tags, tags[1:])])
            total, ones = total + weight, ones + weight * np.array(tags)
            if row == 0:
                for a, b in zip(tags, tags[1:]):
                    pairs[a, b] += weight
        assert np.allclose(got[row, :n], ones / total)
        if row == 0:
            ahead, back = toxicity.messages(odds[:1], turns, lengths[:1])
            assert np.allclose(toxicity.expected_pairs(odds[:1], turns, ahead, back), pairs / total)


def test_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    tagger = toxicity.fit_tagger(docs, labels.where("doc_id % 3 > 0"))
    scored = toxicity.with_toxicity(docs, tagger).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    found = (scored.toxicity >= 0.3) == (scored.toxic == 1)
    # About one in twenty toxic documents here holds no word that sets it apart.
    assert len(scored) > 1000 and found.mean() > 0.96 and found[scored.toxic == 1].mean() > 0.88


def test_short_comments_are_learned_from(spark):
    # Made-up insults and comments.
    texts = [f"what {w} number {i}" for i in range(12) for w in ("blorp", "weather")]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(len(texts))], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.fit_tagger(docs, labels)).where("doc_id IS NOT NULL").collect()
    assert all((r.toxicity > 0.5) == (r.doc_id % 2 == 0) for r in scored)


def test_windows_are_dealt_evenly_over_texts():
    marks = [np.zeros(16 * 500, bool), np.zeros(20, bool), np.ones(3, bool), np.ones(16 * 50, bool)]
    got = toxicity.spread_windows(marks, 6)
    assert sorted(at for at, _ in got) == [0] * 4 + [1] * 2 + [2] + [3] * 5 and (1, 16) in got and len(set(got)) == 12


def test_spans_and_odd_rows(spark):
    # Made-up insults and sentences.
    bad = [f"You are a {w} thing number {i} today my friend and so on until this line is long enough" for i in range(9) for w in ("blorp", "Blorping")]
    good = [t.replace("blorp", "nice").replace("Blorping", "nicer") for t in bad]
    docs = documents(spark, [*ODD, *bad, *good]).selectExpr("*", "1 AS toxicity")
    first = len(ODD)
    labels = [(first + i, int(i < len(bad))) for i in range(len(bad) + len(good))]
    labels = spark.createDataFrame([*labels, (None, 1), (first, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.with_toxicity(docs, toxicity.fit_tagger(docs, labels)).collect()}
    assert len(got) == docs.count()
    for i, text in enumerate(bad):
        marked = [text[s.start : s.end].lower() for s in got[first + i].toxic_spans]
        assert marked == ["blorping" if "Blorping" in text else "blorp"] and got[first + i].toxicity > 0.5
    assert all(0 <= r.toxicity < 0.3 for i, r in got.items() if i is None or not first <= i < first + len(bad))
    assert toxicity.fit_tagger(docs, labels.where("false")) is None
    assert {r.toxicity for r in toxicity.with_toxicity(docs, None).collect()} == {0.0}
    assert toxicity.with_toxicity(docs.where("false"), None).count() == 0

"""Quality weights on held-out labels, and the sample against a plain sort."""

from __future__ import annotations

import numpy as np

from claimscore.llm.quality import _kth_largest, fit_quality, with_sample, with_weight
from tests.conftest import data_dir
from tests.llm.texts import ODD, documents


def test_held_out_texts_are_judged_right(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    model = fit_quality(docs, labels.where("doc_id % 2 = 0"))
    judged = with_weight(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").select("kept", "quality").toPandas()
    assert len(judged) > 1000 and (judged.kept == (judged.quality == 1)).mean() > 0.99


def test_words_count_where_case_and_marks_are_equal(spark):
    # Made-up prose and advertising of one spelling.
    prose, spam = "the river bends past old stone mills".split(), "buy cheap pills online win free cash".split()
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(words, 30)) + "." for words in (prose, spam) * 40]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int")
    judged = with_weight(docs, fit_quality(docs, labels)).where("doc_id >= 40").collect()
    assert len(judged) == 40 and all(r.kept == (r.doc_id % 2 == 0) for r in judged)


def test_kth_largest_and_sample(spark):
    values = np.random.default_rng(0).exponential(size=5000).round(3)
    keys = spark.createDataFrame([(float(v),) for v in values], "key double").cache()
    for k in (1, 2, 700, 4999, 5000):
        assert _kth_largest(keys, k) == np.sort(values)[-k]
    weighed = spark.range(4000).selectExpr("id AS doc_id", "double(id % 2) * 3 AS log_weight", "id >= 1000 AS kept")
    drawn = with_sample(weighed, 0.25).where("sampled").toPandas()
    assert len(drawn) == 750 and drawn.kept.all() and (drawn.log_weight > 0).mean() > 0.85


def test_better_texts_are_drawn_more_often(spark):
    # Means of n-gram weights lie close together.
    weighed = spark.range(4000).selectExpr("id AS doc_id", "0.08 + double(id % 2) * 0.03 AS log_weight", "true AS kept")
    drawn = with_sample(weighed, 0.25).where("sampled").toPandas()
    assert len(drawn) == 1000 and 0.8 < (drawn.log_weight > 0.1).mean() < 1


def test_odd_rows(spark):
    docs = documents(spark, [*ODD, "Good words here.", "BAD!! BAD!!"]).selectExpr("*", "1 AS kept")
    labels = spark.createDataFrame([(len(ODD), 1), (len(ODD) + 1, 0), (None, 1), (3, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in with_weight(docs, fit_quality(docs, labels)).collect()}
    assert len(kept) == docs.count() and kept[len(ODD)] and not kept[len(ODD) + 1]
    no_labels = fit_quality(docs, labels.where("false"))
    # Without labels only texts without words go.
    left_out = {r.doc_id for r in with_weight(docs, no_labels).where("NOT kept").collect()}
    assert left_out == {None, *(i for i, t in enumerate(ODD) if not any(c.isalnum() for c in t or ""))}
    none = docs.where("false")
    assert with_sample(with_weight(none, fit_quality(none, labels)), 0.5).count() == 0

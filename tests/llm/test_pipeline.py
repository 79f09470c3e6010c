"""The corpus pipeline over made-up documents with planted faults."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import documents, some_words


def test_stages_drop_faults_and_keep_clean_documents(spark, tmp_path):
    clean = [" ".join(some_words(i, 120)).capitalize() + "." for i in range(40)]
    item = " ".join(some_words(99, 30))
    # Made-up junk, copies, a leaked benchmark item and a made-up address.
    junk = [" ".join(w.upper() + "!!" for w in some_words(200 + i, 80)) for i in range(12)]
    texts = [*clean, *junk, clean[0], clean[1], f"{clean[5]} {item}", f"{' '.join(some_words(7000, 90))} write to x.y@example.com"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 40)) for i in range(len(clean) + len(junk)) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(40), len(texts) - 1}
    assert all(got[i].decoded == clean[i] for i in range(40))
    assert got[len(texts) - 1].decoded.endswith("write to [email]")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name


def test_one_row_stays_of_a_repeated_id(spark):
    docs = documents(spark, ["a b c d e"]).union(documents(spark, ["a b c d e", "other words entirely here now"]))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == [0, 1]


def test_every_group_keeps_a_row_where_an_id_has_several_texts(spark):
    one, other, third = (" ".join(some_words(seed, 60)) for seed in (1, 2, 3))
    rows = [(2, one), (5, one), (5, other), (7, other), (8, third), (8, one.upper() + " x" * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == sorted([rows[0], rows[2], rows[4], rows[5]])


def test_other_columns_pass_every_stage_unchanged(spark, tmp_path):
    names = ["kept", "log_weight", "n_words", "n_hit", "items", "spans", "pii", "fingerprint", "component_id", "simhash"]
    texts = [" ".join(some_words(i, 50)) for i in range(9)]
    docs = documents(spark, texts).where("doc_id IS NOT NULL").selectExpr("*", *[f"'own ' || doc_id AS {n}" for n in names])
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    wanted = sorted(map(tuple, docs.collect()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect())) == wanted, name

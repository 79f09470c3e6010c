"""Prepares a text corpus for training: keeps good, distinct, uncontaminated texts, removes personal data, encodes.

Each stage takes the documents that the stage before it kept and returns those
that go on, with the same columns; the last one returns token ids.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscore.llm import bpe, decontaminate, pii, quality, simhash
from claimscore.session import work_dir


def _held(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all but id and text under names that no operator adds, and the columns that restore it."""
    names = {c: f"_held{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose n-grams are those of texts labelled good; texts without words go too."""
    rows, columns = _held(docs)
    model = quality.fit_quality(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_weight(rows, model).where("kept").select(columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints (3-word shingles) link at 2 or fewer bits."""
    rows, columns = _held(docs)
    return simhash.without_near_duplicates(rows, shingle_words=3, max_bits=2).select(columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    rows, columns = _held(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.find_benchmark_passages(rows, benchmark, window=10).where("n_hit = 0").select(columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each piece of personal data replaced by its kind in brackets."""
    rows, columns = _held(docs)
    clean = pii.with_personal_data(rows, redact=True).select(columns)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text they decode to and digests of both."""
    return bpe.encode_and_decode(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the documents in ``sf_dir``.

    Each stage is written to a new folder in the cluster's shared folder and read
    back by the next, so that a lost executor repeats one stage at most.
    """
    folder = f"{work_dir(spark)}/corpus/{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Queries over the text, benchmark, label, conversation and embedding tables of one folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscore.llm import bpe, chat, codebooks, decontaminate, licenses, pii, quality, simhash, token_counts, toxicity, vectors
from claimscore.session import work_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: 3-word shingles, at most 2 differing bits."""
    groups = simhash.near_duplicate_groups(_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document inside ten-word passages of the benchmark."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_passages(docs, _table(spark, base_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 4096 tokens."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more."""
    found = vectors.near_duplicate_vectors(_table(spark, base_dir, "embeddings"), threshold=0.95)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document; labels of a quarter of the documents are held out of the training."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = _table(spark, base_dir, "labels").where(~held_out)
    scored = toxicity.with_toxicity(docs, toxicity.fit_tagger(docs, labels))
    predicted = (F.col("toxicity") >= 0.3).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"), "toxic_spans"
    )


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    return bpe.encode_and_decode(_table(spark, base_dir, "documents"), full=False)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality weight of each document, whether it is kept, and a weighted sample of half of the kept ones."""
    work_dir(spark)
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, base_dir, "labels"))
    weighed = quality.with_weight(docs, model).select("doc_id", "log_weight", "kept").checkpoint()
    return quality.with_sample(weighed, share=0.5)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the fixed kinds, and all spans."""
    found = pii.with_personal_data(_table(spark, base_dir, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("pii", lambda s: s.kind.isin(*kinds))

    base = of_kinds(*pii.BASE_KINDS)
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select(
        "doc_id", *counts, _digest(written(base)).alias("base_sha256"), F.array_join(written(F.col("pii")), ",").alias("spans")
    )


def speaker_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation from the view of each of its speakers, with loss masks."""
    return chat.perspectives(_table(spark, base_dir, "conversations"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences whose known texts each document, or one of its lines, equals."""
    return licenses.find_licenses(_table(spark, base_dir, "documents"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding as a code of eight bytes, with its error and that of all embeddings of its label."""
    rows = _table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    codes, books = codebooks.compress_vectors(rows)
    codes = codes.checkpoint()
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id",
        F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()).alias("codebooks_sha256"),
    )

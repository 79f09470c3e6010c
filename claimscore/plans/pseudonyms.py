"""Scored claims for analysts: no names or birth dates, but a stable token for each insured person."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscore.functions.columns import PERSON, person_known
from claimscore.plans.runs import finish_run, new_run, write_new


def person_token(secret: str) -> Column:
    """A keyed hash (HMAC-SHA256) of the person; NULL without one.

    Each part is written with its length, so that no two persons read alike. The
    hash is made in Python workers to keep the secret out of Spark's plans,
    which event logs record.
    """
    if not secret:
        raise ValueError("the secret is empty")

    @F.pandas_udf("string")
    def token(persons: pd.Series) -> pd.Series:
        key = secret.encode()
        return persons.map(lambda p: hmac.new(key, p.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    parts = [F.col(c).cast("string") for c in PERSON]
    return token(F.when(person_known(), F.concat(*[x for p in parts for x in (F.length(p), F.lit(":"), p)])))


def with_tokens(claims: DataFrame, secret: str) -> DataFrame:
    """Claims whose person columns hold the token instead: it is the last name, with an empty first name and one birth date.

    The rules only ask whether two claims have the same person, so they score
    such claims as they would the real ones. A claim without a full name and
    birth date keeps none of the three.
    """
    named = claims.withColumn("_token", person_token(secret))
    known = F.col("_token").isNotNull()
    stand_ins = {"last_name": F.col("_token"), "first_name": F.when(known, ""), "birth_date": F.when(known, F.lit("1900-01-01").cast("date"))}
    return named.withColumns(stand_ins).select(*claims.columns)


def without_persons(scored: DataFrame) -> DataFrame:
    """Scored claims of :func:`with_tokens` with ``person_token`` in place of the person, and without the explanation."""
    kept = [c for c in scored.columns if c not in (*PERSON, "explanation")]
    return scored.select(F.col("last_name").alias("person_token"), *kept)


def export_pseudonymised(scored: DataFrame, output_dir: str) -> DataFrame:
    """Write scored claims of :func:`with_tokens` as a table and return it; a rerun replaces the current output."""
    spark, run_dir = scored.sparkSession, new_run(output_dir)
    rows = without_persons(scored)
    write_new(rows, f"{run_dir}/claims")
    finish_run(spark, output_dir, run_dir)
    return spark.read.schema(rows.schema).parquet(f"{run_dir}/claims")

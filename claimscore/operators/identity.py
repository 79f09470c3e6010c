"""Insured identities that differ only in spelling.

The scoring rules compare names exactly, so the same insured written with a
lower-cased name, a padded name, decomposed accents or a space for a hyphen
counts as several persons. These reports group identities under Spark's
case- and accent-insensitive Unicode collation (``UNICODE_CI_AI``) after
trimming and turning hyphens into spaces; the comparison runs in the JVM and
groups canonically equivalent forms (NFC and NFD) together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscore.functions.columns import CLAIM_KEY, PERSON, person_known

COLLATION = "UNICODE_CI_AI"


def name_key(col: str) -> Column:
    """A name under the case- and accent-insensitive collation, with one space for each run of spaces and hyphens."""
    return F.collate(F.trim(F.regexp_replace(F.col(col), r"[-\s]+", " ")), COLLATION)


def _keyed(claims: DataFrame) -> DataFrame:
    return claims.where(person_known()).withColumns(
        {"_last_key": name_key("last_name"), "_first_key": name_key("first_name")}
    )


def person_identity_variants(claims: DataFrame) -> DataFrame:
    """Per spelling-insensitive identity: its exact spellings, claims and contracts.

    The identity is shown by its smallest spelling in binary order, so the
    output does not depend on which variant a task met first. One exact
    identity gives ``variant_count`` 1.
    """
    keyed = _keyed(claims)
    per_exact = keyed.groupBy("_last_key", "_first_key", "birth_date", "last_name", "first_name").agg(
        F.count(F.lit(1)).alias("claims")
    )
    variants = per_exact.groupBy("_last_key", "_first_key", "birth_date").agg(
        F.min(F.struct(F.col("last_name").cast("string"), F.col("first_name").cast("string"))).alias("_shown"),
        F.count(F.lit(1)).alias("variant_count"),
        F.sort_array(F.collect_list(F.struct("last_name", "first_name", "claims"))).alias("variants"),
        F.sum("claims").alias("claim_count"),
    )
    contracts = keyed.groupBy("_last_key", "_first_key", "birth_date").agg(
        F.count_distinct("contract_id").cast("int").alias("contract_count")
    )
    return variants.join(contracts, ["_last_key", "_first_key", "birth_date"], "inner").select(
        F.col("_shown.col1").alias("last_name"),
        F.col("_shown.col2").alias("first_name"),
        "birth_date",
        "variant_count",
        "variants",
        "claim_count",
        "contract_count",
    )


def normalized_contract_multiplicity(claims: DataFrame) -> DataFrame:
    """Each claim with its contract count under exact and under spelling-insensitive identity.

    ``hidden_contracts`` is how many more contracts the insured has once
    spelling variants are merged: a fraud signal the exact rule misses.
    """
    keyed = _keyed(claims)
    exact = keyed.groupBy(*PERSON).agg(F.count_distinct("contract_id").cast("int").alias("contract_count"))
    loose = keyed.groupBy("_last_key", "_first_key", "birth_date").agg(
        F.count_distinct("contract_id").cast("int").alias("normalized_contract_count")
    )
    rows = claims.select(*CLAIM_KEY).withColumns(
        {"_last_key": name_key("last_name"), "_first_key": name_key("first_name")}
    )
    out = rows.join(exact, [*PERSON], "left").join(loose, ["_last_key", "_first_key", "birth_date"], "left")
    return out.select(
        *CLAIM_KEY,
        "contract_count",
        "normalized_contract_count",
        (F.col("normalized_contract_count") - F.col("contract_count")).alias("hidden_contracts"),
    )

"""Source conforming, catalog reads, deny tables and rule modes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimscore.operators.rules import amendment_points, inception_points
from claimscore.operators.scope import exclude_contracts
from claimscore.sources.conform import SOURCE_COLUMNS, conform_columns
from claimscore.sources.schemas import TABLES
from claimscore.sources.tables import read_table
from tests.fixtures import settlement


def test_conform_renames_source_names_and_fills_optional_columns(spark):
    # Made-up membership rows under the source system's column names.
    df = spark.createDataFrame([("K1", "m1", "extra")], "nucontra string, idassureagi string, other string")
    out = conform_columns(df, "memberships")
    assert out.columns == ["contract_id", "member_id"]
    assert out.collect()[0].asDict() == {"contract_id": "K1", "member_id": "m1"}
    partial = conform_columns(spark.createDataFrame([("S1", 202103)], "cdsociete string, dt_partition int"), "companies")
    assert partial.schema == TABLES["companies"] and partial.collect()[0]["company_name"] is None


def test_a_missing_column_is_named(spark, tmp_path):
    # Made-up register rows with a misspelt date column.
    rows = spark.createDataFrame([("R1", "1234Z", "2020-01-01")], "siren string, apet700 string, dcrte string")
    with pytest.raises(ValueError, match="registry lacks created_date"):
        conform_columns(rows, "registry")
    rows.toDF("legal_unit_id", "activity_code", "creation_date").write.parquet(f"{tmp_path}/registry.parquet")
    with pytest.raises(ValueError, match="registry lacks created_date"):
        read_table(spark, str(tmp_path), "registry")


def test_every_declared_column_has_a_source_name():
    for table, mapping in SOURCE_COLUMNS.items():
        missing = set(TABLES[table].fieldNames()) - set(mapping.values())
        # Payments and companies gained columns the source never had.
        assert missing <= {"payment_id", "payment_date", "company_name"}, table


def test_catalog_tables_are_conformed(spark):
    source = {v: k for k, v in SOURCE_COLUMNS["settlements"].items()}
    lines = spark.createDataFrame([settlement("c1", "K1", "2020-01-01")], TABLES["settlements"])
    lines.select(*[F.col(c).alias(source[c]) for c in lines.columns]).createOrReplaceTempView("settlements")
    out = read_table(spark, "catalog:", "settlements")
    assert out.schema == TABLES["settlements"] and out.count() == 1


def test_deny_list_as_a_table(spark):
    lines = spark.createDataFrame(
        [settlement("a", "K1", "2020-01-01"), settlement("b", "K2", "2020-01-01"), settlement("c", None, "2020-01-01")],
        TABLES["settlements"],
    )
    denied = spark.createDataFrame([("K2",), (None,)], "contract_id string")
    kept = exclude_contracts(lines, denied=(), denied_table=denied)
    assert [r["claim_id"] for r in kept.collect()] == ["a"]


def test_proximity_modes(spark):
    rows = [(dt.date(2017, 3, 10), dt.date(2017, 3, 1)), (dt.date(2018, 3, 10), dt.date(2017, 3, 1)), (dt.date(2017, 3, 1), dt.date(2017, 3, 30)), (dt.date(2017, 3, 1), None)]
    df = spark.createDataFrame(rows, "loss_date date, effective_date date").withColumn("amended_date", F.col("effective_date"))
    got = df.select(
        inception_points(mode="delay").alias("ref"),
        inception_points(mode="elapsed").alias("ela"),
        amendment_points(mode="elapsed").alias("amd"),
    ).collect()
    assert [(r["ref"], r["ela"], r["amd"]) for r in got] == [(1, 1, 1), (1, 0, 0), (1, 0, 0), (0, 0, 0)]

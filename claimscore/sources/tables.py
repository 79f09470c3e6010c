"""Scans of the input tables.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet`` (a file or a
folder of files), or, when ``base_dir`` is ``catalog:<database>``, the catalog
table ``<database>.<name>`` conformed to the declared names and types. Reads
give the declared columns so that filters and column pruning reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimscore.sources.conform import check_columns, conform_columns
from claimscore.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema; a missing column that is not optional is an error."""
    if base_dir.startswith(CATALOG_PREFIX):
        database = base_dir[len(CATALOG_PREFIX) :]
        return conform_columns(spark.table(f"{database}.{name}" if database else name), name)
    path, declared = table_path(base_dir, name), TABLES[name]
    found = spark.read.parquet(path)
    check_columns(found.columns, name)
    types = {f.name: f.dataType for f in found.schema}
    if all(types.get(f.name) == f.dataType for f in declared):
        return found.select(*declared.fieldNames())
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the inputs of one data folder."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)

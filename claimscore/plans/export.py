"""Export of the scored claims as delimited text and as Parquet, both read back unchanged.

Both exports are written by the executors in parallel; no row goes through
the Spark driver.

Delimited text follows RFC 4180 quoting (fields with separators, quotes or
line breaks are quoted, quotes doubled), keeps leading and trailing spaces,
and writes NULL as an unquoted ``\\N``. So that text equal to ``\\N`` stays
distinct from NULL, a string value starting with a backslash gets one more
backslash on write, which the reader removes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from claimscore.plans.runs import finish_run, new_run

NULL_MARK = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _string_columns(schema: StructType) -> set[str]:
    return {f.name for f in schema.fields if isinstance(f.dataType, StringType)}


def _escape(col: Column) -> Column:
    return F.when(col.startswith("\\"), F.concat(F.lit("\\"), col)).otherwise(col)


def _unescape(col: Column) -> Column:
    return F.when(col.startswith("\\"), F.substring(col, 2, 1 << 30)).otherwise(col)


# Text with line breaks inside fields can't be split when it is read, so each file
# is one task's work. Most scored claims take some hundred bytes, but one whose
# person has thousands of contracts takes megabytes, so bytes are bounded as well.
ROWS_PER_FILE = 250_000
BYTES_PER_FILE = 64 * 1024 * 1024
_SHORT_ROW = 1024


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, bytes_per_file: int = BYTES_PER_FILE
) -> None:
    """Write header-bearing delimited text with quoted multi-line fields to a new ``path``.

    No file holds more than ``rows_per_file`` rows or, unless a single row is longer,
    much more than ``bytes_per_file`` bytes of text, so a large table is read back by
    many tasks. Rows of up to 1 KB, 16 KB, 256 KB and so on go to files of their own,
    each with as many rows as fit. ``df`` is read once for each of these lengths that
    occurs, so it should be a written table.
    """
    strings = _string_columns(df.schema)
    encoded = df.select(*[(_escape(F.col(c)) if c in strings else F.col(c)).alias(c) for c in df.columns])
    length = sum((F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in sorted(strings)), F.lit(0))
    power = F.greatest(F.lit(0), F.ceil(F.log(16.0, length / _SHORT_ROW))).cast("int")
    powers = sorted(r[0] for r in encoded.select(power).distinct().collect()) or [0]
    for k in powers:
        rows = encoded.where(power == k) if len(powers) > 1 else encoded
        limit = min(rows_per_file, max(1, bytes_per_file // (_SHORT_ROW * 16**k)))
        mode = "errorifexists" if k == powers[0] else "append"
        rows.write.mode(mode).options(maxRecordsPerFile=limit, **CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read text written by :func:`write_csv` back with its schema."""
    raw = spark.read.schema(schema).options(multiLine="true", mode="FAILFAST", **CSV_OPTIONS).csv(path)
    strings = _string_columns(schema)
    return raw.select(*[(_unescape(F.col(c)) if c in strings else F.col(c)).alias(c) for c in raw.columns])


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


@dataclass(frozen=True)
class Export:
    csv: DataFrame
    parquet: DataFrame
    csv_path: str
    parquet_path: str


def export_scored_claims(spark: SparkSession, scored: DataFrame, output_dir: str) -> Export:
    """Write both exports of ``scored`` into a fresh run folder and return what each reads back.

    The scored rows are written once as Parquet and the text export is
    written from that table, so the scoring runs a single time. The run is
    logged as the current export once both are written.
    """
    run_dir = new_run(output_dir)
    parquet_path, csv_path = f"{run_dir}/parquet", f"{run_dir}/csv"
    write_parquet(scored, parquet_path)
    table = spark.read.schema(scored.schema).parquet(parquet_path)
    write_csv(table, csv_path)
    finish_run(spark, output_dir, run_dir)
    return Export(read_csv(spark, csv_path, scored.schema), table, csv_path, parquet_path)

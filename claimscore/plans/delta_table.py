"""A table of totals kept as one part for each unit of input, combined when it is read.

Used by the monthly claims upsert (a unit is a settlement month) and by the
streams (a unit is a micro-batch). Partial totals (sums, minima, maxima,
counts) of disjoint inputs combine exactly, so adding a unit only writes its
own part: no earlier row is read or written again, however old the claims are
that the unit touches. :meth:`DeltaTable.compact` combines the parts into one
from time to time, so that reads stay cheap.

Layout under ``root``::

    parts/<attempt>/unit=U/   partial totals of unit U, or the combined parts
    log/                      append-only rows (version, unit, folder, replaces)

Every attempt writes a folder of its own and then its log rows, one version
for each unit. A stop before the log append leaves a folder that readers never
see, and a unit in the log is not added again, so none is lost or counted
twice. One writer at a time; readers need no care.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

LOG_SCHEMA = "version long, unit long, folder string, replaces long"


@dataclass
class DeltaTable:
    """Totals with the columns of ``schema``; ``combine`` merges rows that share a key."""

    spark: SparkSession
    root: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def log(self) -> DataFrame:
        """One row for each unit added (without a folder if it had no rows) and each compaction (without a unit)."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self._path("log"))
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _append_log(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._path("log"))

    def pending(self, units: list[int]) -> list[int]:
        """Those of ``units`` that were not added yet, in ascending order."""
        known = self.log().where(F.col("unit").isin([int(u) for u in units])).select("unit").distinct().collect()
        return sorted({int(u) for u in units} - {r["unit"] for r in known})

    def parts(self, without: int | None = None) -> list[str]:
        """Folders that make up the table: a compaction's and those added since; ``without`` leaves one unit out."""
        log = self.log()
        units = log.where("unit IS NOT NULL").groupBy("unit").agg(
            F.min("version").alias("first"), F.max(F.struct("version", "folder")).alias("last")
        )
        units = units.select("first", "last.*", F.col("unit").eqNullSafe(F.lit(without)).alias("left_out"))
        outdated = units.where("first < version OR left_out").collect()
        compactions = log.where("replaces IS NOT NULL").orderBy(F.desc("version")).select("replaces", "folder").collect()
        # A compaction holds an outdated part if the unit was there before it and has a later version.
        held = next(
            (c for c in compactions
             if not any(u["first"] <= c["replaces"] and (u["left_out"] or u["version"] > c["replaces"]) for u in outdated)),
            None,
        )
        since = units.where((F.col("version") > (held["replaces"] if held else 0)) & ~F.col("left_out"))
        added = since.where("folder IS NOT NULL").orderBy("version").select("folder").collect()
        return ([held["folder"]] if held else []) + [r["folder"] for r in added]

    def write(self, partials: DataFrame, units: list[int]) -> dict[int, str | None]:
        """Write the partial totals of ``units`` without adding them yet; the folder of each, None if it has no rows.

        ``partials`` has the table's columns and ``unit``. All units are written in
        one pass; large ones are split over several files and tasks.
        """
        attempt = f"parts/{uuid.uuid4().hex}"
        rows = partials.select(F.col("unit").cast("long").alias("unit"), *self.schema.fieldNames()).hint("rebalance", "unit")
        rows.write.mode("errorifexists").partitionBy("unit").parquet(self._path(attempt))
        written = self.spark.read.schema(StructType([*self.schema.fields]).add("unit", LongType())).parquet(self._path(attempt))
        filled = {r["unit"] for r in written.select("unit").distinct().collect()}
        return {u: f"{attempt}/unit={u}" if u in filled else None for u in sorted(units)}

    def commit(self, written: dict[int, str | None]) -> None:
        """Add written units, each as a version of its own, in place of what the table holds of them."""
        version = self.log().agg(F.max("version")).first()[0] or 0
        self._append_log([(version + i, unit, folder, None) for i, (unit, folder) in enumerate(written.items(), 1)])

    def add(self, partials: DataFrame, units: list[int]) -> None:
        """Write and commit the partial totals of ``units``."""
        if units:
            self.commit(self.write(partials, units))

    def unit_folder(self, unit: int) -> str | None:
        """The folder of a unit's last version, None if it has no rows."""
        return self.log().where(F.col("unit") == unit).agg(F.max(F.struct("version", "folder"))["folder"]).first()[0]

    def rows(self, folders: list[str | None]) -> DataFrame:
        """The partial totals in some of the table's folders, not combined."""
        filled = [self._path(f) for f in folders if f]
        return self.spark.read.schema(self.schema).parquet(*filled) if filled else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The current table: one row for each key."""
        return self._combined(self.parts())

    def _combined(self, parts: list[str]) -> DataFrame:
        rows = self.rows(parts)
        return rows if len(parts) < 2 else self.combine(rows)

    def compact(self, min_parts: int = 2) -> bool:
        """Combine the parts into one if there are ``min_parts`` or more; the table's rows stay the same."""
        parts = self.parts()
        if len(parts) < max(2, min_parts):
            return False
        version, folder = self.log().agg(F.max("version")).first()[0], f"parts/{uuid.uuid4().hex}"
        self._combined(parts).write.mode("errorifexists").parquet(self._path(folder))
        self._append_log([(version + 1, None, folder, version)])
        return True

"""Copies of a history table, compared and repaired by key range.

The table is stored with a digest of each version and range of keys: the number of its rows and sums of
their hashes, which don't depend on order or on how rows are cut into files. Two copies are compared by
their digests, and only facts in ranges whose digests differ are compared themselves.

Each version has up to ``FOLDERS`` folders, and large tables keep many ranges in one, so the number of
files to list doesn't grow with the table. A range is replaced by storing it anew: its latest digest says
when its current rows were written, and older ones count no more. So a repair writes damaged ranges only.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import blank_to_null

DIGEST = ["rows", "sum_a", "sum_b"]

#: Folders of one version. Range 7 lies in folder 7, and so do ranges 107 and 207.
FOLDERS = 100


def _digest(key: str, columns: list[str]) -> list[Column]:
    """Order-free digest of the rows that have a key; missing values count as such, wherever they stand."""
    values = [key, *columns, *[F.col(c).isNull() for c in columns]]
    sums = [F.sum(F.when(F.col(key).isNotNull(), F.xxhash64(F.lit(seed), *values)).cast("decimal(38,0)")) for seed in (1, 2)]
    return [F.count(key).alias("rows"), sums[0].alias("sum_a"), sums[1].alias("sum_b")]


def _folder() -> Column:
    return F.pmod("id_range", F.lit(FOLDERS)).cast("int")


class RangedTable:
    """A history table under ``path``, stored by version and range of ``size`` keys.

    ``version`` and ``key`` are whole numbers. Repeated rows are stored once and ``''`` as NULL.
    """

    def __init__(self, spark: SparkSession, path: str, version: str = "id_pack", key: str = "id_fact", size: int = 1000):
        self.spark, self.path, self.version, self.key, self.size = spark, path, version, key, size
        self.place = [version, "id_range"]

    def write(self, rows: DataFrame) -> None:
        """Store ``rows`` with their digests, in place of all the ranges that they touch."""
        text = {name: blank_to_null(F.col(name)) for name, kind in rows.dtypes if kind == "string"}
        rows = rows.withColumns(text | {"id_range": self._range()})
        self._replace(rows.withColumn("_folder", _folder()).repartition(self.version, "_folder").distinct())

    def _range(self) -> Column:
        return F.floor(F.col(self.key) / self.size)

    def _replace(self, rows: DataFrame) -> None:
        """Store ``rows``, which have a ``_folder``; a range with nothing but a row without key becomes empty."""
        written_at = F.lit(time.time_ns())
        columns = [c for c in rows.columns if c not in (*self.place, self.key, "_folder")]
        # folders bear the name of the first range in them
        (rows.where(F.col(self.key).isNotNull()).select(self.version, self.key, *columns, F.col("_folder").alias("id_range"))
         .withColumn("written_at", written_at).write.mode("append").partitionBy(*self.place).parquet(f"{self.path}/rows"))
        digests = rows.groupBy(*self.place).agg(*_digest(self.key, columns))
        digests.withColumn("written_at", written_at).write.mode("append").parquet(f"{self.path}/digests")

    def rows(self, ranges: DataFrame | None = None) -> DataFrame:
        """The rows of these ``ranges``, or all, with their ``id_range``."""
        stored = self.spark.read.parquet(f"{self.path}/rows").withColumnRenamed("id_range", "_folder")
        current = self._latest()
        if ranges is not None:
            # a few hundred folders for each version at most; Spark skips the others, given a comparison
            folders = ranges.select(self.version, _folder().alias("_folder")).where("_folder >= 0").distinct()
            stored = stored.join(F.broadcast(folders), [self.version, "_folder"], "left_semi")
            current = current.join(ranges, self.place, "left_semi")
        return stored.withColumn("id_range", self._range()).join(
            current.select(*self.place, "written_at"), [*self.place, "written_at"], "left_semi").drop("_folder", "written_at")

    def _latest(self) -> DataFrame:
        latest = F.max(F.struct("written_at", *DIGEST)).alias("latest")
        return self.spark.read.parquet(f"{self.path}/digests").groupBy(*self.place).agg(latest).select(
            *self.place, "latest.*").where("rows > 0")

    def digests(self) -> DataFrame:
        """The latest digest of each range that has rows."""
        return self._latest().drop("written_at")

    def differing(self, other: RangedTable) -> DataFrame:
        """Version and range of all places where the two tables differ, from their digests alone."""
        theirs = other.digests().select(*self.place, F.struct(*DIGEST).alias("theirs"))
        both = self.digests().select(*self.place, F.struct(*DIGEST).alias("ours")).join(theirs, self.place, "full")
        return both.where("NOT (ours <=> theirs)").select(*self.place)

    def repair(self, original: RangedTable, damaged: DataFrame) -> None:
        """Replace the ``damaged`` ranges by those of ``original``; a range without rows there becomes empty."""
        found = damaged.join(original.rows(damaged), self.place, "left")
        self._replace(found.withColumn("_folder", _folder()).repartition(self.version, "_folder"))


def count_differences(original: RangedTable, copy: RangedTable, damaged: DataFrame, columns: list[str]) -> DataFrame:
    """Per damaged range: facts that the copy lacks, has in excess, or has with other values."""
    keys = [*original.place, original.key]
    sides = [table.rows(damaged).select(*keys, F.struct(*columns).alias(name))
             for table, name in ((original, "ours"), (copy, "theirs"))]
    both = sides[0].join(sides[1], keys, "full")
    missing, extra = F.col("theirs").isNull(), F.col("ours").isNull()
    return both.groupBy(*[F.col(c).cast("long").alias(c) for c in original.place]).agg(
        F.count_if(missing).alias("missing_facts"), F.count_if(extra).alias("extra_facts"),
        F.count_if(~missing & ~extra & ~F.col("ours").eqNullSafe(F.col("theirs"))).alias("changed_facts"))

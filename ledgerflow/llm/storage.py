"""Results that several later steps read: tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.session import fresh_path

#: Removes the shuffle files of a query as soon as its result is written.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, so a lost executor costs no more than the tasks it ran, and frees the
    disk that the query's shuffles took.
    """
    spark = df.sparkSession
    path, before = fresh_path(spark, name), spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)

"""Readers for the tables of a folder, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.session import table_path
from ledgerflow.sources.schemas import DECLARED


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Domain tables use their declared schema; other tables (or an explicit ``schema=None`` for an
    unknown name) use the schema stored in the Parquet footer.
    """
    schema = schema if schema is not None else DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of one folder, in the order named."""
    return [read_table(spark, base_dir, name) for name in names]

"""Snapshot packs compared as they arrive, whole or in pieces.

Arrived rows are stored by pack. A micro-batch compares again every pair of neighbouring packs
that it brought rows for, and notes which pairs it compared. Of each pack, the comparison made
last counts: it replaces what was found while rows, or a pack in between, were still missing.
Folders are per batch and overwritten on a retry, and the stream's checkpoint records which
batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.compare import cell_changes, pair_versions, version_list
from ledgerflow.session import checkpoint_root
from ledgerflow.streaming.batches import BATCH_COL, batch_path, file_stream, read_batches, run_available

CELLS_SCHEMA = T.StructType([
    T.StructField("old_pack", T.LongType()),
    T.StructField("new_pack", T.LongType()),
    T.StructField("id_fact", T.LongType()),
    T.StructField("col_name", T.StringType()),
    T.StructField("col_type", T.StringType()),
    T.StructField("col_old_value", T.StringType()),
    T.StructField("col_new_value", T.StringType()),
])

CHANGES_SCHEMA = T.StructType([
    T.StructField("old_pack", T.LongType()),
    T.StructField("new_pack", T.LongType()),
    T.StructField("id_fact", T.LongType()),
    T.StructField("status", T.IntegerType()),
])


PAIRS_SCHEMA = T.StructType([
    T.StructField("old_pack", T.LongType()),
    T.StructField("new_pack", T.LongType()),
])


def run_pack_stream(spark: SparkSession, source: str, schema: T.StructType, output_dir: str,
                    checkpoint_dir: str, keys="id_fact", version_col: str = "id_pack",
                    columns=None, max_files_per_trigger: int | None = None) -> None:
    """Compare every pack available at ``source`` with its predecessor, then stop.

    Writes arrived rows to ``output_dir/packs``, compared pairs to ``output_dir/pairs``, statuses
    to ``output_dir/changes`` and changed cells to ``output_dir/cells``; read the last two with
    :func:`pack_changes` and :func:`pack_cell_changes`.
    """
    checkpoint_root(spark)
    version = F.col(version_col)

    def store(batch: DataFrame, batch_id: int) -> None:
        arrived, pairs_dir, changes_dir, cells_dir = (
            batch_path(f"{output_dir}/{name}", batch_id) for name in ("packs", "pairs", "changes", "cells"))
        batch.where(version.isNotNull()).write.mode("overwrite").partitionBy(version_col).parquet(arrived)
        stored = spark.read.schema(schema).parquet(f"{output_dir}/packs").select(schema.names)
        # one number for each pack of the batch and its neighbours
        touched = [r[0] for r in spark.read.schema(schema).parquet(arrived).select(version_col).distinct().collect()]
        neighbours = version_list(stored, version_col).where(
            F.col("_prev_version").isNotNull() & (version.isin(touched) | F.col("_prev_version").isin(touched)))
        neighbours.select(F.col("_prev_version").alias("old_pack"), version.alias("new_pack")).coalesce(1).write.mode(
            "overwrite").parquet(pairs_dir)
        due = spark.read.parquet(pairs_dir)
        needed = sorted({number for pair in due.collect() for number in pair})
        pairs, spec = pair_versions(stored.where(version.isin(needed)), keys, version_col, columns)
        changed = (pairs.where(F.col("status") > 0)
                   .withColumnsRenamed({"old_version": "old_pack", "new_version": "new_pack"})
                   .join(due, ["old_pack", "new_pack"], "left_semi").checkpoint())
        changed.select("old_pack", "new_pack", *spec.keys, "status").write.mode("overwrite").parquet(changes_dir)
        cell_changes(changed, spec, extra=("old_pack", "new_pack")).write.mode("overwrite").parquet(cells_dir)

    run_available(file_stream(spark, source, schema, max_files_per_trigger).writeStream, store, checkpoint_dir)


def _latest(spark: SparkSession, output_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Rows of each pack's last comparison."""
    last = read_batches(spark, f"{output_dir}/pairs", PAIRS_SCHEMA).groupBy("new_pack").agg(F.max(BATCH_COL).alias(BATCH_COL))
    rows = read_batches(spark, f"{output_dir}/{name}", schema)
    return rows.join(last, ["new_pack", BATCH_COL], "left_semi").select([c for c in rows.columns if c != BATCH_COL])


def pack_cell_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """All changed cells written so far by :func:`run_pack_stream`."""
    return _latest(spark, output_dir, "cells", CELLS_SCHEMA)


def pack_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """All statuses written so far by :func:`run_pack_stream`."""
    return _latest(spark, output_dir, "changes", CHANGES_SCHEMA)

"""Micro-batch output folders that a retried batch overwrites instead of duplicating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

BATCH_COL = "batch"
BATCH_BYTES = 1 << 28
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Hold streaming state in RocksDB, so that it may outgrow the executors' memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None,
                max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Parquet files of ``source`` as a stream; a micro-batch takes ``max_files`` files, or else
    about ``max_bytes``, so that a long backlog is worked off in pieces."""
    reader = spark.readStream.schema(schema)
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files).parquet(source)
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(source)


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output, as a ``batch=<id>`` partition of ``root``."""
    return f"{root}/{BATCH_COL}={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Everything written under ``root`` (empty, with ``schema``, before the first batch)."""
    try:
        return spark.read.parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema.add(BATCH_COL, T.LongType()))
        raise


def run_available(writer: DataStreamWriter, store, checkpoint_dir: str) -> None:
    """Process all available input with ``store(batch_df, batch_id)`` and wait for the end."""
    query = (writer.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def file_glob(path: str) -> str:
    """A glob that matches exactly one file, for a file stream over a single-file table
    (a file stream reads a folder or a glob, not a plain file path)."""
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"

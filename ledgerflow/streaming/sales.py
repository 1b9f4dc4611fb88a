"""Monthly sales totals per seller kept up to date as sales rows arrive.

No watermark: rows arrive long after their sale date and none is dropped for being late, so
a late row updates its (old) month. Repeated rows are de-duplicated by id in the state store,
partitioned by id across tasks. Each micro-batch writes the groups it changed; the current
table is the latest written row of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.calendar import year_month
from ledgerflow.sources.schemas import SALE_FACTS
from ledgerflow.streaming.batches import (
    BATCH_COL, batch_path, file_stream, keep_state_on_disk, read_batches, run_available)

TOTALS_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("txn_count", T.LongType()),
    T.StructField("total_amount", T.DecimalType(28, 2)),
])


def month_totals_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of count and total per seller and month of the sale."""
    sales = (stream.where(F.col("dt").isNotNull() & F.col("employee_id").isNotNull())
             .dropDuplicates(["id"]))
    return (sales.groupBy("employee_id", year_month(F.col("dt")).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount")))


def run_sales_stream(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Fold every sales file available at ``source`` into the totals, then stop."""
    keep_state_on_disk(spark)
    totals = month_totals_stream(file_stream(spark, source, SALE_FACTS, max_files_per_trigger))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(output_dir, batch_id))

    run_available(totals.writeStream.outputMode("update"), store, checkpoint_dir)


def current_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest written totals of each seller and month."""
    updates = read_batches(spark, output_dir, TOTALS_SCHEMA)
    latest = F.max_by(F.struct("txn_count", "total_amount"), F.col(BATCH_COL))
    return (updates.groupBy("employee_id", "year_month").agg(latest.alias("_v"))
            .select("employee_id", "year_month", "_v.txn_count", "_v.total_amount"))

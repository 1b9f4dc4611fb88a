"""Who leads each region, and since when, as sales, refunds and late rows arrive.

Each region keeps the total of every seller in the state store. Totals can fall, so the leader is read
from a heap that keeps outdated entries until they come to the top. The leader at the end of a day
counts; a day that is cut by a micro-batch is reported again by the next one, which replaces the row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerflow.functions.calendar import period
from ledgerflow.sources.schemas import SALE_FACTS
from ledgerflow.streaming.batches import BATCH_COL, batch_path, file_stream, keep_state_on_disk, read_batches, run_available

_LED = "region_id long, day int, employee_id long, cents long, changed boolean"
SCHEMA = T.StructType([T.StructField("region_id", T.LongType()), T.StructField("day", T.IntegerType()),
                       T.StructField("employee_id", T.LongType()), T.StructField("cents", T.LongType()),
                       T.StructField("changed", T.BooleanType())])


def _rank(total: int | None, seller: int) -> tuple:
    """Sorts the leader first: highest total, sellers without any amount last, then the lowest id."""
    return total is None, -(total or 0), seller


class RegionProcessor(StatefulProcessor):
    """Totals of a region's sellers, the day being counted and the leader at the end of the day before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getMapState("totals", "employee_id LONG", "cents LONG")
        self.days = handle.getValueState("days", "day INT, before LONG")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        today, before = self.days.get() if self.days.exists() else (None, None)
        totals = {seller: cents for (seller,), (cents,) in self.totals.iterator()} if today is not None else {}
        heap = [_rank(cents, seller) for seller, cents in totals.items()]
        heapq.heapify(heap)

        def leader() -> int | None:
            while heap and heap[0] != _rank(totals[heap[0][2]], heap[0][2]):
                heapq.heappop(heap)
            return heap[0][2] if heap else None

        # rows that come after their day has been counted belong to the current one
        pdf["day"] = pdf["day"].clip(lower=today)
        led, changed = [], set()
        for day, sales in pdf.groupby("day", sort=True):
            if today is not None and day > today:
                before = leader()
            today = int(day)
            for seller, cents, known in zip(sales["employee_id"].tolist(), sales["cents"].tolist(), sales["known"].tolist()):
                total = totals.get(seller)
                totals[seller] = (total or 0) + cents if known else total
                changed.add(seller)
                heapq.heappush(heap, _rank(totals[seller], seller))
            first = leader()
            led.append((int(key[0]), today, first, totals[first], first != before))
        for seller in changed:
            self.totals.updateValue((seller,), (totals[seller],))
        self.days.update((today, before))
        frame = pd.DataFrame(led, columns=["region_id", "day", "employee_id", "cents", "changed"])
        yield frame.astype({"cents": "Int64"})

    def close(self) -> None:
        pass


def follow_leaders(stream: DataFrame, employees: DataFrame, regions: DataFrame, start, end) -> DataFrame:
    """The leader of each region at the end of each day with news, for sales made in ``[start, end)``."""
    keep_state_on_disk(stream.sparkSession)
    start, end = period(start, end)
    placed = employees.join(regions.select(F.col("id").alias("region_id")), "region_id").select(
        F.col("id").alias("employee_id"), "region_id")
    sales = stream.where((F.col("dt") >= F.lit(start)) & (F.col("dt") < F.lit(end))).dropDuplicates(["id"]).join(placed, "employee_id")
    cents = F.coalesce((F.col("amount") * 100).cast("long"), F.lit(0))
    return sales.select("region_id", "employee_id", F.unix_date(F.to_date("loaded_at")).alias("day"), cents.alias("cents"),
                        F.col("amount").isNotNull().alias("known")).groupBy("region_id").transformWithStateInPandas(
        RegionProcessor(), _LED, "Append", "None")


def run_leader_stream(spark: SparkSession, source: str, employees: DataFrame, regions: DataFrame, start, end, output_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Count every sales file available at ``source``, which come in order of loading, then stop."""
    led = follow_leaders(file_stream(spark, source, SALE_FACTS, max_files_per_trigger), employees, regions, start, end)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(output_dir, batch_id))

    run_available(led.writeStream.outputMode("append"), store, checkpoint_dir)


def leader_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """``region_id, day, employee_id, total_amount`` for each day at whose end another seller leads than a day earlier."""
    latest = F.max_by(F.struct("employee_id", "cents", "changed"), BATCH_COL).alias("latest")
    days = read_batches(spark, output_dir, SCHEMA).groupBy("region_id", "day").agg(latest).where("latest.changed")
    return days.select("region_id", F.date_from_unix_date("day").alias("day"), "latest.employee_id",
                       (F.col("latest.cents").cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("total_amount"))

"""Medians over any span of months, from stored monthly summaries.

A summary counts amounts in buckets whose bounds grow by a fixed factor, so that any amount in a
bucket is within ``ERROR`` of the bucket's middle. Summaries are merged by adding counts: the median of
a region over a year comes from those of its sellers and months, without reading a sale again.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import month_start, month_starts, year_month

#: Largest relative error of a median.
ERROR = 0.02
_STEP = math.log((1 + ERROR) / (1 - ERROR))


def _bucket(amount: Column) -> Column:
    """Bucket numbers rise with the amount: negative for negative amounts, 0 for zero."""
    # the smallest amount of a currency with two decimals, 0.01, gets bucket 1
    size = F.greatest(F.lit(1), F.ceil(F.log(F.abs(amount.cast("double")) * 100) / F.lit(_STEP)) + 1)
    return F.when(amount == 0, F.lit(0)).otherwise(F.signum(amount.cast("double")) * size).cast("int")


def _amount(bucket: Column) -> Column:
    """The amount that is nearest, in proportion, to all those of a bucket."""
    middle = F.exp((F.abs(bucket) - 1) * F.lit(_STEP)) * F.lit((1 - ERROR) / 100)
    return F.when(bucket == 0, F.lit(0.0)).otherwise(F.signum(bucket) * middle)


def monthly_summaries(sales: DataFrame, key: str, time_col: str, amount_col: str) -> DataFrame:
    """One row per key and month: ``year_month``, the number of ``sales`` and their ``buckets`` with counts.

    ``sales`` holds each sale once; those without key, time or amount don't count.
    """
    known = sales.where(F.col(key).isNotNull() & F.col(time_col).isNotNull() & F.col(amount_col).isNotNull())
    counts = known.groupBy(key, month_start(F.col(time_col)).alias("_month"), _bucket(F.col(amount_col)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key, year_month(F.col("_month")).alias("year_month")).agg(
        F.sum("n").alias("sales"), F.collect_list(F.struct("bucket", "n")).alias("buckets"))


def rolling_medians(summaries: DataFrame, groups: DataFrame, key: str, group: str, first: dt.date, months: int,
                    span: int = 12) -> DataFrame:
    """``group, year_month, sales, median`` over the ``span`` months up to each of ``months`` months from ``first`` on.

    ``groups`` tells the group of each key. The median is the smallest amount with half of the amounts
    at or below it. Groups without sales in a span have no row for it.
    """
    month = F.to_date(F.concat("year_month", F.lit("-01")))
    placed = summaries.join(groups.where(F.col(group).isNotNull()).select(key, group), key)
    counts = (placed.select(group, month.alias("_month"), F.inline("buckets")).groupBy(group, "_month", "bucket")
              .agg(F.sum("n").alias("n")))
    reports = F.filter(month_starts(dt.datetime.combine(first, dt.time()), months), lambda m: (m >= F.col("_month"))
                       & (m < F.add_months("_month", span)))
    merged = counts.withColumn("report", F.explode(reports)).groupBy(group, "report", "bucket").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(group, "report")
    ranked = merged.withColumn("sales", F.sum("n").over(whole)).withColumn(
        "upto", F.sum("n").over(whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)))
    return ranked.where(2 * F.col("upto") >= F.col("sales")).groupBy(group, year_month(F.col("report")).alias("year_month")).agg(
        F.first("sales").alias("sales"), F.min("bucket").alias("bucket")).select(
        group, "year_month", "sales", _amount(F.col("bucket")).alias("median"))

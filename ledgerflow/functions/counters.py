"""A stored counter replayed over ordered +1/-1 events, never going below zero.

With ``S_j`` the running sum of the deltas in order and ``x0 >= 0`` the starting value, the
floored walk ``x <- max(x + d, 0)`` ends at ``S_n + max(x0, -min_j S_j)``. So a group's final
value needs only the total and the lowest running sum, and the lowest running sum of a long
sequence is combined from blocks: ``min(m1, s1 + m2)`` for consecutive blocks ``(s1, m1)`` and
``(s2, m2)``. Blocks are ranges of the ordering column, so one busy group is spread over many
window partitions instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def floored_totals(events: DataFrame, group_col: str, order_col: str, delta_col: str,
                   block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per group: ``total`` (sum of deltas) and ``lowest`` (lowest running sum, at most 0).

    ``events`` holds ``group_col``, a unique ``order_col`` within the group and an integral
    ``delta_col``. Apply :func:`final_value` to combine these with a starting value.
    """
    blocked = events.select(group_col, order_col, delta_col,
                            F.floor(F.col(order_col) / F.lit(block)).alias("_block"))
    within = Window.partitionBy(group_col, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_block = (blocked
                 .withColumn("_running", F.sum(delta_col).over(within))
                 .groupBy(group_col, "_block")
                 .agg(F.sum(delta_col).alias("_sum"), F.min("_running").alias("_low")))
    before = Window.partitionBy(group_col).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    return (per_block
            .withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
            .groupBy(group_col)
            .agg(F.sum("_sum").alias("total"),
                 F.least(F.min(F.col("_offset") + F.col("_low")), F.lit(0)).alias("lowest")))


def final_value(initial, total, lowest):
    """Column expression of the final floored counter from its start, total and lowest sum."""
    return total + F.greatest(initial, -lowest)


def peaks(events: DataFrame, group_col: str, order_col: str, delta_col: str, initial_col: str,
          block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per group: ``peak``, the counter's highest value after any event, and ``peak_at``, where it first has it.

    ``initial_col`` holds the group's starting value in every event. A block that is entered with
    ``x`` peaks at the higher of ``x`` plus its highest running sum and its steepest rise from a low.
    """
    within = Window.partitionBy(group_col, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    first = (-F.col(order_col)).alias("first")
    per_block = (events.withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
                 .withColumn("_running", F.sum(delta_col).over(within))
                 .withColumn("_lowest", F.min("_running").over(within))
                 .groupBy(group_col, "_block", initial_col)
                 .agg(F.sum(delta_col).alias("_sum"), F.min("_running").alias("_low"),
                      F.max(F.struct(F.col("_running").alias("value"), first)).alias("_top"),
                      F.max(F.struct((F.col("_running") - F.col("_lowest")).alias("value"), first)).alias("_rise")))
    before = Window.partitionBy(group_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    entered = (per_block.withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
               .withColumn("_before", F.coalesce(F.min(F.col("_offset") + F.col("_low")).over(before), F.lit(0)))
               .withColumn("_entry", final_value(F.col(initial_col), F.col("_offset"), F.col("_before"))))
    top = F.struct((F.col("_entry") + F.col("_top.value")).alias("value"), F.col("_top.first").alias("first"))
    return (entered.groupBy(group_col).agg(F.max(F.greatest(top, F.col("_rise"))).alias("_peak"))
            .select(group_col, F.col("_peak.value").alias("peak"), (-F.col("_peak.first")).alias("peak_at")))

"""Sales reporting: zero-filled monthly figures, period totals and the best sellers per group.

Plans aggregate the facts first and join the dimensions to the (much smaller) aggregates;
that is valid because dimension keys are unique. The month window becomes two literal
bounds on the bare time column, so the Parquet scan prunes by it. The dense entity x month
grid is generated per entity row (``explode`` of a fixed month sequence), not joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import month_start, month_starts, month_window, period, year_month
from ledgerflow.functions.text import render_decimal


def _in_period(time_col: str, start, end) -> Column:
    return (F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end))


def clean_sales(facts: DataFrame, key: str, time_col: str, amount_col: str, start=None, end=None,
                dedupe_key: str | None = None, amount_type: str | None = None) -> DataFrame:
    """Sales with a date and a seller, inside ``[start, end)`` when given, one row per
    ``dedupe_key`` and with the amount cast to ``amount_type`` before any arithmetic.

    The period test is on the bare column (pushed into the scan). Repeated rows are copies,
    so filtering before de-duplicating keeps the same rows; the de-duplication is a
    map-side combined aggregate, so a group of copies is collapsed before the shuffle.
    """
    cond = F.col(time_col).isNotNull() & F.col(key).isNotNull()
    if start is not None:
        cond = cond & _in_period(time_col, start, end)
    sales = facts.where(cond)
    if dedupe_key:
        sales = sales.dropDuplicates([dedupe_key])
    amount = F.col(amount_col)
    if amount_type:
        amount = amount.cast(amount_type)
    return sales.select(F.col(key).alias("_key"), F.col(time_col).alias("_time"), amount.alias("_amount"))


def month_spine(spark, as_of=None, months: int = 12) -> DataFrame:
    """The first days of the ``months`` full months before the month of ``as_of``, one row each
    (column ``month``), oldest first. A fixed, parameter-sized frame: safe to broadcast."""
    start, _ = month_window(as_of, months)
    return spark.range(1).select(F.explode(month_starts(start, months)).alias("month"))


def monthly_figures(sales: DataFrame) -> DataFrame:
    """Per ``(_key, _month)``: sales count, sum, count of amounts and maximum."""
    return (sales.groupBy("_key", month_start(F.col("_time")).alias("_month"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("_amount").alias("_sum"),
                 F.count("_amount").alias("_n_amount"), F.max("_amount").alias("_max")))


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def month_grid(entities: DataFrame, start, months: int) -> DataFrame:
    """Every entity row once per month of the window (``_month``)."""
    return entities.select("*", F.explode(month_starts(start, months)).alias("_month"))


def monthly_report(facts: DataFrame, entities: DataFrame, key: str, time_col: str, amount_col: str,
                   entity_key: str, entity_cols: Sequence[str] = (), as_of=None, months: int = 12,
                   dedupe_key: str | None = None, amount_type: str | None = None,
                   sum_type: str = "decimal(28,2)", max_type: str = "decimal(18,2)") -> DataFrame:
    """Count, sum, average and maximum per entity and month, zeros where there are no sales.

    The window is the ``months`` full months before the month of ``as_of``. Columns:
    ``entity_key, *entity_cols, year_month, txn_count, total_amount, avg_amount, max_amount``.
    ``txn_count`` counts sales (NULL amounts included); the average is over non-NULL amounts,
    NULL when a month's amounts are all NULL and 0 when there is no sale; the maximum keeps
    negative values. Sales of keys missing from ``entities`` are ignored.
    """
    start, end = month_window(as_of, months)
    figures = monthly_figures(clean_sales(facts, key, time_col, amount_col, start, end,
                                          dedupe_key, amount_type))
    grid = month_grid(entities.select(entity_key, *entity_cols), start, months)
    joined = grid.join(figures, (grid[entity_key] == figures["_key"]) & (grid["_month"] == figures["_month"]), "left")
    no_sales = F.col("_n").isNull()
    return joined.select(
        grid[entity_key], *[grid[c] for c in entity_cols],
        year_month(grid["_month"]).alias("year_month"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce(F.col("_sum"), F.lit(0)).cast(sum_type).alias("total_amount"),
        F.when(no_sales, F.lit(0.0)).otherwise(_mean(F.col("_sum"), F.col("_n_amount"))).alias("avg_amount"),
        F.coalesce(F.col("_max"), F.lit(0)).cast(max_type).alias("max_amount"))


def period_totals(facts: DataFrame, entities: DataFrame, groups: DataFrame, key: str,
                  entity_key: str, group_key: str, group_id: str, time_col: str, amount_col: str,
                  start, end, dedupe_key: str | None = None, amount_type: str | None = None,
                  sum_type: str = "decimal(28,2)") -> DataFrame:
    """Total per entity in ``[start, end)``, joined to its entity and the entity's group.

    Sales of unknown entities, or of entities without a group row, are dropped. The total is
    NULL when all of an entity's amounts are NULL. Columns: all of ``groups``, all of
    ``entities``, then ``total_amount``.
    """
    start, end = period(start, end)
    totals = (clean_sales(facts, key, time_col, amount_col, start, end, dedupe_key, amount_type)
              .groupBy("_key").agg(F.sum("_amount").cast(sum_type).alias("total_amount")))
    with_entity = totals.join(entities, totals["_key"] == entities[entity_key], "inner").drop("_key")
    return with_entity.join(groups, with_entity[group_key] == groups[group_id], "inner")


def top_per_group(totals: DataFrame, group_cols: Sequence[str], order_col: str,
                  tie_cols: Sequence[str], n: int = 1, nulls_first: bool = False,
                  rank_col: str | None = None) -> DataFrame:
    """The ``n`` best rows of each group: largest ``order_col`` first, ties to the lowest
    ``tie_cols``. NULL ranks below every number unless ``nulls_first``.

    ``n`` is a literal, so Spark plans a partial per-task group limit before the shuffle and
    only ``n`` rows per group and task cross the network.
    """
    order = F.col(order_col).desc_nulls_first() if nulls_first else F.col(order_col).desc_nulls_last()
    w = Window.partitionBy(*group_cols).orderBy(order, *[F.col(c).asc() for c in tie_cols])
    ranked = totals.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= F.lit(n))
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def group_monthly_totals(facts: DataFrame, entities: DataFrame, groups: DataFrame, key: str,
                         entity_key: str, group_key: str, group_id: str, group_cols: Sequence[str],
                         time_col: str, amount_col: str, as_of=None, months: int = 12,
                         dedupe_key: str | None = None) -> DataFrame:
    """Zero-filled count and total per group and month of the window.

    Sales are first aggregated per entity and month, then rolled up to the group of each
    entity; every group row appears once per month.
    """
    start, end = month_window(as_of, months)
    figures = monthly_figures(clean_sales(facts, key, time_col, amount_col, start, end, dedupe_key))
    ent = entities.select(F.col(entity_key).alias("_key"), F.col(group_key).alias("_group"))
    rolled = (figures.join(ent, "_key", "inner").groupBy("_group", "_month")
              .agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum")))
    grid = month_grid(groups.select(group_id, *group_cols), start, months)
    joined = grid.join(rolled, (grid[group_id] == rolled["_group"]) & (grid["_month"] == rolled["_month"]), "left")
    return joined.select(grid[group_id], *[grid[c] for c in group_cols],
                         year_month(grid["_month"]).alias("year_month"),
                         F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("txn_count"),
                         F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"))


def monthly_top(facts: DataFrame, entities: DataFrame, groups: DataFrame, key: str, entity_key: str,
                group_key: str, group_id: str, time_col: str, amount_col: str, as_of=None,
                months: int = 12, dedupe_key: str | None = None) -> DataFrame:
    """Best entity of each group in each month of the window: ``_group, year_month, _key, total``."""
    start, end = month_window(as_of, months)
    sales = clean_sales(facts, key, time_col, amount_col, start, end, dedupe_key)
    totals = (sales.groupBy("_key", month_start(F.col("_time")).alias("_month"))
              .agg(F.sum("_amount").cast("decimal(28,2)").alias("total_amount")))
    ent = entities.select(F.col(entity_key).alias("_key"), F.col(group_key).alias("_group"))
    grp = groups.select(F.col(group_id).alias("_group"))
    placed = totals.join(ent, "_key", "inner").join(grp, "_group", "inner")
    best = top_per_group(placed, ["_group", "_month"], "total_amount", ["_key"], n=1)
    return best.select("_group", year_month(F.col("_month")).alias("year_month"), "_key", "total_amount")


def inactive_entities(facts: DataFrame, entities: DataFrame, key: str, entity_key: str,
                      time_col: str, as_of=None, months: int = 12) -> DataFrame:
    """Entity rows without any sale in the window (whatever the amount)."""
    start, end = month_window(as_of, months)
    active = (facts.where(F.col(key).isNotNull() & _in_period(time_col, start, end))
              .select(F.col(key).alias("_key")).distinct())
    return entities.join(active, entities[entity_key] == active["_key"], "left_anti")


MEASURES = ("TXN_COUNT", "TOTAL_AMOUNT", "MAX_AMOUNT")


def _plain_decimal(name: str) -> Column:
    """Text of a number without trailing zeros, with a zero before the point."""
    return F.regexp_replace(render_decimal(F.col(name)), r"^(-?)(?=\.)", "$10")


def restatements(facts: DataFrame, entities: DataFrame, key: str, entity_key: str, time_col: str,
                 amount_col: str, loaded_col: str, known_before, as_of=None, months: int = 12,
                 dedupe_key: str | None = None) -> DataFrame:
    """Report cells whose value changed because rows were loaded at or after ``known_before``.

    Both versions of the report (rows loaded before the cut, and all rows) come from one
    aggregate over the facts. Cells absent from both are zero in both, so only groups with
    sales are compared. Columns: key, ``year_month, col_name, col_old_value, col_new_value``.
    """
    start, end = month_window(as_of, months)
    cut = F.lit(period(known_before, known_before)[0])
    cond = F.col(time_col).isNotNull() & F.col(key).isNotNull() & _in_period(time_col, start, end)
    sales = facts.where(cond)
    if dedupe_key:
        sales = sales.dropDuplicates([dedupe_key])
    known = F.col(loaded_col) < cut
    amount = F.col(amount_col)
    figures = (sales.groupBy(F.col(key).alias("_key"), month_start(F.col(time_col)).alias("_month"))
               .agg(F.count_if(known).alias("old_TXN_COUNT"), F.count(F.lit(1)).alias("new_TXN_COUNT"),
                    F.coalesce(F.sum(F.when(known, amount)), F.lit(0)).alias("old_TOTAL_AMOUNT"),
                    F.coalesce(F.sum(amount), F.lit(0)).alias("new_TOTAL_AMOUNT"),
                    F.coalesce(F.max(F.when(known, amount)), F.lit(0)).alias("old_MAX_AMOUNT"),
                    F.coalesce(F.max(amount), F.lit(0)).alias("new_MAX_AMOUNT")))
    known_keys = entities.select(F.col(entity_key).alias("_key"))
    figures = figures.join(known_keys, "_key", "left_semi")
    cells = F.array(*[F.struct(F.lit(m).alias("col_name"),
                               _plain_decimal(f"old_{m}").alias("col_old_value"),
                               _plain_decimal(f"new_{m}").alias("col_new_value"))
                      for m in MEASURES])
    return (figures.select(F.col("_key").alias(entity_key), year_month(F.col("_month")).alias("year_month"),
                           F.inline(cells))
            .where(F.col("col_old_value") != F.col("col_new_value")))


def late_by_month(facts: DataFrame, time_col: str, amount_col: str, loaded_col: str,
                  dedupe_key: str | None = None) -> DataFrame:
    """Per month of the sale: sales, and how many (and how much) arrived after the month closed."""
    sales = facts.where(F.col(time_col).isNotNull())
    if dedupe_key:
        sales = sales.dropDuplicates([dedupe_key])
    month = month_start(F.col(time_col))
    closes = F.add_months(month, 1).cast("timestamp_ntz")
    late = F.col(loaded_col) >= closes
    return (sales.groupBy(year_month(month).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("sales"), F.count_if(late).alias("late_sales"),
                 F.coalesce(F.sum(F.when(late, F.col(amount_col))), F.lit(0))
                  .cast("decimal(28,2)").alias("late_amount")))


def _late(time_col: str, loaded_col: str) -> Column:
    return F.col(loaded_col) >= F.add_months(month_start(F.col(time_col)), 1).cast("timestamp_ntz")


def accounting_month(time_col: str, loaded_col: str) -> Column:
    """``yyyy-MM`` of the month to which a sale is posted: its own, or that of its arrival if it came too late."""
    return year_month(F.when(_late(time_col, loaded_col), F.col(loaded_col)).otherwise(F.col(time_col)))


def monthly_postings(sales: DataFrame, key: str, time_col: str, amount_col: str, loaded_col: str) -> DataFrame:
    """Sales per key and accounting month, late ones as corrections of the month in which they arrived.

    A month gets no more sales once it has ended, so its rows never change afterwards. ``sales`` holds
    each sale once, with key and time.
    """
    posted = sales.select(key, F.col(amount_col).alias("_amount"), _late(time_col, loaded_col).alias("_late"),
                          accounting_month(time_col, loaded_col).alias("year_month"))

    def total(chosen: Column) -> Column:
        return F.coalesce(F.sum(F.when(chosen, F.col("_amount"))), F.lit(0)).cast("decimal(28,2)")

    return posted.groupBy(key, "year_month").agg(
        F.count(F.lit(1)).alias("txn_count"), total(~F.col("_late")).alias("regular_amount"),
        total(F.col("_late")).alias("correction_amount"))


def match_refunds(sales: DataFrame, key: str, sale_id: str, time_col: str, amount_col: str) -> DataFrame:
    """``refund_id, key, amount, sale_id``: each refund with the latest earlier sale of its amount not yet paid back.

    Sales and refunds of one seller and amount are like opening and closing brackets. Their depth is a
    running sum, and a refund closes the last sale that opened at its depth; one at depth 0 has none.
    ``sales`` holds each sale once; rows without seller, time or amount don't count.
    """
    size, refund = F.abs(F.col(amount_col)), F.col(amount_col) < 0
    group = Window.partitionBy(key, "_size").orderBy(time_col, sale_id)
    moves = (sales.where(F.col(key).isNotNull() & F.col(time_col).isNotNull() & (F.col(amount_col) != 0))
             .select(key, sale_id, time_col, amount_col, size.alias("_size"), refund.alias("_refund"))
             .withColumn("_sum", F.sum(F.when(F.col("_refund"), -1).otherwise(1)).over(group))
             .withColumn("_floor", F.least(F.lit(0), F.min("_sum").over(group))))
    # the running sum reaches a new low where no sale is left to pay back
    alone = F.col("_refund") & (F.col("_floor") < F.coalesce(F.lag("_floor").over(group), F.lit(0)))
    depth = F.col("_sum") - F.col("_floor") + F.when(F.col("_refund"), 1).otherwise(0)
    placed = moves.withColumn("_depth", F.when(alone, F.lit(0)).otherwise(depth))
    level = Window.partitionBy(key, "_size", "_depth").orderBy(time_col, sale_id)
    paid = F.when(F.col("_depth") > 0, F.lag(sale_id).over(level))
    return placed.withColumn("_paid", paid).where("_refund").select(
        F.col(sale_id).alias("refund_id"), key, amount_col, F.col("_paid").alias("sale_id"))


def amount_quantiles(facts: DataFrame, entities: DataFrame, key: str, entity_key: str, group_key: str,
                     time_col: str, amount_col: str, start, end, dedupe_key: str | None = None,
                     probabilities=(0.5, 0.9), accuracy: int = 100_000) -> DataFrame:
    """Exact sales count and approximate quantiles of the amounts per group.

    ``percentile_approx`` merges per-task sketches, so a busy group costs no more than a
    quiet one; ``accuracy`` bounds the rank error at ``1 / accuracy`` of the group's rows.
    """
    start, end = period(start, end)
    sales = facts.where(_in_period(time_col, start, end) & F.col(amount_col).isNotNull() & F.col(key).isNotNull())
    if dedupe_key:
        sales = sales.dropDuplicates([dedupe_key])
    ent = entities.where(F.col(group_key).isNotNull()).select(F.col(entity_key).alias("_key"),
                                                              F.col(group_key).alias("_group"))
    placed = sales.select(F.col(key).alias("_key"), F.col(amount_col).cast("double").alias("_amount")).join(ent, "_key")
    q = F.percentile_approx("_amount", list(probabilities), accuracy)
    out = placed.groupBy("_group").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
    return out.select("_group", "sales", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}")
                                          for i, p in enumerate(probabilities)])

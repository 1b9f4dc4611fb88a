"""Table upkeep: loading into a declared schema, constraint reports, storing and naming results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.text import blank_to_null


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping | None = None,
            empty_as_null: Sequence[str] = (), dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` in the columns and types of ``schema``.

    Columns missing from ``df`` take ``defaults`` (a value or Column), else NULL; explicit NULLs
    are kept. Text columns in ``empty_as_null`` turn ``''`` into NULL (databases that store an
    empty string as NULL).
    ``dedupe_on`` keeps one row per value of those columns (repeated deliveries of a row).
    A column that is not nullable in ``schema`` but holds a NULL fails the job.
    """
    defaults = dict(defaults or {})
    out = []
    for field in schema.fields:
        if field.name in df.columns:
            col = F.col(field.name)
        elif field.name in defaults:
            value = defaults[field.name]
            col = value if hasattr(value, "alias") and not isinstance(value, str) else F.lit(value)
        else:
            col = F.lit(None)
        col = col.cast(field.dataType)
        if field.name in empty_as_null:
            col = blank_to_null(col)
        if not field.nullable:
            col = F.coalesce(col, F.raise_error(F.lit(f"NULL in required column {field.name}")).cast(field.dataType))
        out.append(col.alias(field.name))
    conformed = df.select(*out)
    if dedupe_on:
        conformed = conformed.dropDuplicates(list(dedupe_on))
    return conformed


def write_results(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> str:
    """Store ``df`` as Parquet at ``path``: ``overwrite`` replaces, ``append`` adds to a log.

    ``overwrite_partitions`` replaces only the partitions that ``df`` has rows for. Never point ``path`` at a table the plan of ``df`` is reading: write new state to a new path.
    """
    if mode not in ("overwrite", "append", "overwrite_partitions"):
        raise ValueError("mode must be 'overwrite', 'append' or 'overwrite_partitions'")
    writer = df.write.mode(mode.removesuffix("_partitions"))
    if mode == "overwrite_partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def register_views(spark: SparkSession, reports: Mapping[str, DataFrame]) -> list[str]:
    """Make each report queryable by name in SQL (session-scoped temporary views)."""
    for name, df in reports.items():
        df.createOrReplaceTempView(name)
    return list(reports)


def _reference_violations(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows whose non-NULL ``col`` has no match in ``parent``; parent keys are de-duplicated
    (an aggregate) before the anti join, so a repeated parent key cannot skew it."""
    parents = parent.select(F.col(parent_col).alias("_ref")).distinct()
    return (df.where(F.col(col).isNotNull())
            .join(parents, F.col(col) == F.col("_ref"), "left_anti")
            .agg(F.count(F.lit(1)).alias("violations")))


def _table_rules(df: DataFrame, key_rules, length_rules) -> DataFrame:
    """Key and length rules of one table in as few passes as possible.

    The first key rule groups by its key (map-side combined); the length rules ride along as
    per-group counts, so the table is read once for both. Further key rules of the same table
    need their own grouping. Returns ``(rule, table_name, columns, violations)``.
    """
    parts = []
    lengths = [F.count_if(F.char_length(F.col(col)) > limit).alias(f"_len{i}")
               for i, (_, _, col, limit) in enumerate(length_rules)]
    for j, (rule, table, cols) in enumerate(key_rules):
        extra = lengths if j == 0 else []
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), *extra)
        totals = grouped.agg(F.count_if(F.col("_n") > 1).alias("violations"),
                             *[F.sum(f"_len{i}").alias(f"_len{i}") for i in range(len(extra))])
        parts.append((totals, rule, table, ",".join(cols), len(extra)))
    if not key_rules and length_rules:
        parts.append((df.agg(*lengths), None, None, None, len(lengths)))
    out = []
    for totals, rule, table, cols, n_lengths in parts:
        rows = []
        if rule is not None:
            rows.append(F.struct(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                                 F.lit(cols).alias("columns"), F.col("violations").cast("bigint").alias("violations")))
        for i in range(n_lengths):
            _, ltable, lcol, _ = length_rules[i]
            rows.append(F.struct(F.lit("max_length").alias("rule"), F.lit(ltable).alias("table_name"),
                                 F.lit(lcol).alias("columns"),
                                 F.coalesce(F.col(f"_len{i}"), F.lit(0)).cast("bigint").alias("violations")))
        # One row per pass turned into one row per rule, so the pass stays a single branch.
        out.append(totals.select(F.inline(F.array(*rows))))
    return out


def check_constraints(primary_keys: Sequence = (), unique: Sequence = (), max_length: Sequence = (),
                      foreign_keys: Sequence = ()) -> DataFrame:
    """Report violations of declared constraints as ``(rule, table_name, columns, violations)``.

    * ``primary_keys`` / ``unique``: ``(table_name, df, [cols])``; violations are key values
      held by more than one row.
    * ``max_length``: ``(table_name, df, col, limit)``; rows whose text is longer (characters).
    * ``foreign_keys``: ``(table_name, df, col, parent_df, parent_col)``; rows with a non-NULL
      value that has no parent.

    Rules on the same table (the same DataFrame object) share passes: its length checks are
    counted in the aggregation of its first key rule. Each pass reads only the columns it checks.
    """
    tables: dict = {}
    for rule, items in (("primary_key", primary_keys), ("unique", unique)):
        for table, df, cols in items:
            tables.setdefault(id(df), (df, [], []))[1].append((rule, table, list(cols)))
    for table, df, col, limit in max_length:
        tables.setdefault(id(df), (df, [], []))[2].append(("max_length", table, col, limit))
    parts = []
    for df, key_rules, length_rules in tables.values():
        parts += _table_rules(df, key_rules, length_rules)
    for table, df, col, parent, parent_col in foreign_keys:
        parts.append(_reference_violations(df, col, parent, parent_col).select(
            F.lit("foreign_key").alias("rule"), F.lit(table).alias("table_name"), F.lit(col).alias("columns"),
            F.col("violations").cast("bigint")))
    if not parts:
        raise ValueError("no constraints given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

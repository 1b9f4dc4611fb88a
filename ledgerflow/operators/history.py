"""Whole-history views of a snapshot table: validity ranges, current state, change counts.

All of them start from the windowed frame of :mod:`ledgerflow.operators.compare`, which is
partitioned by key and ordered by version. Their per-key aggregations group by the key (plus
columns derived within the key), so they reuse that partitioning and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import blank_to_null
from ledgerflow.operators.compare import CONFLICT_MESSAGE, windowed_history


def version_ranges(history: DataFrame, keys="id_fact", version_col: str = "id_pack",
                   columns=None, **options) -> DataFrame:
    """One row per unchanged version of each key (SCD type 2 style).

    A version is a maximal run of consecutive versions of the table in which the key is present
    and equal to its value in the run's previous version; a missing version ends it. Columns:
    keys, ``valid_from_pack``, ``valid_to_pack`` (inclusive), the compared columns as in the
    run's first version, and ``is_current`` (the run reaches the table's latest version).
    """
    w, spec = windowed_history(history, keys, version_col, columns, **options)
    starts = ~F.col("_in_prev") | F.col("_changed")
    running = Window.partitionBy(*spec.keys).orderBy("_ord").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    runs = w.withColumn("_from", F.last(F.when(starts, F.col(version_col)), ignorenulls=True).over(running))
    first = F.min_by(F.struct(*spec.columns), F.col("_ord"))
    out = (runs.groupBy(*spec.keys, "_from")
           .agg(F.max(version_col).alias("valid_to_pack"), first.alias("_first"),
                F.bool_or(F.col("_next_version").isNull()).alias("is_current")))
    return out.select(*spec.keys, F.col("_from").alias("valid_from_pack"), "valid_to_pack",
                      *[F.col(f"_first.{c}").alias(c) for c in spec.columns], "is_current")


def current_state(history: DataFrame, keys="id_fact", version_col: str = "id_pack",
                  columns=None, **options) -> DataFrame:
    """Merge the versions in order into one current-state row per key.

    Columns: keys, the compared columns from the last version containing the key,
    ``first_pack``, ``last_changed_pack`` (latest version where the key was new or changed)
    and ``deleted_pack`` (first version after its last presence, NULL if in the latest).
    Applying the versions one after another as insert / update / delete-mark gives the same
    table; here each version's rows are read once and folded in version order by the window.
    """
    w, spec = windowed_history(history, keys, version_col, columns, **options)
    touched = ~F.col("_in_prev") | F.col("_changed")
    latest = F.max_by(F.struct(*spec.columns, F.col("_next_version").alias("_deleted")), F.col("_ord"))
    out = (w.groupBy(*spec.keys)
           .agg(latest.alias("_last"), F.min(version_col).alias("first_pack"),
                F.max(F.when(touched, F.col(version_col))).alias("last_changed_pack")))
    return out.select(*spec.keys, *[F.col(f"_last.{c}").alias(c) for c in spec.columns],
                      "first_pack", "last_changed_pack", F.col("_last._deleted").alias("deleted_pack"))


def change_frequency(history: DataFrame, keys="id_fact", version_col: str = "id_pack",
                     columns=None, **options) -> DataFrame:
    """Per key: in how many consecutive pairs it was modified, added and deleted.

    Presence in the smallest version is not an addition.
    """
    w, spec = windowed_history(history, keys, version_col, columns, **options)
    added = F.col("_prev_version").isNotNull() & ~F.col("_in_prev")
    deleted = F.col("_next_version").isNotNull() & ~F.col("_in_next")
    return (w.groupBy(*spec.keys)
            .agg(F.count_if("_changed").alias("modified_count"),
                 F.count_if(added).alias("added_count"),
                 F.count_if(deleted).alias("deleted_count")))


def revert_version(history: DataFrame, before, faulty, newest, key: str = "id_fact", version_col: str = "id_pack",
                   columns=("col_v1", "col_n1", "col_d1")) -> DataFrame:
    """The ``newest`` version without the changes that ``faulty`` made to ``before``, with ``reverted`` and ``removed``.

    A cell that ``faulty`` changed and that has stayed so since gets its old value back, a key that it
    dropped returns, and one that it added and that has stayed unchanged is ``removed``. What later
    versions changed is kept. ``''`` counts as NULL. Rows are shuffled once, by key.
    """
    wanted = {"b": before, "f": faulty, "n": newest}
    cells = F.struct(*[(blank_to_null(F.col(c)) if kind == "string" else F.col(c)).alias(c)
                       for c, kind in history.dtypes if c in columns])
    version = F.col(version_col)
    rows = history.where(version.isin(*wanted.values())).groupBy(key).agg(
        *[F.max(F.when(version == value, cells)).alias(name) for name, value in wanted.items()])
    b, f, n = (F.col(name) for name in wanted)
    undone = {c: b.isNotNull() & f.isNotNull() & n.isNotNull() & ~b[c].eqNullSafe(f[c]) & f[c].eqNullSafe(n[c]) for c in columns}
    returned = b.isNotNull() & f.isNull() & n.isNull()
    any_undone = returned
    for flag in undone.values():
        any_undone = any_undone | flag
    return rows.where(n.isNotNull() | returned).select(
        key, *[F.when(undone[c] | returned, b[c]).otherwise(n[c]).alias(c) for c in columns],
        any_undone.alias("reverted"), (b.isNull() & f.isNotNull() & f.eqNullSafe(n)).alias("removed"))


def pack_profile(history: DataFrame, keys="id_fact", version_col: str = "id_pack",
                 text_cols=("col_v1",)) -> DataFrame:
    """Size and quality of each version: rows, keys, repeated rows and missing values.

    ``row_count`` counts rows as stored; the NULL counts are over distinct rows, and a text
    column counts as missing when NULL or empty.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = [c for c in history.columns if c not in keys and c != version_col]
    copies = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_copies"))
    missing = []
    for c in columns:
        test = F.col(c).isNull()
        if c in text_cols:
            test = test | (F.col(c) == F.lit(""))
        label = c.replace("col_", "") + ("_missing" if c in text_cols else "_nulls")
        missing.append(F.count_if(test).alias(label))
    key_col = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    return (copies.groupBy(version_col)
            .agg(F.sum("_copies").alias("row_count"),
                 F.count_distinct(key_col).alias("fact_count"),
                 (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
                 *missing))


def dedupe_versions(history: DataFrame, keys="id_fact", version_col: str = "id_pack",
                    text_cols=("col_v1",)) -> DataFrame:
    """Distinct rows with empty text as NULL; fails when a key repeats with other values."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    projected = [blank_to_null(F.col(c)).alias(c) if c in text_cols else F.col(c)
                 for c in history.columns]
    rows = history.select(*projected).distinct()
    others = [c for c in rows.columns if c not in keys and c != version_col]
    grouped = (rows.groupBy(version_col, *keys)
               .agg(F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in others]))
    checked = grouped.where(F.when(F.col("_n") > 1, F.raise_error(F.lit(CONFLICT_MESSAGE)))
                            .otherwise(F.lit(True)))
    return checked.select(*history.columns)

"""Snapshot comparison: row statuses and cell differences between versions of a table.

A history table holds full snapshots ("packs") of a keyed table, told apart by a version
column. A key missing from a pack is deleted there. Comparing an old and a new version gives

* status 1 - the key is in both and some compared column is unequal,
* status 2 - the key is only in the new version,
* status 3 - the key is only in the old version,

and, for status 1, one cell difference per unequal column with both values as text.

Plan: the rows are shuffled once, by key, and repeated rows are dropped where they arrive. A
window over each key's rows ordered by version pairs every row with the key's row in the
preceding version. The same pass yields statuses,
cells and per-key change histories, for one pair of versions or for every consecutive pair,
instead of one self join per status.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.text import blank_to_null, render_value, type_label

# Placeholder values that stand for NULL in placeholder mode (``null_sentinels=True``).
# Comparing through them misses a change between NULL and the placeholder itself.
NULL_TEXT = "#NULL#"
NULL_NUMBER = Decimal("-999999999999")
NULL_DATE = dt.datetime(1900, 1, 1)

CONFLICT_MESSAGE = "a key repeats within one version with different values"

STATUS_MODIFIED, STATUS_ADDED, STATUS_DELETED = 1, 2, 3


@dataclass(frozen=True)
class CompareSpec:
    """What is compared: key columns, version column, compared columns, the types they are
    compared in, and the names of their own types."""

    keys: tuple[str, ...]
    version_col: str
    columns: tuple[str, ...]
    dtypes: tuple[T.DataType, ...]
    labels: tuple[str, ...] = ()


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _spec(df: DataFrame, keys, version_col: str | None, columns) -> CompareSpec:
    keys = _as_list(keys)
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in keys + ([version_col] if version_col else []) if c not in fields]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c != version_col]
    columns = _as_list(columns)
    return CompareSpec(tuple(keys), version_col or "", tuple(columns),
                       tuple(fields[c] for c in columns))


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return isinstance(dtype, T.MapType) or (isinstance(dtype, T.ArrayType) and _has_map(dtype.elementType))


def _without_maps(col: Column, dtype: T.DataType) -> tuple[Column, T.DataType]:
    """The value with every map, however deeply nested, as an array of entries sorted by key."""
    if not _has_map(dtype):
        return col, dtype
    if isinstance(dtype, T.StructType):
        parts = [(f.name, *_without_maps(col.getField(f.name), f.dataType)) for f in dtype.fields]
        value = F.when(col.isNotNull(), F.struct(*[part.alias(name) for name, part, _ in parts]))
        return value, T.StructType([T.StructField(name, kind) for name, _, kind in parts])
    if isinstance(dtype, T.ArrayType):
        kind = _without_maps(F.lit(None), dtype.elementType)[1]
        return F.transform(col, lambda item: _without_maps(item, dtype.elementType)[0]), T.ArrayType(kind)
    kind = T.StructType([T.StructField("key", dtype.keyType),
                         T.StructField("value", _without_maps(F.lit(None), dtype.valueType)[1])])
    entries = F.transform(F.map_entries(col), lambda entry: F.struct(
        entry["key"].alias("key"), _without_maps(entry["value"], dtype.valueType)[0].alias("value")))
    return F.array_sort(entries), T.ArrayType(kind)


def _normalise(col: Column, dtype: T.DataType, empty_as_null: bool, null_sentinels: bool):
    """The value that is compared and its type; placeholders for NULL widen small number types."""
    if isinstance(dtype, T.StringType):
        if empty_as_null or null_sentinels:
            col = blank_to_null(col)
        if null_sentinels:
            col = F.coalesce(col, F.lit(NULL_TEXT))
    elif null_sentinels and isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return F.coalesce(col.cast("long"), F.lit(int(NULL_NUMBER))), T.LongType()
    elif null_sentinels and isinstance(dtype, T.DecimalType) and dtype.precision - dtype.scale < 12:
        wide = T.DecimalType(min(dtype.scale + 12, 38), min(dtype.scale, 26))
        return F.coalesce(col.cast(wide), F.lit(NULL_NUMBER).cast(wide)), wide
    elif null_sentinels and isinstance(dtype, T.NumericType):
        col = F.coalesce(col, F.lit(NULL_NUMBER).cast(dtype))
    elif null_sentinels and isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        col = F.coalesce(col, F.lit(NULL_DATE).cast(dtype))
    return _without_maps(col, dtype)


def prepare(history: DataFrame, keys, version_col: str, columns=None, *,
            empty_as_null: bool = True, null_sentinels: bool = False) -> tuple[DataFrame, CompareSpec]:
    """Distinct, normalised ``(version, keys, columns)`` rows and the comparison spec.

    The rows are dealt by key first: rows that are equal share their key, so ``distinct`` and
    every later step per key run where the rows already are.
    """
    spec = _spec(history, keys, version_col, columns)
    projected, dtypes = [], []
    for name, dtype in zip(spec.columns, spec.dtypes):
        col, new_type = _normalise(F.col(name), dtype, empty_as_null, null_sentinels)
        projected.append(col.alias(name))
        dtypes.append(new_type)
    labels = tuple(type_label(dtype) for dtype in spec.dtypes)
    spec = CompareSpec(spec.keys, spec.version_col, spec.columns, tuple(dtypes), labels)
    rows = history.select(F.col(version_col), *[F.col(k) for k in spec.keys], *projected)
    return rows.repartition(*spec.keys).distinct(), spec


def _windowed(rows: DataFrame, spec: CompareSpec) -> DataFrame:
    """Add the key's preceding row (by ``_ord``) and whether the key is in the next version.

    ``rows`` carries ``_ord`` (position of the version in the compared sequence) and
    ``_prev_version`` / ``_next_version`` (the neighbouring versions of the sequence).
    """
    w = Window.partitionBy(*spec.keys).orderBy("_ord")
    prev_ord = F.lag("_ord").over(w)
    extra = [prev_ord.alias("_prev_ord"), F.lead("_ord").over(w).alias("_next_ord")]
    extra += [F.lag(c).over(w).alias(f"_prev_{c}") for c in spec.columns]
    out = rows.select("*", *extra)
    conflict = F.coalesce(F.col("_prev_ord") == F.col("_ord"), F.lit(False))
    out = out.where(F.when(conflict, F.raise_error(F.lit(CONFLICT_MESSAGE))).otherwise(F.lit(True)))
    in_prev = F.coalesce(F.col("_prev_ord") == F.col("_ord") - 1, F.lit(False))
    in_next = F.coalesce(F.col("_next_ord") == F.col("_ord") + 1, F.lit(False))
    changed = [~F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in spec.columns]
    any_changed = F.lit(False)
    for flag in changed:
        any_changed = any_changed | flag
    return out.select("*", in_prev.alias("_in_prev"), in_next.alias("_in_next"),
                      (in_prev & any_changed).alias("_changed"))


def _single_pair(rows: DataFrame, spec: CompareSpec, old, new) -> DataFrame:
    v = F.col(spec.version_col)
    rows = rows.where(v.isin(old, new))
    if old == new:
        rows = rows.where(F.lit(False))
    ordinal = F.when(v == F.lit(old), F.lit(0)).otherwise(F.lit(1))
    return rows.select("*", ordinal.alias("_ord"),
                       F.when(ordinal == 1, F.lit(old)).alias("_prev_version"),
                       F.when(ordinal == 0, F.lit(new)).alias("_next_version"))


def version_list(history: DataFrame, version_col: str) -> DataFrame:
    """Distinct versions with their position and neighbours, smallest first.

    The list has one entry per snapshot ever taken, so it is gathered as one array, from the
    version column alone.
    """
    listed = history.agg(F.array_sort(F.collect_set(version_col)).alias("_all"))
    placed = listed.select("_all", F.posexplode("_all").alias("_ord", version_col))
    return placed.select(version_col, "_ord",
                         F.when(F.col("_ord") > 0, F.get("_all", F.col("_ord") - 1)).alias("_prev_version"),
                         F.get("_all", F.col("_ord") + 1).alias("_next_version"))


def windowed_history(history: DataFrame, keys, version_col: str, columns=None, *, old=None,
                     new=None, empty_as_null: bool = True, null_sentinels: bool = False):
    """Rows of ``history`` paired with their key's preceding version, plus the spec.

    With ``old`` and ``new`` only those two versions are compared; otherwise every version
    present is compared with the next lower version present.
    """
    rows, spec = prepare(history, keys, version_col, columns,
                         empty_as_null=empty_as_null, null_sentinels=null_sentinels)
    if (old is None) != (new is None):
        raise ValueError("give both old and new, or neither")
    if old is not None:
        staged = _single_pair(rows, spec, old, new)
    else:
        staged = rows.join(version_list(history, version_col), version_col)
    return _windowed(staged, spec), spec


def _pair_records(w: DataFrame, spec: CompareSpec) -> DataFrame:
    """One row per compared pair and key present in either version of the pair."""
    vtype = w.schema[spec.version_col].dataType
    present = F.struct(
        F.col("_prev_version").cast(vtype).alias("old_version"),
        F.col(spec.version_col).alias("new_version"),
        F.when(F.col("_changed"), F.lit(STATUS_MODIFIED))
         .when(F.col("_in_prev"), F.lit(0)).otherwise(F.lit(STATUS_ADDED)).alias("status"),
        *[F.when(F.col("_in_prev"), F.col(f"_prev_{c}")).alias(f"old_{c}") for c in spec.columns],
        *[F.col(c).alias(f"new_{c}") for c in spec.columns],
    )
    gone = F.struct(
        F.col(spec.version_col).alias("old_version"),
        F.col("_next_version").cast(vtype).alias("new_version"),
        F.lit(STATUS_DELETED).alias("status"),
        *[F.col(c).alias(f"old_{c}") for c in spec.columns],
        *[F.lit(None).cast(t).alias(f"new_{c}") for c, t in zip(spec.columns, spec.dtypes)],
    )
    records = F.array(
        F.when(F.col("_prev_version").isNotNull(), present),
        F.when(F.col("_next_version").isNotNull() & ~F.col("_in_next"), gone),
    )
    return (w.select(*spec.keys, F.explode(records).alias("_r"))
            .where(F.col("_r").isNotNull())
            .select("_r.old_version", "_r.new_version", *spec.keys, "_r.status",
                    *[f"_r.old_{c}" for c in spec.columns], *[f"_r.new_{c}" for c in spec.columns]))


def pair_versions(history: DataFrame, keys, version_col: str, columns=None, *, old=None,
                  new=None, empty_as_null: bool = True, null_sentinels: bool = False):
    """Compared pairs: ``old_version, new_version, keys, status, old_<c>..., new_<c>...``.

    Status 0 marks a key present and equal in both versions. Returns ``(frame, spec)``.
    """
    w, spec = windowed_history(history, keys, version_col, columns, old=old, new=new,
                               empty_as_null=empty_as_null, null_sentinels=null_sentinels)
    return _pair_records(w, spec), spec


def _cells(spec: CompareSpec, only_changed: bool = True) -> Column:
    """Array of cell structs (name, type, old text, new text, changed) of a pair record."""
    items = []
    for c, dtype, label in zip(spec.columns, spec.dtypes, spec.labels):
        old, new = F.col(f"old_{c}"), F.col(f"new_{c}")
        items.append(F.struct(
            F.lit(c.upper()).alias("col_name"),
            F.lit(label).alias("col_type"),
            render_value(old, dtype).alias("col_old_value"),
            render_value(new, dtype).alias("col_new_value"),
            (~old.eqNullSafe(new)).alias("changed")))
    return F.array(*items)


# ---------------------------------------------------------------- single pair of versions

def select_snapshot(history: DataFrame, version, version_col: str = "id_pack") -> DataFrame:
    """One version of the history: its distinct rows, without the version column.

    The equality filter on the version column reaches the Parquet scan, and prunes the
    partition when the history is stored partitioned by version.
    """
    return (history.where(F.col(version_col) == F.lit(version))
            .drop(version_col).distinct())


def diff_status(history: DataFrame, old, new, keys="id_fact", version_col: str = "id_pack",
                columns=None, *, empty_as_null: bool = True, null_sentinels: bool = False) -> DataFrame:
    """``keys, status`` for every key changed between versions ``old`` and ``new``."""
    pairs, spec = pair_versions(history, keys, version_col, columns, old=old, new=new,
                                empty_as_null=empty_as_null, null_sentinels=null_sentinels)
    return pairs.where(F.col("status") > 0).select(*spec.keys, "status")


def modified_rows(history: DataFrame, old, new, keys="id_fact", version_col: str = "id_pack",
                  columns=None, **options) -> DataFrame:
    """Keys in both versions with some unequal compared column; status 1."""
    return (diff_status(history, old, new, keys, version_col, columns, **options)
            .where(F.col("status") == STATUS_MODIFIED))


def added_rows(history: DataFrame, old, new, keys="id_fact", version_col: str = "id_pack") -> DataFrame:
    """Keys only in the new version; status 2. Only presence is compared."""
    return (diff_status(history, old, new, keys, version_col, columns=[])
            .where(F.col("status") == STATUS_ADDED))


def deleted_rows(history: DataFrame, old, new, keys="id_fact", version_col: str = "id_pack") -> DataFrame:
    """Keys only in the old version; status 3. Only presence is compared."""
    return (diff_status(history, old, new, keys, version_col, columns=[])
            .where(F.col("status") == STATUS_DELETED))


def cell_changes(pairs: DataFrame, spec: CompareSpec, extra=()) -> DataFrame:
    """Unequal cells of the modified keys of a pair frame, one row per cell."""
    return (pairs.where(F.col("status") == STATUS_MODIFIED)
            .select(*extra, *spec.keys, F.inline(_cells(spec)))
            .where("changed").drop("changed"))


def diff_columns(history: DataFrame, old, new, keys="id_fact", version_col: str = "id_pack",
                 columns=None, **options) -> DataFrame:
    """``keys, col_name, col_type, col_old_value, col_new_value`` for each unequal cell."""
    pairs, spec = pair_versions(history, keys, version_col, columns, old=old, new=new, **options)
    return cell_changes(pairs, spec)


def statuses_with_cells(pairs: DataFrame, spec: CompareSpec, extra=()) -> DataFrame:
    """Statuses joined with their cells: one row per unequal cell of a modified key, one row
    with empty cell columns for an added or deleted key. Built in one pass, without a join."""
    empty = F.array(F.struct(F.lit(None).cast("string").alias("col_name"),
                             F.lit(None).cast("string").alias("col_type"),
                             F.lit(None).cast("string").alias("col_old_value"),
                             F.lit(None).cast("string").alias("col_new_value"),
                             F.lit(True).alias("changed")))
    cells = F.when(F.col("status") == STATUS_MODIFIED, _cells(spec)).otherwise(empty)
    return (pairs.where(F.col("status") > 0)
            .select(*extra, *spec.keys, "status", F.inline(cells))
            .where("changed").drop("changed"))


def compare_snapshots(history: DataFrame, old, new, keys="id_fact", version_col: str = "id_pack",
                      build_diff: bool = False, columns=None, **options):
    """Statuses always, cell differences on request: returns ``(status, diff or None)``.

    Both outputs come from one paired frame; persist it (or write both) when both are used.
    """
    pairs, spec = pair_versions(history, keys, version_col, columns, old=old, new=new, **options)
    status = pairs.where(F.col("status") > 0).select(*spec.keys, "status")
    return status, (cell_changes(pairs, spec) if build_diff else None)


def compare_snapshots_joined(history: DataFrame, old, new, keys="id_fact",
                             version_col: str = "id_pack", columns=None, **options) -> DataFrame:
    """The comparison entry point as one frame: statuses left-joined with their cells."""
    pairs, spec = pair_versions(history, keys, version_col, columns, old=old, new=new, **options)
    return statuses_with_cells(pairs, spec)


def _stacked(old: DataFrame, new: DataFrame) -> tuple[DataFrame, str]:
    """The two snapshots as one history with a version column 0 (old) and 1 (new)."""
    if [(f.name, f.dataType) for f in old.schema.fields] != [(f.name, f.dataType) for f in new.schema.fields]:
        raise ValueError("the two snapshots have different schemas")
    version = "_snapshot"
    while version in old.columns:
        version = "_" + version
    return old.withColumn(version, F.lit(0)).unionByName(new.withColumn(version, F.lit(1))), version


def diff_tables(old: DataFrame, new: DataFrame, keys, columns=None, **options) -> tuple[DataFrame, DataFrame]:
    """Compare two snapshots of any table by its key: ``(statuses, cells)``.

    Every column type is compared by value (maps by their sorted entries) and rendered as text.
    The two frames must have the same columns and types.
    """
    history, version = _stacked(old, new)
    pairs, spec = pair_versions(history, keys, version, columns, old=0, new=1, **options)
    status = pairs.where(F.col("status") > 0).select(*spec.keys, "status")
    return status, cell_changes(pairs, spec)


def diff_tables_joined(old: DataFrame, new: DataFrame, keys, columns=None, **options) -> DataFrame:
    """:func:`diff_tables` as one frame: statuses with their changed cells (see
    :func:`statuses_with_cells`)."""
    history, version = _stacked(old, new)
    pairs, spec = pair_versions(history, keys, version, columns, old=0, new=1, **options)
    return statuses_with_cells(pairs, spec)


# ------------------------------------------------------------ every consecutive pair

def consecutive_statuses(history: DataFrame, keys="id_fact", version_col: str = "id_pack",
                         columns=None, **options) -> DataFrame:
    """``old_pack, new_pack, keys, status`` for every consecutive pair of versions."""
    pairs, spec = pair_versions(history, keys, version_col, columns, **options)
    return (pairs.where(F.col("status") > 0)
            .select(F.col("old_version").alias("old_pack"), F.col("new_version").alias("new_pack"),
                    *spec.keys, "status"))


def consecutive_cells(history: DataFrame, keys="id_fact", version_col: str = "id_pack",
                      columns=None, **options) -> DataFrame:
    """Unequal cells with old and new text for every consecutive pair of versions."""
    pairs, spec = pair_versions(history, keys, version_col, columns, **options)
    pairs = pairs.withColumnsRenamed({"old_version": "old_pack", "new_version": "new_pack"})
    return cell_changes(pairs, spec, extra=("old_pack", "new_pack"))


def undone_changes(history: DataFrame, keys="id_fact", version_col: str = "id_pack",
                   columns=None, **options) -> DataFrame:
    """``keys, col_name, changed_pack, undone_pack`` for changed cells whose next change restores the old value."""
    pairs, spec = pair_versions(history, keys, version_col, columns, **options)
    later = Window.partitionBy(*spec.keys).orderBy(F.col("new_version").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cells = []
    for c in spec.columns:
        changed = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        change = F.when(changed, F.struct(F.col("new_version").alias("pack"), F.col(f"new_{c}").alias("value")))
        following = F.last(change, ignorenulls=True).over(later)
        undone = changed & following.isNotNull() & following["value"].eqNullSafe(F.col(f"old_{c}"))
        cells.append(F.struct(F.lit(c.upper()).alias("col_name"), F.col("new_version").alias("changed_pack"),
                              F.when(undone, following["pack"]).alias("undone_pack")))
    listed = pairs.where(F.col("status") == STATUS_MODIFIED).select(*spec.keys, F.array(*cells).alias("_cells"))
    return listed.select(*spec.keys, F.inline("_cells")).where(F.col("undone_pack").isNotNull())


def column_change_counts(history: DataFrame, keys="id_fact", version_col: str = "id_pack",
                         columns=None, **options) -> DataFrame:
    """Changed cells per column for every consecutive pair, zero counts included."""
    w, spec = windowed_history(history, keys, version_col, columns, **options)
    sums = [F.sum(F.when(F.col("_in_prev") & ~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), 1)
                  .otherwise(0)).alias(c) for c in spec.columns]
    # Every row of a version carries that version's predecessor, so grouping them yields
    # every consecutive pair, including pairs without a common key (all counts zero).
    counts = (w.where(F.col("_prev_version").isNotNull())
              .groupBy(F.col("_prev_version").alias("old_pack"), F.col(spec.version_col).alias("new_pack"))
              .agg(*sums))
    names = F.array(*[F.struct(F.lit(c.upper()).alias("col_name"),
                               F.col(c).cast("bigint").alias("changed_cells"))
                      for c in spec.columns])
    return counts.select("old_pack", "new_pack", F.inline(names))

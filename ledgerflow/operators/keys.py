"""Find the sets of columns that identify a row, declared or not.

Sets are tried by size. A set that holds a key needs no look. Of the others, a part of their values
tells which repeat often: these are no keys. For each of the rest one hash of every row is counted.
The few rows whose values repeat there are all that larger sets can have in common, too, so only
these are compared for them.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import blank_to_null

SCHEMA = "table_name string, columns string, has_nulls boolean"

#: The first look at a set of columns takes the values of one in so many parts.
PARTS = 64
#: Values repeat often if they do so in more than this share of the rows.
OFTEN = 0.1
#: With so many rows at most, all of them are compared at once for every set.
SMALL = 200_000

Columns = tuple[str, ...]


def _plain(table: DataFrame) -> DataFrame:
    """The rows with ``''`` as NULL."""
    return table.select(*[(blank_to_null(F.col(c)) if kind == "string" else F.col(c)).alias(c) for c, kind in table.dtypes])


def _digest(columns: Columns, seed: int = 1) -> Column:
    """Hash of some columns; a missing value equals only another."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def _hashes(rows: DataFrame, sets: list[Columns]) -> DataFrame:
    """``number, hash, other, row`` for each row and set of columns: two hashes of the set and one of the row."""
    listed = F.array(*[F.struct(_digest(s).alias("hash"), _digest(s, 2).alias("other")) for s in sets])
    return rows.select(_digest(tuple(rows.columns), 3).alias("row"), F.posexplode(listed).alias("number", "_of")).select(
        "number", "_of.hash", "_of.other", "row")


def _often_repeated(rows: DataFrame, sets: list[Columns]) -> set[Columns]:
    """Sets whose values are shared by many different rows, as one part of the values shows."""
    part = _hashes(rows, sets).where(F.pmod("hash", F.lit(PARTS)) == 0)
    shared = part.groupBy("number", "hash", "other").agg(F.count(F.lit(1)).alias("n"), (F.min("row") != F.max("row")).alias("differ"))
    share = F.sum(F.when(F.col("differ"), F.col("n")).otherwise(0)) / F.sum("n")
    return {sets[r.number] for r in shared.groupBy("number").agg(share.alias("share")).where(F.col("share") > OFTEN).collect()}


def _repeated(rows: DataFrame, sets: list[Columns]) -> set[Columns]:
    """Sets that have the same values in two different rows."""
    shared = _hashes(rows, sets).groupBy("number", "hash", "other").agg((F.min("row") != F.max("row")).alias("differ"))
    return {sets[r.number] for r in shared.where("differ").select("number").distinct().collect()}


def _table_keys(rows: DataFrame) -> list[Columns]:
    """The minimal keys of one table."""
    total, keys, kept = rows.count(), [], []
    alike: dict[Columns, DataFrame] = {}  # by set of columns: the few rows that share its values with others
    for size in range(1, len(rows.columns) + 1):
        tried = [s for s in combinations(rows.columns, size) if not any(set(k) <= set(s) for k in keys)]
        if not tried:
            break
        inside = {s: next((a for a in alike if set(a) <= set(s)), None) for s in tried}
        no_keys = set()
        for part, few in list(alike.items()):
            if sets := [s for s in tried if inside[s] == part]:
                no_keys |= _repeated(few, sets)
        if unknown := [s for s in tried if inside[s] is None]:
            no_keys |= (_often_repeated if total > SMALL else _repeated)(rows, unknown)
        if unknown := [s for s in unknown if s not in no_keys and total > SMALL]:
            hashes = rows.select(F.posexplode(F.array(*[_digest(s) for s in unknown])).alias("number", "hash"))
            twice = hashes.groupBy("number", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").persist()
            kept.append(twice)
            counts = {unknown[r.number]: r.n for r in twice.groupBy("number").agg(F.sum("n").alias("n")).collect()}
            for s in (s for s, n in counts.items() if n <= OFTEN * total):
                values = twice.where(F.col("number") == unknown.index(s)).select(F.col("hash").alias("_hash"))
                alike[s] = rows.join(values, _digest(s) == F.col("_hash"), "left_semi").persist()
                kept.append(alike[s])
                no_keys |= _repeated(alike[s], [s])
            if many := [s for s, n in counts.items() if n > OFTEN * total]:
                no_keys |= _repeated(rows, many)
        keys += [s for s in tried if s not in no_keys]
    for frame in kept:
        frame.unpersist()
    return keys


def minimal_keys(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, columns, has_nulls`` for every key of the ``tables`` that holds no smaller key.

    Repeated rows count once and ``''`` counts as NULL. In a table with one row or none, every column is a
    key. ``has_nulls`` tells that a column of the key is NULL in some row. The driver gets only names and counts.
    """
    found = []
    for name, table in tables.items():
        rows = _plain(table)
        missing = rows.agg(*[F.coalesce(F.bool_or(F.col(c).isNull()), F.lit(False)).alias(c) for c in rows.columns]).first()
        found += [(name, ",".join(key), any(missing[c] for c in key)) for key in _table_keys(rows)]
    return spark.createDataFrame(found, SCHEMA)

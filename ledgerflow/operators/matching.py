"""Find rows that left a table under one key and came back under another.

Rows fit when enough of their columns are equal. Fitting pairs are taken best first, each row once.
No list of pairs is ever made: rows that share a set of values form a group, and only the smallest
keys of a group, or those of equal rank, are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import fresh_path

SIDES = {"old": "new", "new": "old"}


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _grouped(rows: DataFrame, columns: list[str], equal: int) -> DataFrame:
    """``side, id, group`` for each set of ``equal`` columns that a row has values in, if both sides have the group."""
    def group(number: int, chosen: tuple[str, ...]) -> Column:
        known = F.lit(True)
        for name in chosen:
            known = known & F.col(name).isNotNull()
        return F.when(known, F.struct(F.lit(number).alias("set"), *[
            (F.col(c) if c in chosen else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in columns]))

    sets = F.array_compact(F.array(*[group(n, c) for n, c in enumerate(combinations(columns, equal))]))
    return rows.select("side", "id", F.explode(sets).alias("group"))


def _contested(members: DataFrame) -> DataFrame:
    """Members of groups that have rows on both sides."""
    both = members.groupBy("group").agg(F.count_distinct("side").alias("sides")).where("sides = 2").select("group")
    return members.join(both, "group", "left_semi")


def _by_rank(members: DataFrame) -> DataFrame:
    """Pairs of equal rank within each group: what taking the smallest ids first comes to if no row has another group."""
    ranked = members.withColumn("rank", F.row_number().over(Window.partitionBy("group", "side").orderBy("id")))
    pairs = ranked.groupBy("group", "rank").agg(*[F.max(F.when(F.col("side") == s, F.col("id"))).alias(s) for s in SIDES])
    return pairs.where("old is not null and new is not null").select("old", "new")


def _first_choices(members: DataFrame) -> DataFrame:
    """Pairs in which each is the other's smallest partner: no other pair can come before them."""
    least = members.groupBy("group").agg(*[F.min(F.when(F.col("side") == s, F.col("id"))).alias(s) for s in SIDES])
    choices = members.join(least, "group").groupBy("side", "id").agg(F.min("old").alias("old"), F.min("new").alias("new"))
    old = choices.where("side = 'old'").select(F.col("id").alias("old"), "new")
    return old.join(choices.where("side = 'new'").select("old", F.col("id").alias("new")), ["old", "new"])


def _without(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    gone = pairs.select(F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("id")) for s in SIDES])).alias("gone"))
    return rows.join(gone.select("gone.*"), ["side", "id"], "left_anti")


def match_rows(lost: DataFrame, found: DataFrame, key: str, columns: list[str], least: int) -> DataFrame:
    """``old, new, equal``: pairs of a lost and a found row with at least ``least`` equal ``columns``.

    Pairs are taken by falling number of equal columns, then by lost and by found key, unless one of the
    two is taken already. Nulls equal nothing. Both tables have each key once.
    """
    rows = _stored(lost.select(F.lit("old").alias("side"), F.col(key).alias("id"), *columns).unionByName(
        found.select(F.lit("new").alias("side"), F.col(key).alias("id"), *columns)), "unmatched")
    taken = []
    for equal in range(len(columns), least - 1, -1):
        before = len(taken)
        members = _stored(_contested(_grouped(rows, columns, equal)), "groups")
        while not members.isEmpty():
            # groups whose members have no other choice are settled at once, however large they are
            choices = members.join(members.groupBy("side", "id").agg(F.count("*").alias("n")), ["side", "id"])
            closed = choices.groupBy("group").agg(F.max("n").alias("n")).where("n = 1").select("group")
            pairs = _stored(_by_rank(members.join(closed, "group", "left_semi")).unionByName(
                _first_choices(members.join(closed, "group", "left_anti"))), "pairs")
            taken.append(pairs.withColumn("equal", F.lit(equal)))
            members = _stored(_contested(_without(members, pairs)), "groups")
        for pairs in taken[before:]:
            rows = _without(rows, pairs)
    result = taken[0] if taken else rows.select(F.col("id").alias("old"), F.col("id").alias("new"), F.lit(0).alias("equal")).limit(0)
    for pairs in taken[1:]:
        result = result.unionByName(pairs)
    return result

"""Damaged copies found and repaired by range, and facts that came back under another id."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.matching import match_rows
from ledgerflow.operators.ranges import RangedTable
from ledgerflow.plans import comparison
from helpers import plan_text

SCHEMA = "id_pack long, id_fact long, col_v1 string, col_n1 decimal(38,10), col_d1 timestamp_ntz"


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_only_damaged_ranges_are_read_and_replaced(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    rows = [(p, i, f"v{i}", None, day) for p in (1, 2) for i in range(0, 5000, 50)] + [(1, 0, "v0", None, day), (2, 9000, "", None, None)]
    history = spark.createDataFrame(rows, SCHEMA)
    number = F.col("id_fact")
    # made-up damage: two facts lost, one changed, and one put into a range that has none
    copy = (history.where("NOT (id_pack = 1 AND id_fact IN (50, 100))")
            .withColumn("col_v1", F.when((F.col("id_pack") == 2) & (number == 3000), "other").otherwise(F.col("col_v1")))
            .unionByName(spark.createDataFrame([(1, 7777, "extra", None, day)], SCHEMA)))
    report = comparison.verify_copy(history, copy, scratch)
    assert {tuple(r) for r in report.collect()} == {(1, 0, 2, 0, 0), (2, 3, 0, 0, 1), (1, 7, 0, 1, 0)}

    original, repaired = (RangedTable(spark, f"{scratch}/{name}") for name in ("original", "copy"))
    assert original.differing(repaired).collect() == []
    assert sorted(map(str, repaired.rows().select(*history.columns).collect())) == sorted(
        map(str, original.rows().select(*history.columns).collect()))
    assert repaired.rows().count() == 201

    before = files(f"{scratch}/copy/rows")
    repaired.repair(original, spark.createDataFrame([(1, 2)], "id_pack long, id_range long"))
    after = files(f"{scratch}/copy/rows")
    assert {os.path.dirname(f).split("/rows/")[1] for f in before ^ after} == {"id_pack=1/id_range=2"}
    damaged = spark.read.parquet(f"{scratch}/damaged").where("id_range >= 0")
    assert "dynamicpruning" in plan_text(original.rows().join(damaged, original.place, "left_semi"))


def test_many_ranges_share_a_bounded_number_of_folders(spark, scratch):
    rows = spark.range(0, 5000).selectExpr("1L AS id_pack", "id AS id_fact", "string(id) AS col_v1")
    original, copy = (RangedTable(spark, f"{scratch}/{name}", size=20) for name in ("original", "copy"))
    original.write(rows)
    # made-up damage in two of three ranges that share a folder, one of them lost as a whole, and a range that is in excess
    copy.write(rows.where("id_fact NOT IN (145, 150) AND NOT id_fact BETWEEN 2140 AND 2159").unionByName(
        rows.where("id_fact < 3").withColumn("id_fact", F.col("id_fact") + 6140)))
    assert len({os.path.dirname(f) for f in files(f"{scratch}/original/rows")}) == 100

    damaged = original.differing(copy).localCheckpoint()
    assert {tuple(r) for r in damaged.collect()} == {(1, 7), (1, 107), (1, 307)}
    before = files(f"{scratch}/copy/rows")
    copy.repair(original, damaged)
    added = files(f"{scratch}/copy/rows") - before
    assert spark.read.parquet(*added).count() == 40
    assert original.differing(copy).collect() == []
    assert sorted(r.id_fact for r in copy.rows().collect()) == list(range(5000))
    assert copy.rows(damaged).count() == 40


def plain_matches(lost, found, least):
    def equal(a, b):
        return sum(x is not None and x == y for x, y in zip(a[1:], b[1:]))

    pairs = sorted((-equal(a, b), a[0], b[0]) for a in lost for b in found if equal(a, b) >= least)
    used, taken = set(), set()
    for n, a, b in pairs:
        if ("old", a) not in used and ("new", b) not in used:
            used |= {("old", a), ("new", b)}
            taken.add((a, b, -n))
    return taken


@pytest.mark.parametrize("values", [2, 4, 12])
def test_pairs_equal_a_plain_search(spark, values):
    draw = random.Random(values)

    def rows(first):
        return [(first + i, *[draw.choice([None, *range(values)]) for _ in range(3)]) for i in range(40)]

    lost, found = rows(0), rows(100)
    schema = "id long, a int, b int, c int"
    got = match_rows(spark.createDataFrame(lost, schema), spark.createDataFrame(found, schema), "id", ["a", "b", "c"], 2).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_matches(lost, found, 2)


def test_no_rows_to_match(spark):
    none = spark.createDataFrame([], "id long, a int, b int")
    assert match_rows(none, none, "id", ["a", "b"], 1).collect() == []

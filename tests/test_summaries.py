"""Medians from stored summaries, leaders of a stream and undeclared keys against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import keys
from ledgerflow.operators.keys import minimal_keys
from ledgerflow.plans import reporting, streams, upkeep
from ledgerflow.streaming import leaders


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def read(spark, tables, name):
    return [tuple(r) for r in spark.read.parquet(os.path.join(tables, f"{name}.parquet")).distinct().collect()]


def test_rolling_medians(spark, tables):
    region = {e[0]: e[3] for e in read(spark, tables, "employees")}
    spans = defaultdict(list)
    for _, when, employee, amount, _ in read(spark, tables, "sale_facts"):
        if when and amount is not None and region.get(employee) is not None:
            month = when.year * 12 + when.month - 1
            for report in range(max(month, 2024 * 12 + 10), min(month + 12, 2025 * 12 + 10)):
                spans[region[employee], f"{report // 12}-{report % 12 + 1:02d}"].append(amount)
    found = reporting.rolling_median_sales(spark, tables).collect()
    assert {(r.region_id, r.year_month): r.sales for r in found} == {k: len(v) for k, v in spans.items()}
    for r in found:
        exact = float(sorted(spans[r.region_id, r.year_month])[(r.sales - 1) // 2])
        assert abs(r.median - exact) <= 0.021 * abs(exact)


def leaders_expected(spark, tables):
    regions = {r[0] for r in read(spark, tables, "sale_regions")}
    region = {e[0]: e[3] for e in read(spark, tables, "employees") if e[3] in regions}
    days = defaultdict(lambda: defaultdict(list))
    for _, when, employee, amount, loaded in read(spark, tables, "sale_facts"):
        if when and dt.datetime(2024, 2, 1) <= when < dt.datetime(2024, 3, 1) and employee in region:
            days[region[employee]][loaded.date()].append((employee, amount))
    expected = set()
    for number, by_day in days.items():
        totals, last = {}, None
        for day in sorted(by_day):
            for employee, amount in by_day[day]:
                total = totals.get(employee)
                totals[employee] = total if amount is None else (total or 0) + amount
            first = min(totals, key=lambda e: (totals[e] is None, -(totals[e] or 0), e))
            if first != last:
                expected.add((number, day, first, totals[first]))
            last = first
    return expected


def test_leaders_of_the_whole_stream(spark, tables):
    found = [tuple(r) for r in streams.region_leader_changes(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) == leaders_expected(spark, tables)


def test_leaders_do_not_depend_on_cuts(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    sales = spark.read.parquet(f"{tables}/sale_facts.parquet").where("dt >= '2024-02-01' and dt < '2024-03-01'")
    employees, regions = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("employees", "sale_regions"))
    # cuts in the middle of days
    cuts = [dt.datetime(2024, 1, 1), *[dt.datetime(2024, 2, d, 11) for d in (5, 6, 14)], dt.datetime(2024, 4, 1, 3), dt.datetime(2099, 1, 1)]
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        sales.where((F.col("loaded_at") >= F.lit(a)) & (F.col("loaded_at") < F.lit(b))).coalesce(1).write.parquet(f"{scratch}/src/{n}")
        if n in (1, 4):
            leaders.run_leader_stream(spark, f"{scratch}/src/*", employees, regions, "2024-02-01", "2024-03-01", f"{scratch}/out",
                                      f"{scratch}/cp", 1)
    assert {tuple(r) for r in leaders.leader_changes(spark, f"{scratch}/out").collect()} == leaders_expected(spark, tables)


def plain_keys(names, rows):
    rows, keys = {tuple(v or None if isinstance(v, str) else v for v in r) for r in rows}, []
    for size in range(1, len(names) + 1):
        for chosen in combinations(range(len(names)), size):
            if not any(set(k) <= set(chosen) for k in keys) and len({tuple(r[i] for i in chosen) for r in rows}) == len(rows):
                keys.append(chosen)
    return {(",".join(names[i] for i in k), any(r[i] is None for r in rows for i in k)) for k in keys}


def test_minimal_keys(spark, tables):
    found = defaultdict(set)
    for r in upkeep.find_minimal_keys(spark, tables).collect():
        found[r.table_name].add((r.columns, r.has_nulls))
    for name in upkeep.DOMAIN_TABLES:
        names = spark.read.parquet(os.path.join(tables, f"{name}.parquet")).columns
        assert found[name] == plain_keys(names, read(spark, tables, name))


def test_minimal_keys_of_small_tables(spark):
    one = spark.createDataFrame([(1, ""), (1, "")], "a int, b string")
    pair = spark.createDataFrame([(None, 1), (1, None), (1, 1), (None, None)], "a int, b int")
    found = {tuple(r) for r in minimal_keys(spark, {"one": one, "none": one.where("a = 2"), "pair": pair}).collect()}
    assert found == {("one", "a", False), ("one", "b", True), ("none", "a", False), ("none", "b", False), ("pair", "a,b", True)}


def test_larger_tables_compare_few_rows_for_each_set(spark, monkeypatch):
    compared = []

    def repeated(rows, sets, compare=keys._repeated):
        compared.append(rows.count() * len(sets))
        return compare(rows, sets)

    monkeypatch.setattr(keys, "SMALL", 0)
    monkeypatch.setattr(keys, "_repeated", repeated)
    names = ["id", "at", "kind", "person"]
    rows = [(i, None if i % 50 == 0 else i // 2 if i % 500 == 3 else i, "ab"[i % 2], i % 997) for i in range(4000)]
    rows += rows[:40]
    table = spark.createDataFrame(rows, "id int, at int, kind string, person int")
    assert {tuple(r)[1:] for r in minimal_keys(spark, {"t": table}).collect()} == plain_keys(names, rows)
    assert sum(compared) < 2 * len(rows)  # not all rows for each of the sets

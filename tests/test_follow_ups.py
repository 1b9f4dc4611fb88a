"""Waiting lists, needed capacity, undone changes and month-end postings against plain Python counts."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import reservation_model
from ledgerflow.functions.counters import peaks
from ledgerflow.operators import reservations as RS
from ledgerflow.plans import comparison, reporting, reservations
from ledgerflow.sources.schemas import RES_REQUESTS


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def table(spark, tables, name, *columns):
    return [tuple(r) for r in spark.read.parquet(os.path.join(tables, f"{name}.parquet")).select(*columns).distinct().collect()]


def reservation_tables(spark, tables):
    return (sorted(table(spark, tables, "res_requests", "seq", "pool_id", "op", "key", "idr"), key=lambda r: r[0]),
            table(spark, tables, "res_pools", "pool_id", "max_reservations", "current_reservations"),
            table(spark, tables, "res_active", "pool_id", "key", "idr"))


def test_waiting_list(spark, tables):
    requests, pools, active = reservation_tables(spark, tables)
    out, _, held = reservation_model(requests, pools, active)
    since = {}
    for seq, pool, op, key, _ in requests:
        if out[seq][0] == 0:
            since.pop((pool, key), None)
        elif out[seq][0] == 1:
            since.setdefault((pool, key), seq)
    holders = {(pool, key) for pool, key, _ in held}
    lists = defaultdict(list)
    for (pool, key), seq in since.items():
        if (pool, key) not in holders:
            lists[pool].append((seq, key))
    expected = {(pool, key, seq, i) for pool, waiting in lists.items() for i, (seq, key) in enumerate(sorted(waiting), 1)}
    assert {tuple(r) for r in reservations.waiting_list(spark, tables).collect()} == expected


def test_capacity_needed(spark, tables):
    requests, pools, active = reservation_tables(spark, tables)
    out, _, _ = reservation_model(requests, [(p, 1 << 62, c) for p, _, c in pools], active)
    now = {p: c for p, _, c in pools}
    expected = {p: (p, m, c, None) for p, m, c in pools}
    for seq, pool, op, _, _ in requests:
        if out[seq][0] == 0:
            now[pool] = now[pool] + 1 if op == "reserve" else max(now[pool] - 1, 0)
            if now[pool] > expected[pool][2]:
                expected[pool] = (*expected[pool][:2], now[pool], seq)
    assert {tuple(r) for r in reservations.pool_capacity_needed(spark, tables).collect()} == set(expected.values())


@pytest.mark.parametrize("block", [1, 3, 100])
def test_peaks_do_not_depend_on_blocks(spark, block):
    # the counters hit their floor of 0 in the middle, so later rises start there
    deltas = {1: (2, [-1, -1, -1, -1, 1, 1, 1, -1, 1]), 2: (0, [1, -1, 1, 1, -1, -1, -1, 1, 1]), 3: (5, [-1, 1, -1, -1])}
    events = spark.createDataFrame([(g, i, d, x) for g, (x, ds) in deltas.items() for i, d in enumerate(ds)],
                                   "g long, at long, d long, x long")
    assert {tuple(r) for r in peaks(events, "g", "at", "d", "x", block).collect()} == {(1, 3, 6), (2, 2, 3), (3, 5, 1)}


def test_undone_changes(spark, tables):
    rows = table(spark, tables, "fact_history", "id_pack", "id_fact", "col_v1", "col_n1", "col_d1")
    packs = sorted({r[0] for r in rows})
    facts = {(r[0], r[1]): (r[2] or None, r[3], r[4]) for r in rows}
    changes = defaultdict(list)
    for old, new in zip(packs, packs[1:]):
        for pack, fact in facts:
            if pack == new and (old, fact) in facts:
                for name, a, b in zip(("COL_V1", "COL_N1", "COL_D1"), facts[old, fact], facts[new, fact]):
                    if a != b:
                        changes[fact, name].append((new, a, b))
    expected = {(fact, name, one[0], other[0]) for (fact, name), found in changes.items()
                for one, other in zip(found, found[1:]) if one[1] == other[2]}
    got = [tuple(r) for r in comparison.undone_cell_changes(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_month_close(spark, tables, scratch):
    sales = table(spark, tables, "sale_facts", "id", "employee_id", "dt", "amount", "loaded_at")
    expected, unposted = defaultdict(lambda: [0, 0, 0]), set()
    for number, employee, when, amount, loaded in sales:
        if when is None or employee is None:
            unposted.add(number)
            continue
        late = (loaded.year, loaded.month) > (when.year, when.month)
        row = expected[employee, (loaded if late else when).strftime("%Y-%m")]
        row[0] += 1
        row[1 + late] += amount or 0
    got = {(r[0], r[1]): list(r[2:]) for r in reporting.month_close_job(spark, tables, scratch).collect()}
    assert got == expected
    assert {r.id for r in spark.read.parquet(f"{scratch}/unposted").collect()} == unposted


def test_closed_months_keep_their_files(spark, tables, scratch):
    sales = spark.read.parquet(f"{tables}/sale_facts.parquet")
    cut = dt.datetime(2025, 3, 10)
    reporting.close_months(sales.where(F.col("loaded_at") < F.lit(cut)), f"{scratch}/steps").collect()
    before = {m: set(os.listdir(f"{scratch}/steps/postings/{m}")) for m in os.listdir(f"{scratch}/steps/postings") if "=" in m}
    steps = reporting.close_months(sales, f"{scratch}/steps")
    once = reporting.close_months(sales, f"{scratch}/once")
    assert sorted(map(tuple, steps.collect())) == sorted(map(tuple, once.collect()))
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/steps/unposted").collect()) == sorted(
        r.id for r in spark.read.parquet(f"{scratch}/once/unposted").collect())
    kept = {m for m, files in before.items() if files == set(os.listdir(f"{scratch}/steps/postings/{m}"))}
    assert kept == {m for m in before if m < "year_month=2025-03"}


def test_request_bursts(spark, tables):
    times = defaultdict(list)
    for seq, key, pool, when in table(spark, tables, "res_requests", "seq", "key", "pool_id", "ts"):
        if when and re.fullmatch(r"[0-9]{11}", key or ""):
            times[key].append((when, pool))
    expected = set()
    for key, found in times.items():
        found.sort()
        burst = []
        for when, pool in [*found, (dt.datetime.max, 0)]:
            if burst and when - burst[-1][0] >= dt.timedelta(hours=1):
                if len(burst) > 1:
                    expected.add((key, burst[0][0], burst[-1][0], len(burst), len({p for _, p in burst})))
                burst = []
            burst.append((when, pool))
    got = [tuple(r) for r in reservations.request_bursts(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_requests_an_hour_apart_are_in_different_bursts(spark):
    start = dt.datetime(2026, 2, 1, 12)
    rows = [(i, 1, "reserve", "12345678901", None, start + dt.timedelta(minutes=m)) for i, m in enumerate([0, 59, 118, 178, 237])]
    found = RS.request_bursts(spark.createDataFrame(rows, RES_REQUESTS)).orderBy("burst_start").collect()
    assert [(r.burst_start, r.requests) for r in found] == [(rows[0][5], 3), (rows[3][5], 2)]

"""Refunds, reverted packs and shareable tables against plain Python."""

from __future__ import annotations

import hashlib
import hmac
import os
import re
from collections import defaultdict

import pytest

from ledgerflow.plans import comparison, reporting, reservations


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def read(spark, tables, name):
    return [tuple(r) for r in spark.read.parquet(os.path.join(tables, f"{name}.parquet")).distinct().collect()]


def test_refunds_pay_back_the_latest_sale(spark, tables):
    held, expected = defaultdict(list), set()
    rows = [r for r in read(spark, tables, "sale_facts") if None not in r[1:4]]
    for number, _, employee, amount, _ in sorted(rows, key=lambda r: (r[1], r[0])):
        if amount < 0:
            open_sales = held[employee, -amount]
            expected.add((number, employee, amount, open_sales.pop() if open_sales else None))
        elif amount > 0:
            held[employee, amount].append(number)
    found = [tuple(r) for r in reporting.match_refunds(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_refunds_in_odd_orders(spark, scratch):
    amounts = [-5, 5, 5, -5, 5, -5, -5, -5, 5, -5, 5]
    spark.createDataFrame([(i, 7, a) for i, a in enumerate(amounts)], "id long, employee_id long, amount long").selectExpr(
        "id", "timestamp_ntz'2024-01-01' as dt", "employee_id", "cast(amount as decimal(18,2)) as amount", "timestamp_ntz'2024-01-02' as loaded_at").write.parquet(
        f"{scratch}/sale_facts.parquet")
    assert {r.refund_id: r.sale_id for r in reporting.match_refunds(spark, scratch).collect()} == {0: None, 3: 2, 5: 4, 6: 1, 7: None, 9: 8}


def test_reverted_pack(spark, tables, scratch):
    packs = defaultdict(dict)
    for pack, fact, *cells in read(spark, tables, "fact_history"):
        packs[pack][fact] = [cells[0] or None, *cells[1:]]
    before, faulty, newest = packs[4], packs[5], packs[8]
    expected, removed = set(), set()
    for fact in {*before, *newest}:
        b, f, n = before.get(fact), faulty.get(fact), newest.get(fact)
        if n is None:
            if f is None:
                expected.add((fact, *b, True))
        elif b is None and f == n:
            removed.add(fact)
        else:
            undone = [b is not None and f is not None and x != y and y == z for x, y, z in zip(b or n, f or n, n)]
            expected.add((fact, *[x if u else z for x, z, u in zip(b or n, n, undone)], any(undone)))
    found = [tuple(r) for r in comparison.revert_pack_job(spark, tables, output_dir=scratch).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {r.id_fact for r in spark.read.parquet(f"{scratch}/removed").collect()} == removed


def test_shared_tables_hide_persons(spark, tables, scratch):
    def named(key):  # the secret is made up for the test
        return hmac.new(b"made up", key.encode(), hashlib.sha256).hexdigest() if re.fullmatch(r"[0-9]{11}", key or "") else None

    requests = read(spark, tables, "res_requests")
    issued = {(pool, hashlib.md5(f"{pool}:{seq}".encode()).hexdigest().upper()): seq for seq, pool, op, *_ in requests if op == "reserve"}
    expected = {(seq, pool, op, named(key), issued.get((pool, idr)) if op == "cancel" else None, ts)
                for seq, pool, op, key, idr, ts in requests}
    found = [tuple(r) for r in reservations.share_requests_job(spark, tables, scratch, "made up").collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    held = spark.read.parquet(f"{scratch}/reservations")
    assert held.columns == ["pool_id", "person", "created_at"]
    assert {tuple(r) for r in held.collect()} == {(pool, named(key), at) for pool, key, _, at in read(spark, tables, "res_active")}

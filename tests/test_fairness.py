"""Requests decided by the time they were made, against a plain replay in that order."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import streams
from ledgerflow.streaming import fairness
from helpers import StateInMemory, let_go, reservation_model


def issued(pool, seq):
    return hashlib.md5(f"{pool}:{seq}".encode()).hexdigest().upper()


def expected(spark, base):
    tables = {t: spark.read.parquet(f"{base}/{t}.parquet") for t in ("res_requests", "res_pools", "res_active")}
    requests = {r.seq: r for r in tables["res_requests"].collect()}
    latest, due = {}, {}
    for seq in sorted(requests):
        r = requests[seq]
        times = [t for t in (r.ts, latest.get(r.pool_id) and latest[r.pool_id] - dt.timedelta(days=1)) if t]
        due[seq] = max(times, default=None)
        if r.ts:
            latest[r.pool_id] = max(r.ts, latest.get(r.pool_id) or r.ts)
    order = sorted(requests, key=lambda s: (due[s] is not None, due[s] or dt.datetime.min, s))
    place = {seq: n for n, seq in enumerate(order)}
    # the model decides by number and derives ids from it, so ids are taken over by their new numbers
    ids = {issued(r.pool_id, s): issued(r.pool_id, place[s]) for s, r in requests.items()}
    renamed = [(place[s], r.pool_id, r.op, r.key, ids.get(r.idr, r.idr)) for s, r in requests.items()]
    out, _, _ = reservation_model(renamed, [tuple(r) for r in tables["res_pools"].collect()],
                                  [(r.pool_id, r.key, r.idr) for r in tables["res_active"].collect()])
    return {(s, r.pool_id, due[s], out[place[s]][0]) for s, r in requests.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_stream_equals_a_plain_replay(spark, data_root, name):
    base = os.path.join(data_root, name)
    found = [tuple(r) for r in streams.fair_request_stream(spark, base).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(spark, base)


def test_requests_wait_across_micro_batches_and_restarts(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    requests, pools, active = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("res_requests", "res_pools", "res_active"))
    top = requests.agg(F.max("seq")).first()[0]
    for part in range(4):
        requests.where(F.floor(F.col("seq") * 4 / (top + 1)) == part).coalesce(1).write.parquet(f"{scratch}/src/{part}")
        if part in (1, 3):
            fairness.run_fair_stream(spark, f"{scratch}/src/*", pools, active, f"{scratch}/out", f"{scratch}/cp", 1, last=part == 3)
            found = [tuple(r) for r in fairness.fair_decisions(spark, f"{scratch}/out").collect()]
            if part == 1:
                assert 0 < len(found) < requests.where(F.col("seq") < (top + 1) / 2).select("seq").distinct().count()
    assert len(found) == len(set(found)) and set(found) == expected(spark, base)


def test_decisions_of_a_busy_pool_are_passed_on_in_slices():
    processor, n = fairness.FairProcessor(delay=10), 50_000
    processor.init(StateInMemory())
    processor.pool.update((n, 0, 0, None, None))
    requests = pd.DataFrame({"seq": range(n), "pool_id": 5, "op": "reserve", "key": range(n), "idr": None, "made": range(n), "refused": -1})
    parts = list(processor.handleInputRows((5,), iter([requests]), None))
    assert max(map(len, parts)) <= 20_000
    assert pd.concat(parts)["seq"].tolist() == list(range(n - 10)) and len(processor.waiting.get()) == 10


def test_requests_are_not_kept_as_frames():
    processor = fairness.FairProcessor(delay=0)
    processor.init(StateInMemory())
    processor.pool.update((900, 0, 0, None, None))
    frames = (pd.DataFrame({"seq": range(at, at + 100), "pool_id": 5, "op": "reserve", "key": range(at, at + 100), "idr": None,
                            "made": range(at, at + 100), "refused": -1}) for at in range(900, -1, -100))
    found = pd.concat(processor.handleInputRows((5,), let_go(frames), None))
    assert found["seq"].tolist() == list(range(1000)) and found["status"].tolist() == [0] * 900 + [1] * 100

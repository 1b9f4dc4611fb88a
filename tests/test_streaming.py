"""Streaming jobs equal their batch counterparts however the input is cut, across restarts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import compare
from ledgerflow.operators import reservations as RS
from ledgerflow.sources.schemas import FACT_HISTORY
from ledgerflow.streaming import packs as SP
from ledgerflow.streaming import reservations as SR
from ledgerflow.streaming import sales as SS
from ledgerflow.streaming.batches import file_glob
from helpers import StateInMemory, let_go


def cut(df, order_col, parts, folder, first=None):
    """Write ``df`` as ``parts`` files in ``order_col`` order; only the first ``first`` now."""
    top = df.agg(F.max(order_col)).first()[0]
    tagged = df.withColumn("_part", F.floor(F.col(order_col) * parts / F.lit(top + 1)))
    written = []
    for p in range(parts):
        if first is not None and p >= first:
            break
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")
        written.append(p)
    return tagged


def test_request_stream_equals_batch_across_restart(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    requests = spark.read.parquet(f"{base}/res_requests.parquet")
    pools = spark.read.parquet(f"{base}/res_pools.parquet")
    active = spark.read.parquet(f"{base}/res_active.parquet")
    expected = {r.seq: (r.status, r.idr) for r in RS.replay_requests(requests, pools, active).collect()}
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    tagged = cut(requests, "seq", 4, src, first=2)
    SR.run_request_stream(spark, f"{src}/*", pools, active, out, cp, max_files_per_trigger=1)
    for p in (2, 3):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{src}/part{p:03d}")
    SR.run_request_stream(spark, f"{src}/*", pools, active, out, cp, max_files_per_trigger=1)
    decisions = SR.stream_decisions(spark, out)
    assert decisions.select("batch").distinct().count() == 4
    got = {r.seq: (r.status, r.idr) for r in decisions.collect()}
    assert got == expected and decisions.count() == len(expected)
    counters = {r.pool_id: r.current_reservations for r in SR.stream_counters(spark, out, pools).collect()}
    batch = {r.pool_id: r.current_reservations for r in RS.pool_occupancy(RS.replay_requests(requests, pools, active), pools).collect()}
    assert counters == batch
    held = {tuple(r) for r in SR.stream_active_reservations(spark, out, active).collect()}
    assert held == {tuple(r) for r in RS.active_reservations(RS.replay_requests(requests, pools, active), active).collect()}
    attempts = spark.read.parquet(f"{out}/attempts")
    assert attempts.count() == len(expected)


def test_held_reservations_may_span_arrow_batches(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    requests, pools, active = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("res_requests", "res_pools", "res_active"))
    largest = active.groupBy("pool_id").count().agg(F.max("count")).first()[0]
    expected = {r.seq: (r.status, r.idr) for r in RS.replay_requests(requests, pools, active).collect()}
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, max(1, largest // 4))
    try:
        SR.run_request_stream(spark, file_glob(f"{base}/res_requests.parquet"), pools, active, f"{scratch}/out", f"{scratch}/cp")
        found = {r.seq: (r.status, r.idr) for r in SR.stream_decisions(spark, f"{scratch}/out").collect()}
    finally:
        spark.conf.set(name, before)
    assert found == expected


def test_late_and_repeated_arrivals(spark, scratch):
    schema = "seq long, pool_id long, op string, key string, idr string, ts timestamp_ntz"
    pools = spark.createDataFrame([(1, 5, 0)], "pool_id long, max_reservations long, current_reservations long")
    first = [(10, 1, "reserve", "11111111111", None, None), (20, 1, "reserve", "22222222222", None, None)]
    # made-up requests: seq 5 arrives after seq 20, and seq 10 is delivered again
    second = [(5, 1, "reserve", "11111111111", None, None), (10, 1, "reserve", "11111111111", None, None)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{scratch}/src/a")
    SR.run_request_stream(spark, f"{scratch}/src/*", pools, None, f"{scratch}/out", f"{scratch}/cp")
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{scratch}/src/b")
    SR.run_request_stream(spark, f"{scratch}/src/*", pools, None, f"{scratch}/out", f"{scratch}/cp")
    got = {r.seq: (r.status, r.arrived_late) for r in SR.stream_decisions(spark, f"{scratch}/out").collect()}
    assert got == {10: (0, False), 20: (0, False), 5: (3, True)}


def test_sales_stream_updates_old_months(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    facts = spark.read.parquet(f"{base}/sale_facts.parquet")
    tagged = cut(facts, "id", 3, f"{scratch}/src", first=1)
    SS.run_sales_stream(spark, f"{scratch}/src/*", f"{scratch}/out", f"{scratch}/cp")
    for p in (1, 2):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{scratch}/src/part{p:03d}")
    SS.run_sales_stream(spark, f"{scratch}/src/*", f"{scratch}/out", f"{scratch}/cp", max_files_per_trigger=1)
    got = {(r.employee_id, r.year_month): (r.txn_count, r.total_amount) for r in SS.current_totals(spark, f"{scratch}/out").collect()}
    clean = facts.where("dt IS NOT NULL AND employee_id IS NOT NULL").dropDuplicates(["id"])
    expected = {(r.employee_id, r.ym): (r.n, r.s) for r in clean.groupBy(
        "employee_id", F.date_format("dt", "yyyy-MM").alias("ym")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("s")).collect()}
    assert got == expected


def test_pack_stream_equals_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    history = spark.read.schema(FACT_HISTORY).parquet(f"{base}/fact_history.parquet")
    expected = {tuple(r) for r in compare.consecutive_statuses(history).collect()}
    for p in range(1, 9):
        history.where(F.col("id_pack") == p).coalesce(1).write.parquet(f"{scratch}/src/pack{p}")
        if p in (1, 4, 8):
            SP.run_pack_stream(spark, f"{scratch}/src/*", FACT_HISTORY, f"{scratch}/out", f"{scratch}/cp",
                               max_files_per_trigger=1)
    assert {tuple(r) for r in SP.pack_changes(spark, f"{scratch}/out").collect()} == expected
    cells = {tuple(r) for r in compare.consecutive_cells(history).collect()}
    assert {tuple(r) for r in SP.pack_cell_changes(spark, f"{scratch}/out").collect()} == cells
    whole = f"{scratch}/whole"
    SP.run_pack_stream(spark, file_glob(f"{base}/fact_history.parquet"), FACT_HISTORY, whole, f"{whole}/cp")
    assert {tuple(r) for r in SP.pack_changes(spark, whole).collect()} == expected


def test_packs_may_arrive_in_pieces_and_out_of_order(spark, data_root, scratch):
    history = spark.read.schema(FACT_HISTORY).parquet(os.path.join(data_root, "sf0.001", "fact_history.parquet")).where("id_pack <= 4")
    half = F.pmod(F.xxhash64("id_fact"), F.lit(2))
    # made-up order of arrival: pack 2 is complete only after pack 4 came, and pack 3 comes last
    for n, (pack, part) in enumerate([(1, 0), (1, 1), (2, 0), (4, 0), (4, 1), (2, 1), (3, 0), (3, 1)]):
        history.where((F.col("id_pack") == pack) & (half == part)).coalesce(1).write.parquet(f"{scratch}/src/{n}")
        if n in (2, 7):
            SP.run_pack_stream(spark, f"{scratch}/src/*", FACT_HISTORY, f"{scratch}/out", f"{scratch}/cp", max_files_per_trigger=1)
    for found, expected in ((SP.pack_changes(spark, f"{scratch}/out"), compare.consecutive_statuses(history)),
                            (SP.pack_cell_changes(spark, f"{scratch}/out"), compare.consecutive_cells(history))):
        names = expected.columns
        assert sorted(map(str, found.select(names).collect())) == sorted(map(str, expected.collect()))


def many_requests(first, n):
    """Requests of one pool as its processor gets them: two reserves of each person, in no order."""
    seqs = [first + i * 7919 % n for i in range(n)]
    frame = pd.DataFrame({"seq": seqs, "pool_id": 5, "op": "reserve", "key": [s // 2 for s in seqs], "idr": None, "ts": SR.NO_TIME,
                          "_max": n, "_current": 0})
    return iter([frame.iloc[at:at + 10_000] for at in range(0, n, 10_000)])


def decide_many(processor, first, n):
    return list(processor.handleInputRows((5,), many_requests(first, n), None))


@pytest.fixture()
def processor():
    processor = SR.PoolProcessor()
    processor.init(StateInMemory())
    return processor


def test_decisions_of_a_busy_pool_are_passed_on_in_slices(processor):
    parts = decide_many(processor, 0, 50_000)
    assert max(map(len, parts)) <= 20_000
    found = pd.concat(parts)
    assert found["seq"].tolist() == list(range(50_000)) and found["status"].tolist() == [0, 3] * 25_000
    assert len(processor.reservations.entries.states) == 25_000


def test_requests_are_not_kept_as_frames(processor):
    frames = (pd.DataFrame({"seq": range(at, at + 100), "pool_id": 5, "op": "reserve", "key": range(at, at + 100), "idr": None,
                            "ts": SR.NO_TIME, "_max": 900, "_current": 0}) for at in range(900, -1, -100))
    found = pd.concat(processor.handleInputRows((5,), let_go(frames), None))
    assert found["seq"].tolist() == list(range(1000)) and found["status"].tolist() == [0] * 900 + [1] * 100


def test_counters_go_on_from_slice_to_slice_and_batch_to_batch(processor):
    found = pd.concat(decide_many(processor, 0, 30_000) + decide_many(processor, 30_000, 30_000))
    # half of the requests get a place, up to the limit of 30,000
    assert found["counter"].tolist() == [1 + i // 2 for i in range(60_000)]
    assert max(map(len, decide_many(processor, 60_000, 30_000))) <= 20_000


def test_late_arrivals_are_flagged_in_every_slice(processor):
    decide_many(processor, 50_000, 100)
    parts = decide_many(processor, 0, 50_000)
    assert len(parts) > 1 and all(part["arrived_late"].all() for part in parts)
    assert pd.concat(parts)["decision_no"].tolist() == list(range(101, 50_101))


def test_only_reservations_of_persons_who_ask_are_loaded(processor):
    decide_many(processor, 0, 60)
    held = processor.reservations.entries.states
    held[("no number",)] = ("some id",)
    assert processor.reservations.of(np.array([5, 3, 99]), len(held)) == {
        "00000000003": held[("00000000003",)][0], "00000000005": held[("00000000005",)][0]}


def test_backlog_of_requests_is_taken_in_pieces(spark, data_root, scratch, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    requests, pools = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("res_requests", "res_pools"))
    cut(requests, "seq", 2, f"{scratch}/src")
    monkeypatch.setattr(SR, "REQUEST_BYTES", 1)
    SR.run_request_stream(spark, f"{scratch}/src/*", pools, None, f"{scratch}/out", f"{scratch}/cp")
    assert SR.stream_decisions(spark, f"{scratch}/out").select("batch").distinct().count() == 2

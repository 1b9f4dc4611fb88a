"""Reservations: a fixed call sequence, each decision rule, and agreement with a
request-by-request model on random and on real tables."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same, duck, reservation_model
from ledgerflow.functions.counters import final_value, floored_totals
from ledgerflow.functions.keys import reservation_id_text
from ledgerflow.operators import reservations as RS
from ledgerflow.plans import reservations as P
from ledgerflow.sources.schemas import RES_ACTIVE, RES_POOLS, RES_REQUESTS

T0 = dt.datetime(2026, 2, 1)


def requests(spark, rows):
    """Rows (seq, pool_id, op, key, idr) with a timestamp per seq."""
    return spark.createDataFrame([(s, p, o, k, i, T0 + dt.timedelta(minutes=s)) for s, p, o, k, i in rows],
                                 RES_REQUESTS)


def pools(spark, rows):
    return spark.createDataFrame(rows, RES_POOLS)


def active(spark, rows):
    return spark.createDataFrame([(p, k, i, T0) for p, k, i in rows], RES_ACTIVE)


def decided(df):
    return {r.seq: (r.status, r.idr) for r in df.collect()}


# A fixed call sequence against one pool of five places.
SCENARIO = ([(1, 1, "reserve", "11111111111", None), (2, 1, "reserve", "11111111111", None),
             (3, 1, "reserve", "123", None)]
            + [(3 + i, 1, "reserve", f"{i:011d}", None) for i in range(1, 11)]
            + [(14, 1, "cancel", "11111111111", reservation_id_text(1, 1)),
               (15, 1, "cancel", "11111111111", reservation_id_text(1, 1))])


def test_scenario_in_one_replay(spark):
    req, pool = requests(spark, SCENARIO), pools(spark, [(1, 5, 0)])
    out = decided(RS.replay_requests(req, pool))
    assert [out[s][0] for s in range(1, 16)] == [0, 3, 2, 0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 0, 4]
    assert out[1][1] == reservation_id_text(1, 1) and out[14][1] == reservation_id_text(1, 1)
    outcomes = RS.replay_requests(req, pool)
    held = sorted(r.key for r in RS.active_reservations(outcomes).collect())
    assert held == [f"{i:011d}" for i in range(1, 5)]
    assert [tuple(r) for r in RS.pool_occupancy(outcomes, pool).collect()] == [(1, 5, 4)]
    log = RS.attempt_log(outcomes).orderBy("attempt_id").collect()
    assert len(log) == 15
    assert [r.error_msg for r in log[:3]] == [None, "PESEL already has reservation", "Invalid PESEL format"]
    assert log[7].error_msg == "Global reservation limit reached"
    assert [r.error_msg for r in log[13:]] == ["Reservation cancelled", "No matching reservation to cancel"]


def test_scenario_as_reserve_then_cancel_batches(spark):
    pool = pools(spark, [(1, 5, 0)])
    reserves = decided(RS.reserve_batch(requests(spark, SCENARIO[:13]), pool))
    assert [reserves[s][0] for s in range(1, 14)] == [0, 3, 2, 0, 0, 0, 0, 1, 1, 1, 1, 1, 1]
    granted = active(spark, [(1, "11111111111", reservation_id_text(1, 1))])
    cancels = decided(RS.cancel_batch(requests(spark, SCENARIO[13:]), pool, granted))
    assert cancels == {14: (0, reservation_id_text(1, 1)), 15: (4, reservation_id_text(1, 1))}


def test_full_pool_checked_before_holder(spark):
    req = requests(spark, [(1, 1, "reserve", "11111111111", None), (2, 1, "reserve", "11111111111", None)])
    assert decided(RS.replay_requests(req, pools(spark, [(1, 1, 0)])))[2][0] == 1
    assert decided(RS.reserve_batch(req, pools(spark, [(1, 1, 0)])))[2][0] == 1


@pytest.mark.parametrize("key", [None, "", "1234567890", "123456789012", "12345678901\n", " 12345678901",
                                 "1234567890O", "１２３４５６７８９０１", "12345-678901", "x" * 300])
def test_invalid_keys_get_two_and_are_logged(spark, key):
    req = requests(spark, [(1, 1, "reserve", key, None), (2, 1, "cancel", key, "AB")])
    outcomes = RS.replay_requests(req, pools(spark, [(1, 5, 0)]))
    assert {s: v[0] for s, v in decided(outcomes).items()} == {1: 2, 2: 2}
    assert RS.attempt_log(outcomes).where(F.col("error_msg").startswith("Invalid PESEL")).count() == 2
    valid = RS.validate_keys(req).collect()
    assert all(r.valid is False for r in valid)


def test_counter_floor_with_drift(spark):
    held = active(spark, [(1, "11111111111", "A" * 32)])
    req = requests(spark, [(1, 1, "cancel", "11111111111", "A" * 32)])
    outcomes = RS.replay_requests(req, pools(spark, [(1, 5, 0)]), held)
    assert decided(outcomes)[1][0] == 0
    assert [tuple(r) for r in RS.pool_occupancy(outcomes, pools(spark, [(1, 5, 0)])).collect()] == [(1, 5, 0)]


def test_reserve_cancel_reserve_and_stale_id(spark):
    rid1 = reservation_id_text(1, 1)
    req = requests(spark, [(1, 1, "reserve", "11111111111", None), (2, 1, "cancel", "11111111111", rid1),
                           (3, 1, "reserve", "11111111111", None), (4, 1, "cancel", "11111111111", rid1)])
    out = decided(RS.replay_requests(req, pools(spark, [(1, 5, 0)])))
    assert [out[s][0] for s in (1, 2, 3, 4)] == [0, 0, 0, 4]
    assert out[3][1] == reservation_id_text(1, 3) != rid1


def test_unknown_pool_messages(spark):
    req = requests(spark, [(1, 7, "reserve", "11111111111", None), (2, 7, "cancel", "11111111111", "X")])
    log = {r.attempt_id: (r.status, r.error_msg) for r in RS.attempt_log(RS.replay_requests(req, pools(spark, [(1, 5, 0)]))).collect()}
    assert log == {1: (9, "Config row not found (reserve)"), 2: (9, "Config row not found (cancel)")}


def test_repeated_delivery_decided_once(spark):
    rows = [(1, 1, "reserve", "11111111111", None), (2, 1, "reserve", "22222222222", None)]
    req = requests(spark, rows + rows[:1])
    assert RS.replay_requests(req, pools(spark, [(1, 5, 0)])).count() == 2


@pytest.mark.parametrize("limit", [0, 3, 4, 23, 39, 40, 41])
def test_last_place_is_found_in_blocks(spark, limit):
    rows = [(s, 1, "reserve", f"{s % 37:011d}", None) for s in range(1, 300)]
    req, pool = requests(spark, rows), [(1, limit, 3)]
    expected = reservation_model(rows, pool, [])[0]
    for block in (1, 7, 1 << 20):
        assert decided(RS.reserve_batch(req, pools(spark, pool), block=block)) == expected


def test_replay_takes_every_timestamp(spark):
    last = dt.datetime(9999, 12, 31, 23, 59, 59)
    req = spark.createDataFrame([(1, 1, "reserve", "11111111111", None, last)], RES_REQUESTS)
    assert RS.replay_requests(req, pools(spark, [(1, 5, 0)])).first().ts == last


KEYS = ["11111111111", "22222222222", "33333333333", "44444444444", "1234"]
request_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["reserve", "cancel"]), st.sampled_from(KEYS),
                                  st.integers(0, 40)), max_size=40)


@settings(max_examples=25, deadline=None)
@given(request_rows, st.integers(0, 3), st.integers(0, 3))
def test_random_requests_match_model(spark, rows, limit, counter):
    built = []
    for seq, (pool, op, key, ref) in enumerate(rows, start=1):
        idr = reservation_id_text(pool, ref) if op == "cancel" and ref else None
        built.append((seq, pool, op, key, idr))
    cfg = [(1, limit, counter), (2, 2, 0)]
    held = [(1, "44444444444", "F" * 32)]
    req, pool, act = requests(spark, built), pools(spark, cfg), active(spark, held)
    expected, counters, pairs = reservation_model(built, cfg, held)
    outcomes = RS.replay_requests(req, pool, act)
    assert decided(outcomes) == expected
    assert {r.pool_id: r.current_reservations for r in RS.pool_occupancy(outcomes, pool).collect()} == counters
    assert {(r.pool_id, r.key, r.idr) for r in RS.active_reservations(outcomes, act).collect()} == pairs
    assert decided(RS.reserve_batch(req, pool, act)) == reservation_model(built, cfg, held, ("reserve",))[0]
    assert decided(RS.cancel_batch(req, pool, act)) == reservation_model(built, cfg, held, ("cancel",))[0]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.sampled_from([1, -1]), max_size=60), st.integers(0, 5), st.sampled_from([1, 4, 1 << 20]))
def test_floored_counter_blocks(spark, deltas, initial, block):
    events = spark.createDataFrame([(1, i, d) for i, d in enumerate(deltas)], "g long, seq long, d int")
    x = initial
    for d in deltas:
        x = max(x + d, 0)
    got = floored_totals(events, "g", "seq", "d", block=block).select(
        final_value(F.lit(initial), F.col("total"), F.col("lowest")).alias("v")).collect()
    assert (got[0].v if got else initial) == x


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_model(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    req = pd.read_parquet(os.path.join(base, "res_requests.parquet"))
    cfg = [tuple(r) for r in pd.read_parquet(os.path.join(base, "res_pools.parquet"))[
        ["pool_id", "max_reservations", "current_reservations"]].itertuples(index=False)]
    held = [tuple(r) for r in pd.read_parquet(os.path.join(base, "res_active.parquet"))[
        ["pool_id", "key", "idr"]].itertuples(index=False)]
    rows = [(r.seq, r.pool_id, r.op, r.key, r.idr) for r in req.itertuples()]
    expected, counters, pairs = reservation_model(rows, cfg, held)
    assert decided(P.replay_requests(spark, base)) == expected
    assert {r.pool_id: r.current_reservations for r in P.pool_occupancy(spark, base).collect()} == counters
    assert {(r.pool_id, r.key, r.idr) for r in P.active_reservations(spark, base).collect()} == pairs
    assert decided(P.reserve_batch(spark, base)) == reservation_model(rows, cfg, held, ("reserve",))[0]


RESERVATION_SQL = {
    "replay_requests": P.REPLAYED_OUTCOMES_SQL, "cancel_batch": P.CANCEL_ONLY_OUTCOMES_SQL,
    "attempt_log": P.ATTEMPT_LOG_SQL, "latest_attempts": P.LATEST_ATTEMPTS_SQL,
    "active_reservations": P.HELD_AFTER_SQL, "outcome_status_summary": P.STATUS_COUNTS_SQL,
    "pool_sellout_times": P.SELLOUT_SQL, "validate_keys": P.KEY_FORMAT_SQL,
    "lookup_reservations": P.NAMED_RESERVATIONS_SQL, "pool_counter_drift": P.COUNTER_DRIFT_SQL,
    "conform_requests": P.CONFORMED_REQUESTS_SQL, "load_request_inputs": P.TRIAGED_REQUESTS_SQL,
    "reservation_batch_run": P.REPLAYED_OUTCOMES_SQL,
}


@pytest.mark.parametrize("name", sorted(RESERVATION_SQL))
def test_jobs_agree_with_duckdb(spark, sf_dir, name):
    assert_same(getattr(P, name)(spark, sf_dir), duck(sf_dir), RESERVATION_SQL[name])


def test_distinct_requesters_within_five_percent(spark, sf_dir):
    req = spark.read.parquet(os.path.join(sf_dir, "res_requests.parquet"))
    valid = req.where((F.col("op") == "reserve") & F.col("key").rlike(r"^[0-9]{11}\z"))
    exact = {r.pool_id: r.n for r in valid.groupBy("pool_id").agg(F.count_distinct("key").alias("n")).collect()}
    approx = {r.pool_id: r.distinct_keys for r in P.approx_distinct_requesters(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_batch_run_stores_every_output(spark, sf_dir, scratch):
    outcomes = P.reservation_batch_run(spark, sf_dir, output_dir=scratch)
    n = outcomes.count()
    assert spark.read.parquet(f"{scratch}/attempts").count() == n
    assert spark.read.parquet(f"{scratch}/pools").count() == spark.read.parquet(os.path.join(sf_dir, "res_pools.parquet")).count()
    held = spark.read.parquet(f"{scratch}/active")
    assert held.count() == held.select("idr").distinct().count() == held.select("pool_id", "key").distinct().count()


def test_key_profile_against_brute_force(spark, sf_dir):
    outcomes = P.replay_requests(spark, sf_dir).toPandas()
    got = {r.key: tuple(r)[1:] for r in P.reservation_key_profile(spark, sf_dir).collect()}
    expected = {}
    for key, g in outcomes.groupby(outcomes["key"].fillna("<no key>"), dropna=False):
        k = None if key == "<no key>" else key
        expected[k] = (g.pool_id.nunique(), len(g), int(((g.op == "reserve") & (g.status == 0)).sum()),
                       int(((g.op == "cancel") & (g.status == 0)).sum()), int((g.status == 1).sum()),
                       int((g.status == 3).sum()), int((g.status == 4).sum()), int((g.status == 2).sum()),
                       int((g.status == 9).sum()))
    assert got == expected


def test_id_salt_changes_issued_ids_only(spark):
    req, pool = requests(spark, SCENARIO[:4]), pools(spark, [(1, 5, 0)])
    plain, salted = decided(RS.replay_requests(req, pool)), decided(RS.replay_requests(req, pool, id_salt="s3cret"))
    assert {s: v[0] for s, v in plain.items()} == {s: v[0] for s, v in salted.items()}
    assert salted[1][1] == reservation_id_text(1, 1, "s3cret") != plain[1][1]
    assert decided(RS.reserve_batch(req, pool, id_salt="s3cret"))[1][1] == salted[1][1]


def test_pools_that_cannot_fill_are_split_by_key(spark, sf_dir):
    requests, pools, active = (spark.read.parquet(os.path.join(sf_dir, f"{n}.parquet"))
                               for n in ("res_requests", "res_pools", "res_active"))
    one = decided(RS.replay_requests(requests, pools, active, key_buckets=1))
    many = decided(RS.replay_requests(requests, pools, active, key_buckets=13))
    assert one == many
    from helpers import plan_text
    assert "hashpartitioning(pool_id" in plan_text(RS.replay_requests(requests, pools, active)) and \
        "_bucket" in plan_text(RS.replay_requests(requests, pools, active))


def test_rush_replay_matches_model(spark, sf_dir):
    requests = {r.seq: r for r in spark.read.parquet(f"{sf_dir}/rush_requests.parquet").collect()}
    pools = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/rush_pools.parquet").select(
        "pool_id", "max_reservations", "current_reservations").collect()]
    expected = reservation_model([(r.seq, r.pool_id, r.op, r.key, r.idr) for r in requests.values()], pools, [])[0]
    assert {r.seq: (r.status, r.idr) for r in P.hot_pool_replay(spark, sf_dir).collect()} == expected

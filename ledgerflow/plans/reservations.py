"""Reservation jobs over ``res_requests``, ``res_pools`` and ``res_active`` of a folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import privacy
from ledgerflow.operators import reservations as RS
from ledgerflow.operators.upkeep import conform, write_results
from ledgerflow.session import checkpoint_root, fresh_path
from ledgerflow.sources.schemas import RES_REQUESTS
from ledgerflow.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "res_requests"), read_table(spark, base_dir, "res_pools"),
            read_table(spark, base_dir, "res_active"))


def replay_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interleaved reserves and cancels of every pool, in arrival order."""
    return RS.replay_requests(*_inputs(spark, base_dir))


def reserve_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the reserve requests, decided as one batch."""
    return RS.reserve_batch(*_inputs(spark, base_dir))


def cancel_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the cancel requests, against the reservations held before them."""
    return RS.cancel_batch(*_inputs(spark, base_dir))


def validate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each request's person key is exactly eleven ASCII digits."""
    return RS.validate_keys(read_table(spark, base_dir, "res_requests"))


def attempt_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit row per request."""
    return RS.attempt_log(RS.replay_requests(*_inputs(spark, base_dir)))


def active_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations held after all requests are decided."""
    requests, pools, active = _inputs(spark, base_dir)
    return RS.active_reservations(RS.replay_requests(requests, pools, active), active)


def pool_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pool's counter after all requests are decided."""
    requests, pools, active = _inputs(spark, base_dir)
    return RS.pool_occupancy(RS.replay_requests(requests, pools, active), pools)


def lookup_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held reservations named exactly by some cancel request."""
    requests, _, active = _inputs(spark, base_dir)
    return RS.lookup_reservations(active, requests.where(F.col("op") == RS.CANCEL))


def latest_attempts(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """The newest ``n`` audit rows, oldest first.

    Pools don't influence one another, so only those of the newest ``n`` requests are replayed.
    """
    requests, pools, active = _inputs(spark, base_dir)
    newest = requests.select("seq", "pool_id").distinct().orderBy(F.col("seq").desc()).limit(n)
    concerned = F.broadcast(newest.select("pool_id").distinct())
    requests, active = (df.join(concerned, "pool_id", "left_semi") for df in (requests, active))
    return RS.latest_attempts(RS.attempt_log(RS.replay_requests(requests, pools, active)), n)


def hot_pool_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide the requests of a rush, in which one pool gets a third of all and keeps reusing freed places."""
    return RS.replay_requests(read_table(spark, base_dir, "rush_requests"), read_table(spark, base_dir, "rush_pools"))


def pool_sellout_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each pool first turned a reserve away as full, and how many places it granted."""
    requests, pools, active = _inputs(spark, base_dir)
    return RS.sellout_times(RS.replay_requests(requests, pools, active), pools)


def pool_capacity_needed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many places each pool would have needed to serve everyone who asked, and when demand peaked."""
    return RS.capacity_needed(*_inputs(spark, base_dir))


def waiting_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons turned away by full pools who still have no place, in the order to offer them one."""
    checkpoint_root(spark)
    requests, pools, active = _inputs(spark, base_dir)
    return RS.waiting_list(RS.replay_requests(requests, pools, active).checkpoint(), active)


def outcome_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decided requests per pool, operation and status."""
    return RS.outcome_summary(RS.replay_requests(*_inputs(spark, base_dir)))


def reservation_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person key: pools asked, requests, grants, releases and refusals by reason."""
    return RS.key_profile(RS.replay_requests(*_inputs(spark, base_dir)))


def pool_counter_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pools whose stored counter disagrees with their held reservations."""
    _, pools, active = _inputs(spark, base_dir)
    return RS.counter_drift(pools, active)


def approx_distinct_requesters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct valid keys asking to reserve, per pool."""
    return RS.distinct_requesters(read_table(spark, base_dir, "res_requests"))


def share_requests_job(spark: SparkSession, base_dir: str, output_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Store requests and held reservations for analysts, with pseudonyms in place of persons.

    ``secret`` comes from the caller or the environment variable ``PSEUDONYM_SECRET``. Without either a
    random one is used, and the pseudonyms match those of no other run.
    """
    output_dir = output_dir or fresh_path(spark, "shared_requests")
    known = secret or os.environ.get("PSEUDONYM_SECRET")
    key = known.encode() if known else secrets.token_bytes(32)
    requests, _, active = _inputs(spark, base_dir)
    write_results(privacy.shareable_reservations(active, key), f"{output_dir}/reservations")
    return spark.read.parquet(write_results(privacy.shareable_requests(requests, key), f"{output_dir}/requests"))


def request_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of requests under one person key in quick succession."""
    return RS.request_bursts(read_table(spark, base_dir, "res_requests"))


def conform_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests in the declared schema, once per ``seq``, with empty key and id as NULL."""
    return conform(read_table(spark, base_dir, "res_requests"), RES_REQUESTS,
                   empty_as_null=("key", "idr")).distinct()


def load_request_inputs(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the requests: accepted ones to one table, the rest with a reason to quarantine.

    The triaged requests are checkpointed once and split into the two tables, so each
    request lands in exactly one of them; the result is both tables read back.
    """
    checkpoint_root(spark)
    output_dir = output_dir or fresh_path(spark, "request_inputs")
    requests, pools, _ = _inputs(spark, base_dir)
    triaged = RS.triage_requests(requests, pools).checkpoint()
    write_results(triaged.where(F.col("reason").isNull()).drop("reason"), f"{output_dir}/accepted", "overwrite")
    write_results(triaged.where(F.col("reason").isNotNull()), f"{output_dir}/quarantine", "overwrite")
    accepted = spark.read.parquet(f"{output_dir}/accepted").withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(spark.read.parquet(f"{output_dir}/quarantine"))


def reservation_batch_run(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole batch job: decide every request once, store the outcomes, append the audit log and
    store the reservations held afterwards and the final counters as new tables.

    The outcomes are written once; the log, held reservations and counters are derived from
    the stored outcomes, so the decisions are never recomputed. Input tables are only read.
    """
    output_dir = output_dir or fresh_path(spark, "reservation_batch")
    requests, pools, active = _inputs(spark, base_dir)
    outcomes_path = f"{output_dir}/outcomes"
    write_results(RS.replay_requests(requests, pools, active), outcomes_path, "overwrite")
    outcomes = spark.read.parquet(outcomes_path)
    write_results(RS.attempt_log(outcomes), f"{output_dir}/attempts", "append")
    write_results(RS.active_reservations(outcomes, active), f"{output_dir}/active", "overwrite")
    write_results(RS.pool_occupancy(outcomes, pools), f"{output_dir}/pools", "overwrite")
    return outcomes


# ---------------------------------------------------------------- cross-check SQL (DuckDB)
# Decides one request at a time, as a lock on the pool's row would: a recursive walk
# through each pool's requests in seq order, carrying the counter and the held 'key|id'
# pairs in a list.

_VALID = "regexp_full_match({0}, '[0-9]{{11}}')"


def _walk_sql(requests: str, pools: str = "res_pools", active: str = "res_active") -> str:
    """CTEs ``scr`` (screened requests), ``walk`` (decisions) and ``outcomes``."""
    return f"""WITH RECURSIVE
req AS ({requests}),
scr AS (
  SELECT r.*, p.max_reservations AS mx, p.current_reservations AS cur,
         CASE WHEN r.key IS NULL OR NOT {_VALID.format('r.key')} THEN 2 WHEN p.pool_id IS NULL THEN 9 END AS pre
  FROM req r LEFT JOIN {pools} p ON p.pool_id = r.pool_id),
pend AS (SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY seq) AS rn FROM scr WHERE pre IS NULL),
seed AS (
  SELECT p.pool_id, p.max_reservations AS mx, p.current_reservations AS cur,
         COALESCE(list(a.key || '|' || a.idr) FILTER (WHERE a.key IS NOT NULL), []) AS held
  FROM {pools} p LEFT JOIN {active} a ON a.pool_id = p.pool_id
  GROUP BY p.pool_id, p.max_reservations, p.current_reservations),
walk(pool_id, rn, mx, cnt, held, seq, status, out_idr) AS (
  SELECT pool_id, 0, mx, cur, held, NULL::BIGINT, NULL::INTEGER, NULL::VARCHAR FROM seed
  UNION ALL
  SELECT w.pool_id, w.rn + 1, w.mx,
    CASE WHEN q.op = 'reserve' THEN
           CASE WHEN w.cnt >= w.mx OR len(list_filter(w.held, lambda x: starts_with(x, q.key || '|'))) > 0
                THEN w.cnt ELSE w.cnt + 1 END
         WHEN q.idr IS NOT NULL AND list_contains(w.held, q.key || '|' || q.idr) THEN greatest(w.cnt - 1, 0)
         ELSE w.cnt END,
    CASE WHEN q.op = 'reserve' THEN
           CASE WHEN w.cnt >= w.mx OR len(list_filter(w.held, lambda x: starts_with(x, q.key || '|'))) > 0
                THEN w.held
                ELSE list_append(w.held, q.key || '|' || upper(md5(CAST(q.pool_id AS VARCHAR) || ':' || CAST(q.seq AS VARCHAR)))) END
         WHEN q.idr IS NOT NULL AND list_contains(w.held, q.key || '|' || q.idr)
           THEN list_filter(w.held, lambda x: x <> q.key || '|' || q.idr)
         ELSE w.held END,
    q.seq,
    CASE WHEN q.op = 'reserve' THEN
           CASE WHEN w.cnt >= w.mx THEN 1
                WHEN len(list_filter(w.held, lambda x: starts_with(x, q.key || '|'))) > 0 THEN 3 ELSE 0 END
         WHEN q.idr IS NOT NULL AND list_contains(w.held, q.key || '|' || q.idr) THEN 0 ELSE 4 END,
    CASE WHEN q.op = 'reserve' THEN
           CASE WHEN w.cnt < w.mx AND len(list_filter(w.held, lambda x: starts_with(x, q.key || '|'))) = 0
                THEN upper(md5(CAST(q.pool_id AS VARCHAR) || ':' || CAST(q.seq AS VARCHAR))) END
         ELSE q.idr END
  FROM walk w JOIN pend q ON q.pool_id = w.pool_id AND q.rn = w.rn + 1),
steps AS MATERIALIZED (SELECT * FROM walk),
outcomes AS MATERIALIZED (
  SELECT q.seq, q.pool_id, q.op, q.key, w.out_idr AS idr, q.ts, w.status
  FROM steps w JOIN pend q ON q.pool_id = w.pool_id AND q.rn = w.rn WHERE w.rn > 0
  UNION ALL
  SELECT seq, pool_id, op, key, CASE WHEN op = 'reserve' THEN NULL ELSE idr END, ts, pre FROM scr WHERE pre IS NOT NULL),
final AS MATERIALIZED (SELECT pool_id, arg_max(cnt, rn) AS cnt, arg_max(held, rn) AS held FROM steps GROUP BY pool_id)
"""


def _requests_of(ops: str) -> str:
    return f"SELECT DISTINCT seq, pool_id, op, key, idr, ts FROM res_requests WHERE op IN ({ops})"


_ALL = _walk_sql(_requests_of("'reserve', 'cancel'"))
_MESSAGE = """CASE
  WHEN op = 'reserve' AND status = 2 THEN 'Invalid PESEL format'
  WHEN op = 'reserve' AND status = 9 THEN 'Config row not found (reserve)'
  WHEN op = 'reserve' AND status = 1 THEN 'Global reservation limit reached'
  WHEN op = 'reserve' AND status = 3 THEN 'PESEL already has reservation'
  WHEN op = 'cancel' AND status = 2 THEN 'Invalid PESEL format (cancel)'
  WHEN op = 'cancel' AND status = 9 THEN 'Config row not found (cancel)'
  WHEN op = 'cancel' AND status = 4 THEN 'No matching reservation to cancel'
  WHEN op = 'cancel' AND status = 0 THEN 'Reservation cancelled' END"""
_LOG = (f"SELECT seq AS attempt_id, pool_id, op, key, status, idr, ts AS attempt_at, {_MESSAGE} AS error_msg "
        "FROM outcomes")

REPLAYED_OUTCOMES_SQL = _ALL + "SELECT * FROM outcomes"
RESERVE_ONLY_OUTCOMES_SQL = _walk_sql(_requests_of("'reserve'")) + "SELECT * FROM outcomes"
CANCEL_ONLY_OUTCOMES_SQL = _walk_sql(_requests_of("'cancel'")) + "SELECT * FROM outcomes"
ATTEMPT_LOG_SQL = _ALL + _LOG
LATEST_ATTEMPTS_SQL = _ALL + f"SELECT * FROM ({_LOG}) ORDER BY attempt_id DESC LIMIT 30"
HELD_AFTER_SQL = _ALL + """, held AS (
  SELECT f.pool_id, split_part(h, '|', 1) AS key, split_part(h, '|', 2) AS idr FROM final f, unnest(f.held) t(h))
SELECT h.pool_id, h.key, h.idr, COALESCE(a.created_at, o.ts) AS created_at FROM held h
LEFT JOIN res_active a ON a.pool_id = h.pool_id AND a.key = h.key AND a.idr = h.idr
LEFT JOIN outcomes o ON o.op = 'reserve' AND o.status = 0 AND o.idr = h.idr"""
# The condition on ``outcomes`` only makes DuckDB evaluate the walk through its materialized
# outcomes first, which is much faster than aggregating the recursive CTE directly.
POOL_COUNTERS_SQL = _ALL + """SELECT p.pool_id, p.max_reservations, COALESCE(f.cnt, p.current_reservations) AS current_reservations
FROM res_pools p LEFT JOIN final f ON f.pool_id = p.pool_id
WHERE (SELECT COUNT(*) FROM outcomes) >= 0"""
STATUS_COUNTS_SQL = _ALL + "SELECT pool_id, op, status, COUNT(*) AS requests FROM outcomes GROUP BY ALL"
SELLOUT_SQL = _ALL + """SELECT p.pool_id, MIN(o.seq) FILTER (WHERE o.status = 1) AS first_full_seq,
  arg_min_null(o.ts, o.seq) FILTER (WHERE o.status = 1) AS first_full_ts, COUNT(*) FILTER (WHERE o.status = 0) AS granted
FROM res_pools p LEFT JOIN outcomes o ON o.pool_id = p.pool_id AND o.op = 'reserve' GROUP BY p.pool_id"""

KEY_FORMAT_SQL = f"SELECT DISTINCT seq, key, COALESCE({_VALID.format('key')}, false) AS valid FROM res_requests"
NAMED_RESERVATIONS_SQL = """SELECT a.* FROM res_active a WHERE EXISTS (
  SELECT 1 FROM res_requests r WHERE r.op = 'cancel' AND r.pool_id = a.pool_id AND r.key = a.key AND r.idr = a.idr)"""
COUNTER_DRIFT_SQL = """SELECT p.pool_id, p.current_reservations AS stored_counter, COUNT(a.idr) AS held_rows,
  p.current_reservations - COUNT(a.idr) AS drift
FROM res_pools p LEFT JOIN res_active a ON a.pool_id = p.pool_id GROUP BY p.pool_id, p.current_reservations
HAVING p.current_reservations <> COUNT(a.idr)"""
CONFORMED_REQUESTS_SQL = ("SELECT DISTINCT seq, pool_id, op, NULLIF(key, '') AS key, NULLIF(idr, '') AS idr, ts "
                          "FROM res_requests")
TRIAGED_REQUESTS_SQL = f"""SELECT DISTINCT r.seq, r.pool_id, r.op, r.key, r.idr, r.ts,
  CASE WHEN r.key IS NULL OR NOT {_VALID.format('r.key')} THEN 'invalid_key'
       WHEN NOT EXISTS (SELECT 1 FROM res_pools p WHERE p.pool_id = r.pool_id) THEN 'unknown_pool' END AS reason
FROM res_requests r"""

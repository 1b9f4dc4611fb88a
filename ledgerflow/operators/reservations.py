"""Capacity-limited reservations decided over request tables.

Each pool has a limit and a stored counter; each person key holds at most one reservation
per pool. Requests are decided in ``seq`` order:

* reserve: invalid key 2; unknown pool 9; counter >= limit 1; key already holds 3; else 0,
  issuing an id and adding one to the counter,
* cancel:  invalid key 2; unknown pool 9; no held reservation with this key **and** id 4;
  else 0, releasing it and taking one from the counter (never below 0).

Statuses 2 and 9 need no order and are settled with Column expressions. Batches of only
reserves or only cancels are decided without any sequential step (see :func:`reserve_batch`
and :func:`cancel_batch`). Interleaved requests are sequential within a pool, since a cancel
frees a place that a later reserve may take: :func:`replay_requests` shuffles the pending
requests by pool, sorts them by ``seq`` and streams each pool through a small state machine
whose memory is the pool's held reservations, not its requests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.counters import DEFAULT_BLOCK, final_value, floored_totals, peaks
from ledgerflow.functions.keys import ELEVEN_DIGITS, is_valid_key, reservation_id, reservation_id_text

OK, FULL, INVALID, HELD, NOT_FOUND, NO_POOL = 0, 1, 2, 3, 4, 9
RESERVE, CANCEL = "reserve", "cancel"

# Audit-log messages, by operation and status, as the reservation log has always written them.
MESSAGES = {
    (RESERVE, INVALID): "Invalid PESEL format",
    (RESERVE, NO_POOL): "Config row not found (reserve)",
    (RESERVE, FULL): "Global reservation limit reached",
    (RESERVE, HELD): "PESEL already has reservation",
    (RESERVE, OK): None,
    (CANCEL, INVALID): "Invalid PESEL format (cancel)",
    (CANCEL, NO_POOL): "Config row not found (cancel)",
    (CANCEL, NOT_FOUND): "No matching reservation to cancel",
    (CANCEL, OK): "Reservation cancelled",
}

REQUEST_COLUMNS = ["seq", "pool_id", "op", "key", "idr", "ts"]
OUTCOME_COLUMNS = REQUEST_COLUMNS + ["status"]


def validate_keys(requests: DataFrame, key_col: str = "key", pattern: str = ELEVEN_DIGITS) -> DataFrame:
    """One row per distinct ``seq`` with its key and ``valid`` (format only, no checksum)."""
    return (distinct_requests(requests)
            .select("seq", key_col, is_valid_key(F.col(key_col), pattern).alias("valid")))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: a repeated delivery is an identical row, decided once.

    A ``distinct`` over the request columns is a map-side combined hash aggregate, so many
    copies of one request are collapsed in each task before the shuffle (a ``dropDuplicates``
    on ``seq`` alone would keep text columns in aggregation buffers and sort instead).
    """
    return requests.select(*REQUEST_COLUMNS).distinct()


def screen(requests: DataFrame, pools: DataFrame) -> DataFrame:
    """Distinct requests with their pool's limit and counter and the order-free statuses.

    ``_pre`` is 2 for an invalid key, 9 for an unknown pool and NULL for a request that still
    has to be decided.
    """
    cfg = pools.select("pool_id", F.col("max_reservations").alias("_max"), F.col("current_reservations").alias("_current"))
    joined = distinct_requests(requests).join(cfg, "pool_id", "left")
    pre = (F.when(~is_valid_key(F.col("key")), F.lit(INVALID))
           .when(F.col("_max").isNull(), F.lit(NO_POOL)))
    return joined.select(*REQUEST_COLUMNS, "_max", "_current", pre.alias("_pre"))


def _settled(screened: DataFrame) -> DataFrame:
    """Requests decided by the screen, in the outcome layout (a reserve's id is NULL)."""
    idr = F.when(F.col("op") == F.lit(RESERVE), F.lit(None).cast("string")).otherwise(F.col("idr"))
    return (screened.where(F.col("_pre").isNotNull())
            .select("seq", "pool_id", "op", "key", idr.alias("idr"), "ts",
                    F.col("_pre").cast("int").alias("status")))


# ---------------------------------------------------------------- reserves only

def _cutoffs(candidates: DataFrame, block: int) -> DataFrame:
    """``seq`` of each pool's last winner, for pools with at least ``_places`` candidates.

    Candidates are counted per range of ``seq``; the running count tells in which range a pool's
    last place goes, and only the candidates of that range are ranked.
    """
    ranged = candidates.withColumn("_block", F.floor(F.col("_first") / F.lit(block)))
    up_to = Window.partitionBy("pool_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (ranged.groupBy("pool_id", "_block", "_places").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_upto", F.sum("_n").over(up_to))
            .withColumn("_wanted", F.col("_places") - F.col("_upto") + F.col("_n"))
            .where((F.col("_wanted") >= 1) & (F.col("_wanted") <= F.col("_n")))
            .select("pool_id", "_block", "_wanted"))
    within = Window.partitionBy("pool_id", "_block").orderBy("_first")
    return (ranged.join(last, ["pool_id", "_block"]).withColumn("_rank", F.row_number().over(within))
            .where(F.col("_rank") == F.col("_wanted")).select("pool_id", F.col("_first").alias("_cutoff")))


def reserve_batch(requests: DataFrame, pools: DataFrame, active: DataFrame | None = None,
                  id_salt: str | None = None, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Decide the reserve requests as one batch: first come first served, one per key.

    With ``R = max(limit - counter, 0)`` places left in a pool, the candidates are each key's
    first request, for keys holding no reservation; the first ``R`` candidates win. When there
    are at least ``R`` candidates, the ``R``-th one's ``seq`` is the pool's cutoff and every
    later request finds the pool full (1). Otherwise a winner gets 0 and any other request 3.
    This equals replaying the reserves one by one, with no sequential step. No task ranks more
    than the candidates among ``block`` consecutive ``seq`` values, however busy a pool is.
    """
    screened = screen(requests.where(F.col("op") == F.lit(RESERVE)), pools)
    pending = screened.where(F.col("_pre").isNull())
    places = F.greatest(F.col("_max") - F.col("_current"), F.lit(0))
    firsts = pending.groupBy("pool_id", "key").agg(F.min("seq").alias("_first"), F.first(places).alias("_places"))
    if active is not None:
        holders = active.select("pool_id", "key").distinct().withColumn("_holds", F.lit(True))
        firsts = firsts.join(holders, ["pool_id", "key"], "left")
    else:
        firsts = firsts.withColumn("_holds", F.lit(None).cast("boolean"))
    firsts = firsts.withColumn("_holds", F.coalesce(F.col("_holds"), F.lit(False)))
    cutoffs = _cutoffs(firsts.where(~F.col("_holds")).select("pool_id", "_first", "_places"), block)
    decided = pending.join(firsts.join(cutoffs, "pool_id", "left"), ["pool_id", "key"])
    full = (F.col("_places") <= 0) | (F.col("_cutoff").isNotNull() & (F.col("seq") > F.col("_cutoff")))
    wins = (F.col("seq") == F.col("_first")) & ~F.col("_holds")
    status = F.when(full, F.lit(FULL)).when(wins, F.lit(OK)).otherwise(F.lit(HELD))
    granted = decided.select(*REQUEST_COLUMNS, status.cast("int").alias("status"))
    granted = granted.withColumn(
        "idr", F.when(F.col("status") == OK, reservation_id(F.col("pool_id"), F.col("seq"), id_salt)))
    return granted.select(*OUTCOME_COLUMNS).unionByName(_settled(screened))


# ---------------------------------------------------------------- cancels only

def cancel_batch(requests: DataFrame, pools: DataFrame, active: DataFrame) -> DataFrame:
    """Decide the cancel requests as one batch against the reservations held before it.

    A cancel succeeds when its pool, key and id name a held reservation and no earlier cancel
    released it: per reservation, only the lowest ``seq`` naming it gets 0, the others 4.
    The lowest ``seq`` per named reservation is a map-side combined ``min``, so a reservation
    named by a huge number of cancels does not skew the plan.
    """
    screened = screen(requests.where(F.col("op") == F.lit(CANCEL)), pools)
    pending = screened.where(F.col("_pre").isNull())
    names = ["pool_id", "key", "idr"]
    firsts = (pending.where(F.col("idr").isNotNull()).groupBy(*names).agg(F.min("seq").alias("_first"))
              .join(active.select(*names), names, "left_semi"))
    decided = pending.join(firsts, names, "left")
    status = F.when(F.col("seq") == F.col("_first"), F.lit(OK)).otherwise(F.lit(NOT_FOUND))
    return (decided.select(*REQUEST_COLUMNS, status.cast("int").alias("status"))
            .unionByName(_settled(screened)))


# ---------------------------------------------------------------- interleaved requests

_DECIDED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pool_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("idr", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
])


class PoolState:
    """Counter and held reservations of one pool, and the rules that change them."""

    __slots__ = ("pool_id", "limit", "counter", "held")

    def __init__(self, pool_id: int, limit: int, counter: int, held: dict | None = None):
        self.pool_id, self.limit, self.counter = pool_id, limit, counter
        self.held = held if held is not None else {}

    def decide(self, seqs, ops, keys, idrs, id_salt: str | None = None):
        """Decide requests of this pool in the order given (ascending ``seq``).

        Returns lists of statuses, ids (issued for a granted reserve, as supplied for a cancel)
        and the counter after each request. The loop keeps the state in local variables; it is
        the only per-row Python of the reservation jobs.
        """
        limit, counter, held, pool = self.limit, self.counter, self.held, self.pool_id
        statuses, ids, counters = [], [], []
        for seq, op, key, idr in zip(seqs, ops, keys, idrs):
            if op == RESERVE:
                if counter >= limit:
                    status, rid = FULL, None
                elif key in held:
                    status, rid = HELD, None
                else:
                    rid = reservation_id_text(pool, int(seq), id_salt)
                    held[key] = rid
                    counter += 1
                    status = OK
            else:
                rid = idr
                if idr is not None and held.get(key) == idr:
                    del held[key]
                    counter = counter - 1 if counter > 0 else 0
                    status = OK
                else:
                    status = NOT_FOUND
            statuses.append(status)
            ids.append(rid)
            counters.append(counter)
        self.counter = counter
        return statuses, ids, counters


def _decide_sorted(id_salt: str | None):
    """``mapInArrow`` function over a partition sorted by ``(pool_id, _bucket, _kind, seq)``.

    Seed rows (``_kind`` 0) load the held reservations of a pool (or of a key bucket of a
    pool whose keys are independent); requests (``_kind`` 1) are decided in order. Only the
    current group's state is kept, so memory is bounded by one group's held reservations,
    whatever the number of its requests. Each Arrow batch is split into runs of one group, and
    each run is decided in one call; columns that play no part in a decision pass untouched.
    """
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, group = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            pools, buckets, kinds, limits, counters = (
                batch.column(name).to_numpy() for name in ("pool_id", "_bucket", "_kind", "_max", "_current"))
            seqs, ops, keys, idrs = (batch.column(name).to_pylist() for name in ("seq", "op", "key", "idr"))
            change = (pools[1:] != pools[:-1]) | (buckets[1:] != buckets[:-1])
            starts = [0, *(np.flatnonzero(change) + 1).tolist(), len(pools)]
            statuses, ids = [], []
            for a, b in zip(starts[:-1], starts[1:]):
                if group != (pools[a], buckets[a]):
                    group = (pools[a], buckets[a])
                    state = PoolState(int(pools[a]), int(limits[a]), int(counters[a]))
                first = a + int((kinds[a:b] == 0).sum())
                state.held.update(zip(keys[a:first], idrs[a:first]))
                decided = state.decide(seqs[first:b], ops[first:b], keys[first:b], idrs[first:b], id_salt)
                statuses += decided[0]
                ids += decided[1]
            rows = batch.filter(pa.array(kinds == 1))
            values = {name: rows.column(name) for name in REQUEST_COLUMNS}
            values |= {"idr": pa.array(ids, rows.schema.field("idr").type), "status": pa.array(statuses, pa.int32())}
            yield pa.RecordBatch.from_pydict(values)
    return decide


def _key_independent_pools(requests: DataFrame, pools: DataFrame) -> DataFrame:
    """Pools whose decisions depend on each key's own requests only.

    A pool can never be full when its counter plus all its reserves stays within the limit
    (each grant is a reserve, so the counter before any request is below the limit), and a
    pool without reserves never tests its limit. The reserve rows are counted as stored
    (repeats and invalid keys included): an upper bound, so the test stays exact, read from two
    columns with a map-side combined count.
    """
    reserves = (requests.where(F.col("op") == F.lit(RESERVE)).groupBy(F.col("pool_id").alias("_pool"))
                .agg(F.count(F.lit(1)).alias("_reserves")))
    may_fill = (F.col("pool_id") == F.col("_pool")) & (
        F.col("current_reservations") + F.col("_reserves") > F.col("max_reservations"))
    return pools.join(reserves, may_fill, "left_anti").select("pool_id", F.lit(True).alias("_split"))


def replay_requests(requests: DataFrame, pools: DataFrame, active: DataFrame | None = None,
                    id_salt: str | None = None, key_buckets: int | None = None) -> DataFrame:
    """Decide interleaved reserve and cancel requests; a freed place can be taken again.

    Pools that can never be full (or never test their limit) are decided per key instead of as
    a whole: their requests are spread over ``key_buckets`` buckets by a hash of the key (default:
    the session's shuffle partitions), so a busy pool of that kind is decided by many tasks.
    """
    buckets = key_buckets or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    screened = screen(requests, pools)
    pending = screened.where(F.col("_pre").isNull()).select(
        *REQUEST_COLUMNS, "_max", "_current", F.lit(1).alias("_kind"))
    if active is not None:
        cfg = pools.select("pool_id", F.col("max_reservations").alias("_max"),
                           F.col("current_reservations").alias("_current"))
        # Seeds sort before the pool's requests by ``_kind``.
        seeds = active.join(cfg, "pool_id", "inner").select(
            F.lit(-1).cast("long").alias("seq"), "pool_id", F.lit(None).cast("string").alias("op"),
            "key", "idr", F.lit(None).cast("timestamp_ntz").alias("ts"), "_max", "_current",
            F.lit(0).alias("_kind"))
        pending = pending.unionByName(seeds)
    bucket = F.when(F.col("_split"), F.pmod(F.xxhash64("key"), F.lit(buckets))).otherwise(F.lit(-1)).cast("long")
    staged = pending.join(_key_independent_pools(requests, pools), "pool_id", "left").select(
        *REQUEST_COLUMNS, "_max", "_current", "_kind", bucket.alias("_bucket"))
    ordered = (staged.repartition("pool_id", "_bucket")
               .sortWithinPartitions("pool_id", "_bucket", "_kind", "seq"))
    return ordered.mapInArrow(_decide_sorted(id_salt), _DECIDED_SCHEMA).unionByName(_settled(screened))


# ---------------------------------------------------------------- views of the outcomes

def error_message(op: Column, status: Column) -> Column:
    """The audit-log message of an ``(op, status)`` pair."""
    expr = None
    for (o, s), text in MESSAGES.items():
        cond = (op == F.lit(o)) & (status == F.lit(s))
        value = F.lit(text).cast("string")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def attempt_log(outcomes: DataFrame) -> DataFrame:
    """One audit row per decided request: ``attempt_id = seq`` and ``attempt_at = ts``."""
    return outcomes.select(F.col("seq").alias("attempt_id"), "pool_id", "op", "key", "status", "idr",
                           F.col("ts").alias("attempt_at"),
                           error_message(F.col("op"), F.col("status")).alias("error_msg"))


def active_reservations(outcomes: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Reservations held after the batch: the earlier ones and the grants, less the releases.

    Grants, releases and earlier reservations meet in one grouping, so the outcomes are read once.
    """
    names = ["pool_id", "key", "idr"]
    released = F.col("op") == CANCEL
    events = outcomes.where(F.col("status") == OK).select(
        *names, F.when(~released, F.col("ts")).alias("created_at"), released.alias("_released"))
    if active is not None:
        events = events.unionByName(active.select(*names, "created_at", F.lit(False).alias("_released")))
    held = events.groupBy(*names).agg(F.max("created_at").alias("created_at"), F.max("_released").alias("_released"))
    return held.where(~F.col("_released")).drop("_released")


def pool_occupancy(outcomes: DataFrame, pools: DataFrame) -> DataFrame:
    """Each pool's counter after the batch: +1 per grant, -1 per release, never below 0.

    Computed from the statuses alone with the block-wise floored sum, so a pool with most of
    the requests is still spread over many tasks.
    """
    events = outcomes.where(F.col("status") == OK).select(
        "pool_id", "seq", F.when(F.col("op") == RESERVE, F.lit(1)).otherwise(F.lit(-1)).alias("_delta"))
    totals = floored_totals(events, "pool_id", "seq", "_delta")
    joined = pools.join(totals, "pool_id", "left")
    counter = F.when(F.col("total").isNull(), F.col("current_reservations")).otherwise(
        final_value(F.col("current_reservations"), F.col("total"), F.col("lowest")))
    return joined.select("pool_id", "max_reservations", counter.cast("bigint").alias("current_reservations"))


def lookup_reservations(active: DataFrame, probes: DataFrame, cols=("pool_id", "key", "idr")) -> DataFrame:
    """Held reservations named by some probe on all of ``cols`` (exact; NULL never matches).

    Repeated probes are collapsed first (a map-side combined ``distinct``): a semi join's right
    side cannot be split when one key is hot, its left side can.
    """
    cols = list(cols)
    return active.join(probes.select(*cols).distinct(), cols, "left_semi")


def latest_attempts(attempts: DataFrame, n: int = 30) -> DataFrame:
    """The newest ``n`` audit rows, oldest first (a global top-k, planned as one sorted take)."""
    return attempts.orderBy(F.col("attempt_id").desc()).limit(n).orderBy("attempt_id")


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Number of decided requests per pool, operation and status."""
    return outcomes.groupBy("pool_id", "op", "status").agg(F.count(F.lit(1)).alias("requests"))


def sellout_times(outcomes: DataFrame, pools: DataFrame) -> DataFrame:
    """Per pool: the first reserve turned away as full (seq and ts) and the places granted."""
    reserves = outcomes.where(F.col("op") == RESERVE)
    full = F.col("status") == FULL
    per_pool = reserves.groupBy("pool_id").agg(
        F.min(F.when(full, F.col("seq"))).alias("first_full_seq"),
        F.min_by(F.when(full, F.col("ts")), F.when(full, F.col("seq"))).alias("first_full_ts"),
        F.count_if(F.col("status") == OK).alias("granted"))
    return (pools.select("pool_id").join(per_pool, "pool_id", "left")
            .select("pool_id", "first_full_seq", "first_full_ts",
                    F.coalesce(F.col("granted"), F.lit(0)).cast("bigint").alias("granted")))


def capacity_needed(requests: DataFrame, pools: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Per pool: the places it would have needed to serve everyone, and the request that first needed them.

    Requests are replayed without limits, which makes every pool independent by key. ``peak_seq`` is
    NULL where the counter is never above its start.
    """
    unlimited = pools.withColumn("max_reservations", F.lit(1 << 62))
    changes = replay_requests(requests, unlimited, active).where(F.col("status") == OK).select(
        "pool_id", "seq", F.when(F.col("op") == RESERVE, F.lit(1)).otherwise(F.lit(-1)).alias("_delta"))
    started = changes.join(pools.select("pool_id", "current_reservations"), "pool_id")
    highest = peaks(started, "pool_id", "seq", "_delta", "current_reservations")
    above = F.col("peak") > F.col("current_reservations")
    return pools.join(highest, "pool_id", "left").select(
        "pool_id", "max_reservations",
        F.when(above, F.col("peak")).otherwise(F.col("current_reservations")).alias("needed_places"),
        F.when(above, F.col("peak_at")).alias("peak_seq"))


def waiting_list(outcomes: DataFrame, active: DataFrame | None = None, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Persons turned away by a full pool who hold no place there, in the order in which to offer them one.

    They wait since their first refusal after their last successful request in the pool. Positions are
    counted per range of ``seq`` first, so a long list is not ranked in one task. The outcomes are read
    several times: store them before.
    """
    person = ["pool_id", "key"]
    served = outcomes.where(F.col("status") == OK).groupBy(*person).agg(F.max("seq").alias("_served"))
    refused = outcomes.where((F.col("op") == RESERVE) & (F.col("status") == FULL)).select(*person, "seq")
    waiting = (refused.join(served, person, "left").where(F.col("_served").isNull() | (F.col("seq") > F.col("_served")))
               .groupBy(*person).agg(F.min("seq").alias("waiting_since_seq"))
               .join(active_reservations(outcomes, active).select(*person).distinct(), person, "left_anti")
               .withColumn("_block", F.floor(F.col("waiting_since_seq") / F.lit(block))))
    earlier = Window.partitionBy("pool_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (waiting.groupBy("pool_id", "_block").agg(F.count(F.lit(1)).alias("_n"))
             .select("pool_id", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_ahead")))
    within = Window.partitionBy("pool_id", "_block").orderBy("waiting_since_seq")
    return waiting.join(ahead, ["pool_id", "_block"]).select(
        *person, "waiting_since_seq", (F.col("_ahead") + F.row_number().over(within)).alias("position"))


def counter_drift(pools: DataFrame, active: DataFrame) -> DataFrame:
    """Pools whose stored counter differs from the number of reservations they hold."""
    held = active.groupBy("pool_id").agg(F.count(F.lit(1)).alias("held_rows"))
    joined = pools.join(held, "pool_id", "left").select(
        "pool_id", F.col("current_reservations").alias("stored_counter"),
        F.coalesce(F.col("held_rows"), F.lit(0)).cast("bigint").alias("held_rows"))
    return (joined.where(F.col("stored_counter") != F.col("held_rows"))
            .withColumn("drift", F.col("stored_counter") - F.col("held_rows")))


def distinct_requesters(requests: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate number of distinct valid keys asking to reserve, per pool (HyperLogLog++)."""
    valid = requests.where((F.col("op") == RESERVE) & is_valid_key(F.col("key")))
    return valid.groupBy("pool_id").agg(
        F.approx_count_distinct("key", relative_error).cast("double").alias("distinct_keys"))


def key_profile(outcomes: DataFrame) -> DataFrame:
    """Per person key (as sent): pools asked, requests, grants, releases and refusals.

    One aggregate with partial aggregation, so a key sending a huge share of the requests is
    combined map-side. ``invalid`` counts requests whose key failed the format check.
    """
    status, op = F.col("status"), F.col("op")
    return (outcomes.groupBy("key")
            .agg(F.count_distinct("pool_id").alias("pools"), F.count(F.lit(1)).alias("requests"),
                 F.count_if((op == RESERVE) & (status == OK)).alias("granted"),
                 F.count_if((op == CANCEL) & (status == OK)).alias("released"),
                 F.count_if(status == FULL).alias("refused_full"),
                 F.count_if(status == HELD).alias("refused_held"),
                 F.count_if(status == NOT_FOUND).alias("cancel_not_found"),
                 F.count_if(status == INVALID).alias("invalid"),
                 F.count_if(status == NO_POOL).alias("unknown_pool")))


def request_bursts(requests: DataFrame, minutes: int = 60) -> DataFrame:
    """Bursts of at least two requests under one valid key, each less than ``minutes`` after the one before.

    Session windows by key: requests of one key are merged by time, whatever their ``seq``, operation or
    pool. Requests without a time are left out.
    """
    timed = distinct_requests(requests.where(is_valid_key(F.col("key")) & F.col("ts").isNotNull()))
    # sessions that touch are merged, so the gap ends just before the next burst may begin
    gap = f"{minutes * 60_000_000 - 1} microseconds"
    sessions = timed.groupBy("key", F.session_window("ts", gap).alias("_burst")).agg(
        F.min("ts").alias("burst_start"), F.max("ts").alias("burst_end"), F.count(F.lit(1)).alias("requests"),
        F.size(F.collect_set("pool_id")).cast("long").alias("pools"))
    return sessions.where("requests > 1").drop("_burst")


def triage_requests(requests: DataFrame, pools: DataFrame) -> DataFrame:
    """Distinct requests with a ``reason`` to set them aside: ``invalid_key``, ``unknown_pool``
    or NULL for an accepted request."""
    screened = screen(requests, pools)
    reason = (F.when(F.col("_pre") == INVALID, F.lit("invalid_key"))
              .when(F.col("_pre") == NO_POOL, F.lit("unknown_pool")))
    return screened.select(*REQUEST_COLUMNS, reason.alias("reason"))

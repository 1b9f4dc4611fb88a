"""Reservation requests decided in the order people made them, though they arrive in another.

A request's turn comes at ``due_at``: when it was made, or a day before the latest request that its
pool had received earlier, if that is later. So nobody loses a place to someone who asked later but got
through sooner, and a request that is more than a day late can't hold up or overturn the others. Each
pool keeps the requests whose turn has not come in a reorder buffer; a request is decided once none
that is due earlier can arrive. At the end of the stream a closing row for each pool releases the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerflow.functions.keys import is_valid_key
from ledgerflow.operators.reservations import INVALID, NO_POOL, REQUEST_COLUMNS, PoolState
from ledgerflow.sources.schemas import RES_REQUESTS
from ledgerflow.streaming.batches import batch_path, file_stream, keep_state_on_disk, read_batches, run_available
from ledgerflow.streaming.reservations import (
    NO_TIME, REQUEST_BYTES, SLICE, HeldReservations, cancelled_id, from_micros, gather, key_texts, rows_at, to_micros)

#: Longest time for which a request is held back, in microseconds.
DELAY = 24 * 3600 * 1_000_000
CLOSE = "close"

SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("pool_id", T.LongType()),
                       T.StructField("due_at", T.TimestampNTZType()), T.StructField("status", T.IntegerType())])
_DECIDED = "seq long, pool_id long, due long, status int"
_POOL = "limit LONG, counter LONG, held LONG, last_seq LONG, latest LONG"
_WAITING = "due LONG, seq LONG, op STRING, key STRING, idr STRING"
_WAITS = ["due", "seq", "op", "key", "idr"]


class FairProcessor(StatefulProcessor):
    """One pool: counter, held reservations, and the requests that wait for their turn."""

    def __init__(self, delay: int = DELAY):
        self.delay = delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pool = handle.getValueState("pool", _POOL)
        self.waiting = handle.getListState("waiting", _WAITING)
        self.reservations = HeldReservations(handle)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        seeds = initialState[initialState["key"].notna()]
        held = self.pool.get()[2] if self.pool.exists() else 0
        held += self.reservations.change({}, dict(zip(seeds["key"], seeds["idr"])))
        self.pool.update((int(initialState["_max"].iloc[0]), int(initialState["_current"].iloc[0]), held, None, None))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        requests = gather(rows, ["seq", "op", "key", "idr", "made", "refused"])
        closes = requests["op"] == CLOSE
        # a pool that isn't in the list has no limit: its requests are refused without any state but this
        limit, counter, held, last_seq, latest = self.pool.get() if self.pool.exists() else (None, None, 0, None, None)
        # what was delivered before is left out
        new = np.flatnonzero(~closes if last_seq is None else ~closes & (requests["seq"] > last_seq))
        order = new[np.unique(requests["seq"][new], return_index=True)[1]]
        if len(order):
            last_seq = int(requests["seq"][order[-1]])
        made = requests.pop("made")[order]
        highest = np.maximum.accumulate(np.concatenate([[NO_TIME if latest is None else latest], made]))
        due = np.maximum(made, highest[:-1] - self.delay)
        latest = None if highest[-1] == NO_TIME else int(highest[-1])
        refused = requests.pop("refused")[order]
        settled = refused >= 0
        yield pd.DataFrame({"seq": requests["seq"][order[settled]], "pool_id": int(key[0]), "due": due[settled], "status": refused[settled]})

        waiting = {"due": due[~settled]}
        for name in _WAITS[1:]:
            waiting[name] = requests.pop(name)[order[~settled]]
        if self.waiting.exists() and (earlier := list(self.waiting.get())):
            waiting = gather([pd.DataFrame(earlier, columns=_WAITS).astype({"key": "int64"}), waiting], _WAITS)
        # later requests are due a day before the latest one, or after it
        due = waiting["due"]
        ready = np.full(len(due), True) if closes.any() or latest is None else due <= latest - self.delay
        if ready.any():
            turns = np.flatnonzero(ready)
            turns = turns[np.lexsort((waiting["seq"][turns], due[turns]))]
            before = self.reservations.of(waiting["key"][turns], held)
            state = PoolState(int(key[0]), limit, counter, dict(before))
            for start in range(0, len(turns), SLICE):
                part = rows_at(waiting, turns[start:start + SLICE])
                statuses, _, _ = state.decide(part["seq"].tolist(), part["op"].tolist(), key_texts(part["key"]), part["idr"].tolist())
                yield pd.DataFrame({"seq": part["seq"], "pool_id": int(key[0]), "due": part["due"], "status": statuses})
            counter, held = state.counter, held + self.reservations.change(before, state.held)
        self.waiting.clear()
        if not ready.all():
            left = rows_at(waiting, np.flatnonzero(~ready))
            self.waiting.put(list(zip(left["due"].tolist(), left["seq"].tolist(), left["op"], key_texts(left["key"]), left["idr"])))
        self.pool.update((limit, counter, held, last_seq, latest))

    def close(self) -> None:
        pass


def decide_fairly(stream: DataFrame, pools: DataFrame, active: DataFrame, delay: int = DELAY) -> DataFrame:
    """Streaming decisions (``SCHEMA``) for requests that arrive with rising ``seq``, repeats aside.

    A row with ``op`` ``close`` releases all requests that its pool still holds back.
    """
    keep_state_on_disk(stream.sparkSession)
    cfg = pools.select("pool_id", F.col("max_reservations").alias("_max"), F.col("current_reservations").alias("_current"))
    refused = F.when(~is_valid_key(F.col("key")), F.lit(INVALID)).when(F.col("_max").isNull(), F.lit(NO_POOL))
    # numbers without gaps: pandas would turn others into floats
    person = F.when(refused.isNull(), F.col("key").try_cast("long"))
    requests = stream.join(cfg, "pool_id", "left").select(
        F.coalesce(F.col("seq"), F.lit(-1)).alias("seq"), "pool_id", "op", F.coalesce(person, F.lit(-1)).alias("key"), cancelled_id(),
        to_micros("ts").alias("made"), F.coalesce(refused, F.lit(-1)).alias("refused"))
    none = F.lit(None).cast("string")
    seeds = cfg.select("pool_id", "_max", "_current", none.alias("key"), none.alias("idr")).unionByName(
        active.join(cfg, "pool_id").select("pool_id", "_max", "_current", "key", "idr"))
    decided = requests.groupBy("pool_id").transformWithStateInPandas(
        FairProcessor(delay), _DECIDED, "Append", "None", initialState=seeds.groupBy("pool_id"))
    return decided.select("seq", "pool_id", from_micros("due").alias("due_at"), "status")


def run_fair_stream(spark: SparkSession, source: str, pools: DataFrame, active: DataFrame, output_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None, last: bool = True) -> None:
    """Decide the requests available at ``source`` whose turn has come; with ``last``, all of them.

    Each micro-batch replaces its own folder under ``output_dir/decisions``. The closing rows are a
    stream of their own, read from ``output_dir/closing``, so they are recorded in the checkpoint, too.
    """
    closing = f"{output_dir}/closing"
    rows = pools.select(F.lit(None).cast("long").alias("seq"), "pool_id", F.lit(CLOSE).alias("op"), F.lit(None).cast("string").alias("key"),
                        F.lit(None).cast("string").alias("idr"), F.lit(None).cast("timestamp_ntz").alias("ts"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(f"{output_dir}/decisions", batch_id))

    def run() -> None:
        both = file_stream(spark, source, RES_REQUESTS, max_files_per_trigger, REQUEST_BYTES).select(*REQUEST_COLUMNS).unionByName(
            file_stream(spark, closing, RES_REQUESTS).select(*REQUEST_COLUMNS))
        run_available(decide_fairly(both, pools, active).writeStream.outputMode("append"), store, checkpoint_dir)

    rows.limit(0).write.mode("append").parquet(closing)
    run()
    if last:
        rows.write.mode("append").parquet(closing)
        run()


def fair_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """All decisions written so far by :func:`run_fair_stream`."""
    return read_batches(spark, f"{output_dir}/decisions", SCHEMA).select(*SCHEMA.names)

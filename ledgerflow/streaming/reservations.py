"""Reservation requests decided as they arrive (Structured Streaming).

The stream is de-duplicated by ``seq`` (a repeated delivery is decided once, whenever it
arrives), screened against the static pools table for statuses 2 and 9, and the remaining
requests are grouped by pool into a stateful processor. Each pool's state is its limit, its
counter and a map with an entry for each held reservation, of which a micro-batch writes only those
it grants or releases; it is seeded from ``pools`` and ``active`` when the query
first starts and lives in the checkpointed state store afterwards, so a restart resumes
without deciding anything twice. Within a micro-batch a pool's requests are decided in
``seq`` order; a request that arrives after a higher-numbered one is decided on arrival and
never revised (it is flagged ``arrived_late``).

State per pool is bounded by its held reservations; a micro-batch keeps only those of the persons in it
in memory. A pool's requests of one micro-batch are put in
order in one task, so they are passed as numbers where possible, kept as bare columns and decided in
slices, and a micro-batch takes few files at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerflow.functions.keys import is_valid_key
from ledgerflow.operators.reservations import (
    INVALID, NO_POOL, OUTCOME_COLUMNS, REQUEST_COLUMNS, RESERVE, PoolState, active_reservations, attempt_log)
from ledgerflow.sources.schemas import RES_REQUESTS
from ledgerflow.streaming.batches import batch_path, file_stream, keep_state_on_disk, read_batches, run_available

DECISION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pool_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("idr", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("counter", T.LongType()),
    T.StructField("decision_no", T.LongType()),
    T.StructField("arrived_late", T.BooleanType()),
])

#: Keys and times are numbers within the processors.
_DECIDED_SCHEMA = T.StructType([T.StructField(f.name, T.LongType()) if f.name in ("key", "ts") else f for f in DECISION_SCHEMA])

#: Stands for a missing time among microseconds.
NO_TIME = -(1 << 62)
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

#: A micro-batch of requests takes about so many bytes of files.
REQUEST_BYTES = 1 << 26
#: So many requests are decided, and their decisions passed on, at a time.
SLICE = 20_000

_STATE_SCHEMA = "limit LONG, counter LONG, held LONG, max_seq LONG, decided LONG"


def to_micros(ts: str) -> Column:
    """The timestamp ``ts`` as microseconds, which pandas can hold for every timestamp."""
    return F.coalesce(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {ts})"), F.lit(NO_TIME))


def from_micros(micros: str) -> Column:
    """The timestamp of :func:`to_micros`."""
    return F.when(F.col(micros) != NO_TIME, F.expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH})"))


def cancelled_id() -> Column:
    """The id that a cancel names; a reserve needs none."""
    return F.when(F.col("op") != RESERVE, F.col("idr")).alias("idr")


def key_texts(keys: pd.Series | np.ndarray) -> list[str]:
    """Valid keys as text again."""
    return [f"{key:011d}" for key in keys.tolist()]


def gather(frames: Iterable[pd.DataFrame | dict[str, np.ndarray]], names: Iterable[str]) -> dict[str, np.ndarray]:
    """The named columns of all ``frames``; each frame is let go once its columns are copied."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in names}
    for frame in frames:
        for name, columns in parts.items():
            columns.append(np.array(frame[name]))
    return {name: np.concatenate(parts.pop(name)) for name in list(parts)}


def rows_at(columns: dict[str, np.ndarray], places: np.ndarray) -> dict[str, np.ndarray]:
    """The rows of ``columns`` at ``places``, in that order."""
    return {name: column[places] for name, column in columns.items()}


class HeldReservations:
    """A pool's held reservations in the state store, one map entry for each."""

    #: Asking for one entry costs about as much as reading so many in a row.
    READ_AHEAD = 20

    def __init__(self, handle: StatefulProcessorHandle):
        self.entries = handle.getMapState("held", "key STRING", "idr STRING")

    def of(self, keys: np.ndarray, held: int) -> dict[str, str]:
        """The ids that these persons hold; ``held`` is the number of entries in all."""
        wanted = np.unique(keys)
        if not held or not len(wanted):
            return {}
        if len(wanted) * self.READ_AHEAD > held:
            found = {}
            for entries in batched(self.entries.iterator(), SLICE):
                # a key of another form is nobody's who may ask
                persons = np.array([int(key) if len(key) == 11 and key.isdecimal() else -1 for (key,), _ in entries])
                places = np.minimum(np.searchsorted(wanted, persons), len(wanted) - 1)
                found.update((entries[at][0][0], entries[at][1][0]) for at in np.flatnonzero(wanted[places] == persons).tolist())
            return found
        found = {key: self.entries.getValue((key,)) for key in key_texts(wanted)}
        return {key: value[0] for key, value in found.items() if value is not None}

    def change(self, before: dict[str, str], after: dict[str, str]) -> int:
        """Write what differs between the two; returns by how many entries the map has grown."""
        for key in before.keys() - after.keys():
            self.entries.removeKey((key,))
        for key, idr in after.items():
            if before.get(key) != idr:
                self.entries.updateValue((key,), (idr,))
        return len(after) - len(before)


class PoolProcessor(StatefulProcessor):
    """Decides one pool's requests per micro-batch against its stored state."""

    def __init__(self, id_salt: str | None = None):
        self.id_salt = id_salt

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("pool", _STATE_SCHEMA)
        self.reservations = HeldReservations(handle)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        # a pool with many held reservations arrives in several batches, each adding to the state
        seeds = initialState[initialState["key"].notna()]
        held = self.state.get()[2] if self.state.exists() else 0
        held += self.reservations.change({}, dict(zip(seeds["key"], seeds["idr"])))
        self.state.update((int(initialState["_max"].iloc[0]), int(initialState["_current"].iloc[0]), held, None, 0))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = next(rows)
        if self.state.exists():
            limit, counter, held, max_seq, decided = self.state.get()
        else:
            limit, counter, held, max_seq, decided = int(first["_max"].iloc[0]), int(first["_current"].iloc[0]), 0, None, 0
        requests = gather(chain([first], rows), ["seq", "op", "key", "idr", "ts"])
        before = self.reservations.of(requests["key"], held)
        pool = PoolState(int(key[0]), int(limit), int(counter), dict(before))
        order = np.argsort(requests["seq"], kind="stable")
        for start in range(0, len(order), SLICE):
            part = rows_at(requests, order[start:start + SLICE])
            seqs = part["seq"]
            statuses, ids, counters = pool.decide(seqs.tolist(), part["op"].tolist(), key_texts(part["key"]),
                                                  part["idr"].tolist(), self.id_salt)
            yield pd.DataFrame({"seq": seqs, "pool_id": pool.pool_id, "op": part["op"], "key": part["key"], "idr": ids,
                                "ts": part["ts"], "status": statuses, "counter": counters,
                                "decision_no": np.arange(decided + 1, decided + len(seqs) + 1),
                                "arrived_late": False if max_seq is None else seqs < max_seq})
            decided += len(seqs)
        last = int(requests["seq"][order[-1]])
        held += self.reservations.change(before, pool.held)
        self.state.update((pool.limit, pool.counter, held, last if max_seq is None else max(max_seq, last), decided))

    def close(self) -> None:
        pass


def process_request_stream(stream: DataFrame, pools: DataFrame, active: DataFrame | None = None,
                           id_salt: str | None = None) -> DataFrame:
    """Streaming decisions (``DECISION_SCHEMA``) for a stream of requests."""
    keep_state_on_disk(stream.sparkSession)
    cfg = pools.select("pool_id", F.col("max_reservations").alias("_max"),
                       F.col("current_reservations").alias("_current"))
    requests = stream.select(*REQUEST_COLUMNS).dropDuplicates(["seq"])
    screened = requests.join(cfg, "pool_id", "left").withColumn(
        "_pre", F.when(~is_valid_key(F.col("key")), F.lit(INVALID)).when(F.col("_max").isNull(), F.lit(NO_POOL)))
    pending = screened.where(F.col("_pre").isNull()).select(
        "seq", "pool_id", "op", F.col("key").try_cast("long").alias("key"), cancelled_id(), to_micros("ts").alias("ts"), "_max", "_current")
    seeds = cfg.select("pool_id", "_max", "_current", F.lit(None).cast("string").alias("key"),
                       F.lit(None).cast("string").alias("idr"))
    if active is not None:
        seeds = seeds.unionByName(active.join(cfg, "pool_id", "inner").select("pool_id", "_max", "_current", "key", "idr"))
    decided = pending.groupBy("pool_id").transformWithStateInPandas(
        PoolProcessor(id_salt), _DECIDED_SCHEMA, "Append", "None", initialState=seeds.groupBy("pool_id"))
    decided = decided.withColumns({"key": F.lpad(F.col("key").cast("string"), 11, "0"), "ts": from_micros("ts")})
    idr = F.when(F.col("op") == F.lit(RESERVE), F.lit(None).cast("string")).otherwise(F.col("idr"))
    settled = screened.where(F.col("_pre").isNotNull()).select(
        "seq", "pool_id", "op", "key", idr.alias("idr"), "ts", F.col("_pre").cast("int").alias("status"),
        F.lit(None).cast("long").alias("counter"), F.lit(None).cast("long").alias("decision_no"),
        F.lit(False).alias("arrived_late"))
    return decided.unionByName(settled)


def run_request_stream(spark: SparkSession, source: str, pools: DataFrame, active: DataFrame | None,
                       output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       id_salt: str | None = None) -> None:
    """Decide every request available at ``source`` and stop (``availableNow``).

    Each micro-batch writes its decisions to ``output_dir/decisions/batch=<id>``, its audit
    rows to ``output_dir/attempts/batch=<id>`` and the counters of the pools it changed to
    ``output_dir/counters/batch=<id>``, replacing that batch's folders, so a batch
    retried after a failure leaves one copy; the checkpoint records finished batches and the
    pools' state. Calling it again later picks up new files only.
    """
    stream = file_stream(spark, source, RES_REQUESTS, max_files_per_trigger, REQUEST_BYTES)
    decisions = process_request_stream(stream, pools, active, id_salt)

    def store(batch: DataFrame, batch_id: int) -> None:
        path = batch_path(f"{output_dir}/decisions", batch_id)
        batch.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        attempt_log(stored).write.mode("overwrite").parquet(batch_path(f"{output_dir}/attempts", batch_id))
        latest = (stored.where(F.col("decision_no").isNotNull()).groupBy("pool_id")
                  .agg(F.max_by("counter", "decision_no").alias("current_reservations")))
        latest.write.mode("overwrite").parquet(batch_path(f"{output_dir}/counters", batch_id))

    run_available(decisions.writeStream.outputMode("append"), store, checkpoint_dir)


def stream_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """All decisions written so far by :func:`run_request_stream`."""
    return read_batches(spark, f"{output_dir}/decisions", DECISION_SCHEMA)


def stream_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Decisions in the outcome layout: one row per distinct ``seq``."""
    return stream_decisions(spark, output_dir).select(*OUTCOME_COLUMNS)


def stream_active_reservations(spark: SparkSession, output_dir: str, active: DataFrame | None = None) -> DataFrame:
    """Reservations held now: the ``active`` ones the stream started from and its grants, less its releases."""
    return active_reservations(stream_outcomes(spark, output_dir), active)


COUNTERS_SCHEMA = T.StructType([T.StructField("pool_id", T.LongType()),
                               T.StructField("current_reservations", T.LongType())])


def stream_counters(spark: SparkSession, output_dir: str, pools: DataFrame) -> DataFrame:
    """Each pool's counter as last updated by a micro-batch; pools never touched keep theirs.

    Every micro-batch of :func:`run_request_stream` writes the counters of the pools it
    changed; the latest batch of each pool wins.
    """
    updates = read_batches(spark, f"{output_dir}/counters", COUNTERS_SCHEMA)
    latest = updates.groupBy("pool_id").agg(F.max_by("current_reservations", "batch").alias("_counter"))
    return (pools.join(latest, "pool_id", "left")
            .select("pool_id", "max_reservations",
                    F.coalesce(F.col("_counter"), F.col("current_reservations")).alias("current_reservations")))

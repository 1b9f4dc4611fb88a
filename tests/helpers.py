"""Small helpers for the tests: frames from rows, DuckDB over test tables, row comparison."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import re
import weakref
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("fact_history", "res_pools", "res_active", "res_requests", "sale_regions", "employees",
          "sale_facts", "orders", "customer", "nation", "lineitem", "supplier", "events")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    return value


def rows(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same(spark_df, con, sql: str) -> None:
    rel = con.execute(sql)
    names = [d[0].lower() for d in rel.description]
    assert [c.lower() for c in spark_df.columns] == names
    got, expected = rows(spark_df.collect()), rows(rel.fetchall())
    only_spark, only_sql = got - expected, expected - got
    assert not only_spark and not only_sql, (list(only_spark.elements())[:5], list(only_sql.elements())[:5])


VALID_KEY = re.compile(r"[0-9]{11}")


def reservation_model(requests, pools, active, ops=("reserve", "cancel")):
    """Request-by-request model: statuses and ids by seq, final counters, held pairs.

    ``requests`` are tuples (seq, pool_id, op, key, idr); ``pools`` (pool_id, max, current);
    ``active`` (pool_id, key, idr).
    """
    cfg = {p: [m, c] for p, m, c in pools}
    held: dict = {}
    for p, k, i in active:
        held.setdefault(p, {})[k] = i
    out = {}
    seen = set()
    for seq, pool, op, key, idr in sorted(requests, key=lambda r: r[0]):
        if seq in seen or op not in ops:
            continue
        seen.add(seq)
        if not (isinstance(key, str) and VALID_KEY.fullmatch(key)):
            out[seq] = (2, None if op == "reserve" else idr)
        elif pool not in cfg:
            out[seq] = (9, None if op == "reserve" else idr)
        elif op == "reserve":
            c, h = cfg[pool], held.setdefault(pool, {})
            if c[1] >= c[0]:
                out[seq] = (1, None)
            elif key in h:
                out[seq] = (3, None)
            else:
                rid = hashlib.md5(f"{pool}:{seq}".encode()).hexdigest().upper()
                h[key] = rid
                c[1] += 1
                out[seq] = (0, rid)
        else:
            c, h = cfg[pool], held.setdefault(pool, {})
            if idr is not None and h.get(key) == idr:
                del h[key]
                c[1] = max(c[1] - 1, 0)
                out[seq] = (0, idr)
            else:
                out[seq] = (4, idr)
    counters = {p: c[1] for p, c in cfg.items()}
    pairs = {(p, k, i) for p, h in held.items() for k, i in h.items()}
    return out, counters, pairs


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def let_go(frames):
    """Hands out ``frames`` and checks that all but the first and the latest are no longer kept."""
    given = []
    for frame in frames:
        given.append(weakref.ref(frame))
        yield frame
        del frame
        assert sum(kept() is not None for kept in given) <= 2


class StateInMemory:
    """Stands in for the handle of a stateful processor and for its only states, for tests without a stream."""

    def __init__(self):
        self.states = {}

    def getValueState(self, name, schema):
        return self.states.setdefault(name, StateInMemory())

    getMapState = getListState = lambda self, name, *schemas: self.getValueState(name, schemas)
    exists = lambda self: "value" in self.states
    get = lambda self: self.states["value"]
    update = put = lambda self, value: self.states.update(value=value)
    clear = lambda self: self.states.clear()
    iterator = lambda self: iter(list(self.states.items()))
    getValue = lambda self, key: self.states.get(key)
    updateValue = lambda self, key, value: self.states.update({key: value})
    removeKey = lambda self, key: self.states.pop(key)

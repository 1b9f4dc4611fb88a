"""Round trips of the history operators on random small histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators import history as H
from ledgerflow.sources.schemas import FACT_HISTORY

D = dt.datetime

histories = st.lists(
    st.tuples(st.sampled_from([1, 2, 4, 5]), st.integers(1, 5), st.sampled_from([None, "", "a", "b"]),
              st.sampled_from([None, 1, 2]), st.sampled_from([None, D(2024, 1, 1)])),
    min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1]))


def frame(spark, rows):
    return spark.createDataFrame(
        [(p, f, v, None if n is None else Decimal(n), d) for p, f, v, n, d in rows], FACT_HISTORY)


def normalised(rows):
    return {(p, f): (v or None, None if n is None else Decimal(n), d) for p, f, v, n, d in rows}


@settings(max_examples=15, deadline=None)
@given(histories)
def test_ranges_expand_back_to_the_history(spark, rows):
    packs = sorted({r[0] for r in rows})
    expanded = {}
    for r in H.version_ranges(frame(spark, rows)).collect():
        covered = [p for p in packs if r.valid_from_pack <= p <= r.valid_to_pack]
        for p in covered:
            assert (p, r.id_fact) not in expanded
            expanded[(p, r.id_fact)] = (r.col_v1, r.col_n1, r.col_d1)
        assert r.is_current == (r.valid_to_pack == packs[-1])
    assert expanded == normalised(rows)


@settings(max_examples=15, deadline=None)
@given(histories)
def test_current_state_is_each_facts_last_row(spark, rows):
    packs = sorted({r[0] for r in rows})
    table = normalised(rows)
    for r in H.current_state(frame(spark, rows)).collect():
        present = [p for p in packs if (p, r.id_fact) in table]
        assert (r.col_v1, r.col_n1, r.col_d1) == table[(present[-1], r.id_fact)]
        assert r.first_pack == present[0]
        nxt = [p for p in packs if p > present[-1]]
        assert r.deleted_pack == (nxt[0] if nxt else None)

"""Properties of the monthly report on random small inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators import reports as R
from ledgerflow.sources.schemas import EMPLOYEES, SALE_FACTS

D = dt.datetime
LOADED = D(2026, 1, 1)

sales = st.lists(
    st.tuples(st.integers(1, 30), st.sampled_from([None, D(2024, 1, 31, 23, 59, 59), D(2024, 2, 1), D(2024, 6, 15),
                                                   D(2023, 2, 28), D(2024, 7, 1)]),
              st.sampled_from([None, 1, 2, 3, 9]), st.sampled_from([None, -5, 0, 10, 12.5])),
    max_size=30, unique_by=lambda r: r[0])


@settings(max_examples=15, deadline=None)
@given(sales, st.integers(1, 13), st.integers(0, 5))
def test_grid_size_and_totals(spark, unique_rows, months, copies):
    # a repeated id is an exact copy of its row, as the sales table promises
    rows = unique_rows + unique_rows[:copies]
    by_id = {r[0]: r for r in unique_rows}
    facts = spark.createDataFrame([(i, d, e, None if a is None else Decimal(str(a)), LOADED)
                                   for i, d, e, a in rows], SALE_FACTS)
    employees = spark.createDataFrame([(1, "A", None, 1), (2, "B", "X", None), (3, None, None, 2)], EMPLOYEES)
    as_of = dt.date(2024, 7, 10)
    report = R.monthly_report(facts, employees, "employee_id", "dt", "amount", "id", ["first_name"],
                              as_of=as_of, months=months, dedupe_key="id").collect()
    assert len(report) == 3 * months
    start, end = R.month_window(as_of, months)
    kept = [(d, e, a) for i, (_, d, e, a) in by_id.items() if d is not None and e in (1, 2, 3) and start <= d < end]
    assert sum(r.txn_count for r in report) == len(kept)
    assert sum(r.total_amount for r in report) == sum((Decimal(str(a)) for _, _, a in kept if a is not None), Decimal(0))

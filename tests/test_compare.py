"""Snapshot comparison: golden seed data, edge cases, laws and agreement with DuckDB."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same, duck, plan_text
from ledgerflow.functions.text import render_value
from ledgerflow.operators import compare as C
from ledgerflow.operators import history as H
from ledgerflow.plans import comparison as P
from ledgerflow.sources.schemas import FACT_HISTORY

D = dt.datetime


def history(spark, rows):
    return spark.createDataFrame(
        [(p, f, v, None if n is None else Decimal(str(n)), d) for p, f, v, n, d in rows], FACT_HISTORY)


SEED = [
    (1, 100, "A", 10, D(2024, 1, 1)), (1, 101, "B", 20, D(2024, 1, 1)), (1, 102, "C", 30, D(2024, 1, 1)),
    (2, 100, "A", 99, D(2024, 1, 2)), (2, 101, "B", 20, D(2024, 1, 1)), (2, 103, "D", 40, D(2024, 1, 3)),
]


def statuses(df):
    return sorted(tuple(r) for r in df.collect())


def test_seed_statuses_and_cells(spark):
    h = history(spark, SEED)
    status, cells = C.compare_snapshots(h, 1, 2, build_diff=True)
    assert statuses(status) == [(100, 1), (102, 3), (103, 2)]
    assert sorted(tuple(r) for r in cells.collect()) == [
        (100, "COL_D1", "DATE", "2024-01-01 00:00:00", "2024-01-02 00:00:00"),
        (100, "COL_N1", "NUMBER", "10", "99"),
    ]


def test_statuses_only_returns_no_diff(spark):
    status, cells = C.compare_snapshots(history(spark, SEED), 1, 2, build_diff=False)
    assert cells is None and status.count() == 3


def test_joined_entry_point(spark):
    out = C.compare_snapshots_joined(history(spark, SEED), 1, 2)
    assert sorted(tuple(r) for r in out.collect()) == [
        (100, 1, "COL_D1", "DATE", "2024-01-01 00:00:00", "2024-01-02 00:00:00"),
        (100, 1, "COL_N1", "NUMBER", "10", "99"),
        (102, 3, None, None, None, None),
        (103, 2, None, None, None, None),
    ]


def test_separate_status_operators(spark):
    h = history(spark, SEED)
    assert statuses(C.modified_rows(h, 1, 2)) == [(100, 1)]
    assert statuses(C.added_rows(h, 1, 2)) == [(103, 2)]
    assert statuses(C.deleted_rows(h, 1, 2)) == [(102, 3)]


def test_nulls_compare_null_safe_and_with_placeholders(spark):
    rows = [(1, 1, None, None, None), (2, 1, None, None, None),
            (1, 2, None, None, None), (2, 2, None, 5, None),
            (1, 3, None, None, None), (2, 3, "#NULL#", -999999999999, D(1900, 1, 1))]
    h = history(spark, rows)
    assert statuses(C.diff_status(h, 1, 2)) == [(2, 1), (3, 1)]
    assert statuses(C.diff_status(h, 1, 2, null_sentinels=True)) == [(2, 1)]
    cells = C.diff_columns(h, 1, 2).where(F.col("id_fact") == 2).collect()
    assert [tuple(r) for r in cells] == [(2, "COL_N1", "NUMBER", None, "5")]


def test_empty_string_equals_null_unless_strict(spark):
    h = history(spark, [(1, 1, None, 1, None), (2, 1, "", 1, None)])
    assert statuses(C.diff_status(h, 1, 2)) == []
    assert statuses(C.diff_status(h, 1, 2, empty_as_null=False)) == [(1, 1)]


def test_case_numbers_and_time_of_day(spark):
    h = history(spark, [(1, 1, "A", 0.5, D(2024, 1, 1)), (2, 1, "a", 100.250, D(2024, 1, 1, 12, 30))])
    cells = {r.col_name: (r.col_type, r.col_old_value, r.col_new_value) for r in C.diff_columns(h, 1, 2).collect()}
    assert cells == {"COL_V1": ("VARCHAR2", "A", "a"), "COL_N1": ("NUMBER", ".5", "100.25"),
                     "COL_D1": ("DATE", "2024-01-01 00:00:00", "2024-01-01 12:30:00")}


@pytest.mark.parametrize("value,text", [(10, "10"), (100.25, "100.25"), (0.5, ".5"), (-0.5, "-.5"), (0, "0"),
                                        (-12.5, "-12.5"), (100000000, "100000000"), (0.0000000001, ".0000000001")])
def test_number_text(spark, value, text):
    h = history(spark, [(1, 1, None, value, None)])
    row = h.select(render_value(F.col("col_n1"), h.schema["col_n1"].dataType).alias("t")).first()
    assert row.t == text


def test_pack_against_itself_and_unknown_pack(spark):
    h = history(spark, SEED)
    assert statuses(C.diff_status(h, 2, 2)) == []
    assert statuses(C.diff_status(h, 7, 2)) == [(100, 2), (101, 2), (103, 2)]


def test_conflicting_repeat_fails_and_identical_repeat_counts_once(spark):
    ok = history(spark, SEED + [SEED[0]])
    assert statuses(C.diff_status(ok, 1, 2)) == [(100, 1), (102, 3), (103, 2)]
    bad = history(spark, SEED + [(1, 100, "Z", 10, D(2024, 1, 1))])
    with pytest.raises(Exception, match="repeats within one version"):
        C.diff_status(bad, 1, 2).collect()


def test_consecutive_pairs_and_gaps(spark):
    rows = [(1, 1, "a", 1, None), (3, 1, "a", 1, None), (5, 1, "b", 1, None),
            (1, 2, "x", 1, None), (5, 2, "x", 1, None)]
    h = history(spark, rows)
    got = sorted(tuple(r) for r in C.consecutive_statuses(h).collect())
    assert got == [(1, 3, 2, 3), (3, 5, 1, 1), (3, 5, 2, 2)]
    ranges = sorted(tuple(r) for r in H.version_ranges(h).collect())
    assert ranges == [(1, 1, 3, "a", Decimal("1.0000000000"), None, False),
                      (1, 5, 5, "b", Decimal("1.0000000000"), None, True),
                      (2, 1, 1, "x", Decimal("1.0000000000"), None, False),
                      (2, 5, 5, "x", Decimal("1.0000000000"), None, True)]
    state = sorted(tuple(r) for r in H.current_state(h).collect())
    assert state == [(1, "b", Decimal("1.0000000000"), None, 1, 5, None),
                     (2, "x", Decimal("1.0000000000"), None, 1, 5, None)]
    freq = sorted(tuple(r) for r in H.change_frequency(h).collect())
    assert freq == [(1, 1, 0, 0), (2, 0, 1, 1)]


def test_column_change_counts_include_zero_pairs(spark):
    h = history(spark, [(1, 1, "a", 1, None), (2, 2, "a", 1, None), (3, 2, "b", 1, None)])
    got = sorted(tuple(r) for r in C.column_change_counts(h).collect())
    assert got == [(1, 2, "COL_D1", 0), (1, 2, "COL_N1", 0), (1, 2, "COL_V1", 0),
                   (2, 3, "COL_D1", 0), (2, 3, "COL_N1", 0), (2, 3, "COL_V1", 1)]


def test_pack_profile_counts(spark):
    h = history(spark, [(1, 1, "", 1, None), (1, 1, "", 1, None), (1, 2, None, None, D(2024, 1, 1)), (2, 1, "a", 1, None)])
    got = sorted(tuple(r) for r in H.pack_profile(h).collect())
    assert got == [(1, 3, 2, 1, 2, 1, 1), (2, 1, 1, 0, 0, 0, 1)]


def test_any_table_every_type(spark):
    schema = "k int, s string, n double, b boolean, d date, a array<int>, m map<string,int>, st struct<x:int>"
    old = spark.createDataFrame([(1, "a", 1.5, True, dt.date(2024, 1, 1), [1, 2], {"x": 1, "y": 2}, (1,)),
                                 (2, "b", 2.0, False, None, None, None, None)], schema)
    new = spark.createDataFrame([(1, "a", 1.25, False, dt.date(2024, 1, 2), [2, 1], {"y": 2, "x": 1}, (2,)),
                                 (3, "c", None, None, None, None, None, None)], schema)
    status, cells = C.diff_tables(old, new, "k")
    assert statuses(status) == [(1, 1), (2, 3), (3, 2)]
    got = {r.col_name: (r.col_old_value, r.col_new_value) for r in cells.collect()}
    assert got == {"N": ("1.5", "1.25"), "B": ("true", "false"), "D": ("2024-01-01", "2024-01-02"),
                   "A": ("[1,2]", "[2,1]"), "ST": ('{"x":1}', '{"x":2}')}
    with pytest.raises(ValueError):
        C.diff_tables(old, new.drop("s"), "k")


def test_maps_are_compared_at_any_depth_and_keep_their_type_name(spark):
    schema = "k int, m map<string,int>, s struct<x:int,m:map<string,int>>, a array<map<string,int>>"
    old = spark.createDataFrame([(1, {"x": 1, "y": 2}, (1, {"p": 1, "q": 2}), [{"x": 1}]),
                                 (2, {"x": 1, "y": 2}, (1, {"p": 1, "q": 2}), None)], schema)
    new = spark.createDataFrame([(1, {"y": 2, "x": 3}, (1, {"q": 2, "p": 5}), [{"x": 2}]),
                                 (2, {"y": 2, "x": 1}, (1, {"q": 2, "p": 1}), None)], schema)
    status, cells = C.diff_tables(old, new, "k")
    assert statuses(status) == [(1, 1)]
    assert {r.col_name: r.col_type for r in cells.collect()} == {
        "M": "MAP<STRING,INT>", "S": "STRUCT<X:INT,M:MAP<STRING,INT>>", "A": "ARRAY<MAP<STRING,INT>>"}


@pytest.mark.parametrize("value,text", [(1e-20, ".00000000000000000001"), (2.5e-7, ".00000025"), (-0.5, "-.5"), (0.0, "0"),
                                        (-0.0, "0"), (1.25, "1.25"), (1.5e25, "15" + "0" * 24), (123456789.125, "123456789.125"),
                                        (1e7, "10000000"), (float("inf"), "Infinity"), (float("nan"), "NaN"), (None, None)])
def test_text_of_doubles_has_no_exponent(spark, value, text):
    frame = spark.createDataFrame([(value,)], "x double")
    assert frame.select(render_value(F.col("x"), frame.schema["x"].dataType).alias("t")).first().t == text


def test_placeholders_fit_small_number_types(spark):
    schema = "k int, i int, b byte, d decimal(5,2)"
    old = spark.createDataFrame([(1, None, None, None), (2, 5, 1, Decimal("1.50"))], schema)
    new = spark.createDataFrame([(1, None, None, None), (2, None, 1, Decimal("1.25"))], schema)
    status, cells = C.diff_tables(old, new, "k", null_sentinels=True)
    assert statuses(status) == [(2, 1)]
    assert {r.col_name: r.col_old_value for r in cells.collect()} == {"I": "5", "D": "1.5"}


def test_history_is_shuffled_once(spark, sf_dir):
    assert plan_text(P.diff_status(spark, sf_dir)).count("hashpartitioning(") == 1


small_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 6), st.sampled_from([None, "", "a", "A"]),
              st.sampled_from([None, 0, 1, 2.5]), st.sampled_from([None, D(2024, 1, 1), D(2024, 1, 2)])),
    max_size=20, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=15, deadline=None)
@given(small_rows)
def test_swapping_packs_swaps_added_and_deleted(spark, rows):
    h = history(spark, rows)
    forward = dict(statuses(C.diff_status(h, 1, 2)))
    backward = dict(statuses(C.diff_status(h, 2, 1)))
    swap = {1: 1, 2: 3, 3: 2}
    assert {k: swap[v] for k, v in forward.items()} == backward
    pair = sorted((f, s) for o, n, f, s in (tuple(r) for r in C.consecutive_statuses(h).collect()) if (o, n) == (1, 2))
    if {1, 2} <= {r[0] for r in rows}:
        assert pair == sorted(forward.items())
    cells = {r.id_fact for r in C.diff_columns(h, 1, 2).collect()}
    assert cells == {k for k, v in forward.items() if v == 1}


COMPARISON_SQL = {
    "select_snapshot": P.SNAPSHOT_SQL, "modified_rows": P.MODIFIED_FACTS_SQL,
    "added_rows": P.ADDED_FACTS_SQL, "deleted_rows": P.DELETED_FACTS_SQL, "diff_status": P.CHANGED_FACTS_SQL,
    "diff_columns": P.CHANGED_CELLS_SQL, "render_values": P.RENDERED_VALUES_SQL,
    "compare_snapshots": P.STATUSES_WITH_CELLS_SQL,
    "diff_status_placeholder_nulls": P.CHANGED_FACTS_PLACEHOLDER_NULLS_SQL,
    "diff_status_empty_strict": P.CHANGED_FACTS_EMPTY_STRICT_SQL,
    "consecutive_pack_changes": P.CONSECUTIVE_STATUSES_SQL, "column_change_counts": P.COLUMN_CHANGE_COUNTS_SQL,
    "consecutive_cell_changes": P.CONSECUTIVE_CELLS_SQL, "fact_version_ranges": P.VERSION_RANGES_SQL,
    "current_facts_merge": P.CURRENT_STATE_SQL, "fact_change_frequency": P.CHANGE_FREQUENCY_SQL,
    "pack_profile": P.PACK_PROFILE_SQL, "load_fact_history": P.DEDUPED_HISTORY_SQL,
    "compare_fact_packs": P.CHANGED_FACTS_SQL, "write_statuses": P.CHANGED_FACTS_SQL,
}


@pytest.mark.parametrize("name", sorted(COMPARISON_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_agree_with_duckdb(spark, data_root, name, folder):
    import os
    base = os.path.join(data_root, folder)
    assert_same(getattr(P, name)(spark, base), duck(base), COMPARISON_SQL[name])


def test_stored_history_prunes_by_pack(spark, sf_dir):
    stored = P.load_fact_history(spark, sf_dir)
    plan = plan_text(stored.where(F.col("id_pack") == 2))
    assert "PartitionFilters: [isnotnull(id_pack" in plan and "(id_pack#" in plan and " = 2)]" in plan

"""Sales reports: a small seed data set, decisions on NULLs, ties and periods, and
agreement with DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, plan_text
from ledgerflow.operators import reports as R
from ledgerflow.plans import reporting as P
from ledgerflow.sources.schemas import EMPLOYEES, SALE_FACTS, SALE_REGIONS

D = dt.datetime
LOADED = D(2026, 1, 1)

REGIONS = [(1, "Polska Północ"), (2, "Polska Południe"), (3, "Polska Zachód")]
EMPLOYEE_ROWS = [(1, "Jan", "Kowalski", 1), (2, "Anna", "Nowak", 1), (3, "Piotr", "Wiśniewski", 2),
                 (4, "Kasia", "Zielińska", 2), (5, "Tomek", "Lewandowski", 3)]
SALES = [(1, D(2023, 1, 15), 1, 100), (2, D(2023, 6, 10), 2, 200), (3, D(2024, 2, 5), 1, 500),
         (4, D(2024, 2, 10), 1, 700), (5, D(2024, 2, 12), 2, 300), (6, D(2024, 2, 20), 3, 900),
         (7, D(2024, 2, 25), 3, 400), (8, D(2024, 2, 28), 4, 1000), (9, D(2024, 3, 5), 1, 150),
         (10, D(2024, 11, 15), 2, 250), (11, D(2025, 1, 10), 3, 300), (12, D(2025, 4, 18), 4, 450),
         (13, D(2025, 8, 22), 5, 800)]


def frames(spark, sales=SALES, employees=EMPLOYEE_ROWS, regions=REGIONS):
    facts = spark.createDataFrame(
        [(i, d, e, None if a is None else Decimal(str(a)), LOADED) for i, d, e, a in sales], SALE_FACTS)
    return facts, spark.createDataFrame(employees, EMPLOYEES), spark.createDataFrame(regions, SALE_REGIONS)


def monthly(spark, as_of, **kw):
    facts, emps, _ = frames(spark, **kw)
    return R.monthly_report(facts, emps, "employee_id", "dt", "amount", "id", ["first_name", "last_name"],
                            as_of=as_of, dedupe_key="id")


def best(spark, n=1, nulls_first=False, **kw):
    facts, emps, regs = frames(spark, **kw)
    totals = R.period_totals(facts, emps, regs, "employee_id", "id", "region_id", "id", "dt", "amount",
                             dt.date(2024, 2, 1), dt.date(2024, 3, 1), dedupe_key="id")
    totals = totals.select(regs["id"].alias("region_id"), emps["id"].alias("employee_id"), "total_amount")
    return R.top_per_group(totals, ["region_id"], "total_amount", ["employee_id"], n=n, nulls_first=nulls_first)


def test_february_totals_and_winners(spark):
    assert sorted((r.region_id, r.employee_id, float(r.total_amount)) for r in best(spark).collect()) == [
        (1, 1, 1200.0), (2, 3, 1300.0)]


@pytest.mark.parametrize("as_of,expected", [
    (dt.date(2025, 11, 15), {(2, "2024-11"): (1, 250, 250, 250), (3, "2025-01"): (1, 300, 300, 300),
                             (4, "2025-04"): (1, 450, 450, 450), (5, "2025-08"): (1, 800, 800, 800)}),
    (dt.date(2024, 3, 15), {(1, "2024-02"): (2, 1200, 600, 700), (2, "2023-06"): (1, 200, 200, 200),
                            (2, "2024-02"): (1, 300, 300, 300), (3, "2024-02"): (2, 1300, 650, 900),
                            (4, "2024-02"): (1, 1000, 1000, 1000)}),
])
def test_monthly_report_zero_filled(spark, as_of, expected):
    rows = monthly(spark, as_of).collect()
    assert len(rows) == 60
    nonzero = {(r.id, r.year_month): (r.txn_count, float(r.total_amount), r.avg_amount, float(r.max_amount))
               for r in rows if r.txn_count}
    assert nonzero == expected
    assert all(r.total_amount == 0 and r.avg_amount == 0 and r.max_amount == 0 for r in rows if not r.txn_count)


def test_null_and_negative_amounts(spark):
    sales = [(1, D(2024, 2, 1), 1, None), (2, D(2024, 3, 1), 2, 10), (3, D(2024, 3, 2), 2, None),
             (4, D(2024, 4, 1), 3, -5)]
    rows = {(r.id, r.year_month): (r.txn_count, float(r.total_amount), r.avg_amount, float(r.max_amount))
            for r in monthly(spark, dt.date(2024, 5, 20), sales=sales).collect() if r.txn_count}
    assert rows == {(1, "2024-02"): (1, 0.0, None, 0.0), (2, "2024-03"): (2, 10.0, 10.0, 10.0),
                    (3, "2024-04"): (1, -5.0, -5.0, -5.0)}


def test_month_edges_and_window(spark):
    sales = [(1, D(2024, 2, 29, 23, 59, 59), 1, 1), (2, D(2024, 3, 1), 1, 2), (3, D(2023, 3, 1), 1, 4)]
    rows = {r.year_month: r.txn_count for r in monthly(spark, dt.date(2024, 3, 10), sales=sales).collect() if r.id == 1}
    assert rows["2024-02"] == 1 and rows["2023-03"] == 1 and "2024-03" not in rows and len(rows) == 12


def test_missing_employee_or_region(spark):
    sales = [(1, D(2024, 2, 5), None, 10), (2, D(2024, 2, 5), 6, 10), (3, D(2024, 2, 5), 99, 10)]
    emps = EMPLOYEE_ROWS + [(6, "Ola", None, None)]
    assert best(spark, sales=sales, employees=emps).count() == 0
    rows = [r for r in monthly(spark, dt.date(2024, 3, 1), sales=sales, employees=emps).collect() if r.txn_count]
    assert [(r.id, r.txn_count) for r in rows] == [(6, 1)]


def test_ties_go_to_lowest_key_and_nulls_rank_last(spark):
    sales = [(1, D(2024, 2, 5), 2, 10), (2, D(2024, 2, 6), 1, 10), (3, D(2024, 2, 7), 3, None),
             (4, D(2024, 2, 7), 4, 5)]
    assert sorted((r.region_id, r.employee_id) for r in best(spark, sales=sales).collect()) == [(1, 1), (2, 4)]
    assert sorted((r.region_id, r.employee_id) for r in best(spark, sales=sales, nulls_first=True).collect()) == [
        (1, 1), (2, 3)]
    top = best(spark, n=3, sales=sales).where("region_id = 1").orderBy("employee_id").collect()
    assert [r.employee_id for r in top] == [1, 2]


def test_repeated_sale_counts_once(spark):
    rows = monthly(spark, dt.date(2024, 3, 1), sales=[(1, D(2024, 2, 5), 1, 10), (1, D(2024, 2, 5), 1, 10)]).collect()
    assert [r.txn_count for r in rows if r.txn_count] == [1]


def test_top_n_plans_a_partial_group_limit(spark, sf_dir):
    plan = plan_text(P.top_n_per_group(spark, sf_dir))
    assert "WindowGroupLimit" in plan


def test_period_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_text(P.period_totals(spark, sf_dir))
    assert "GreaterThanOrEqual(dt,2024-02-01T00:00)" in plan and "LessThan(dt,2024-03-01T00:00)" in plan


def test_quantiles_within_five_percent(spark, sf_dir):
    facts = spark.read.parquet(f"{sf_dir}/sale_facts.parquet").dropDuplicates(["id"])
    emps = spark.read.parquet(f"{sf_dir}/employees.parquet").where("region_id IS NOT NULL")
    amounts = (facts.where((F.col("dt") >= D(2024, 1, 1)) & (F.col("dt") < D(2025, 1, 1)) & F.col("amount").isNotNull())
               .join(emps, facts.employee_id == emps.id).select("region_id", F.col("amount").cast("double")).toPandas())
    got = {r.region_id: r for r in P.approx_amount_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(amounts.region_id)
    for region, group in amounts.groupby("region_id"):
        values = sorted(group.amount)
        assert got[region].sales == len(values)
        for p, est in ((0.5, got[region].p50), (0.9, got[region].p90)):
            exact = next(v for i, v in enumerate(values, 1) if i >= p * len(values))
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9


REPORT_SQL = {
    "region_monthly_totals": P.REGION_MONTHLY_TOTALS_SQL, "monthly_top_seller": P.MONTHLY_TOP_SELLER_SQL,
    "inactive_employees": P.INACTIVE_EMPLOYEES_SQL, "best_customer_per_nation": P.BEST_CUSTOMER_SQL,
    "late_sales_by_month": P.LATE_SALES_SQL,
}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_agree_with_duckdb(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    assert_same(getattr(P, name)(spark, base), duck(base), REPORT_SQL[name])


def test_views_are_queryable_by_name(spark, sf_dir):
    P.register_report_views(spark, sf_dir)
    assert spark.sql(f"SELECT COUNT(*) AS n FROM {P.MONTHLY_VIEW}").first().n == \
        spark.read.parquet(f"{sf_dir}/employees.parquet").count() * 12


def test_month_spine_lists_full_months_before_as_of(spark):
    months = [r.month for r in R.month_spine(spark, dt.date(2024, 3, 15)).collect()]
    assert months[0] == dt.date(2023, 3, 1) and months[-1] == dt.date(2024, 2, 1) and len(months) == 12
    assert [r.month for r in R.month_spine(spark, dt.date(2024, 1, 31), months=2).collect()] == [
        dt.date(2023, 11, 1), dt.date(2023, 12, 1)]


def sales_of(spark, base, until=None):
    """Each sale with date and seller once: ``(seller, date, amount)``."""
    rows = {r.id: r for r in spark.read.parquet(f"{base}/sale_facts.parquet").collect()}.values()
    return [(r.employee_id, r.dt, r.amount) for r in rows
            if r.dt and r.employee_id is not None and (until is None or r.loaded_at < until)]


def figures(sales):
    """Count, total, average and maximum of each seller and month, worked out sale by sale."""
    held = defaultdict(list)
    for seller, when, amount in sales:
        held[seller, f"{when:%Y-%m}"].append(amount)
    result = {}
    for key, amounts in held.items():
        known = [a for a in amounts if a is not None]
        result[key] = (len(amounts), sum(known), float(sum(known)) / len(known) if known else None, max(known, default=0))
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_report_agrees_with_a_plain_count(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected, months = figures(sales_of(spark, base)), [f"2024-{m}" for m in (11, 12)] + [f"2025-{m:02}" for m in range(1, 11)]
    found = {(r.employee_id, r.year_month): (r.txn_count, r.total_amount, r.avg_amount, r.max_amount)
             for r in P.monthly_report(spark, base).collect()}
    employees = [r.id for r in spark.read.parquet(f"{base}/employees.parquet").collect()]
    assert set(found) == {(e, m) for e in employees for m in months}
    for key, row in found.items():
        count, total, average, largest = expected.get(key, (0, 0, 0, 0))
        assert (row[0], row[1], row[3]) == (count, total, largest)
        assert row[2] is None if average is None else float(row[2]) == pytest.approx(average, abs=1e-4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_sellers_agree_with_a_plain_count(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    regions = {r.id for r in spark.read.parquet(f"{base}/sale_regions.parquet").collect()}
    region = {r.id: r.region_id for r in spark.read.parquet(f"{base}/employees.parquet").collect()}
    totals = defaultdict(list)
    for (seller, month), (_, total, average, _) in figures(sales_of(spark, base)).items():
        if month == "2024-02" and region.get(seller) in regions:
            totals[region[seller]].append((average is None, -total, seller))
    best = {(r.region_id, r.employee_id) for r in P.top_per_group(spark, base).collect()}
    assert best == {(name, min(sellers)[2]) for name, sellers in totals.items()}
    three = {(r.region_id, r["rank"], r.employee_id) for r in P.top_n_per_group(spark, base).collect()}
    assert three == {(name, k + 1, s[2]) for name, sellers in totals.items() for k, s in enumerate(sorted(sellers)[:3])}


def test_restated_cells_agree_with_a_plain_count(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    before, after = figures(sales_of(spark, base, dt.datetime(2025, 11, 15))), figures(sales_of(spark, base))
    employees = {r.id for r in spark.read.parquet(f"{base}/employees.parquet").collect()}
    expected = {}
    for key, now in after.items():
        old = before.get(key, (0, 0, 0, 0))
        for name, k in (("TXN_COUNT", 0), ("TOTAL_AMOUNT", 1), ("MAX_AMOUNT", 3)):
            if key[0] in employees and "2024-11" <= key[1] <= "2025-10" and old[k] != now[k]:
                expected[*key, name] = (old[k], now[k])
    found = {(r.employee_id, r.year_month, r.col_name): (Decimal(r.col_old_value), Decimal(r.col_new_value))
             for r in P.report_restatements(spark, base).collect()}
    assert found == expected

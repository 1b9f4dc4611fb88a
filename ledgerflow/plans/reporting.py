"""Sales report jobs over ``sale_facts``, ``employees`` and ``sale_regions`` of a folder, and the
same reports over ``orders`` / ``customer`` / ``nation`` and ``lineitem`` / ``supplier``.

Report dates are parameters with the defaults the reports were specified with, so a job
never reads the clock when a date is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import year_month
from ledgerflow.operators import reports as R
from ledgerflow.operators.summaries import monthly_summaries, rolling_medians
from ledgerflow.operators.upkeep import register_views, write_results
from ledgerflow.session import fresh_path
from ledgerflow.sources.tables import read_table

AS_OF = dt.date(2025, 11, 15)
FEB_2024 = (dt.date(2024, 2, 1), dt.date(2024, 3, 1))
MONTHLY_VIEW, BEST_SELLERS_VIEW = "monthly_sales_report", "best_sellers_feb_2024"


def _sales(spark, base_dir):
    return (read_table(spark, base_dir, "sale_facts"), read_table(spark, base_dir, "employees"),
            read_table(spark, base_dir, "sale_regions"))


POSTINGS = "employee_id long, txn_count long, regular_amount decimal(28,2), correction_amount decimal(28,2), year_month string"


def close_months(sales: DataFrame, output_dir: str) -> DataFrame:
    """Post sales to accounting months; those without date or seller go to a table of their own.

    Late sales are corrections of the month in which they arrive, so closed months keep their figures.
    The tables under ``output_dir`` are partitioned by month. A later run replaces only the months that
    were open when the last one ended, and reads only sales that can belong to them; ``closes`` keeps
    how far each run has got. A run that fails is simply repeated.
    """
    spark = sales.sparkSession
    loaded = year_month(F.col("loaded_at"))
    write_results(spark.createDataFrame([], "loaded_until timestamp_ntz"), f"{output_dir}/closes", "append")
    until = spark.read.parquet(f"{output_dir}/closes").agg(F.max("loaded_until")).first()[0]
    latest = sales.agg(F.max("loaded_at").alias("loaded_until"))
    if until is not None:
        # a sale loaded from now on is posted to a month that ends later than this
        open_from = dt.datetime(until.year, until.month, 1)
        sales = sales.where((F.col("dt") >= F.lit(open_from)) | (F.col("loaded_at") >= F.lit(open_from)))
    complete = F.col("dt").isNotNull() & F.col("employee_id").isNotNull()
    month = F.when(complete, R.accounting_month("dt", "loaded_at")).otherwise(loaded)
    if until is not None:
        sales = sales.where(month >= F.lit(f"{open_from:%Y-%m}"))
    sales = sales.dropDuplicates(["id"])
    write_results(sales.where(~complete).withColumn("loaded_month", loaded), f"{output_dir}/unposted", "overwrite_partitions",
                  ["loaded_month"])
    postings = R.monthly_postings(sales.where(complete), "employee_id", "dt", "amount", "loaded_at")
    write_results(postings.repartition("year_month"), f"{output_dir}/postings", "overwrite_partitions", ["year_month"])
    write_results(latest, f"{output_dir}/closes", "append")
    return spark.read.schema(POSTINGS).parquet(f"{output_dir}/postings").select(*postings.columns)


def month_close_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Post every sale once to an accounting month; later runs with the same folder go on from there."""
    return close_months(read_table(spark, base_dir, "sale_facts"), output_dir or fresh_path(spark, "month_close"))


def match_refunds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each refund with the sale it pays back, if there is one."""
    sales = read_table(spark, base_dir, "sale_facts").dropDuplicates(["id"])
    return R.match_refunds(sales, "employee_id", "id", "dt", "amount")


def rolling_median_sales(spark: SparkSession, base_dir: str, first=dt.date(2024, 11, 1), months: int = 12,
                         output_dir: str | None = None) -> DataFrame:
    """Median sale per region over the twelve months up to each report month, from stored monthly summaries."""
    sales, employees, _ = _sales(spark, base_dir)
    path = f"{output_dir or fresh_path(spark, 'sales_summaries')}/monthly"
    write_results(monthly_summaries(sales.dropDuplicates(["id"]), "employee_id", "dt", "amount"), path)
    return rolling_medians(spark.read.parquet(path), employees.select(F.col("id").alias("employee_id"), "region_id"),
                           "employee_id", "region_id", first, months)


def _employee_report(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "employee_id")


def monthly_report(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Zero-filled twelve-month figures per employee."""
    facts, employees, _ = _sales(spark, base_dir)
    report = R.monthly_report(facts, employees, "employee_id", "dt", "amount", "id",
                              ["first_name", "last_name"], as_of=as_of, dedupe_key="id")
    return _employee_report(report)


def _period_totals(spark, base_dir, start, end) -> DataFrame:
    facts, employees, regions = _sales(spark, base_dir)
    totals = R.period_totals(facts, employees, regions, "employee_id", "id", "region_id", "id",
                             "dt", "amount", start, end, dedupe_key="id")
    return totals.select(regions["id"].alias("region_id"), regions["name"].alias("region_name"),
                         employees["id"].alias("employee_id"), "first_name", "last_name", "total_amount")


def period_totals(spark: SparkSession, base_dir: str, start=FEB_2024[0], end=FEB_2024[1]) -> DataFrame:
    """Sales total per region and employee in ``[start, end)``."""
    return _period_totals(spark, base_dir, start, end)


def top_per_group(spark: SparkSession, base_dir: str, start=FEB_2024[0], end=FEB_2024[1]) -> DataFrame:
    """The best seller of each region in the period (NULL totals last, lowest id on ties)."""
    return R.top_per_group(_period_totals(spark, base_dir, start, end), ["region_id"],
                           "total_amount", ["employee_id"])


def top_per_group_nulls_first(spark: SparkSession, base_dir: str, start=FEB_2024[0],
                              end=FEB_2024[1]) -> DataFrame:
    """The best seller with descending order putting an all-NULL total first."""
    return R.top_per_group(_period_totals(spark, base_dir, start, end), ["region_id"],
                           "total_amount", ["employee_id"], nulls_first=True)


def top_n_per_group(spark: SparkSession, base_dir: str, n: int = 3, start=FEB_2024[0],
                    end=FEB_2024[1]) -> DataFrame:
    """The ``n`` best sellers of each region, ranked from 1."""
    return R.top_per_group(_period_totals(spark, base_dir, start, end), ["region_id"],
                           "total_amount", ["employee_id"], n=n, rank_col="rank")


def region_monthly_totals(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Zero-filled twelve-month count and total per region."""
    facts, employees, regions = _sales(spark, base_dir)
    out = R.group_monthly_totals(facts, employees, regions, "employee_id", "id", "region_id", "id",
                                 ["name"], "dt", "amount", as_of=as_of, dedupe_key="id")
    return out.select(F.col("id").alias("region_id"), F.col("name").alias("region_name"),
                      "year_month", "txn_count", "total_amount")


def monthly_top_seller(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Best seller of each region in each month of the window."""
    facts, employees, regions = _sales(spark, base_dir)
    out = R.monthly_top(facts, employees, regions, "employee_id", "id", "region_id", "id",
                        "dt", "amount", as_of=as_of, dedupe_key="id")
    return out.select(F.col("_group").alias("region_id"), "year_month",
                      F.col("_key").alias("employee_id"), "total_amount")


def inactive_employees(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Employees without a sale in the twelve full months before ``as_of``."""
    facts, employees, _ = _sales(spark, base_dir)
    out = R.inactive_entities(facts, employees, "employee_id", "id", "dt", as_of=as_of)
    return out.select(F.col("id").alias("employee_id"), "first_name", "last_name", "region_id")


def report_restatements(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Report cells changed by sales loaded on or after the report date."""
    facts, employees, _ = _sales(spark, base_dir)
    return R.restatements(facts, _employee_report(employees), "employee_id", "employee_id", "dt",
                          "amount", "loaded_at", known_before=as_of, as_of=as_of, dedupe_key="id")


def late_sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sales month: sales, and those loaded after the month closed."""
    facts = read_table(spark, base_dir, "sale_facts")
    return R.late_by_month(facts, "dt", "amount", "loaded_at", dedupe_key="id")


def approx_amount_quantiles(spark: SparkSession, base_dir: str, start=dt.date(2024, 1, 1),
                            end=dt.date(2025, 1, 1)) -> DataFrame:
    """Approximate median and 90th percentile of sale amounts per region."""
    facts, employees, _ = _sales(spark, base_dir)
    out = R.amount_quantiles(facts, employees, "employee_id", "id", "region_id", "dt", "amount",
                             start, end, dedupe_key="id")
    return out.withColumnRenamed("_group", "region_id")


def monthly_sales_report_job(spark: SparkSession, base_dir: str, as_of=AS_OF,
                             output_dir: str | None = None) -> DataFrame:
    """Store the monthly report (replacing an earlier run) and register it as a view."""
    output_dir = output_dir or fresh_path(spark, "monthly_report")
    write_results(monthly_report(spark, base_dir, as_of), output_dir, "overwrite")
    stored = spark.read.parquet(output_dir)
    register_views(spark, {MONTHLY_VIEW: stored})
    return spark.table(MONTHLY_VIEW)


def best_sellers_report_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the February 2024 best seller per region and register it as a view."""
    output_dir = output_dir or fresh_path(spark, "best_sellers")
    write_results(top_per_group(spark, base_dir), output_dir, "overwrite")
    register_views(spark, {BEST_SELLERS_VIEW: spark.read.parquet(output_dir)})
    return spark.table(BEST_SELLERS_VIEW)


def register_report_views(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Register both reports as views and return the best sellers read by name."""
    register_views(spark, {MONTHLY_VIEW: monthly_report(spark, base_dir, as_of),
                           BEST_SELLERS_VIEW: top_per_group(spark, base_dir)})
    return spark.sql(f"SELECT * FROM {BEST_SELLERS_VIEW}")


# ------------------------------------------------------------ the same reports over orders

ORDERS_AS_OF = dt.date(1998, 1, 15)
FEB_1996 = (dt.date(1996, 2, 1), dt.date(1996, 3, 1))
MONEY = "decimal(18,2)"


def customer_monthly_report(spark: SparkSession, base_dir: str, as_of=ORDERS_AS_OF) -> DataFrame:
    """Zero-filled twelve-month order count and value per customer (orders as sales)."""
    orders, customers = read_table(spark, base_dir, "orders"), read_table(spark, base_dir, "customer")
    return R.monthly_report(orders, customers, "o_custkey", "o_orderdate", "o_totalprice", "c_custkey",
                            ["c_name"], as_of=as_of, amount_type=MONEY)


def supplier_monthly_report(spark: SparkSession, base_dir: str, as_of=ORDERS_AS_OF) -> DataFrame:
    """Zero-filled twelve-month line count and value per supplier (every line item a sale)."""
    lines, suppliers = read_table(spark, base_dir, "lineitem"), read_table(spark, base_dir, "supplier")
    return R.monthly_report(lines, suppliers, "l_suppkey", "l_shipdate", "l_extendedprice", "s_suppkey",
                            ["s_name"], as_of=as_of, amount_type=MONEY)


def best_customer_per_nation(spark: SparkSession, base_dir: str, start=FEB_1996[0],
                             end=FEB_1996[1]) -> DataFrame:
    """The customer with the highest order value in each nation for the period."""
    orders = read_table(spark, base_dir, "orders")
    customers = read_table(spark, base_dir, "customer")
    nations = read_table(spark, base_dir, "nation")
    totals = R.period_totals(orders, customers, nations, "o_custkey", "c_custkey", "c_nationkey",
                             "n_nationkey", "o_orderdate", "o_totalprice", start, end, amount_type=MONEY)
    best = R.top_per_group(totals, ["n_nationkey"], "total_amount", ["c_custkey"])
    return best.select("n_nationkey", "n_name", "c_custkey", "c_name", "total_amount")


# ---------------------------------------------------------------- cross-check SQL (DuckDB)
# A calendar cross joined with the entities and a range join to the sales, aggregated
# after joining: a different plan from the one above, for checking it.

_SALES = ("SELECT DISTINCT id AS k, dt, employee_id AS seller, amount FROM sale_facts "
          "WHERE dt IS NOT NULL AND employee_id IS NOT NULL")

BEST_CUSTOMER_SQL = (
    "SELECT n_nationkey, n_name, c_custkey, c_name, total_amount FROM ("
    "SELECT n.n_nationkey, n.n_name, c.c_custkey, c.c_name, SUM(CAST(o.o_totalprice AS DECIMAL(18,2))) AS total_amount, "
    "ROW_NUMBER() OVER (PARTITION BY n.n_nationkey ORDER BY SUM(CAST(o.o_totalprice AS DECIMAL(18,2))) DESC NULLS LAST, "
    "c.c_custkey) AS rn FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey "
    "JOIN nation n ON c.c_nationkey = n.n_nationkey "
    "WHERE o.o_orderdate >= TIMESTAMP '1996-02-01' AND o.o_orderdate < TIMESTAMP '1996-03-01' "
    "GROUP BY n.n_nationkey, n.n_name, c.c_custkey, c.c_name) WHERE rn = 1")

_WINDOW_MONTHS = ("months AS (SELECT CAST(m AS DATE) AS m FROM generate_series(DATE '2024-11-01', DATE '2025-10-01', "
                  "INTERVAL 1 MONTH) t(m))")

REGION_MONTHLY_TOTALS_SQL = (
    f"WITH {_WINDOW_MONTHS},\ns AS ({_SALES}),\n"
    "placed AS (SELECT s.*, e.region_id FROM s JOIN employees e ON s.seller = e.id)\n"
    "SELECT r.id AS region_id, r.name AS region_name, strftime(months.m, '%Y-%m') AS year_month, "
    "COUNT(p.k) AS txn_count, COALESCE(SUM(p.amount), 0) AS total_amount "
    "FROM sale_regions r CROSS JOIN months LEFT JOIN placed p ON p.region_id = r.id "
    "AND p.dt >= months.m AND p.dt < months.m + INTERVAL 1 MONTH GROUP BY r.id, r.name, months.m")

MONTHLY_TOP_SELLER_SQL = (
    f"WITH {_WINDOW_MONTHS},\ns AS ({_SALES}),\n"
    "t AS (SELECT e.region_id, months.m, s.seller AS employee_id, SUM(s.amount) AS total_amount "
    "FROM s JOIN months ON s.dt >= months.m AND s.dt < months.m + INTERVAL 1 MONTH "
    "JOIN employees e ON s.seller = e.id JOIN sale_regions r ON e.region_id = r.id "
    "GROUP BY e.region_id, months.m, s.seller)\n"
    "SELECT region_id, strftime(m, '%Y-%m') AS year_month, employee_id, total_amount FROM ("
    "SELECT *, ROW_NUMBER() OVER (PARTITION BY region_id, m ORDER BY total_amount DESC NULLS LAST, employee_id) AS rn "
    "FROM t) WHERE rn = 1")

INACTIVE_EMPLOYEES_SQL = (
    "SELECT e.id AS employee_id, e.first_name, e.last_name, e.region_id FROM employees e WHERE NOT EXISTS ("
    "SELECT 1 FROM sale_facts s WHERE s.employee_id = e.id AND s.dt >= TIMESTAMP '2024-11-01' "
    "AND s.dt < TIMESTAMP '2025-11-01')")

LATE_SALES_SQL = (
    "SELECT strftime(dt, '%Y-%m') AS year_month, COUNT(*) AS sales, "
    "COUNT(*) FILTER (WHERE loaded_at >= date_trunc('month', dt) + INTERVAL 1 MONTH) AS late_sales, "
    "COALESCE(SUM(amount) FILTER (WHERE loaded_at >= date_trunc('month', dt) + INTERVAL 1 MONTH), 0) AS late_amount "
    "FROM (SELECT DISTINCT id, dt, amount, loaded_at FROM sale_facts WHERE dt IS NOT NULL) GROUP BY 1")

"""Upkeep jobs over the domain tables of a folder: constraint reports and sales ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.keys import minimal_keys
from ledgerflow.operators.upkeep import check_constraints, write_results
from ledgerflow.session import checkpoint_root, fresh_path
from ledgerflow.sources.tables import read_table

# Declared column lengths, in characters.
KEY_LENGTH, IDR_LENGTH, TEXT_LENGTH = 11, 32, 100


DOMAIN_TABLES = ("fact_history", "res_requests", "res_active", "res_pools", "sale_facts", "employees", "sale_regions")


def find_minimal_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every set of columns that identifies a row in a domain table, declared or not."""
    return minimal_keys(spark, {name: read_table(spark, base_dir, name) for name in DOMAIN_TABLES})


def domain_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the declared keys, lengths and references of all domain tables."""
    t = {name: read_table(spark, base_dir, name) for name in DOMAIN_TABLES}
    return check_constraints(
        primary_keys=[("fact_history", t["fact_history"], ["id_pack", "id_fact"]),
                      ("res_requests", t["res_requests"], ["seq"]),
                      ("sale_facts", t["sale_facts"], ["id"])],
        unique=[("res_active", t["res_active"], ["pool_id", "key"]),
                ("res_active", t["res_active"], ["idr"])],
        max_length=[("res_requests", t["res_requests"], "key", KEY_LENGTH),
                    ("res_requests", t["res_requests"], "idr", IDR_LENGTH),
                    ("fact_history", t["fact_history"], "col_v1", TEXT_LENGTH)],
        foreign_keys=[("employees", t["employees"], "region_id", t["sale_regions"], "id"),
                      ("sale_facts", t["sale_facts"], "employee_id", t["employees"], "id")])


def triage_sales(facts: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct sales with a ``reason`` to set them aside (NULL when accepted).

    ``missing_dt``, else ``missing_employee``, else ``unknown_employee``; amounts are never a
    reason. The employee test is a left join to the distinct employee ids.
    """
    known = employees.select(F.col("id").alias("_emp")).distinct().withColumn("_known", F.lit(True))
    sales = facts.dropDuplicates(["id"])
    joined = sales.join(known, sales["employee_id"] == known["_emp"], "left")
    reason = (F.when(F.col("dt").isNull(), F.lit("missing_dt"))
              .when(F.col("employee_id").isNull(), F.lit("missing_employee"))
              .when(F.col("_known").isNull(), F.lit("unknown_employee")))
    return joined.select(*facts.columns, reason.alias("reason"))


def load_sales_inputs(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest sales once per id: accepted sales to one table, the rest with a reason to another."""
    checkpoint_root(spark)
    output_dir = output_dir or fresh_path(spark, "sales_inputs")
    triaged = triage_sales(read_table(spark, base_dir, "sale_facts"),
                           read_table(spark, base_dir, "employees")).checkpoint()
    write_results(triaged.where(F.col("reason").isNull()).drop("reason"), f"{output_dir}/accepted", "overwrite")
    write_results(triaged.where(F.col("reason").isNotNull()), f"{output_dir}/quarantine", "overwrite")
    accepted = spark.read.parquet(f"{output_dir}/accepted").withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(spark.read.parquet(f"{output_dir}/quarantine"))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

TRIAGED_SALES_SQL = """SELECT DISTINCT s.id, s.dt, s.employee_id, s.amount, s.loaded_at,
  CASE WHEN s.dt IS NULL THEN 'missing_dt' WHEN s.employee_id IS NULL THEN 'missing_employee'
       WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = s.employee_id) THEN 'unknown_employee' END AS reason
FROM sale_facts s"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'primary_key' AS rule, 'fact_history' AS table_name, 'id_pack,id_fact' AS columns,
  (SELECT COUNT(*) FROM (SELECT 1 FROM fact_history GROUP BY id_pack, id_fact HAVING COUNT(*) > 1)) AS violations
UNION ALL SELECT 'primary_key', 'res_requests', 'seq', (SELECT COUNT(*) FROM (SELECT 1 FROM res_requests GROUP BY seq HAVING COUNT(*) > 1))
UNION ALL SELECT 'primary_key', 'sale_facts', 'id', (SELECT COUNT(*) FROM (SELECT 1 FROM sale_facts GROUP BY id HAVING COUNT(*) > 1))
UNION ALL SELECT 'unique', 'res_active', 'pool_id,key', (SELECT COUNT(*) FROM (SELECT 1 FROM res_active GROUP BY pool_id, key HAVING COUNT(*) > 1))
UNION ALL SELECT 'unique', 'res_active', 'idr', (SELECT COUNT(*) FROM (SELECT 1 FROM res_active GROUP BY idr HAVING COUNT(*) > 1))
UNION ALL SELECT 'max_length', 'res_requests', 'key', (SELECT COUNT(*) FROM res_requests WHERE length(key) > 11)
UNION ALL SELECT 'max_length', 'res_requests', 'idr', (SELECT COUNT(*) FROM res_requests WHERE length(idr) > 32)
UNION ALL SELECT 'max_length', 'fact_history', 'col_v1', (SELECT COUNT(*) FROM fact_history WHERE length(col_v1) > 100)
UNION ALL SELECT 'foreign_key', 'employees', 'region_id', (SELECT COUNT(*) FROM employees e WHERE e.region_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sale_regions r WHERE r.id = e.region_id))
UNION ALL SELECT 'foreign_key', 'sale_facts', 'employee_id', (SELECT COUNT(*) FROM sale_facts s WHERE s.employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = s.employee_id))
"""

"""Declared schemas of the domain tables.

Tables are always read with these schemas, never inferred, so that a file with a drifting
type fails at the scan instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

FACT_HISTORY = T.StructType([
    T.StructField("id_pack", T.LongType(), False),
    T.StructField("id_fact", T.LongType(), False),
    T.StructField("col_v1", T.StringType()),
    T.StructField("col_n1", T.DecimalType(38, 10)),
    T.StructField("col_d1", T.TimestampNTZType()),
])

RES_POOLS = T.StructType([
    T.StructField("pool_id", T.LongType(), False),
    T.StructField("max_reservations", T.LongType(), False),
    T.StructField("current_reservations", T.LongType(), False),
])

RES_ACTIVE = T.StructType([
    T.StructField("pool_id", T.LongType(), False),
    T.StructField("key", T.StringType(), False),
    T.StructField("idr", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
])

RES_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("pool_id", T.LongType(), False),
    T.StructField("op", T.StringType(), False),
    T.StructField("key", T.StringType()),
    T.StructField("idr", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

SALE_REGIONS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
])

EMPLOYEES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("region_id", T.LongType()),
])

SALE_FACTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("dt", T.TimestampNTZType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
])

DECLARED = {
    "fact_history": FACT_HISTORY,
    "res_pools": RES_POOLS,
    "res_active": RES_ACTIVE,
    "res_requests": RES_REQUESTS,
    "sale_regions": SALE_REGIONS,
    "employees": EMPLOYEES,
    "sale_facts": SALE_FACTS,
}

# Decided requests: the request columns plus the status.
OUTCOMES = T.StructType(list(RES_REQUESTS.fields) + [T.StructField("status", T.IntegerType(), False)])

# The audit log, one row per decided request.
ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType(), False),
    T.StructField("pool_id", T.LongType(), False),
    T.StructField("op", T.StringType(), False),
    T.StructField("key", T.StringType()),
    T.StructField("status", T.IntegerType(), False),
    T.StructField("idr", T.StringType()),
    T.StructField("attempt_at", T.TimestampNTZType()),
    T.StructField("error_msg", T.StringType()),
])

"""Loading into declared schemas, constraint reports and storing results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from helpers import assert_same, duck
from ledgerflow.operators.upkeep import check_constraints, conform, register_views, write_results
from ledgerflow.plans import upkeep as P


def test_conform_defaults_and_empty_text(spark):
    schema = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType()),
                           T.StructField("counter", T.LongType(), False)])
    df = spark.createDataFrame([(1, ""), (2, "b"), (2, "b")], "id int, name string")
    out = conform(df, schema, defaults={"counter": 0}, empty_as_null=["name"], dedupe_on=["id"])
    assert out.dtypes == [("id", "bigint"), ("name", "string"), ("counter", "bigint")]
    assert sorted(tuple(r) for r in out.collect()) == [(1, None, 0), (2, "b", 0)]
    with pytest.raises(Exception, match="NULL in required column"):
        conform(spark.createDataFrame([(None, "a")], "id int, name string"), schema, defaults={"counter": 0}).collect()


def test_constraint_counts(spark):
    df = spark.createDataFrame([(1, "aaa", 10), (1, "b", 20), (2, None, 30), (3, "c", None)], "k int, s string, ref int")
    parent = spark.createDataFrame([(10,), (20,), (20,)], "id int")
    got = {(r.rule, r.columns): r.violations for r in check_constraints(
        primary_keys=[("t", df, ["k"])], max_length=[("t", df, "s", 2)],
        foreign_keys=[("t", df, "ref", parent, "id")]).collect()}
    assert got == {("primary_key", "k"): 1, ("max_length", "s"): 1, ("foreign_key", "ref"): 1}


def test_domain_constraints_agree_with_duckdb(spark, sf_dir):
    out = P.domain_constraints(spark, sf_dir)
    assert out.count() == 10
    assert_same(out, duck(sf_dir), P.CONSTRAINT_VIOLATIONS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_triage_agrees_with_duckdb(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same(P.load_sales_inputs(spark, base), duck(base), P.TRIAGED_SALES_SQL)


def test_overwrite_replaces_and_append_adds(spark, scratch):
    df = spark.range(5)
    path = os.path.join(scratch, "t")
    write_results(df, path, "overwrite")
    write_results(df, path, "overwrite")
    assert spark.read.parquet(path).count() == 5
    write_results(df, path, "append")
    assert spark.read.parquet(path).count() == 10
    with pytest.raises(ValueError):
        write_results(df, path, "upsert")


def test_register_views(spark):
    register_views(spark, {"some_numbers": spark.range(3)})
    assert spark.sql("SELECT SUM(id) AS s FROM some_numbers").first().s == 3

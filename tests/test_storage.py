"""Appended tables, schema gate, raw landing loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.changelog import apply_changelog
from orderlake.operators.storage import SchemaChangeError, append_partitioned, check_schema
from orderlake.session import new_run_dir


def test_schema_gate():
    old = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    check_schema(old, T.StructType(old.fields + [T.StructField("c", T.DoubleType(), True)]))
    check_schema(old, T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())]))
    with pytest.raises(SchemaChangeError):
        check_schema(old, T.StructType([T.StructField("a", T.IntegerType())]))
    with pytest.raises(SchemaChangeError):
        check_schema(old, T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())]))
    with pytest.raises(SchemaChangeError):
        check_schema(old, T.StructType(old.fields + [T.StructField("c", T.DoubleType(), False)]))


def test_append_refuses_other_schemas(spark):
    path = f"{new_run_dir(spark, 'append')}/table"
    rows = spark.createDataFrame([(dt.date(2026, 1, 1), "b", 2), (dt.date(2026, 1, 2), "a", 1)], "d date, k string, v int")
    append_partitioned(rows, path, "d", ["k"])
    append_partitioned(rows.withColumn("note", F.lit(None).cast("string")), path, "d", ["k"])
    with pytest.raises(SchemaChangeError):
        append_partitioned(rows.withColumn("v", F.lit("text")), path, "d", ["k"])
    assert spark.read.parquet(path).count() == 4


def test_changelog_latest_wins_and_deletes(spark):
    rows = [("i1", "A", 1, "r"), ("i1", "B", 3, "u"), ("i1", "B", 3, "u"), ("i1", "C", 2, "u"),
            ("i2", "X", 1, "r"), ("i2", "X", 5, "d"), ("i3", None, 4, "u")]
    df = spark.createDataFrame(rows, "item_id string, name string, change_seq long, op string")
    out = {r.item_id: r.name for r in apply_changelog(df, ["item_id"], ["item_id", "name", "change_seq"]).collect()}
    assert out == {"i1": "B", "i3": None}

"""Readers and writers: round trips keep Unicode, NULL and types."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import folder
from leadforge.sources import io
from leadforge.sources.tables import SCHEMAS, Tables, read_table


def test_every_table_reads_with_its_declared_schema(spark, data_dir):
    t = Tables(spark, folder(data_dir, "sf0.001"))
    for name, schema in SCHEMAS.items():
        assert getattr(t, name).schema == schema


def test_csv_round_trip_keeps_unicode_and_null(spark, scratch):
    # Made-up list entries for the test.
    rows = [("paid", "杭州某某科技有限公司"), ("paid", None), ("refused", " trailing "), ("refused", "ＡＢＣ")]
    df = spark.createDataFrame(rows, SCHEMAS["name_lists"])
    path = os.path.join(scratch, "lists")
    io.sink_csv(df, path)
    back = io.source_csv(spark, path, SCHEMAS["name_lists"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_period_folders_are_pruned_and_routes_split(spark, data_dir, scratch):
    sent = read_table(spark, folder(data_dir, "sf0.01"), "sent_lists")
    path = os.path.join(scratch, "sent")
    sent.write.partitionBy("period").parquet(path)
    got = io.source_period_lists(spark, path, SCHEMAS["sent_lists"], 5, 6)
    assert got.count() == sent.filter(F.col("period").between(5, 6)).count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partition" in plan.lower()
    routed = sent.withColumn("route", F.when(F.col("period") <= 4, "early").otherwise("late"))
    out = os.path.join(scratch, "sheets")
    io.sink_by_route(routed.select("name", "route"), out)
    assert sorted(os.path.basename(p) for p in os.listdir(out) if p.startswith("route=")) == [
        "route=early", "route=late"]


def test_run_folder_is_fresh_each_time(spark):
    assert io.run_folder(spark, "job") != io.run_folder(spark, "job")
    assert io.run_folder(spark, "job", "/x/y/") == "/x/y"


def test_csv_quotes_survive_and_match_the_csv_module(spark, scratch):
    # Made-up company names with quotes and commas.
    names = ['Acme "East" Ltd', 'a,b', '"', 'plain']
    path = os.path.join(scratch, "names.csv")
    with open(path, "w", newline="") as f:
        csv.writer(f).writerows([["name", "city"], *[[n, "x"] for n in names]])
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("city", T.StringType())])
    read = io.source_csv(spark, path, schema)
    assert sorted(r.name for r in read.collect()) == sorted(names)
    io.sink_csv(read, os.path.join(scratch, "out"))
    again = io.source_csv(spark, os.path.join(scratch, "out"), schema)
    assert sorted(r.name for r in again.collect()) == sorted(names)

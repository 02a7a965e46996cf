"""Inputs that loads must turn down, and read-only queries. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from mobiflow.functions.times import parse_local_time
from mobiflow.operators.stations import latest_load_rows
from mobiflow.plans.quality import query_marts
from mobiflow.plans.streams import drain_status_stream


def test_impossible_seconds_are_no_time(spark):
    rows = spark.createDataFrame([("20251001T102360",), ("2025-10-01T10:23:60",), ("20251001T102359",)], "t string")
    assert [r[0] is None for r in rows.select(parse_local_time(F.col("t"))).collect()] == [True, True, False]


def test_mart_queries_cannot_write(spark, tmp_path):
    marts = {"facts": spark.range(3)}
    assert query_marts(spark, marts, "WITH x AS (SELECT id FROM facts) SELECT sum(id) AS n FROM x;").first()["n"] == 3
    target = tmp_path / "out"
    with pytest.raises(Exception, match="(?i)syntax|parse"):
        query_marts(spark, marts, f"WITH x AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM facts")
    assert not target.exists()


def test_latest_loads_do_not_shuffle_the_reports(spark, data_dir):
    reports = spark.read.parquet(f"{data_dir}/sf0.001/station_reports.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = latest_load_rows(reports)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_drains_land_each_message_once(spark, data_dir):
    landed = drain_status_stream(spark, f"{data_dir}/sf0.001")
    messages = spark.read.parquet(f"{data_dir}/sf0.001/status_messages.parquet")
    assert landed.count() == landed.select("kafka_partition", "kafka_offset").distinct().count() == messages.count()

"""Landing and loading helpers: round trips, partition replacement, upserts, checkpoints, fetching."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from mobiflow.operators.stations import latest_load_rows
from mobiflow.sources.fetch import fetch_per_key
from mobiflow.sources.sinks import overwrite_partitions, reload_partition, upsert_by_key
from mobiflow.streaming.publish import envelopes, publish, snapshot_payloads


def _scratch():
    return tempfile.mkdtemp(prefix="sources-test-")


DOC_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])


def test_upsert_replaces_keys_and_leaves_other_partitions(spark):
    base = _scratch()
    table = os.path.join(base, "t")
    schema = "k string, day string, v int"
    upsert_by_key(spark, spark.createDataFrame([("a", "d1", 1), ("b", "d1", 1), ("c", "d2", 1)], schema), table, ["k"], ["day"], base)
    upsert_by_key(spark, spark.createDataFrame([("a", "d1", 2), ("e", "d1", 5)], schema), table, ["k"], ["day"], base)
    got = sorted((r["k"], r["day"], r["v"]) for r in spark.read.parquet(table).collect())
    assert got == [("a", "d1", 2), ("b", "d1", 1), ("c", "d2", 1), ("e", "d1", 5)]


def test_partitioned_writes_make_few_files_and_upserts_compute_their_input_once(spark):
    base = _scratch()
    table = os.path.join(base, "t")
    rows = spark.range(0, 4000, numPartitions=16).select("id", (F.col("id") % 5).cast("int").alias("part"))
    overwrite_partitions(rows, table, ["part"])
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    upsert_by_key(spark, rows.where("id < 100").mapInArrow(counted, rows.schema), table, ["id"], ["part"], base)
    assert computed.value == 100
    assert spark.read.parquet(table).agg(F.count("*"), F.count_distinct("id")).first() == (4000, 4000)
    for part in range(5):
        assert len([f for f in os.listdir(os.path.join(table, f"part={part}")) if f.endswith(".parquet")]) == 1


def test_reload_partition_replaces_rather_than_appends(spark):
    table = os.path.join(_scratch(), "raw")
    rows = spark.createDataFrame([("s", date(2025, 10, 1), 8)], "station_id string, ingestion_date date, ingestion_hour int")
    for _ in range(2):
        reload_partition(spark, rows, table, {"ingestion_date": "2025-10-01", "ingestion_hour": 8})
    assert spark.read.parquet(table).count() == 1
    reload_partition(spark, rows.limit(0), table, {"ingestion_date": "2025-10-01", "ingestion_hour": 8})
    assert spark.read.parquet(table).count() == 0


def test_fetch_per_key_reports_failures(spark):
    def fetcher(request):
        if request == "bad":
            raise ValueError("no such sensor")
        return f"body of {request}"

    reqs = spark.createDataFrame([("1", "ok"), ("2", "bad")], "key string, request string")
    got = {r["key"]: (r["body"], r["error"]) for r in fetch_per_key(reqs, fetcher, 2, attempts=2, backoff_s=0.0).collect()}
    assert got["1"] == ("body of ok", None)
    assert got["2"][0] is None and "no such sensor" in got["2"][1]


def test_published_messages_are_stored_compressed(spark, data_dir, tmp_path):
    reports = latest_load_rows(spark.read.parquet(f"{data_dir}/sf0.001/station_reports.parquet"))
    env = envelopes(snapshot_payloads(reports), "polled_at", F.lit("city")).localCheckpoint()
    publish(env, str(tmp_path / "topic"))
    back = spark.read.schema("sent_at timestamp_ntz, key string, value string").json(str(tmp_path / "topic"))
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in env.collect()}
    stored = sum(f.stat().st_size for f in (tmp_path / "topic").glob("part-*"))
    assert stored < env.agg(F.sum(F.length("value"))).first()[0] / 2

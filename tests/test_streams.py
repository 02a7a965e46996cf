"""Streams: restarts add nothing, results do not depend on how input is split into micro-batches."""

import tempfile
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from mobiflow.operators.station_history import build_change_log, station_history
from mobiflow.operators.stations import RAW_STATUS_COLUMNS
from mobiflow.streaming.loads import disruption_first_sightings_stream, read_first_sightings
from mobiflow.streaming.sources import MESSAGE_COLUMNS, parquet_files
from mobiflow.streaming.status import HourlyStatusUpdater, hourly_status_stream, land_messages, read_landed
from mobiflow.plans.disruptions import load_disruptions_hourly


def _scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def _split_into_files(df, order_cols, parts, folder):
    ranked = df.withColumn("part", F.ntile(parts).over(Window.orderBy(*order_cols)))
    for p in range(1, parts + 1):
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(folder)


def test_landing_survives_restarts_between_batches(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/sf0.1/status_messages.parquet").select(*MESSAGE_COLUMNS)
    base = _scratch()
    source, landing, ckpt = f"{base}/src", f"{base}/landing", f"{base}/ckpt"
    ranked = messages.withColumn("part", F.ntile(3).over(Window.orderBy("kafka_partition", "kafka_offset")))
    for p in (1, 2, 3):
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(source)
        # A new query on the same checkpoint each time, as after a stop.
        land_messages(parquet_files(spark, source, messages.schema, max_files_per_trigger=1), landing, ckpt).awaitTermination()
    land_messages(parquet_files(spark, source, messages.schema), landing, ckpt).awaitTermination()
    landed = read_landed(spark, landing)
    assert landed.count() == messages.count()
    assert landed.select("kafka_partition", "kafka_offset").distinct().count() == messages.count()
    cols = ["kafka_partition", "kafka_offset", "value"]
    assert landed.select(*cols).exceptAll(messages.select(*cols)).count() == 0


def _run_hourly(spark, reports, history, parts):
    base = _scratch()
    source = f"{base}/src"
    _split_into_files(reports, ["loaded_at"], parts, source)
    updater = HourlyStatusUpdater(history, f"{base}/state")
    stream = parquet_files(spark, source, reports.schema, max_files_per_trigger=1)
    hourly_status_stream(stream, updater, f"{base}/ckpt").awaitTermination()
    return updater.result(spark)


def test_hourly_stream_does_not_depend_on_batching(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    reports = spark.read.parquet(f"{root}/station_reports.parquet").select(*RAW_STATUS_COLUMNS)
    history = station_history(build_change_log(spark.read.parquet(f"{root}/station_info_docs.parquet")))
    one = _run_hourly(spark, reports, history, 1)
    many = _run_hourly(spark, reports, history, 5)
    assert one.count() == many.count()
    cols = ["station_id", "last_reported_hourly_utc", "report_count", "capacity", "is_installed"]
    assert one.select(*cols).exceptAll(many.select(*cols)).count() == 0
    diff = one.alias("a").join(many.alias("b"), ["station_id", "last_reported_hourly_utc"]).where(
        F.abs(F.col("a.avg_num_bikes_available") - F.col("b.avg_num_bikes_available")) > 1e-9
    )
    assert diff.count() == 0


def test_hourly_update_reads_a_batch_twice_and_skips_reloads_late_and_odd_rows(spark):
    def report(station, at, loaded, hour, bikes=1):
        day = datetime(2025, 10, 1)
        return (station, bikes, 3, True, True, at and day + timedelta(minutes=at), day, day.date(), hour, "f", day + timedelta(minutes=loaded), None)

    reports = [
        report("a", 300, 360, 5), report("a", 310, 360, 5, 3), report("a", 310, 360, 5, 3), report("b", 60, 360, 5),
        report("a", 330, 400, 5, 9),  # a reload of hour 5
        report("a", 315, 420, 6, 5), report("b", 189, 420, 6), report("b", 190, 420, 6), report(None, 400, 420, 6), report("c", None, 420, 6),
    ]
    first = [r for r in reports if r[8] == 5]
    read = spark.sparkContext.accumulator(0)

    def batch(rows):
        def seen(row):
            read.add(1)
            return row

        columns = zip(RAW_STATUS_COLUMNS, ["string", "int", "int", "boolean", "boolean", "timestamp_ntz", "timestamp_ntz", "date", "int", "string", "timestamp_ntz", "boolean"])
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(seen), ", ".join(map(" ".join, columns)))

    history = spark.createDataFrame([("a", datetime(2025, 9, 1), 4)], "station_id string, valid_from timestamp_ntz, capacity int")
    found = []
    for batches in ([reports], [first, reports[len(first):]], [first, reports[len(first):], reports[len(first):]]):
        updater, before = HourlyStatusUpdater(history, f"{_scratch()}/state"), read.value
        # The last batch may come again after a failure, with the same number.
        for i, rows in enumerate(batches):
            updater(batch(rows), min(i, 1))
        assert read.value - before == 2 * sum(map(len, batches))
        columns = ["station_id", "last_reported_hourly_utc", "report_count", "avg_num_bikes_available", "capacity"]
        found.append({(r[0], r[1].hour, *r[2:]) for r in updater.result(spark).select(*columns).collect()})
    # Hour 6 is loaded when 5:30 is the newest report time, so reports from 3:30 on count.
    assert found == [{("a", 5, 4, 3.0, 4), ("b", 1, 1, 1.0, None)}] * 3


def test_first_sightings_stream_equals_batch_load(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{root}/disruption_docs.parquet").select("file_path", "fetched_at", "disruptions")
    base = _scratch()
    source = f"{base}/src"
    _split_into_files(docs, ["fetched_at"], 4, source)
    stream = parquet_files(spark, source, docs.schema, max_files_per_trigger=1)
    for _ in range(2):
        disruption_first_sightings_stream(stream, f"{base}/table", f"{base}/ckpt", f"{base}/staging").awaitTermination()
    got = read_first_sightings(spark, f"{base}/table")
    expected = load_disruptions_hourly(spark, root)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0

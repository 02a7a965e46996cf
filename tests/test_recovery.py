"""Raw tables rebuilt from landed documents, and the staging build."""

from datetime import datetime

from mobiflow.operators.weather import MEASURES, current_weather
from mobiflow.plans import staging
from mobiflow.plans.inputs import change_log
from mobiflow.plans.loads import land_run_hours, upsert_measurements


def _rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_staging_build_reports_every_rule(spark, data_dir):
    results = staging.build_staging_daily(spark, f"{data_dir}/sf0.01").collect()
    assert len({(r["layer"], r["table_name"], r["column_name"], r["rule"]) for r in results}) == len(results) == 25
    assert sum(r["layer"] == "raw" for r in results) == 8
    reports = spark.read.parquet(f"{data_dir}/sf0.01/station_reports.parquet")
    found = {(r["layer"], r["column_name"], r["rule"]): r for r in results if r["table_name"] == "station_status"}
    assert found["staging", "num_bikes_available", "range"]["failures"] == reports.where("num_bikes_available not between 0 and 200").count() > 0
    assert found["raw", "station_id", "not_null"]["failures"] == reports.where("station_id is null").count()
    assert all((r["status"] == "pass") == (r["failures"] == 0) for r in results)


def test_rerun_clears_hours_that_have_no_rows_any_more(spark, tmp_path):
    """The second response of 10 o'clock lacks that hour, so the run leaves nothing; 11 o'clock stays."""
    def response(minute, hour, times):
        values = [1.0] * len(times)
        return (datetime(2025, 10, 1, hour, minute), "current", ([f"2025-10-01T{t:02d}:00" for t in times], *[values] * 5))

    hourly = "struct<time:array<string>," + ",".join(f"{m}:array<double>" for m in MEASURES) + ">"

    def responses(*rows):
        return spark.createDataFrame(rows, f"fetched_at timestamp_ntz, kind string, hourly {hourly}")

    table = str(tmp_path / "weather")
    first = responses(response(5, 10, [9, 10]), response(5, 11, [11]))
    land_run_hours(current_weather(first), table, first)
    again = responses(response(30, 10, [9]))
    land_run_hours(current_weather(again), table, again)
    assert [r["run_hour"] for r in spark.read.parquet(table).collect()] == [11]


def test_late_measurements_within_the_lookback_are_taken(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame([(s, datetime(2025, 10, 1, h), v) for s, h, v in values], "sensor_id string, timestamp timestamp_ntz, value double")

    table, state, staging = (str(tmp_path / name) for name in ("air", "state", "staging"))
    upsert_measurements(spark, rows(("a", 8, 1.0), ("b", 12, 2.0)), table, state, staging)
    upsert_measurements(spark, rows(("a", 8, 9.0), ("a", 11, 3.0), ("b", 12, 4.0), ("b", 13, 5.0)), table, state, staging)
    stored = {(r["sensor_id"], r["timestamp"].hour): r["value"] for r in spark.read.parquet(table).collect()}
    assert stored == {("a", 8): 1.0, ("a", 11): 3.0, ("b", 12): 4.0, ("b", 13): 5.0}

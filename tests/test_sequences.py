"""Runs split by day and stitched across midnight against one ordered pass per station."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from mobiflow.operators.sequences import count_changes, missing_hours, runs, state_per_time
from mobiflow.operators.stations import current_reports, latest_load_rows, without_epoch
from mobiflow.plans import inputs, status


def _single_pass(times_rows):
    by_station = {}
    for sid, t, state, rows in sorted(times_rows):
        by_station.setdefault(sid, []).append((t, state, rows))
    out = set()
    for sid, seq in by_station.items():
        current = None
        for i, (t, state, rows) in enumerate(seq):
            if state:
                if current is None:
                    current = [t, t, 0, 0]
                current[1] = t
                current[2] += 1
                current[3] += rows
            if (not state or i == len(seq) - 1) and current is not None:
                closed = not state
                out.add((sid, current[0], current[1], current[2], current[3], closed))
                current = None
    return out


def _as_set(df):
    return {(r["station_id"], r["run_start"], r["run_end"], r["times"], r["rows"], r["closed"]) for r in df.collect()}


def test_runs_across_midnight_and_empty_days(spark):
    base = datetime(2025, 10, 1, 22)
    states = [True, True, True, False, True, True, True, True, False, False, True]
    gaps = [0, 60, 120, 130, 180, 26 * 60, 27 * 60, 50 * 60, 51 * 60, 52 * 60, 53 * 60]
    rows = [("s", base + timedelta(minutes=g), st, 1) for g, st in zip(gaps, states)]
    # A day with only out-of-state reports sits between two in-state days.
    rows += [("t", datetime(2025, 10, 1, 23, 50), True, 2), ("t", datetime(2025, 10, 2, 12), False, 1), ("t", datetime(2025, 10, 3, 0, 5), True, 1)]
    df = spark.createDataFrame(rows, "station_id string, last_reported timestamp_ntz, in_state boolean, rows long")
    assert _as_set(runs(df)) == _single_pass(rows)


def test_runs_read_their_times_once(spark):
    rows = [("s", datetime(2025, 10, 1, 22), True, 1)]
    plan = runs(spark.createDataFrame(rows, "station_id string, last_reported timestamp_ntz, in_state boolean, rows long"))._jdf.queryExecution()
    assert plan.optimizedPlan().collectLeaves().size() == 1


def test_runs_with_times_of_unknown_state_and_rows_without_station_or_time(spark):
    def at(day, hour):
        return datetime(2025, 10, day, hour)

    rows = [
        ("a", at(1, 8), True, 1), ("a", at(1, 9), None, 5), ("a", at(1, 10), True, 2), ("a", at(1, 11), False, 1),
        # Continued on the next day, which begins with an unknown state.
        ("b", at(1, 23), True, 1), ("b", at(2, 0), None, 1), ("b", at(2, 1), True, 1),
        # A day that ends with an unknown state is not continued.
        ("c", at(1, 22), True, 1), ("c", at(1, 23), None, 1), ("c", at(2, 0), True, 1),
        ("d", at(1, 21), False, 1), ("d", at(1, 22), True, 1), ("d", at(1, 23), None, 1),
        ("e", at(1, 8), None, 1), (None, at(1, 8), True, 1), ("f", None, True, 1),
    ]
    df = spark.createDataFrame(rows, "station_id string, last_reported timestamp_ntz, in_state boolean, rows long")
    assert _as_set(runs(df)) == {
        ("a", at(1, 8), at(1, 10), 2, 3, True), ("b", at(1, 23), at(2, 1), 2, 2, False),
        ("c", at(1, 22), at(1, 22), 1, 1, True), ("c", at(2, 0), at(2, 0), 1, 1, False),
    }


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_runs_on_station_reports(spark, data_dir, folder):
    reports = without_epoch(current_reports(spark.read.parquet(f"{data_dir}/{folder}/station_reports.parquet")))
    out = ~(F.col("is_installed") & F.col("is_renting"))
    times = state_per_time(reports, out, all_rows=False)
    expected = _single_pass([tuple(r) for r in times.select("station_id", "last_reported", "in_state", "rows").collect()])
    assert _as_set(runs(times)) == expected


def test_changes_and_gaps_match_an_ordered_pass(spark):
    """Times across midnight, days without reports, and feeds with a gap at the end or none."""
    draw = random.Random(8)
    start = datetime(2025, 10, 1, 22)
    times = {(s, start + timedelta(minutes=draw.randrange(6000))): draw.randrange(20) for s in "ab" for _ in range(80)} | {("c", start): 4}
    rows = [(s, t, n) for (s, t), n in times.items()]
    found = count_changes(spark.createDataFrame(rows, "station_id string, last_reported timestamp_ntz, bikes int"), "bikes").collect()
    rows.sort()
    expected = {(b[0], b[1], b[2] - a[2]) for a, b in zip(rows, rows[1:]) if a[0] == b[0]}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)

    hour = timedelta(hours=1)
    seen = [("x", start + i * hour) for i in (0, 1, 1, 4, 5, 9)] + [("y", start + i * hour) for i in range(12)] + [("z", start + 20 * hour)]
    gaps = missing_hours(spark.createDataFrame(seen, "feed string, hour timestamp_ntz"), F.lit(start + 12 * hour).cast("timestamp_ntz"))
    assert {tuple(r) for r in gaps.collect()} == {
        ("x", start + 2 * hour, start + 3 * hour, 2), ("x", start + 6 * hour, start + 8 * hour, 3), ("x", start + 10 * hour, start + 11 * hour, 2),
    }


def test_turnover_accounts_for_every_bike(spark, data_dir):
    """First count + returned - taken = last count, also for the station with a tenth of all rows."""
    root = f"{data_dir}/sf0.01"
    totals = status.station_bike_turnover(spark, root).groupBy("station_id").agg(F.sum(F.col("bikes_returned") - F.col("bikes_taken")).alias("net"))
    cur = without_epoch(current_reports(inputs.status_reports(spark, root))).where("num_bikes_available >= 0")
    times = cur.groupBy("station_id", "last_reported").agg(F.max("num_bikes_available").alias("n"))
    ends = times.groupBy("station_id").agg((F.max_by("n", "last_reported") - F.min_by("n", "last_reported")).alias("moved"))
    joined = ends.join(totals, "station_id").collect()
    assert "990000001" in {r["station_id"] for r in joined}
    assert all(r["net"] == r["moved"] for r in joined)


def test_deduplication_counts_removed_rows(spark, data_dir, tmp_path):
    reports = inputs.status_reports(spark, f"{data_dir}/sf0.01")
    removed = status.store_deduplicated(reports, str(tmp_path / "reports"))
    current = latest_load_rows(reports)
    assert removed == {"superseded_load_runs": reports.count() - current.count(), "exact_repeats": current.count() - current.distinct().count()}
    assert sum(removed.values()) > 0


def test_deduplication_deals_reports_to_tasks_of_bounded_size(spark, data_dir, tmp_path, monkeypatch):
    reports = inputs.status_reports(spark, f"{data_dir}/sf0.001")
    monkeypatch.setattr(status, "REPORTS_PER_TASK", reports.count() // 6, raising=False)
    status.store_deduplicated(reports, str(tmp_path / "reports"))
    assert len(list((tmp_path / "reports").glob("part-*.parquet"))) >= 6

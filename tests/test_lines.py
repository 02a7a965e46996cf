"""Stations near transit lines, disrupted hours and correlations against all-pairs and row-by-row versions."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobiflow.operators.lines import disrupted_hours, disruption_effect, line_stops, stations_near_lines
from mobiflow.plans import lines as plans
from mobiflow.plans import overview


def metres(a, b):
    (p1, l1), (p2, l2) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(h))


def test_stations_near_lines_match_all_pairs(spark):
    draw = random.Random(2)
    places = {f"s{i}": (48.8 + draw.random() / 40, 2.3 + draw.random() / 40) for i in range(120)}
    stops = {f"l{i}": [(48.8 + draw.random() / 40, 2.3 + draw.random() / 40) for _ in range(15)] for i in range(6)}
    rows = [(line, [(str(i), None, *p) for i, p in enumerate(at)] + [("x", "again", *at[0]), ("y", None, None, 2.3)]) for line, at in stops.items()]
    lines = spark.createDataFrame([*rows, ("none", None), ("empty", [])], "line_id string, stops array<struct<stop_id:string,name:string,lat:double,lon:double>>")
    stations = spark.createDataFrame([(k, *v) for k, v in places.items()], "station_id string, latitude double, longitude double")
    found = {(r["line_id"], r["station_id"]) for r in stations_near_lines(line_stops(lines), stations, 300.0).collect()}
    expected = {(line, s) for line, at in stops.items() for s, p in places.items() if any(metres(p, q) <= 300 for q in at)}
    assert found == expected and len(found) > 20


def test_disrupted_hours_count_once(spark):
    draw, start = random.Random(3), datetime(2025, 10, 1)
    events = []
    for _ in range(60):
        begin = start + timedelta(minutes=draw.choice([0, 30, 59, 60]) + 60 * draw.randrange(300))
        events.append((draw.choice("ab"), begin, begin + timedelta(minutes=draw.choice([-20, 0, 30, 60, 61, 600]))))
    events += [("a", None, start), ("a", start, None)]
    found = disrupted_hours(spark.createDataFrame(events, "line_id string, start_ts timestamp_ntz, end_ts timestamp_ntz")).collect()
    hours = [start + timedelta(hours=h) for h in range(-5, 330)]
    expected = {(k, h) for k, a, b in events if a and b for h in hours if a < h + timedelta(hours=1) and b > h}
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_effect_matches_a_row_by_row_version(spark):
    draw, start = random.Random(5), datetime(2025, 10, 1)
    near = [("a", "1"), ("a", "2"), ("b", "2"), ("c", "3")]
    fact = [(s, start + timedelta(hours=h), (start + timedelta(hours=h)).hour, draw.random()) for s in "123" for h in range(60) if draw.random() < 0.8]
    out = {("a", start + timedelta(hours=h)) for h in (3, 4, 5, 30)} | {("b", start + timedelta(hours=h)) for h in range(0, 60)}
    found = disruption_effect(
        spark.createDataFrame(fact, "station_id string, last_reported_hourly_cet timestamp_ntz, last_reported_hour_cet int, pct_time_empty double"),
        spark.createDataFrame(near, "line_id string, station_id string"),
        spark.createDataFrame(sorted(out), "line_id string, hour_cet timestamp_ntz"),
    ).collect()
    usual, disrupted = defaultdict(list), defaultdict(list)
    for line, station in near:
        for s, hour, of_day, empty in fact:
            if s == station:
                (disrupted[line] if (line, hour) in out else usual[line, of_day]).append((station, of_day, empty))
    counted = [r for r in disrupted["a"] if usual["a", r[1]]]
    (row,) = found
    assert (row["line_id"], row["stations"], row["disrupted_hours"]) == ("a", len({r[0] for r in counted}), len(counted))
    assert row["mean_empty_disrupted"] == pytest.approx(np.mean([r[2] for r in counted]))
    assert row["mean_empty_usual"] == pytest.approx(np.mean([np.mean([u[2] for u in usual["a", r[1]]]) for r in counted]))


def test_effect_reads_its_inputs_once_and_skips_rows_without_a_key(spark):
    hour = datetime(2025, 10, 1, 8)
    days = [hour + timedelta(days=d) for d in range(3)]
    fact = [("1", days[0], 8, 0.5), ("1", days[1], 8, 0.25), ("1", days[1], 8, 0.25), ("1", days[2], 8, None), ("1", days[0], None, 1.0), (None, days[0], 8, 1.0), ("2", days[0], 8, 1.0)]
    rows = disruption_effect(
        spark.createDataFrame(fact, "station_id string, last_reported_hourly_cet timestamp_ntz, last_reported_hour_cet int, pct_time_empty double"),
        spark.createDataFrame([("a", "1"), (None, "1"), ("b", "2"), ("a", None)], "line_id string, station_id string"),
        spark.createDataFrame([("a", days[0]), ("b", days[0]), (None, days[0])], "line_id string, hour_cet timestamp_ntz"),
    )
    # Line b has no usual hours; an hour without a share counts as an hour.
    assert [tuple(r) for r in rows.collect()] == [("a", 1, 1, 0.5, pytest.approx(0.5 / 3))]
    assert rows._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 3


def test_exposure_has_one_row_per_event_and_line(spark, data_dir):
    rows = plans.disruption_line_exposure(spark, f"{data_dir}/sf0.01")
    assert rows.count() == rows.select("event_id", "line_id").distinct().count() > 0
    assert rows.where("(stations_near is null) <> (capacity_near is null)").count() == 0


def test_correlations_match_numpy(spark):
    draw = np.random.default_rng(1)
    table = draw.standard_normal((50, 4))
    table[:, 3] = 0.1
    rows = [[None if draw.random() < 0.2 else float(v) for v in row] for row in table]
    rows = [[*row, row[0]] if i < 1 else [*row, None] for i, row in enumerate(rows)]
    found = overview.correlations(spark.createDataFrame(rows, "a double, b double, c double, same double, once double"), ["same", "b", "a", "c", "once"])
    seen = {(r["metric_a"], r["metric_b"]): r for r in found.collect()}
    assert len(seen) == 10
    for (x, y), r in seen.items():
        at = {"a": 0, "b": 1, "c": 2, "same": 3, "once": 4}
        both = [(row[at[x]], row[at[y]]) for row in rows if row[at[x]] is not None and row[at[y]] is not None]
        assert r["hours"] == len(both)
        if "same" in (x, y) or "once" in (x, y):
            assert r["correlation"] is None
        else:
            assert r["correlation"] == pytest.approx(np.corrcoef(np.array(both).T)[0, 1])


def test_active_events_per_hour(spark):
    start = datetime(2025, 10, 1)
    hours = [start + timedelta(hours=h) for h in range(48)]
    events = [
        (start - timedelta(days=3), start + timedelta(minutes=30)), (start + timedelta(minutes=59), start + timedelta(hours=2)),
        (start + timedelta(hours=5), start + timedelta(days=90)), (start - timedelta(days=9), start), (None, start), (start, None),
    ]
    found = overview.active_by_hour(
        spark.createDataFrame(events, "start_ts timestamp_ntz, end_ts timestamp_ntz"),
        spark.createDataFrame([(h,) for h in hours], "hour_cet timestamp_ntz"),
    ).orderBy("hour_cet")
    expected = [sum(a is not None and b is not None and a < h + timedelta(hours=1) and b > h for a, b in events) for h in hours]
    assert [r["active_disruptions"] for r in found.collect()] == expected


def test_overview_has_every_hour(spark, data_dir):
    rows = overview.build_city_hourly_overview(spark, f"{data_dir}/sf0.001")
    assert rows.count() == rows.select("hour_utc").distinct().count() == 830
    assert rows.where(F.col("stations").isNull() | F.col("active_disruptions").isNull()).count() == 0

"""Disruption parsing, bands, first sightings and the daily fact against an explicit day-by-day count."""

from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mobiflow.functions.times import parse_local_time
from mobiflow.operators.disruptions import (
    daily_disruption_fact,
    drop_informational,
    duration_category,
    first_sightings,
    flag_disruptions,
    flatten_disruptions,
)
from mobiflow.plans import disruptions as plans

DOC_SCHEMA = (
    "file_path string, fetched_at timestamp_ntz, disruptions array<struct<id string, cause string, "
    "severity string, title string, message string, applicationPeriods array<struct<begin string, end string>>, "
    "impactedObjects array<struct<ptObject struct<line struct<id string>>>>>>"
)


def test_time_parsing(spark):
    texts = ["20251231T235900", "2025-12-31T23:59:00", "junk", "", None, "20250230T000000", "2025-12-31T23:59:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_local_time(F.col("t"))).collect()]
    assert got == [datetime(2025, 12, 31, 23, 59), datetime(2025, 12, 31, 23, 59), None, None, None, None, None]


def test_duration_bands(spark):
    secs = [-1800, 3599, 3600, 86400, 7 * 86400, 30 * 86400, 30 * 86400 + 1, None]
    df = spark.createDataFrame([(s,) for s in secs], "s long")
    got = [r[0] for r in df.select(duration_category(F.col("s"))).collect()]
    assert got == ["short", "short", "medium", "medium", "long", "extended", "persistent", "persistent"]


def test_periods_give_candidates_and_first_sighting_wins(spark):
    docs = spark.createDataFrame(
        [
            ("f1", datetime(2025, 10, 1, 8), [
                ("a", "TRAVAUX", "BLOQUANTE", "t", "m1", None, None),
                ("b", "TRAVAUX", None, "t", "m", [], None),
                ("c", "TRAVAUX", None, "t", "m", [("20251001T080000", "20251002T080000"), ("20251003T080000", None)], None),
            ]),
            ("f2", datetime(2025, 10, 1, 9), [("a", "TRAVAUX", "PERTURBEE", "t", "edited", [("20251001T090000", None)], None)]),
            ("f0", datetime(2025, 10, 1, 7), None),
        ],
        DOC_SCHEMA,
    )
    cand = flatten_disruptions(docs)
    counts = {r["event_id"]: r["count"] for r in cand.groupBy("event_id").count().collect()}
    assert counts == {"a": 2, "c": 2}
    first = {r["event_id"]: r for r in first_sightings(cand).collect()}
    assert first["a"]["message"] == "m1" and first["a"]["start_ts"] is None
    assert first["c"]["start_ts"] == datetime(2025, 10, 1, 8) and first["c"]["ingestion_hour"] == 8


def test_informational_filter(spark):
    df = spark.createDataFrame(
        [("1", "INFORMATION", "INFORMATION"), ("2", None, "INFORMATION"), ("3", None, "BLOQUANTE"), ("4", None, None)],
        "event_id string, cause string, severity string",
    )
    assert sorted(r[0] for r in drop_informational(df).collect()) == ["3"]


def _explicit_daily(flagged: pd.DataFrame, first: date, last: date) -> pd.DataFrame:
    rows = []
    ev = flagged.dropna(subset=["start_ts", "end_ts"])
    for d in pd.date_range(first, last, freq="D"):
        day = d.date()
        on = ev[(ev["start_ts"].dt.date <= day) & (ev["end_ts"].dt.date >= day)]
        durations = on.loc[on["duration_category"] != "persistent", "duration_seconds"].drop_duplicates()
        rows.append(
            {
                "date_cet": day,
                "active": len(on),
                "planned": int(on["is_planned"].sum()),
                "short": int((on["duration_category"] == "short").sum()),
                "persistent": int((on["duration_category"] == "persistent").sum()),
                "construction": int((on["cause"] == "TRAVAUX").sum()),
                "blocking": int((on["severity"] == "BLOQUANTE").sum()),
                "median": durations.median() if len(durations) else None,
            }
        )
    return pd.DataFrame(rows)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_daily_fact_matches_day_by_day_count(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    flagged = drop_informational(plans.flagged(spark, root))
    first, last = date(2025, 9, 1), date(2025, 12, 31)
    got = daily_disruption_fact(flagged, first, last).toPandas().sort_values("date_cet").reset_index(drop=True)
    expected = _explicit_daily(flagged.toPandas(), first, last)
    assert list(got["num_active_disruptions"]) == list(expected["active"])
    assert list(got["num_planned_disruptions"]) == list(expected["planned"])
    assert list(got["num_short_disruptions"]) == list(expected["short"])
    assert list(got["num_persistent_disruptions"]) == list(expected["persistent"])
    assert list(got["num_construction_disruptions"]) == list(expected["construction"])
    assert list(got["num_blocking_disruptions"]) == list(expected["blocking"])
    med = [None if pd.isna(m) else m.total_seconds() for m in got["median_disruption_duration"]]
    exp = [None if m is None or pd.isna(m) else float(m) for m in expected["median"]]
    assert med == exp


def test_interval_edges_and_median(spark):
    now = datetime(2025, 11, 2, 13)
    rows = [
        ("a", datetime(2025, 10, 1, 23, 50), datetime(2025, 10, 2, 0, 0)),
        ("b", datetime(2025, 10, 1, 10), None),
        ("c", datetime(2025, 10, 1, 10), datetime(2025, 10, 1, 9, 30)),
        ("d", datetime(2025, 10, 1, 10), datetime(2025, 9, 30, 10)),
    ]
    ev = spark.createDataFrame(rows, "event_id string, start_ts timestamp_ntz, end_ts timestamp_ntz").withColumns(
        {"cause": F.lit("TRAVAUX"), "severity": F.lit("BLOQUANTE")}
    )
    fact = daily_disruption_fact(flag_disruptions(ev, now), date(2025, 9, 29), date(2025, 10, 5)).collect()
    active = {r["date_cet"]: r["num_active_disruptions"] for r in fact}
    assert active[date(2025, 10, 1)] == 2 and active[date(2025, 10, 2)] == 1 and active[date(2025, 9, 30)] == 0

    one_day = [
        (str(i), datetime(2025, 10, 10, 8), datetime(2025, 10, 10, 8) + d)
        for i, d in enumerate([timedelta(hours=1), timedelta(hours=1), timedelta(hours=2), timedelta(days=40)])
    ]
    ev2 = spark.createDataFrame(one_day, "event_id string, start_ts timestamp_ntz, end_ts timestamp_ntz").withColumns(
        {"cause": F.lit("TRAVAUX"), "severity": F.lit(None).cast("string")}
    )
    fact2 = daily_disruption_fact(flag_disruptions(ev2, now), date(2025, 10, 10), date(2025, 10, 10)).first()
    assert fact2["median_disruption_duration"] == timedelta(hours=1, minutes=30)


def test_backfill_inserts_only_first_sightings_in_range(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    full = plans.load_disruptions_hourly(spark, root)
    back = plans.backfill_disruptions(spark, root)
    in_range = full.where((F.col("ingestion_date") >= F.lit(date(2025, 10, 1))) & (F.col("ingestion_date") <= F.lit(date(2025, 10, 7))))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, in_range.collect()))

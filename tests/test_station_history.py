"""The station change log against a step-by-step replay of the snapshots, plus hand-made cases."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mobiflow.operators.station_history import (
    INFO_ATTRS,
    apply_snapshots,
    build_change_log,
    empty_change_log,
    station_history,
)

DOC_SCHEMA = (
    "file_path string, system_id string, landed_at timestamp_ntz, "
    "data struct<stations: array<struct<station_id string, stationCode string, name string, lat double, "
    "lon double, capacity int, station_opening_hours string, rental_methods array<string>>>>, "
    "stations array<struct<station_id string, stationCode string, name string, lat double, lon double, "
    "capacity int, station_opening_hours string, rental_methods array<string>>>"
)


def replay_snapshots(docs):
    """Apply snapshots one at a time, as the loader describes it."""
    latest = {}
    out = []
    for doc in sorted(docs, key=lambda d: (d["system_id"], d["landed_at"], d["file_path"])):
        data = (doc["data"] or {}).get("stations") if doc["data"] else None
        chosen = data if data else (doc["stations"] or [])
        listing = {}
        for el in chosen:
            if el is not None and el["station_id"] is not None:
                listing[el["station_id"]] = tuple(
                    tuple(el[a]) if isinstance(el[a], list) else el[a] for a in INFO_ATTRS
                )
        if not listing:
            continue
        system = doc["system_id"]
        for sid, attrs in listing.items():
            prev = latest.get((system, sid))
            if prev is None or prev[0] == "tomb" or prev[1] != attrs:
                out.append((sid, doc["landed_at"], False, attrs))
                latest[(system, sid)] = ("live", attrs)
        for (sys_id, sid), state in list(latest.items()):
            if sys_id == system and state[0] == "live" and sid not in listing:
                out.append((sid, doc["landed_at"], True, None))
                latest[(sys_id, sid)] = ("tomb", None)
    return sorted(out, key=lambda r: (r[0], r[1]))


def _log_rows(log):
    rows = []
    for r in log.collect():
        attrs = None
        if not r["is_tombstone"]:
            attrs = (
                r["station_code"], r["station_name"], r["latitude"], r["longitude"], r["capacity"],
                r["station_opening_hours"], tuple(r["rental_methods"]) if r["rental_methods"] is not None else None,
            )
        rows.append((r["station_id"], r["loaded_at"], r["is_tombstone"], attrs))
    return sorted(rows, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_change_log_matches_replay(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/station_info_docs.parquet")
    expected = replay_snapshots([r.asDict(recursive=True) for r in docs.collect()])
    assert _log_rows(build_change_log(docs)) == expected


def _doc(spark, path, landed, stations, system="sys"):
    rows = [(path, system, landed, None, stations)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def _station(sid, cap, name="A"):
    return (sid, sid, name, 48.85, 2.35, cap, "24/7", ["card"])


def test_return_after_deletion_and_empty_snapshot(spark):
    snaps = [
        _doc(spark, "m1", datetime(2025, 9, 1), [_station("1", 10), _station("2", 5)]),
        _doc(spark, "m2", datetime(2025, 10, 1), [_station("1", 10), _station("2", 5)]),
        _doc(spark, "m3", datetime(2025, 11, 1), [_station("1", 12), _station("2", 5)]),
        _doc(spark, "m4", datetime(2025, 12, 1), [_station("2", 5)]),
        _doc(spark, "m5", datetime(2026, 1, 1), []),
        _doc(spark, "m6", datetime(2026, 2, 1), [_station("1", 12), _station("2", 5)]),
    ]
    docs = snaps[0]
    for s in snaps[1:]:
        docs = docs.unionByName(s)
    log = build_change_log(docs)
    one = [(r["loaded_at"].month, r["is_tombstone"], r["capacity"]) for r in log.where("station_id = '1'").orderBy("loaded_at").collect()]
    assert one == [(9, False, 10), (11, False, 12), (12, True, None), (2, False, 12)]
    hist = station_history(log).where("station_id = '1'")
    assert hist.where("is_current").count() == 1
    assert hist.where("is_current").first()["is_deleted"] is False


def test_reapplying_a_snapshot_adds_nothing(spark):
    snap = _doc(spark, "m1", datetime(2025, 9, 1), [_station("1", 10), _station("2", 5)])
    log = apply_snapshots(empty_change_log(spark), snap)
    again = apply_snapshots(log, snap)
    assert log.count() == 2
    assert again.count() == 0


def test_last_element_wins_and_null_ids_are_left_out(spark):
    snap = _doc(spark, "m1", datetime(2025, 9, 1), [_station("1", 10), _station(None, 3), _station("1", 14)])
    log = build_change_log(snap)
    assert [(r["station_id"], r["capacity"]) for r in log.collect()] == [("1", 14)]


def test_station_of_two_systems_has_one_history(spark):
    """Both systems list station "shared"; their October files land in the same second."""
    def doc(system, month, *stations):
        listed = [(i, None, n, 1.0, 2.0, cap, None, None) for i, n, cap in stations]
        return (f"{system}/{month}", system, datetime(2025, month, 1, 6), (listed,), None)

    info = "array<struct<station_id:string,stationCode:string,name:string,lat:double,lon:double,capacity:int,station_opening_hours:string,rental_methods:array<string>>>"
    docs = spark.createDataFrame(
        [
            doc("a", 9, ("shared", "S", 10), ("own", "O", 5)),
            doc("b", 10, ("shared", "S", 10), ("other", "X", 7)),
            doc("a", 10, ("shared", "S", 20), ("own", "O", 5)),
            doc("a", 11, ("own", "O", 5)),
            doc("b", 11, ("shared", "S", 20), ("other", "X", 7)),
            doc("b", 12, ("other", "X", 7)),
        ],
        f"file_path string, system_id string, landed_at timestamp_ntz, data struct<stations:{info}>, stations {info}",
    )
    log = build_change_log(docs)
    versions = [(r["loaded_at"].month, r["capacity"], r["is_tombstone"]) for r in log.where("station_id = 'shared'").orderBy("loaded_at").collect()]
    assert versions == [(9, 10, False), (11, 20, False), (12, None, True)]
    history = station_history(log)
    assert history.where("valid_from >= valid_to").count() == 0
    assert history.groupBy("station_id", "valid_from").count().where("count > 1").count() == 0

    # Applied file by file to the stored log, the same versions come out.
    stored = None
    for month in (9, 10, 11, 12):
        part = docs.where(F.month("landed_at") == month)
        new = build_change_log(part) if stored is None else apply_snapshots(stored, part)
        stored = (new if stored is None else stored.union(new)).checkpoint()
    assert sorted(map(str, stored.collect())) == sorted(map(str, log.collect()))

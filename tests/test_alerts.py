"""Station alerts do not depend on how messages are split into batches."""

import json
import random
from datetime import datetime, timedelta

from mobiflow.streaming.alerts import station_alert_stream

SCHEMA = "kafka_partition int, kafka_offset long, kafka_timestamp timestamp_ntz, value string"


def made_up_messages():
    """Messages with redeliveries, outdated reports, missing values and one that is cut off."""
    draw, start = random.Random(6), 1760000000
    out = []
    for offset in range(60):
        stations = []
        for station in "abc":
            for _ in range(draw.choice([0, 1, 2])):
                stations.append({
                    "station_id": station, "num_bikes_available": draw.choice([0, 0, 3, None]), "num_docks_available": draw.choice([0, 5]),
                    "is_installed": 1, "is_renting": draw.choice([1, 1, True, 0]), "last_reported": draw.choice([start + 60 * offset, start + 60 * draw.randrange(60), None]),
                })
        out.append((offset % 2, offset, datetime(2025, 10, 9) + timedelta(minutes=offset), json.dumps({"data": {"stations": stations}})))
    out[7] = (1, 7, out[7][2], out[7][3][:-9])
    return out


def expected_alerts(messages):
    last, alerts = {}, []
    for partition, offset, _, value in sorted(messages, key=lambda m: m[1]):
        try:
            stations = json.loads(value)["data"]["stations"]
        except ValueError:
            continue
        for s in stations:
            key, at = (partition, s["station_id"]), s["last_reported"]
            newest, before = last.get(key, (0, None))
            if at is None or at <= newest:
                continue
            state = "closed" if not s["is_renting"] else "no_bikes" if s["num_bikes_available"] == 0 else "no_docks" if s["num_docks_available"] == 0 else "ok"
            if state != before and not (before is None and state == "ok"):
                alerts.append((*key, datetime(1970, 1, 1) + timedelta(seconds=at), state, before, offset))
            last[key] = (at, state)
    return alerts


def test_alerts_for_one_many_and_restarted_batches(spark, tmp_path):
    messages = made_up_messages()
    expected = sorted(map(str, expected_alerts(messages)))
    assert len(expected) > 20
    for name, cuts, restarts in [("one", [60], 1), ("many", range(10, 61, 10), 1), ("restarted", range(20, 61, 20), 3)]:
        source, table, checkpoint = (str(tmp_path / name / part) for part in ("topic", "alerts", "checkpoint"))
        runs, at = [], 0
        for cut in cuts:
            runs.append(messages[at:cut])
            at = cut
        if restarts == 1:
            for part in runs:
                spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
            runs = [[]]
        for part in [*runs, []]:
            if part:
                spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
            stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
            station_alert_stream(stream, table, checkpoint).awaitTermination()
        assert sorted(str(tuple(r)) for r in spark.read.parquet(table).collect()) == expected, name

"""Hand-written edge cases for sensor selection, measurement parsing and snapshot replay."""

from datetime import datetime
from mobiflow.streaming.publish import replay_steps

NOW = datetime(2025, 11, 2, 12)
LOC_SCHEMA = (
    "location_id bigint, name string, lastUpdated string, coordinates struct<latitude double, longitude double>, "
    "sensors array<struct<id string, parameter struct<name string, units string>>>"
)


def _iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def test_replay_steps_cover_the_half_open_range(spark):
    payloads = spark.createDataFrame(
        [("f1", datetime(2025, 10, 1, 17, 0), "sys"), ("f2", datetime(2025, 10, 1, 17, 20), "sys"), ("f3", datetime(2025, 10, 1, 18, 0), "sys")],
        "file_path string, polled_at timestamp_ntz, system_id string",
    )
    steps = [(r["step_at"], r["source_file"]) for r in replay_steps(payloads).orderBy("step_at").collect()]
    assert steps == [
        (datetime(2025, 10, 1, 17, 0), "f1"),
        (datetime(2025, 10, 1, 17, 15), "f1"),
        (datetime(2025, 10, 1, 17, 30), "f2"),
        (datetime(2025, 10, 1, 17, 45), "f2"),
    ]


def test_replay_with_an_injected_fetcher(spark):
    from mobiflow.streaming.publish import replay_with_fetcher

    def fetcher(step_text):
        # Made-up provider snapshot for the test; one step fails.
        if step_text.endswith("17:30:00"):
            raise RuntimeError("provider unavailable")
        return '{"data":{"stations":[{"station_id":"1","num_bikes_available":2,"num_docks_available":3,"is_installed":1,"is_renting":1,"last_reported":1759338000}]}}'

    env = replay_with_fetcher(spark, datetime(2025, 10, 1, 17), datetime(2025, 10, 1, 18), fetcher, 2, "city", attempts=1)
    got = sorted(r["sent_at"] for r in env.collect())
    assert got == [datetime(2025, 10, 1, 17, 0), datetime(2025, 10, 1, 17, 15), datetime(2025, 10, 1, 17, 45)]

"""Time in each station state, and the fields of JSON messages, on small rows made up for the tests."""

from datetime import date, datetime

from mobiflow.operators.json_fields import field_sightings
from mobiflow.operators.service_level import seconds_in_states, station_states

REPORTS = (
    "station_id string, last_reported timestamp_ntz, num_bikes_available int, num_docks_available int, "
    "is_installed boolean, is_renting boolean"
)


def test_states_last_until_the_next_report_across_days(spark):
    rows = [
        ("a", datetime(2025, 10, 25, 20, 0), 0, 9, True, True),  # 22:00 local: empty
        ("a", datetime(2025, 10, 25, 20, 0), 0, 9, True, True),  # repeated
        ("a", datetime(2025, 10, 27, 23, 0, 30, 500000), 9, 0, True, True),  # midnight local of the 28th: full
        ("a", datetime(2025, 10, 27, 23, 1), 4, 5, True, False),  # closed
        ("a", datetime(2025, 10, 27, 23, 2), None, 5, True, None),  # unknown counts are not 0: usable
        ("a", datetime(2025, 10, 29), 0, 9, True, True),  # after the reference time
        ("b", datetime(2025, 10, 20), 5, 0, True, True),  # before the first day, its state is carried on
    ]
    states = station_states(spark.createDataFrame(rows, REPORTS))
    got = seconds_in_states(states, date(2025, 10, 25), datetime(2025, 10, 27, 23, 10))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", date(2025, 10, 25), 0, 7200, 0, 0),
        ("a", date(2025, 10, 26), 0, 90_000, 0, 0),  # 25 hours, without reports
        ("a", date(2025, 10, 27), 0, 86_400, 0, 0),
        ("a", date(2025, 10, 28), 60, 30, 30, 480),
        ("b", date(2025, 10, 25), 0, 0, 86_400, 0),
        ("b", date(2025, 10, 26), 0, 0, 90_000, 0),
        ("b", date(2025, 10, 27), 0, 0, 86_400, 0),
        ("b", date(2025, 10, 28), 0, 0, 600, 0),
    ]


def test_one_state_when_reports_of_a_second_disagree(spark):
    at = datetime(2025, 10, 1)
    rows = [("a", at, 0, 3, True, True), ("a", at, 1, 0, True, True), ("b", at, 0, 0, True, True), ("b", at, 0, 0, False, True)]
    states = station_states(spark.createDataFrame(rows, REPORTS))
    assert {(r.station_id, r.state) for r in states.collect()} == {("a", "usable"), ("b", "closed")}


def test_no_reports_no_rows(spark):
    states = station_states(spark.createDataFrame([], REPORTS))
    assert seconds_in_states(states, date(2025, 10, 25), datetime(2025, 10, 27)).count() == 0


def test_fields_of_messages(spark):
    days = [datetime(2025, 10, d) for d in range(1, 9)]
    texts = [
        '{"é A": [{"x": 1}, {"x": null}, {"x": 2.5e3}], "e": [], "o": {}}',
        '{"é A": [{"x": true}], "E": "s"}',
        '{"é A": [{"x": 7}]}',
        "[[1], 2]",
        '{"cut": ',
        '{"n": NaN}',
        None,
        "[" * 100_000,
    ]
    messages = spark.createDataFrame(list(zip(days, texts)), "at timestamp_ntz, value string")
    got = {(r.path, r.json_type): (r.messages, r.first_seen.day, r.last_seen.day) for r in field_sightings(messages, "value", "at").collect()}
    assert got == {
        ("$", "object"): (3, 1, 3),
        ("$.é A", "array"): (3, 1, 3),
        ("$.é A[]", "object"): (3, 1, 3),
        ("$.é A[].x", "number"): (2, 1, 3),
        ("$.é A[].x", "null"): (1, 1, 1),
        ("$.é A[].x", "boolean"): (1, 2, 2),
        ("$.e", "array"): (1, 1, 1),
        ("$.o", "object"): (1, 1, 1),
        ("$.E", "string"): (1, 2, 2),
        ("$", "array"): (1, 4, 4),
        ("$[]", "array"): (1, 4, 4),
        ("$[]", "number"): (1, 4, 4),
        ("$[][]", "number"): (1, 4, 4),
    }

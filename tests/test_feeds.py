"""Weather labels and flattening, status-message flattening, holidays and the calendar."""

from datetime import date, datetime

from mobiflow.functions.categories import weather_labels
from mobiflow.operators.weather import flatten_weather

MEASURE_SCHEMA = "temperature_2m double, precipitation double, precipitation_probability double, visibility double, windspeed_10m double"


def _labels(spark, rows):
    df = spark.createDataFrame(rows, MEASURE_SCHEMA)
    return [r.asDict() for r in df.select(*[c.alias(n) for n, c in weather_labels().items()]).collect()]


def test_general_condition_rules(spark):
    rows = [(1.0, 0.2, 50.0, 500.0, 1.0), (1.1, 0.2, 50.0, 500.0, 1.0), (5.0, 0.1, 50.0, 999.0, 1.0),
            (5.0, 0.0, 50.0, 10000.0, 1.0), (5.0, 0.1, 50.0, 10000.0, 1.0)]
    got = [r["general_weather_condition"] for r in _labels(spark, rows)]
    assert got == ["snow", "rain", "fog", "clear", "cloudy"]


def test_null_measures_fall_through(spark):
    got = _labels(spark, [(None, None, None, None, None)])[0]
    assert (got["general_weather_condition"], got["temperature_category"], got["precipitation_category"],
            got["precipitation_probability_category"], got["wind_category"], got["visibility_category"],
            got["anormality_category"]) == ("cloudy", "hot", "heavy", "high", "storm", "good", "none")


def test_anomaly_tiers(spark):
    got = [r["anormality_category"] for r in _labels(spark, [(45.0, 0.0, 0.0, 5000.0, 1.0), (50.0, 0.0, 0.0, 5000.0, 1.0), (50.1, 0.0, 0.0, 5000.0, 1.0)])]
    assert got == ["none", "anormal", "very anormal"]


def test_weather_zip_stops_at_shortest(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 10, 1), "current", (["2025-10-01T00:00", "2025-10-01T01:00", "2025-10-01T02:00"], [1.0, 2.0], [0.0, 0.0, 0.0], [1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [1.0, 2.0, 3.0]))],
        "fetched_at timestamp_ntz, kind string, hourly struct<time array<string>, temperature_2m array<double>, precipitation array<double>, precipitation_probability array<double>, visibility array<double>, windspeed_10m array<double>>",
    )
    rows = flatten_weather(df).collect()
    assert [r["time"] for r in rows] == [datetime(2025, 10, 1, 0), datetime(2025, 10, 1, 1)]
    assert rows[0]["time_cet"] == datetime(2025, 10, 1, 2)

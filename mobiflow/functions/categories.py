"""Weather labels: general condition, five bands and an anomaly label.

The first matching rule wins and a comparison with NULL never matches, so a
NULL measure falls through to the last label of its band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bands as (upper bound, label) pairs checked in order with "<"; the last
# label applies when no bound matches. Temperature in degrees C,
# precipitation in mm, probability in percent, wind speed as delivered by the
# feed (no unit conversion), visibility in metres.
TEMPERATURE_BANDS = ([(0, "cold"), (15, "mild"), (25, "warm")], "hot")
PRECIPITATION_PROBABILITY_BANDS = ([(20, "low"), (60, "medium")], "high")
WIND_BANDS = ([(2, "calm"), (8, "breezy"), (17, "windy")], "storm")
VISIBILITY_BANDS = ([(1000, "poor"), (10000, "moderate")], "good")

# Anomaly limits, most severe tier first: (label, lower limits, upper limits)
# per measure; a value below a lower or above an upper limit matches.
ANOMALY_TIERS = [
    ("very anormal", {"temperature_2m": -40, "visibility": 0}, {"temperature_2m": 50, "precipitation": 50, "windspeed_10m": 40, "visibility": 150000}),
    ("anormal", {"temperature_2m": -30, "visibility": 100}, {"temperature_2m": 45, "precipitation": 20, "windspeed_10m": 25, "visibility": 100000}),
]

LABELS = {
    "general_weather_condition": ["snow", "rain", "fog", "clear", "cloudy"],
    "temperature_category": ["cold", "mild", "warm", "hot"],
    "precipitation_category": ["none", "light", "moderate", "heavy"],
    "precipitation_probability_category": ["low", "medium", "high"],
    "wind_category": ["calm", "breezy", "windy", "storm"],
    "visibility_category": ["poor", "moderate", "good"],
    "anormality_category": ["very anormal", "anormal", "none"],
}


def band(value: Column, bands: tuple[list[tuple[float, str]], str]) -> Column:
    bounds, last = bands
    expr = None
    for bound, label in bounds:
        expr = F.when(value < bound, label) if expr is None else expr.when(value < bound, label)
    return expr.otherwise(last)


def precipitation_category(p: Column) -> Column:
    return F.when(p == 0, "none").when(p < 2, "light").when(p < 10, "moderate").otherwise("heavy")


def general_condition(t: Column, p: Column, v: Column) -> Column:
    return (
        F.when((p > 0.1) & (t <= 1), "snow")
        .when((p > 0.1) & (t > 1), "rain")
        .when(v < 1000, "fog")
        .when((p == 0) & (v >= 10000), "clear")
        .otherwise("cloudy")
    )


def anomaly(cols: dict[str, Column]) -> Column:
    expr = None
    for label, lows, highs in ANOMALY_TIERS:
        tests = [cols[k] < lim for k, lim in lows.items()] + [cols[k] > lim for k, lim in highs.items()]
        cond = tests[0]
        for t in tests[1:]:
            cond = cond | t
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("none")


def weather_labels() -> dict[str, Column]:
    """Label columns computed from the raw measure columns."""
    t, p = F.col("temperature_2m"), F.col("precipitation")
    q, w, v = F.col("precipitation_probability"), F.col("windspeed_10m"), F.col("visibility")
    return {
        "general_weather_condition": general_condition(t, p, v),
        "temperature_category": band(t, TEMPERATURE_BANDS),
        "precipitation_category": precipitation_category(p),
        "precipitation_probability_category": band(q, PRECIPITATION_PROBABILITY_BANDS),
        "wind_category": band(w, WIND_BANDS),
        "visibility_category": band(v, VISIBILITY_BANDS),
        "anormality_category": anomaly(
            {"temperature_2m": t, "precipitation": p, "windspeed_10m": w, "visibility": v}
        ),
    }

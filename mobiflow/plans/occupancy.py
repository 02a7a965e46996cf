"""Analyses of the hourly station fact, alone or joined with weather, calendar and disruptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.plans import inputs
from mobiflow.plans.calendar import HOLIDAYS_SQL, build_dim_calendar
from mobiflow.plans.disruptions import DAILY_DISRUPTION_FACT_SQL, build_fct_daily_transport_disruption
from mobiflow.plans.stations import STATION_CTE
from mobiflow.plans.weather import WEATHER_FACT_SQL, build_fct_hourly_weather


def station_occupancy_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Station-hour averages per general weather condition of the same UTC hour."""
    weather = build_fct_hourly_weather(spark, root).select(
        F.col("timestamp_utc").alias("last_reported_hourly_utc"), "general_weather_condition"
    )
    joined = inputs.station_fact(spark, root).join(weather, "last_reported_hourly_utc")
    return joined.groupBy("general_weather_condition").agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.avg("avg_num_bikes_available").alias("mean_bikes"),
        F.avg("pct_time_empty").alias("mean_pct_time_empty"),
        F.avg("pct_time_full").alias("mean_pct_time_full"),
    )


def holiday_vs_workday_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Availability on holidays, weekends and workdays, by local hour."""
    cal = build_dim_calendar(spark, root).select(
        F.col("date_of_day").alias("last_reported_date_cet"), "is_holiday", "is_weekend"
    )
    joined = inputs.station_fact(spark, root).join(cal, "last_reported_date_cet")
    day_type = F.when(F.col("is_holiday"), "holiday").when(F.col("is_weekend"), "weekend").otherwise("workday")
    return joined.groupBy(day_type.alias("day_type"), F.col("last_reported_hour_cet").alias("hour_cet")).agg(
        F.count_distinct("last_reported_date_cet").alias("days"),
        F.count(F.lit(1)).alias("station_hours"),
        F.avg("avg_num_bikes_available").alias("mean_bikes"),
        F.avg("pct_time_empty").alias("mean_pct_time_empty"),
    )


def disruption_vs_empty_stations(spark: SparkSession, root: str) -> DataFrame:
    """Per local day: station emptiness next to the day's disruption counts."""
    daily = inputs.station_fact(spark, root).groupBy(F.col("last_reported_date_cet").alias("date_cet")).agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.avg("pct_time_empty").alias("mean_pct_time_empty"),
    )
    disruptions = build_fct_daily_transport_disruption(spark, root).select(
        "date_cet", "num_active_disruptions", "num_blocking_disruptions"
    )
    return daily.join(disruptions, "date_cet", "left").select(
        "date_cet",
        "station_hours",
        "mean_pct_time_empty",
        F.coalesce("num_active_disruptions", F.lit(0)).alias("num_active_disruptions"),
        F.coalesce("num_blocking_disruptions", F.lit(0)).alias("num_blocking_disruptions"),
    )


def day_kind(d: F.Column) -> F.Column:
    return F.when(F.weekday(d) >= 5, "weekend").otherwise("weekday")


def station_typical_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per station, weekday/weekend and local hour: mean bikes and empty share."""
    fact = inputs.station_fact(spark, root)
    return fact.groupBy(
        "station_id",
        day_kind(F.col("last_reported_date_cet")).alias("day_kind"),
        F.col("last_reported_hour_cet").alias("hour_cet"),
    ).agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.avg("avg_num_bikes_available").alias("mean_bikes"),
        F.avg("pct_time_empty").alias("mean_pct_time_empty"),
    )


def station_daily_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per station and local day: hours observed, hours with any or only empty reports, bike range."""
    fact = inputs.station_fact(spark, root)
    return fact.groupBy("station_id", F.col("last_reported_date_cet").alias("date_cet")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("pct_time_empty") > 0).alias("hours_with_empty"),
        F.count_if(F.col("pct_time_empty") == 1).alias("hours_always_empty"),
        F.avg("avg_num_bikes_available").alias("mean_bikes"),
        F.min("avg_num_bikes_available").alias("min_bikes"),
        F.max("avg_num_bikes_available").alias("max_bikes"),
    )


def top_empty_stations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the highest mean empty share over their fact hours."""
    per_station = inputs.station_fact(spark, root).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("pct_time_empty").alias("mean_pct_time_empty")
    )
    order = [F.col("mean_pct_time_empty").desc_nulls_last(), F.col("station_id").asc()]
    top = per_station.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "station_id",
        "hours",
        "mean_pct_time_empty",
    )


def network_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: stations in the fact, summed mean bikes and docks, stations with an empty report."""
    fact = inputs.station_fact(spark, root)
    return fact.groupBy(F.col("last_reported_hourly_utc").alias("hour_utc")).agg(
        F.first("last_reported_hourly_cet").alias("hour_cet"),
        F.count(F.lit(1)).alias("stations"),
        F.sum("avg_num_bikes_available").alias("total_bikes"),
        F.sum("avg_num_docks_available").alias("total_docks"),
        F.count_if(F.col("pct_time_empty") > 0).alias("stations_with_empty"),
    )


def weekly_network_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ISO week of local dates: stations, station-hours and mean empty, full and bike levels."""
    fact = inputs.station_fact(spark, root)
    return fact.groupBy(F.trunc("last_reported_date_cet", "week").alias("week_start")).agg(
        F.count_distinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("station_hours"),
        F.avg("pct_time_empty").alias("mean_pct_time_empty"),
        F.avg("pct_time_full").alias("mean_pct_time_full"),
        F.avg("avg_num_bikes_available").alias("mean_bikes"),
    )


# Reference SQL (DuckDB), built on the station fact's reference SQL.
TOP_EMPTY_STATIONS_SQL = STATION_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_pct_time_empty DESC, station_id) AS INTEGER) AS rank,
       station_id, hours, mean_pct_time_empty
FROM (SELECT station_id, COUNT(*) AS hours, AVG(pct_time_empty) AS mean_pct_time_empty FROM fact GROUP BY station_id)
QUALIFY rank <= 10
"""

NETWORK_HOURLY_TOTALS_SQL = STATION_CTE + """
SELECT last_reported_hourly_utc AS hour_utc, MIN(last_reported_hourly_cet) AS hour_cet, COUNT(*) AS stations,
       SUM(avg_num_bikes_available) AS total_bikes, SUM(avg_num_docks_available) AS total_docks,
       COUNT(*) FILTER (WHERE pct_time_empty > 0) AS stations_with_empty
FROM fact GROUP BY last_reported_hourly_utc
"""

WEEKLY_NETWORK_SUMMARY_SQL = STATION_CTE + """
SELECT CAST(date_trunc('week', last_reported_date_cet) AS DATE) AS week_start, COUNT(DISTINCT station_id) AS stations,
       COUNT(*) AS station_hours, AVG(pct_time_empty) AS mean_pct_time_empty, AVG(pct_time_full) AS mean_pct_time_full,
       AVG(avg_num_bikes_available) AS mean_bikes
FROM fact GROUP BY 1
"""

DAILY_AVAILABILITY_SQL = STATION_CTE + """
SELECT station_id, last_reported_date_cet AS date_cet, COUNT(*) AS hours,
       COUNT(*) FILTER (WHERE pct_time_empty > 0) AS hours_with_empty,
       COUNT(*) FILTER (WHERE pct_time_empty = 1) AS hours_always_empty,
       AVG(avg_num_bikes_available) AS mean_bikes, MIN(avg_num_bikes_available) AS min_bikes,
       MAX(avg_num_bikes_available) AS max_bikes
FROM fact GROUP BY station_id, last_reported_date_cet
"""

TYPICAL_DAY_SQL = STATION_CTE + """
SELECT station_id, CASE WHEN isodow(last_reported_date_cet) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_kind,
       last_reported_hour_cet AS hour_cet, COUNT(*) AS station_hours,
       AVG(avg_num_bikes_available) AS mean_bikes, AVG(pct_time_empty) AS mean_pct_time_empty
FROM fact GROUP BY 1, 2, 3
"""

# The weather fact's reference SQL joined after the station CTE chain.
OCCUPANCY_BY_WEATHER_SQL = STATION_CTE + """
, weather_fact AS (
""" + WEATHER_FACT_SQL.replace("WITH sized AS", "SELECT * FROM (WITH sized AS", 1) + """)
)
SELECT w.general_weather_condition, COUNT(*) AS station_hours, AVG(f.avg_num_bikes_available) AS mean_bikes,
       AVG(f.pct_time_empty) AS mean_pct_time_empty, AVG(f.pct_time_full) AS mean_pct_time_full
FROM fact f JOIN weather_fact w ON f.last_reported_hourly_utc = w.timestamp_utc
GROUP BY w.general_weather_condition
"""

# Holidays from their reference SQL; weekends by ISO weekday.
HOLIDAY_WORKDAY_SQL = STATION_CTE + """
, holidays AS (
""" + HOLIDAYS_SQL.replace("WITH entries AS", "SELECT * FROM (WITH entries AS", 1) + """)
), typed AS (
    SELECT f.*, CASE WHEN h.date IS NOT NULL THEN 'holiday'
                     WHEN isodow(f.last_reported_date_cet) >= 6 THEN 'weekend' ELSE 'workday' END AS day_type
    FROM fact f LEFT JOIN holidays h ON f.last_reported_date_cet = h.date
)
SELECT day_type, last_reported_hour_cet AS hour_cet, COUNT(DISTINCT last_reported_date_cet) AS days,
       COUNT(*) AS station_hours, AVG(avg_num_bikes_available) AS mean_bikes, AVG(pct_time_empty) AS mean_pct_time_empty
FROM typed GROUP BY day_type, last_reported_hour_cet
"""

# Days of the station fact next to the daily disruption fact's reference SQL.
DISRUPTION_VS_EMPTY_SQL = STATION_CTE + """
, daily_disruptions AS (
""" + DAILY_DISRUPTION_FACT_SQL.replace("WITH el AS", "SELECT * FROM (WITH el AS", 1) + """)
), daily AS (
    SELECT last_reported_date_cet AS date_cet, COUNT(*) AS station_hours, AVG(pct_time_empty) AS mean_pct_time_empty
    FROM fact GROUP BY last_reported_date_cet
)
SELECT d.date_cet, d.station_hours, d.mean_pct_time_empty,
       coalesce(x.num_active_disruptions, 0) AS num_active_disruptions,
       coalesce(x.num_blocking_disruptions, 0) AS num_blocking_disruptions
FROM daily d LEFT JOIN daily_disruptions x ON d.date_cet = x.date_cet
"""

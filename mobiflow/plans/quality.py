"""Quality jobs: the declared check suites, the check log, its trend, and ad-hoc SQL over marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.times import to_local, utc_now
from mobiflow.operators import quality as Q
from mobiflow.operators import staging as S
from mobiflow.operators.dimensions import dim_time
from mobiflow.operators.station_history import dim_station
from mobiflow.operators.stations import hourly_station_status
from mobiflow.operators.weather import fct_hourly_weather
from mobiflow.plans import inputs
from mobiflow.plans.calendar import build_dim_calendar, holiday_table
from mobiflow.plans.disruptions import build_fct_daily_transport_disruption, flagged as flagged_disruptions, stored_disruptions
from mobiflow.plans.mart_checks import MART_CHECKS
from mobiflow.plans.stations import STATION_CTE
from mobiflow.plans.weather import build_fct_hourly_weather, classified_hours, current_hours, forecast_versions
from mobiflow.session import checkpoint_root, configure_session, work_dir
from mobiflow.sources.sinks import append_table
from mobiflow.sources.tables import read_table

RUN_RESULT_COLUMNS = ["invocation_id", "environment", "generated_at", "results"]


def check_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for every test result in the check-run logs."""
    configure_session(spark)
    runs = read_table(spark, root, "run_results", RUN_RESULT_COLUMNS)
    return Q.check_log_rows(runs, utc_now(spark))


def log_check_results(spark: SparkSession, root: str) -> DataFrame:
    """The check log after appending every test result of the run logs."""
    table = work_dir(spark, "check_log")
    append_table(check_log(spark, root), table)
    return spark.read.parquet(table).select(*Q.CHECK_LOG_COLUMNS)


def failed_checks_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per environment and UTC day: tests passed, warned, failed and errored."""
    rows = check_log(spark, root)
    status = F.col("status")
    return rows.groupBy("environment", F.to_date("generated_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(status == "pass").alias("passed"),
        F.count_if(status == "warn").alias("warned"),
        F.count_if(status == "fail").alias("failed"),
        F.count_if(status == "error").alias("errored"),
    ).withColumn("fail_rate", F.col("failed") / F.col("tests"))


def declared_suites(spark: SparkSession, root: str) -> list[tuple[str, DataFrame, list[Q.Check]]]:
    """The assertions declared for raw, staged, intermediate and mart tables.

    Raw tables that are parsed from landed documents are materialized here, as
    several suites read them.
    """
    reports = inputs.status_reports(spark, root)
    station_log = inputs.change_log(spark, root).checkpoint()
    weather = current_hours(spark, root).checkpoint()
    forecast = forecast_versions(spark, root).checkpoint()
    disruptions = stored_disruptions(spark, root).checkpoint()
    holidays = holiday_table(spark, root).checkpoint()
    staged_holidays = S.stage_holidays(holidays)
    daily_disruptions = build_fct_daily_transport_disruption(spark, root).checkpoint()
    classified = classified_hours(spark, root).checkpoint()
    history = inputs.history(spark, root, station_log)
    flagged = inputs.flagged(spark, root, history)
    hourly = hourly_station_status(flagged).withColumn("last_reported_hourly_cet", to_local("last_reported_hourly_utc"))
    return [
        (
            "raw_station_status",
            reports,
            [
                Q.not_null("station_id"),
                Q.not_null("last_reported"),
                Q.in_range("num_bikes_available", 0, 200),
                Q.in_range("num_docks_available", 0, 200),
                Q.expression("utc_before_local", "last_reported < timestamp_cet_cest"),
            ],
        ),
        (
            "stg_station_status",
            S.stage_station_status(reports),
            [
                Q.not_null("station_id"),
                Q.in_range("num_bikes_available", 0, 200),
                Q.in_range("num_docks_available", 0, 200),
                Q.expression("utc_before_local", "last_reported_utc < last_reported_cet"),
            ],
        ),
        ("raw_station_information", station_log, [Q.not_null("station_id")]),
        ("stg_station_information", S.stage_station_info(station_log), [Q.not_null("station_id")]),
        ("raw_weather", weather, [Q.not_null("time")]),
        (
            "stg_weather",
            S.stage_weather(weather),
            [
                Q.not_null("timestamp_utc"),
                Q.not_null("timestamp_cet"),
                Q.in_range("precipitation_probability", 0, 100),
                Q.expression("utc_before_local", "timestamp_utc < timestamp_cet"),
            ],
        ),
        ("raw_weather_forecast", forecast, [Q.not_null("time")]),
        (
            "stg_weather_forecast",
            S.stage_forecast(forecast),
            [
                Q.not_null("timestamp_utc"),
                Q.not_null("timestamp_cet"),
                Q.expression("utc_before_local", "timestamp_utc < timestamp_cet"),
            ],
        ),
        ("raw_transport_disruption", disruptions, [Q.not_null("event_id"), Q.unique("event_id")]),
        (
            "stg_transport_disruption",
            S.stage_disruptions(disruptions),
            [
                Q.not_null("event_id"),
                Q.unique("event_id"),
                Q.expression("start_before_end", "started_at_cet <= ended_at_cet"),
            ],
        ),
        (
            "int_station_info_flagged",
            history,
            [
                Q.not_null("station_id"),
                Q.not_null("is_current"),
                Q.not_null("is_deleted"),
                Q.expression("valid_from_before_valid_to", "valid_from < valid_to"),
            ],
        ),
        ("int_station_status_flagged", flagged, MART_CHECKS["flagged_station_reports"]),
        (
            "int_station_status_aggregated",
            hourly,
            [
                *MART_CHECKS["hourly_station_status"],
                Q.expression("utc_before_local", "last_reported_hourly_utc < last_reported_hourly_cet", "warn"),
            ],
        ),
        (
            "fct_hourly_station_status",
            inputs.station_fact(spark, root, hist=history),
            MART_CHECKS["fct_hourly_station_status"],
        ),
        (
            "int_hourly_weather_flagged",
            classified,
            [
                Q.not_null("timestamp_utc"),
                Q.unique("timestamp_utc"),
                Q.not_null("timestamp_cet"),
                Q.expression("utc_before_local", "timestamp_utc < timestamp_cet"),
            ],
        ),
        (
            "fct_hourly_weather",
            fct_hourly_weather(classified),
            MART_CHECKS["fct_hourly_weather"],
        ),
        (
            "int_transport_disruption_flagged",
            flagged_disruptions(spark, root),
            [
                Q.not_null("event_id"),
                Q.unique("event_id"),
                Q.expression("start_before_end", "start_ts <= end_ts"),
            ],
        ),
        ("int_transport_disruption_aggregated", daily_disruptions, [Q.not_null("date_cet"), Q.unique("date_cet")]),
        (
            "fct_daily_transport_disruption",
            daily_disruptions,
            MART_CHECKS["fct_daily_transport_disruption"],
        ),
        (
            "dim_station",
            dim_station(history),
            MART_CHECKS["dim_station"],
        ),
        (
            "dim_calendar",
            build_dim_calendar(spark, root),
            MART_CHECKS["dim_calendar"],
        ),
        ("dim_time", dim_time(spark), [Q.not_null("hour_number"), Q.unique("hour_number")]),
        ("raw_french_holidays", holidays, [Q.not_null("date"), Q.unique("date")]),
        ("stg_french_holidays", staged_holidays, [Q.not_null("holiday_date"), Q.unique("holiday_date")]),
        (
            "int_french_holidays",
            S.holidays_intermediate(staged_holidays),
            [Q.not_null("holiday_date"), Q.unique("holiday_date"), Q.not_null("is_national")],
        ),
    ]


# Suites over tables that are stored already, or only rename or filter one.
STORED_TABLES = {
    "raw_station_status",
    "stg_station_status",
    "raw_station_information",
    "stg_station_information",
    "raw_weather",
    "stg_weather",
    "raw_weather_forecast",
    "stg_weather_forecast",
    "raw_transport_disruption",
    "stg_transport_disruption",
    "raw_french_holidays",
    "stg_french_holidays",
    "int_french_holidays",
    "int_station_info_flagged",
    "int_hourly_weather_flagged",
    "fct_hourly_weather",
    "int_transport_disruption_aggregated",
    "fct_daily_transport_disruption",
    "dim_time",
}


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every declared assertion with its failure count and pass, warn or fail.

    A derived table is materialized once (as the build stores it) before its
    checks run, so each check reads it instead of rebuilding it. Results of
    all suites are gathered into one small table.
    """
    checkpoint_root(spark)
    out = None
    for name, df, checks in declared_suites(spark, root):
        source = df if name in STORED_TABLES else df.checkpoint()
        part = Q.run_checks(name, source, checks)
        out = part if out is None else out.unionByName(part)
    return out


# Default ad-hoc question: availability by weekday and half-day.
DEFAULT_MART_SQL = """
SELECT c.weekday_name_en, t.am_pm,
       COUNT(*) AS station_hours,
       AVG(f.avg_num_bikes_available) AS mean_bikes,
       AVG(f.pct_time_empty) AS mean_pct_time_empty
FROM fct_hourly_station_status f
JOIN dim_calendar c ON f.last_reported_date_cet = c.date_of_day
JOIN dim_time t ON f.last_reported_hour_cet = t.hour_number
GROUP BY c.weekday_name_en, t.am_pm
"""

_QUERY_STARTS = ("select", "with", "values", "table", "(")


def query_marts(spark: SparkSession, marts: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run a read-only query over the marts, exposed as views under their names.

    The text runs as a subquery, where no statement that writes can be parsed.
    """
    if not sql.strip().lower().startswith(_QUERY_STARTS):
        raise ValueError("only queries are served")
    for name, df in marts.items():
        df.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)", args or {})


def mart_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "fct_hourly_station_status": inputs.station_fact(spark, root),
        "fct_hourly_weather": build_fct_hourly_weather(spark, root),
        "fct_daily_transport_disruption": build_fct_daily_transport_disruption(spark, root),
        "dim_station": dim_station(inputs.history(spark, root)),
        "dim_calendar": build_dim_calendar(spark, root),
        "dim_time": dim_time(spark),
    }


def query_marts_default(spark: SparkSession, root: str) -> DataFrame:
    """Station availability by weekday and AM/PM, answered with SQL over the marts."""
    return query_marts(spark, mart_views(spark, root), DEFAULT_MART_SQL)


# Reference SQL (DuckDB) for failed_checks_trend over the run_results table.
FAILED_CHECKS_TREND_SQL = """
WITH results AS (
    SELECT environment, generated_at, UNNEST(results) AS r FROM run_results
), tests AS (
    SELECT environment, CAST(generated_at AS DATE) AS run_date, r.status AS status
    FROM results WHERE starts_with(r.unique_id, 'test.')
)
SELECT environment, run_date,
       COUNT(*) AS tests,
       COUNT(*) FILTER (WHERE status = 'pass') AS passed,
       COUNT(*) FILTER (WHERE status = 'warn') AS warned,
       COUNT(*) FILTER (WHERE status = 'fail') AS failed,
       COUNT(*) FILTER (WHERE status = 'error') AS errored,
       COUNT(*) FILTER (WHERE status = 'fail') / COUNT(*) AS fail_rate
FROM tests
GROUP BY environment, run_date
"""

# The default mart question over the station fact's reference SQL, with the
# calendar and time-of-day dimensions built in SQL.
MART_QUESTION_SQL = STATION_CTE + """
, dim_calendar AS (
    SELECT CAST(d AS DATE) AS date_of_day, strftime(d, '%A') AS weekday_name_en
    FROM range(DATE '2024-01-01', DATE '2029-01-01', INTERVAL 1 DAY) t(d)
), dim_time AS (
    SELECT CAST(h AS INTEGER) AS hour_number, CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm FROM range(24) t(h)
)
SELECT c.weekday_name_en, t.am_pm, COUNT(*) AS station_hours,
       AVG(f.avg_num_bikes_available) AS mean_bikes, AVG(f.pct_time_empty) AS mean_pct_time_empty
FROM fact f
JOIN dim_calendar c ON f.last_reported_date_cet = c.date_of_day
JOIN dim_time t ON f.last_reported_hour_cet = t.hour_number
GROUP BY c.weekday_name_en, t.am_pm
"""

"""The daily staging build: six staged tables and the assertions on them and on their raw tables."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.config import DATA_NOW
from mobiflow.operators import quality as Q
from mobiflow.operators import staging as S
from mobiflow.plans import inputs
from mobiflow.plans.calendar import holiday_table
from mobiflow.plans.disruptions import stored_disruptions
from mobiflow.plans.marts import MartStore
from mobiflow.plans.weather import current_hours, forecast_versions
from mobiflow.session import work_dir
from mobiflow.sources.sinks import replace_table

# Rules per staged table and column. Those on raw tables are the not_null and
# unique ones of columns that the raw table has; the local weather time is derived.
RULES = {
    "station_status": [
        ("station_id", "not_null"), ("num_bikes_available", "range"), ("num_docks_available", "range"), ("last_reported_utc", "before_local"),
    ],
    "station_information": [("station_id", "not_null")],
    "weather": [
        ("timestamp_utc", "not_null"), ("timestamp_utc", "before_local"), ("timestamp_cet", "not_null"), ("precipitation_probability", "range"),
    ],
    "weather_forecast": [("timestamp_utc", "not_null"), ("timestamp_utc", "before_local"), ("timestamp_cet", "not_null")],
    "disruption": [("event_id", "not_null"), ("event_id", "unique"), ("started_at_cet", "not_after_end")],
    "holiday": [("holiday_date", "not_null"), ("holiday_date", "unique")],
}
RAW_NAMES = {"timestamp_utc": "time", "holiday_date": "date"}
LIMITS = {"num_bikes_available": 200, "num_docks_available": 200, "precipitation_probability": 100}
LOCAL_TIMES = {"last_reported_utc": "last_reported_cet", "timestamp_utc": "timestamp_cet"}


def _check(column: str, rule: str) -> Q.Check:
    if rule == "not_null":
        return Q.not_null(column)
    if rule == "unique":
        return Q.unique(column)
    if rule == "range":
        return Q.in_range(column, 0, LIMITS[column])
    if rule == "before_local":
        return Q.expression(f"before_local_{column}", f"{column} < {LOCAL_TIMES[column]}")
    return Q.expression(f"not_after_end_{column}", f"{column} <= ended_at_cet")


def check_layer(layer: str, tables: dict[str, DataFrame]) -> DataFrame:
    """The declared assertions of one layer: per table, column and rule the failures and the status."""
    out = None
    for table, rows in tables.items():
        rules = RULES[table]
        if layer == "raw":
            rules = [r for r in rules if r[1] in ("not_null", "unique") and r[0] != "timestamp_cet"]
        checks = [_check(RAW_NAMES.get(c, c) if layer == "raw" else c, rule) for c, rule in rules]
        named = F.create_map(*[F.lit(x) for check, rule in zip(checks, rules, strict=True) for x in (check.name, "/".join(rule))])
        results = Q.run_checks(f"{layer}.{table}", rows, checks).withColumn("rule", F.split(named[F.col("check_name")], "/"))
        out = results if out is None else out.unionByName(results)
    return out


def build_staging(store: MartStore, raw: dict[str, DataFrame], now: datetime = DATA_NOW) -> DataFrame:
    """Replace the staged tables, check both layers and log every result, failed ones too."""
    rename = {
        "station_status": S.stage_station_status,
        "station_information": S.stage_station_info,
        "weather": S.stage_weather,
        "weather_forecast": S.stage_forecast,
        "disruption": S.stage_disruptions,
        "holiday": S.stage_holidays,
    }
    staged = {}
    for name, rows in raw.items():
        replace_table(rename[name](rows), store.location(f"stg_{name}"))
        staged[name] = store.spark.read.parquet(store.location(f"stg_{name}"))
    results = check_layer("staging", staged).unionByName(check_layer("raw", raw))
    results = store.log_results(results, uuid.uuid4().hex, now)
    return results.select(
        F.substring_index("table_name", ".", 1).alias("layer"),
        F.substring_index("table_name", ".", -1).alias("table_name"),
        F.col("rule")[0].alias("column_name"),
        F.col("rule")[1].alias("rule"),
        "failures",
        "status",
    )


def build_staging_daily(spark: SparkSession, root: str) -> DataFrame:
    """The results of the assertions on raw and staged tables after a full staging build."""
    store = MartStore(spark, work_dir(spark, "staging_layer"))
    raw = {
        "station_status": inputs.status_reports(spark, root),
        "station_information": store.staged(inputs.change_log(spark, root)),
        "weather": store.staged(current_hours(spark, root)),
        "weather_forecast": store.staged(forecast_versions(spark, root)),
        "disruption": store.staged(stored_disruptions(spark, root)),
        "holiday": store.staged(holiday_table(spark, root)),
    }
    return build_staging(store, raw)

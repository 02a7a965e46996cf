"""Staging: raw tables renamed to the warehouse's column names; nothing is filtered or cast.

Every staged table names its ingestion partition ``part_date_utc`` and
``part_hour_utc``; all but the holiday table name the load time
``loaded_at_utc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_RENAMES = {"ingestion_date": "part_date_utc", "ingestion_hour": "part_hour_utc"}
LOAD_TIME_RENAMES = {"created_at": "loaded_at_utc", "loaded_at": "loaded_at_utc"}


def _rename(df: DataFrame, renames: dict[str, str], drop: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns if c not in drop])


def stage_station_status(raw: DataFrame) -> DataFrame:
    return _rename(
        raw,
        {
            **PARTITION_RENAMES,
            **LOAD_TIME_RENAMES,
            "last_reported": "last_reported_utc",
            "timestamp_cet_cest": "last_reported_cet",
            "file_path": "bucket_file_path",
        },
    )


def stage_station_info(raw: DataFrame) -> DataFrame:
    return _rename(
        raw,
        {
            **PARTITION_RENAMES,
            **LOAD_TIME_RENAMES,
            "stationCode": "station_code",
            "name": "station_name",
            "lat": "latitude",
            "lon": "longitude",
        },
        drop=("record_hash",),
    )


def stage_weather(raw: DataFrame) -> DataFrame:
    return _rename(raw, {**PARTITION_RENAMES, **LOAD_TIME_RENAMES, "time": "timestamp_utc", "time_cet": "timestamp_cet"})


def stage_forecast(raw: DataFrame) -> DataFrame:
    """The forecast table holds several versions per hour; staging keeps them all."""
    return stage_weather(raw)


def stage_disruptions(raw: DataFrame) -> DataFrame:
    return _rename(
        raw,
        {
            **PARTITION_RENAMES,
            **LOAD_TIME_RENAMES,
            "start_ts": "started_at_cet",
            "end_ts": "ended_at_cet",
            "cause": "disruption_cause_fr",
            "severity": "disruption_severity_fr",
            "title": "message_title_fr",
            "message": "message_body_fr",
        },
    )


def stage_holidays(raw: DataFrame) -> DataFrame:
    return _rename(
        raw,
        {**PARTITION_RENAMES, "date": "holiday_date", "holiday_name": "holiday_name_fr", "created_at": "created_at_utc"},
    )


def holidays_intermediate(staged: DataFrame) -> DataFrame:
    return staged.select("holiday_date", "holiday_name_fr", "is_national")

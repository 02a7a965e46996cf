"""Streaming jobs run to completion over a data folder, returning what they wrote.

Each job drains the available input with an ``availableNow`` trigger, then
restarts from its checkpoint once more; the restart finds nothing new and
must add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.operators.air_quality import active_sensors
from mobiflow.plans.air_quality import AIR_QUALITY_CTE
from mobiflow.plans.disruptions import LOADED_DISRUPTIONS_SQL
from mobiflow.plans.stations import STATION_CTE
from mobiflow.operators.stations import RAW_STATUS_COLUMNS, latest_load_rows
from mobiflow.plans import inputs
from mobiflow.plans.status import read_raw_status
from mobiflow.session import configure_session, work_dir
from mobiflow.sources.tables import read_table
from mobiflow.streaming import loads
from mobiflow.streaming import publish as publish_streams
from mobiflow.streaming import status as status_streams
from mobiflow.streaming.alerts import station_alert_stream
from mobiflow.streaming.sources import MESSAGE_COLUMNS, parquet_files, table_stream


def run_twice(start) -> None:
    """Start a bounded streaming query, wait for it, then restart it from its checkpoint."""
    for _ in range(2):
        start().awaitTermination()


def land_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every status message landed by arrival date and hour, read back after the stream."""
    configure_session(spark)
    landing, checkpoint = work_dir(spark, "landing_status"), work_dir(spark, "checkpoint_landing")
    run_twice(lambda: status_streams.land_messages(table_stream(spark, root, "status_messages", MESSAGE_COLUMNS), landing, checkpoint))
    return status_streams.read_landed(spark, landing)


def drain_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Status messages landed by bounded drains of a topic that grows between them.

    The older half of the offsets is there for the first drain and the rest for
    the second; a third finds nothing new. Each message lands once.
    """
    configure_session(spark)
    messages = read_table(spark, root, "status_messages", MESSAGE_COLUMNS)
    middle = messages.agg(F.percentile_approx("kafka_offset", 0.5)).first()[0]
    source = work_dir(spark, "topic_files")
    landing, checkpoint = work_dir(spark, "landing_status"), work_dir(spark, "checkpoint_drain")
    older = F.coalesce(F.col("kafka_offset") <= F.lit(middle), F.lit(True))
    for part in (older, ~older, None):
        if part is not None:
            messages.where(part).write.mode("append").parquet(source)
        stream = parquet_files(spark, source, messages.schema)
        status_streams.land_messages(stream, landing, checkpoint).awaitTermination()
    return status_streams.read_landed(spark, landing)


def stream_status_to_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """The raw status table as appended by the continuous load."""
    configure_session(spark)
    table, checkpoint = work_dir(spark, "raw_station_status"), work_dir(spark, "checkpoint_raw_status")
    run_twice(lambda: status_streams.raw_status_stream(table_stream(spark, root, "status_messages", MESSAGE_COLUMNS), table, checkpoint))
    return read_raw_status(spark, table)


def stream_station_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for stations that ran out of bikes or docks, closed or recovered, over the whole topic."""
    configure_session(spark)
    table, checkpoint = work_dir(spark, "station_alerts"), work_dir(spark, "checkpoint_alerts")
    messages = table_stream(spark, root, "status_messages", MESSAGE_COLUMNS)
    run_twice(lambda: station_alert_stream(messages, table, checkpoint))
    return spark.read.parquet(table)


def stream_hourly_station_status(spark: SparkSession, root: str) -> DataFrame:
    """Per-station UTC-hour aggregates kept up to date as load runs stream in."""
    configure_session(spark)
    history = inputs.history(spark, root)
    updater = status_streams.HourlyStatusUpdater(history, work_dir(spark, "hourly_state"))
    checkpoint = work_dir(spark, "checkpoint_hourly")
    run_twice(
        lambda: status_streams.hourly_status_stream(
            table_stream(spark, root, "station_reports", RAW_STATUS_COLUMNS), updater, checkpoint
        )
    )
    return updater.result(spark)


def stream_disruption_first_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Disruptions inserted on first sighting by a streaming load."""
    configure_session(spark)
    table, checkpoint = work_dir(spark, "disruptions"), work_dir(spark, "checkpoint_disruptions")
    staging = work_dir(spark, "staging")
    run_twice(
        lambda: loads.disruption_first_sightings_stream(
            table_stream(spark, root, "disruption_docs", ["file_path", "fetched_at", "disruptions"]), table, checkpoint, staging
        )
    )
    return loads.read_first_sightings(spark, table)


def stream_air_quality_hourly(spark: SparkSession, root: str) -> DataFrame:
    """First value per sensor and hour from streamed sensor responses."""
    configure_session(spark)
    locations = read_table(spark, root, "aq_locations", ["location_id", "name", "lastUpdated", "coordinates", "sensors"])
    sensors = active_sensors(locations)
    table, checkpoint = work_dir(spark, "air_quality"), work_dir(spark, "checkpoint_air_quality")
    staging = work_dir(spark, "staging")
    run_twice(
        lambda: loads.air_quality_first_values_stream(
            table_stream(spark, root, "aq_responses", ["sensor_id", "location_id", "fetched_at", "results"]),
            sensors, table, checkpoint, staging,
        )
    )
    return loads.read_first_values(spark, table)


def published_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes of every polled status snapshot (latest load run of each hour)."""
    configure_session(spark)
    reports = latest_load_rows(inputs.status_reports(spark, root))
    payloads = publish_streams.snapshot_payloads(reports)
    return publish_streams.envelopes(payloads, "polled_at", F.col("system_id"))


def publish_status_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Publish each status snapshot as an envelope to the topic stand-in, and read it back."""
    sink = work_dir(spark, "status_topic")
    publish_streams.publish(published_envelopes(spark, root), sink)
    return spark.read.schema("sent_at timestamp_ntz, key string, value string").json(sink)


def replay_status_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Republish the snapshot in force at every 15-minute step of each system's history."""
    configure_session(spark)
    reports = latest_load_rows(inputs.status_reports(spark, root))
    return publish_streams.replay(publish_streams.snapshot_payloads(reports))


# Reference SQL (DuckDB) for the final state of the streams.
LANDED_MESSAGES_SQL = """
SELECT CAST(kafka_timestamp AS DATE) AS arrival_date, CAST(hour(kafka_timestamp) AS INTEGER) AS arrival_hour,
       kafka_partition, kafka_offset, value
FROM status_messages
"""

FIRST_SIGHTINGS_SQL = LOADED_DISRUPTIONS_SQL

FIRST_VALUES_SQL = AIR_QUALITY_CTE + """
SELECT sensor_id, timestamp, value, unit, parameter FROM measured
QUALIFY ROW_NUMBER() OVER (PARTITION BY sensor_id, timestamp ORDER BY fetched_at, value) = 1
"""

# The streaming rollup's rules stated over the whole table: each partition's
# first load run only, and each run's rows from its watermark (newest report
# of all earlier runs minus two hours) on.
HOURLY_STREAM_SQL = STATION_CTE + """
, runs AS (
    SELECT loaded_at, max(last_reported) AS newest FROM station_reports GROUP BY loaded_at
), marks AS (
    SELECT loaded_at,
           max(newest) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS watermark
    FROM runs
), firsts AS (
    SELECT ingestion_date, ingestion_hour, min(loaded_at) AS first_loaded_at FROM station_reports GROUP BY 1, 2
), accepted AS (
    SELECT r.* FROM station_reports r
    JOIN firsts f ON r.ingestion_date = f.ingestion_date AND r.ingestion_hour = f.ingestion_hour
    JOIN marks m ON r.loaded_at = m.loaded_at
    WHERE r.loaded_at = f.first_loaded_at AND r.station_id IS NOT NULL
      AND (m.watermark IS NULL OR r.last_reported >= m.watermark)
), acc_flagged AS (
    SELECT c.*, p.capacity AS station_capacity,
           coalesce(c.num_bikes_available = p.capacity, false) AS is_full,
           coalesce(c.num_docks_available = p.capacity, false) AS is_empty,
           p.capacity - c.num_bikes_available - c.num_docks_available AS maint
    FROM accepted c LEFT JOIN periods p
      ON c.station_id = p.station_id
     AND (p.cap_from IS NULL OR p.cap_from <= c.last_reported)
     AND (p.cap_to IS NULL OR c.last_reported < p.cap_to)
)
SELECT station_id, date_trunc('hour', last_reported) AS last_reported_hourly_utc,
       CAST(max(station_capacity) AS INTEGER) AS capacity,
       bool_or(is_installed) AS is_installed, bool_or(is_renting) AS is_renting, bool_or(is_returning) AS is_returning,
       avg(num_bikes_available) AS avg_num_bikes_available, avg(num_docks_available) AS avg_num_docks_available,
       avg(maint) AS avg_num_bikes_in_maintenance,
       avg(CAST(is_full AS INTEGER)) AS pct_time_full, avg(CAST(is_empty AS INTEGER)) AS pct_time_empty,
       COUNT(*) AS report_count
FROM acc_flagged GROUP BY station_id, date_trunc('hour', last_reported)
"""

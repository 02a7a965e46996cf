"""Jobs over the status topic and the raw station-status table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.config import DATA_NOW, FACT_START, LOOKBACK
from mobiflow.functions.times import floor_hour, hour_start, ntz, utc_now
from mobiflow.operators.json_fields import field_sightings
from mobiflow.operators.sequences import count_changes, missing_hours, runs, state_per_time
from mobiflow.operators.service_level import seconds_in_states, station_states
from mobiflow.operators.stations import (
    EPOCH,
    RAW_STATUS_COLUMNS as REPORT_COLUMNS,
    current_reports,
    latest_load_rows,
    without_epoch,
)
from mobiflow.operators.status_feed import RAW_STATUS_COLUMNS, feed_health, flatten_station_status, invalid_messages
from mobiflow.plans.loads import load_status, read_back
from mobiflow.plans import inputs
from mobiflow.session import configure_session, work_dir
from mobiflow.sources.sinks import overwrite_partitions, reload_partition, replace_table
from mobiflow.sources.tables import read_table

MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_timestamp", "value"]
STATUS_PARTITIONS = ["ingestion_date", "ingestion_hour"]
# Reports searched for exact repeats in one task, which bounds its memory.
REPORTS_PER_TASK = 500_000


def _messages(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, root, "status_messages", MESSAGE_COLUMNS)


def load_status_hours(spark: SparkSession, messages: DataFrame, table_path: str) -> None:
    """Flatten messages and replace each arrival-hour partition they cover."""
    rows = flatten_station_status(messages, utc_now(spark))
    overwrite_partitions(rows, table_path, STATUS_PARTITIONS)


def read_raw_status(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*RAW_STATUS_COLUMNS)


def load_station_status_hour(spark: SparkSession, root: str) -> DataFrame:
    """Raw status rows after loading every arrival hour of the topic.

    Each arrival-hour partition is replaced, messages that are not valid JSON
    are listed in a side table, and the newest report time is stored as the
    status checkpoint.
    """
    messages = _messages(spark, root)
    table = work_dir(spark, "raw_station_status")
    rows = flatten_station_status(messages, utc_now(spark))
    load_status(
        spark,
        rows,
        messages.select(F.to_date("kafka_timestamp").alias("ingestion_date"), F.hour("kafka_timestamp").alias("ingestion_hour")),
        invalid_messages(messages),
        table,
        work_dir(spark, "raw_station_status_rejected"),
        work_dir(spark, "load_state"),
    )
    return read_back(spark, table, rows, RAW_STATUS_COLUMNS)


def reload_status_partition(spark: SparkSession, root: str) -> DataFrame:
    """The earliest arrival hour, reloaded twice from its messages: one copy of its rows."""
    messages = _messages(spark, root)
    table = work_dir(spark, "raw_station_status")
    load_status_hours(spark, messages, table)
    first = messages.select(F.min("kafka_timestamp").alias("t")).first()["t"]
    day, hour = first.date(), first.hour
    hour_msgs = messages.where(floor_hour("kafka_timestamp") == ntz(first.replace(minute=0, second=0, microsecond=0)))
    for _ in range(2):
        rows = flatten_station_status(hour_msgs, utc_now(spark))
        reload_partition(spark, rows, table, {"ingestion_date": day.isoformat(), "ingestion_hour": hour})
    return read_raw_status(spark, table).where(
        (F.col("ingestion_date") == F.lit(day)) & (F.col("ingestion_hour") == hour)
    )


def status_feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival hour: messages, invalid or foreign ones, redeliveries and station elements."""
    return feed_health(_messages(spark, root))


def load_checkpoints(spark: SparkSession, root: str, now: datetime = DATA_NOW) -> DataFrame:
    """The checkpoint each raw table stores after loading all input: one stored row per table."""
    from mobiflow.plans.air_quality import measurements
    from mobiflow.plans.weather import current_hours, forecast_versions

    status = flatten_station_status(_messages(spark, root), utc_now(spark))
    cap = ntz(now)
    marks = [
        status.select(F.lit("raw_station_status").alias("table_name"), F.max("last_reported").alias("m"), F.lit(False).alias("capped")),
        current_hours(spark, root).select(F.lit("raw_weather"), F.max("time"), F.lit(True)),
        forecast_versions(spark, root).select(F.lit("raw_weather_forecast"), F.max("time"), F.lit(True)),
        measurements(spark, root).select(F.lit("raw_air_quality"), F.max("timestamp"), F.lit(True)),
    ]
    out = marks[0]
    for m in marks[1:]:
        out = out.union(m)
    state = work_dir(spark, "load_state")
    last = F.when(F.col("capped"), F.least(F.col("m"), cap)).otherwise(F.col("m"))
    replace_table(out.where(F.col("m").isNotNull()).select("table_name", last.alias("last_loaded_at")).coalesce(1), state)
    return spark.read.parquet(state)


def load_stats_status(spark: SparkSession, root: str) -> DataFrame:
    """Per ingestion partition: rows, load runs, reloaded rows, null ids, newest report."""
    reports = inputs.status_reports(spark, root)
    per_run = reports.groupBy(*STATUS_PARTITIONS, "loaded_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("station_id").isNull()).alias("null_ids"),
        F.max("last_reported").alias("max_lr"),
    )
    latest = F.max("loaded_at").over(Window.partitionBy(*STATUS_PARTITIONS))
    per_run = per_run.withColumn("latest", latest)
    return per_run.groupBy(*STATUS_PARTITIONS).agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("load_runs"),
        F.coalesce(F.sum(F.when(F.col("loaded_at") < F.col("latest"), F.col("n"))), F.lit(0)).cast("long").alias("reloaded_rows"),
        F.sum("null_ids").cast("long").alias("null_station_rows"),
        F.max("max_lr").alias("max_last_reported"),
    )


def late_report_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival hour: reports, reports without a time, and reports over two hours late."""
    rows = latest_load_rows(inputs.status_reports(spark, root))
    arrival = hour_start("ingestion_date", "ingestion_hour")
    epoch = F.col("last_reported") == F.expr(EPOCH)
    late = ~epoch & (F.col("last_reported") < arrival - F.expr(f"INTERVAL {int(LOOKBACK.total_seconds())} SECONDS"))
    lateness = F.floor(F.timestamp_diff("MICROSECOND", F.col("last_reported"), arrival) / 60_000_000)
    return rows.groupBy(arrival.alias("arrival_hour_utc")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(epoch).alias("epoch_reports"),
        F.count_if(late).alias("late_reports"),
        F.max(F.when(late, lateness)).cast("long").alias("max_lateness_minutes"),
    )


def store_deduplicated(reports: DataFrame, table: str) -> dict[str, int]:
    """Write the reports without superseded load runs and exact repeats to ``table``.

    Returns the rows that each step removed, counted while the rows pass by. The
    rows are shuffled before the search for repeats, into as many partitions as
    keep each one in memory. Partitioning by file and station brings repeats
    together and leaves the rows in the order of their files, which compresses well.
    """
    tasks = max(1, -(-reports.count() // REPORTS_PER_TASK))
    read, current, kept = (Observation(name) for name in ("read", "current", "kept"))
    rows = F.count(F.lit(1)).alias("rows")
    step1 = latest_load_rows(reports.observe(read, rows)).select(*reports.columns).observe(current, rows)
    together = step1.repartition(tasks, "file_path", "station_id")
    replace_table(together.distinct().observe(kept, rows), table)
    counts = [seen.get["rows"] for seen in (read, current, kept)]
    return {"superseded_load_runs": counts[0] - counts[1], "exact_repeats": counts[1] - counts[2]}


def dedupe_status_reports(spark: SparkSession, root: str) -> DataFrame:
    """Raw status rows without superseded load runs and without exact repeats.

    The rows removed by each step are stored next to the table.
    """
    path = work_dir(spark, "deduplicated_status")
    removed = store_deduplicated(inputs.status_reports(spark, root), f"{path}/reports")
    counts = spark.createDataFrame(list(removed.items()), "step string, removed_rows bigint")
    replace_table(counts.coalesce(1), f"{path}/removed_rows")
    return spark.read.parquet(f"{path}/reports").select(*REPORT_COLUMNS)


def station_bike_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Bikes taken from and returned to each station per UTC hour, from changes between its reports."""
    bikes = F.col("num_bikes_available")
    cur = without_epoch(current_reports(inputs.status_reports(spark, root))).where(bikes >= 0)
    times = cur.groupBy("station_id", "last_reported").agg(F.max(bikes).alias("bikes"))
    change = F.col("change")
    return count_changes(times, "bikes").groupBy("station_id", floor_hour("last_reported").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("comparisons"),
        F.sum(F.greatest(-change, F.lit(0))).cast("long").alias("bikes_taken"),
        F.sum(F.greatest(change, F.lit(0))).cast("long").alias("bikes_returned"),
    )


def station_service_level(spark: SparkSession, root: str, now: datetime = DATA_NOW) -> DataFrame:
    """Seconds each station was closed, empty, full and usable per local day, for the operator's report."""
    states = station_states(current_reports(inputs.status_reports(spark, root)))
    return seconds_in_states(states.where(F.col("at") != 0), FACT_START, now)


def status_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every field that status messages ever held, with its types and first and last sighting."""
    return field_sightings(_messages(spark, root), "value", "kafka_timestamp")


def feed_gaps(spark: SparkSession, root: str, now: datetime = DATA_NOW) -> DataFrame:
    """The stretches of hours in which a feed brought nothing usable: what to backfill."""
    configure_session(spark)
    usable = {
        "weather": ("weather_responses", F.col("hourly").isNotNull()),
        "disruptions": ("disruption_docs", F.col("disruptions").isNotNull()),
        "air_quality": ("aq_responses", F.col("http_status") == 200),
    }
    hours = read_table(spark, root, "station_reports", STATUS_PARTITIONS).distinct().select(
        F.lit("station_status").alias("feed"), hour_start("ingestion_date", "ingestion_hour").alias("hour")
    )
    for feed, (table, condition) in usable.items():
        rows = read_table(spark, root, table).where(condition)
        hours = hours.union(rows.select(F.lit(feed), floor_hour("fetched_at")))
    return missing_hours(hours, floor_hour(ntz(now)))


def latest_station_status(spark: SparkSession, root: str, now: datetime = DATA_NOW) -> DataFrame:
    """Each station's most recent report and the minutes since it at ``now``."""
    cur = current_reports(inputs.status_reports(spark, root))
    payload = ["last_reported", "num_bikes_available", "num_docks_available", "is_installed", "is_renting"]
    order = F.struct("last_reported", "loaded_at", "num_bikes_available", "num_docks_available", "is_installed", "is_renting")
    best = cur.groupBy("station_id").agg(F.max_by(F.struct(*payload), order).alias("r"))
    micros = F.timestamp_diff("MICROSECOND", F.col("r.last_reported"), ntz(now))
    return best.select(
        "station_id",
        *[F.col(f"r.{c}").alias(c) for c in payload[:3]],
        F.col("r.is_installed").alias("is_installed"),
        F.col("r.is_renting").alias("is_renting"),
        F.floor(micros / 60_000_000).cast("long").alias("minutes_since_report"),
    )


def station_outage_runs(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of report times at which a station was not installed or not renting."""
    cur = without_epoch(current_reports(inputs.status_reports(spark, root)))
    out = ~(F.col("is_installed") & F.col("is_renting"))
    r = runs(state_per_time(cur, out, all_rows=False))
    return r.select("station_id", "run_start", "run_end", F.col("rows").cast("long").alias("out_reports"), "closed")


def station_empty_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per station, its longest stretch without bikes between report times, and the streak count."""
    cur = without_epoch(current_reports(inputs.status_reports(spark, root))).where(
        F.col("num_bikes_available").isNotNull()
    )
    r = runs(state_per_time(cur, F.col("num_bikes_available") == 0, all_rows=True)).withColumn(
        "secs", F.timestamp_diff("SECOND", F.col("run_start"), F.col("run_end"))
    )
    best = r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("streaks"),
        F.min_by(F.struct("run_start", "run_end", "secs"), F.struct(-F.col("secs"), F.col("run_start"))).alias("b"),
    )
    return best.select(
        "station_id",
        F.col("b.run_start").alias("streak_start"),
        F.col("b.run_end").alias("streak_end"),
        F.col("b.secs").cast("long").alias("streak_seconds"),
        "streaks",
    )


def check_status_ranges(spark: SparkSession, root: str, lo: int = 0, hi: int = 200) -> DataFrame:
    """Raw status rows failing a range or time-order rule, one row per rule failed."""
    reports = inputs.status_reports(spark, root)
    rules = F.array(
        F.when(~F.col("num_bikes_available").between(lo, hi), F.lit("bikes_range")),
        F.when(~F.col("num_docks_available").between(lo, hi), F.lit("docks_range")),
        F.when(F.col("last_reported") >= F.col("timestamp_cet_cest"), F.lit("utc_before_local")),
    )
    return reports.select(
        "station_id",
        "last_reported",
        "timestamp_cet_cest",
        "num_bikes_available",
        "num_docks_available",
        "file_path",
        "loaded_at",
        F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("failed_rule"),
    )


def approx_distinct_stations_hourly(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct reporting stations per UTC hour (HyperLogLog++)."""
    reports = inputs.status_reports(spark, root).where(F.col("station_id").isNotNull())
    return reports.groupBy(floor_hour("last_reported").alias("hour_utc")).agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("approx_stations")
    )


def approx_bikes_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per station and local day: report count and approximate median and 90th percentile of bikes."""
    cur = current_reports(inputs.status_reports(spark, root)).where(F.col("num_bikes_available").isNotNull())
    q = F.percentile_approx("num_bikes_available", [0.5, 0.9], accuracy)
    return cur.groupBy("station_id", F.to_date("timestamp_cet_cest").alias("day_cet")).agg(
        F.count(F.lit(1)).alias("reports"), q.alias("q")
    ).select(
        "station_id",
        "day_cet",
        "reports",
        F.col("q")[0].cast("int").alias("p50_bikes"),
        F.col("q")[1].cast("int").alias("p90_bikes"),
    )


def approx_top_reporting_stations(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Stations holding at least ``min_share`` of all report rows, with their counts.

    Per-station counts aggregate partially on each executor, so the exact
    count is as cheap as a sketch and meets any error bound; the total is a
    scalar subquery.
    """
    reports = inputs.status_reports(spark, root).where(F.col("station_id").isNotNull())
    total = reports.select(F.count(F.lit(1))).scalar()
    counts = reports.groupBy("station_id").agg(F.count(F.lit(1)).cast("double").alias("approx_reports"))
    return counts.where(F.col("approx_reports") >= total * F.lit(min_share)).select(
        "station_id", "approx_reports", (F.col("approx_reports") / total).alias("approx_share")
    )


# Reference SQL (DuckDB) for the jobs above, over the feed tables as views.
LOAD_STATS_SQL = """
SELECT ingestion_date, ingestion_hour,
       COUNT(*) AS row_count,
       COUNT(DISTINCT loaded_at) AS load_runs,
       COUNT(*) FILTER (WHERE loaded_at < latest) AS reloaded_rows,
       COUNT(*) FILTER (WHERE station_id IS NULL) AS null_station_rows,
       MAX(last_reported) AS max_last_reported
FROM (SELECT *, MAX(loaded_at) OVER (PARTITION BY ingestion_date, ingestion_hour) AS latest FROM station_reports)
GROUP BY ingestion_date, ingestion_hour
"""

LATE_REPORTS_SQL = """
WITH cur AS (
    SELECT *, CAST(ingestion_date AS TIMESTAMP) + to_hours(ingestion_hour) AS arrival
    FROM (SELECT *, MAX(loaded_at) OVER (PARTITION BY ingestion_date, ingestion_hour) AS latest FROM station_reports)
    WHERE loaded_at = latest
), marked AS (
    SELECT *, last_reported = TIMESTAMP '1970-01-01 00:00:00' AS is_epoch,
           last_reported <> TIMESTAMP '1970-01-01 00:00:00' AND last_reported < arrival - INTERVAL 2 HOUR AS is_late
    FROM cur
)
SELECT arrival AS arrival_hour_utc,
       COUNT(*) AS reports,
       COUNT(*) FILTER (WHERE is_epoch) AS epoch_reports,
       COUNT(*) FILTER (WHERE is_late) AS late_reports,
       MAX(CASE WHEN is_late THEN CAST(floor((epoch(arrival) - epoch(last_reported)) / 60) AS BIGINT) END) AS max_lateness_minutes
FROM marked
GROUP BY arrival
"""

STATUS_RANGE_FAILURES_SQL = """
SELECT station_id, last_reported, timestamp_cet_cest, num_bikes_available, num_docks_available, file_path, loaded_at, failed_rule
FROM (
    SELECT *, 'bikes_range' AS failed_rule FROM station_reports WHERE num_bikes_available NOT BETWEEN 0 AND 200
    UNION ALL
    SELECT *, 'docks_range' AS failed_rule FROM station_reports WHERE num_docks_available NOT BETWEEN 0 AND 200
    UNION ALL
    SELECT *, 'utc_before_local' AS failed_rule FROM station_reports WHERE last_reported >= timestamp_cet_cest
)
"""

DEDUPED_REPORTS_SQL = """
SELECT DISTINCT station_id, num_bikes_available, num_docks_available, is_installed, is_renting, last_reported,
       timestamp_cet_cest, ingestion_date, ingestion_hour, file_path, loaded_at, is_returning
FROM (SELECT *, MAX(loaded_at) OVER (PARTITION BY ingestion_date, ingestion_hour) AS latest FROM station_reports)
WHERE loaded_at = latest
"""

LATEST_STATION_STATUS_SQL = """
SELECT station_id, last_reported, num_bikes_available, num_docks_available, is_installed, is_renting,
       CAST(floor((epoch(TIMESTAMP '2025-11-02 12:00:00') - epoch(last_reported)) / 60) AS BIGINT) AS minutes_since_report
FROM (SELECT *, MAX(loaded_at) OVER (PARTITION BY ingestion_date, ingestion_hour) AS latest FROM station_reports)
WHERE loaded_at = latest AND station_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (
    PARTITION BY station_id
    ORDER BY last_reported DESC, loaded_at DESC, num_bikes_available DESC NULLS LAST,
             num_docks_available DESC NULLS LAST, is_installed DESC, is_renting DESC) = 1
"""

TOP_REPORTING_STATIONS_SQL = """
WITH counts AS (SELECT station_id, COUNT(*) AS n FROM station_reports WHERE station_id IS NOT NULL GROUP BY station_id),
     total AS (SELECT SUM(n) AS total FROM counts)
SELECT station_id, CAST(n AS DOUBLE) AS approx_reports, n / total AS approx_share
FROM counts, total
WHERE n >= 0.01 * total
"""

# Runs with one ordered window per station (the jobs split by day instead).
_RUN_TIMES_CTE = """
WITH cur AS (
    SELECT * FROM (SELECT *, MAX(loaded_at) OVER (PARTITION BY ingestion_date, ingestion_hour) AS latest FROM station_reports)
    WHERE loaded_at = latest AND station_id IS NOT NULL AND last_reported <> TIMESTAMP '1970-01-01 00:00:00'
), times AS (
    SELECT station_id, last_reported, {state} AS in_state, COUNT(*) AS n
    FROM cur {where} GROUP BY station_id, last_reported
), marked AS (
    SELECT *, SUM(CASE WHEN in_state THEN 0 ELSE 1 END) OVER (PARTITION BY station_id ORDER BY last_reported) AS grp,
           MAX(last_reported) OVER (PARTITION BY station_id) AS station_last
    FROM times
), runs AS (
    SELECT station_id, grp, MIN(last_reported) AS run_start, MAX(last_reported) AS run_end, SUM(n) AS rows,
           MAX(station_last) > MAX(last_reported) AS closed
    FROM marked WHERE in_state GROUP BY station_id, grp
)
"""

OUTAGE_RUNS_SQL = _RUN_TIMES_CTE.format(state="bool_or(NOT (is_installed AND is_renting))", where="") + """
SELECT station_id, run_start, run_end, CAST(rows AS BIGINT) AS out_reports, closed FROM runs
"""

EMPTY_STREAKS_SQL = _RUN_TIMES_CTE.format(
    state="bool_and(num_bikes_available = 0)", where="WHERE num_bikes_available IS NOT NULL"
) + """
SELECT station_id, run_start AS streak_start, run_end AS streak_end,
       CAST(epoch(run_end) - epoch(run_start) AS BIGINT) AS streak_seconds, streaks
FROM (SELECT *, COUNT(*) OVER (PARTITION BY station_id) AS streaks FROM runs)
QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY epoch(run_end) - epoch(run_start) DESC, run_start) = 1
"""

FEED_HEALTH_SQL = """
WITH m AS (
    SELECT *, coalesce(json_valid(value), false) AS valid FROM status_messages
), l AS (
    SELECT *,
           CASE WHEN valid THEN
               CASE WHEN coalesce(json_type(json_extract(value, '$.payload.data')), 'NULL') <> 'NULL'
                    THEN json_extract(value, '$.payload.data.stations')
                    ELSE json_extract(value, '$.data.stations') END
           END AS lst
    FROM m
), n AS (
    SELECT *,
           CASE WHEN json_type(lst) = 'ARRAY' THEN json_array_length(lst) ELSE 0 END AS n_st,
           ROW_NUMBER() OVER (PARTITION BY value ORDER BY kafka_partition, kafka_offset) AS rn
    FROM l
)
SELECT date_trunc('hour', kafka_timestamp) AS arrival_hour_utc, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE NOT valid) AS invalid_json,
       COUNT(*) FILTER (WHERE valid AND n_st = 0) AS no_station_list,
       COUNT(*) FILTER (WHERE value IS NOT NULL AND rn > 1) AS redelivered,
       CAST(SUM(CASE WHEN valid THEN n_st ELSE 0 END) AS BIGINT) AS station_elements
FROM n GROUP BY 1
"""


def _nested(sql: str, select: str) -> str:
    """A reference-SQL chain (``WITH ...``) used as a subquery ending in ``select``."""
    body = sql.strip()
    cte_end = body.rindex("\nSELECT ")
    return "(" + body[:cte_end] + "\n" + select + ")"


# Newest event time per raw table: status uncapped, the others capped at now.
def _checkpoints_sql() -> str:
    from mobiflow.plans.air_quality import AIR_QUALITY_CTE
    from mobiflow.plans.weather import CURRENT_WEATHER_SQL, FORECAST_VERSIONS_SQL

    status_max = """(
    WITH m AS (SELECT value FROM status_messages WHERE coalesce(json_valid(value), false)),
    l AS (
        SELECT CASE WHEN coalesce(json_type(json_extract(value, '$.payload.data')), 'NULL') <> 'NULL'
                    THEN json_extract(value, '$.payload.data.stations')
                    ELSE json_extract(value, '$.data.stations') END AS lst
        FROM m
    ), e AS (SELECT UNNEST(json_extract(lst, '$[*]')) AS el FROM l WHERE json_type(lst) = 'ARRAY')
    SELECT TIMESTAMP '1970-01-01 00:00:00'
           + to_seconds(max(coalesce(TRY_CAST(json_extract_string(el, '$.last_reported') AS BIGINT), 0))) AS m
    FROM e)"""
    weather_max = _nested(CURRENT_WEATHER_SQL, "SELECT max(time) AS m FROM latest WHERE time = date_trunc('hour', fetched_at)")
    forecast_max = _nested(FORECAST_VERSIONS_SQL, "SELECT max(time) AS m FROM wx_local WHERE kind = 'forecast_7d'")
    aq_max = "(" + AIR_QUALITY_CTE.strip() + "\nSELECT max(timestamp) AS m FROM latest)"
    cap = "TIMESTAMP '2025-11-02 12:00:00'"
    return f"""
SELECT table_name, last_loaded_at FROM (
    SELECT 'raw_station_status' AS table_name, m AS last_loaded_at FROM {status_max}
    UNION ALL SELECT 'raw_weather', CASE WHEN m IS NOT NULL THEN least(m, {cap}) END FROM {weather_max}
    UNION ALL SELECT 'raw_weather_forecast', CASE WHEN m IS NOT NULL THEN least(m, {cap}) END FROM {forecast_max}
    UNION ALL SELECT 'raw_air_quality', CASE WHEN m IS NOT NULL THEN least(m, {cap}) END FROM {aq_max}
) WHERE last_loaded_at IS NOT NULL
"""


CHECKPOINTS_SQL = _checkpoints_sql()

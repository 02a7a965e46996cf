"""Jobs over fetched transit-disruption documents."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.config import DATA_NOW, LOCAL_TZ
from mobiflow.functions.times import ntz, parse_local_time
from mobiflow.operators.disruptions import (
    LOADED_COLUMNS,
    daily_disruption_fact,
    default_fact_days,
    drop_informational,
    event_elements,
    first_sightings,
    flag_disruptions,
    flatten_disruptions,
    line_ids,
    local_now,
    unseen_events,
)
from mobiflow.plans.loads import insert_new_keys
from mobiflow.session import configure_session, work_dir
from mobiflow.sources.sinks import append_table, replace_table
from mobiflow.sources.tables import read_table

DOC_COLUMNS = ["file_path", "fetched_at", "disruptions"]


def _docs(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, root, "disruption_docs", DOC_COLUMNS)


def stored_disruptions(spark: SparkSession, root: str, keep_lines: bool = False) -> DataFrame:
    return first_sightings(flatten_disruptions(_docs(spark, root)), keep_lines)


def load_disruptions_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Each event once, as first sighted; later edits are ignored.

    The load is insert-only by event id, so loading documents again adds nothing.
    """
    table = work_dir(spark, "raw_transport_disruption")
    rows = stored_disruptions(spark, root).select(*LOADED_COLUMNS)
    insert_new_keys(spark, rows, table, ["event_id"], work_dir(spark, "staging"))
    return spark.read.parquet(table).select(*LOADED_COLUMNS)


def backfill_range(spark: SparkSession, docs: DataFrame, table: str, start: date, end: date) -> DataFrame:
    """Insert the events first seen in documents fetched from ``start`` to ``end``, both included; the inserted rows.

    Only the documents of the range are read. Events that ``table`` holds already stay as they are.
    """
    first, after = (ntz(datetime.combine(day, time())) for day in (start, end + timedelta(days=1)))
    batch = first_sightings(flatten_disruptions(docs.where((F.col("fetched_at") >= first) & (F.col("fetched_at") < after))))
    new = work_dir(spark, "backfilled")
    replace_table(unseen_events(batch, spark.read.parquet(table)).select(*LOADED_COLUMNS), new)
    append_table(spark.read.parquet(new), table)
    return spark.read.parquet(new)


def backfill_disruptions(
    spark: SparkSession, root: str, start: date = date(2025, 10, 1), end: date = date(2025, 10, 7)
) -> DataFrame:
    """Backfill of the first week of October 2025 into a table loaded from all earlier documents."""
    docs, table = _docs(spark, root), work_dir(spark, "raw_transport_disruption")
    earlier = docs.where(F.col("fetched_at") < ntz(datetime.combine(start, time())))
    replace_table(first_sightings(flatten_disruptions(earlier)).select(*LOADED_COLUMNS), table)
    return backfill_range(spark, docs, table, start, end)


def flagged(spark: SparkSession, root: str, now: datetime = DATA_NOW, tz: str = LOCAL_TZ) -> DataFrame:
    return flag_disruptions(stored_disruptions(spark, root), local_now(now, tz))


def build_flagged_disruptions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored event with duration, band and active/planned flags."""
    return flagged(spark, root).select(
        "event_id",
        F.col("start_ts").alias("started_at_cet"),
        F.col("end_ts").alias("ended_at_cet"),
        F.col("cause").alias("disruption_cause_fr"),
        F.col("severity").alias("disruption_severity_fr"),
        F.col("title").alias("message_title_fr"),
        "disruption_duration",
        "duration_category",
        "is_active",
        "is_planned",
    )


def build_fct_daily_transport_disruption(spark: SparkSession, root: str, now: datetime = DATA_NOW) -> DataFrame:
    """Per local day: distinct disruptions by status, band, cause and severity, and median duration."""
    first_day, last_day = default_fact_days(now)
    return daily_disruption_fact(drop_informational(flagged(spark, root, now)), first_day, last_day)


def disruptions_active_now(spark: SparkSession, root: str) -> DataFrame:
    """Stored events active or planned at a given `now` (local wall clock)."""
    return flagged(spark, root).where(F.col("is_active") | F.col("is_planned")).select(
        "event_id", "start_ts", "end_ts", "cause", "severity", "title", "is_active", "is_planned", "duration_category"
    )


def check_disruption_start_before_end(spark: SparkSession, root: str) -> DataFrame:
    """Stored events that start after they end."""
    ev = stored_disruptions(spark, root)
    return ev.where(F.col("start_ts") > F.col("end_ts")).select(
        "event_id",
        "start_ts",
        "end_ts",
        F.timestamp_diff("MINUTE", F.col("start_ts"), F.col("end_ts")).alias("duration_minutes"),
    )


def disruption_cause_duration_mix(spark: SparkSession, root: str, now: datetime = DATA_NOW) -> DataFrame:
    """Stored events per cause and duration band."""
    return (
        flagged(spark, root, now)
        .groupBy("cause", "duration_category")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if("is_planned").alias("planned"))
    )


def disruptions_by_line_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per local day and impacted line, distinct disruptions and blocking ones."""
    ev = stored_disruptions(spark, root, keep_lines=True).where(
        F.to_date("start_ts") <= F.to_date("end_ts")
    )
    lines = ev.select("event_id", "severity", "start_ts", "end_ts", F.explode(line_ids(F.col("impacted"))).alias("line_id"))
    days = lines.select(
        "event_id",
        "severity",
        "line_id",
        F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("date_cet"),
    )
    return days.groupBy("date_cet", "line_id").agg(
        F.count_distinct("event_id").alias("disruptions"),
        F.count_distinct(F.when(F.col("severity") == "BLOQUANTE", F.col("event_id"))).alias("blocking"),
    )


def profile_disruption_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per fetched document: events, open-ended events, first-period start range, impacted lines.

    Everything is computed per row with array functions, so this job never shuffles.
    """
    docs = read_table(spark, root, "disruption_docs", DOC_COLUMNS)
    ev = F.coalesce(F.col("disruptions"), F.array())

    def first_period(e):
        return F.get(e["applicationPeriods"], 0)

    open_ended = F.filter(
        ev,
        lambda e: (F.coalesce(F.size(e["applicationPeriods"]), F.lit(0)) == 0) | first_period(e)["end"].isNull(),
    )
    begins = F.filter(F.transform(ev, lambda e: parse_local_time(first_period(e)["begin"])), lambda t: t.isNotNull())
    per_event = F.transform(
        ev,
        lambda e: F.coalesce(
            F.transform(e["impactedObjects"], lambda o: o["ptObject"]["line"]["id"]),
            F.array().cast("array<string>"),
        ),
    )
    lines = F.sort_array(F.array_distinct(F.filter(F.flatten(per_event), lambda x: x.isNotNull())))
    return docs.select(
        "file_path",
        "fetched_at",
        F.size(ev).cast("long").alias("num_events"),
        F.size(open_ended).cast("long").alias("num_open_ended"),
        F.array_min(begins).alias("first_begin_min"),
        F.array_max(begins).alias("first_begin_max"),
        F.size(lines).cast("long").alias("num_lines"),
        F.slice(lines, 1, 20).alias("lines_preview"),
    )


def disruption_versions(spark: SparkSession, root: str) -> DataFrame:
    """Content versions of each event: maximal runs of equal content across fetches."""
    el = event_elements(_docs(spark, root)).where(F.col("e.id").isNotNull()).select(
        F.col("e.id").alias("event_id"),
        "fetched_at",
        "file_path",
        "pos",
        F.struct(
            F.col("e.cause"), F.col("e.severity"), F.col("e.title"), F.col("e.message"),
            F.col("e.applicationPeriods"), F.col("e.impactedObjects"),
        ).alias("content"),
        F.col("e.severity").alias("severity"),
        F.col("e.message").alias("message"),
    )
    w = Window.partitionBy("event_id").orderBy("fetched_at", "pos", "file_path")
    marked = el.withColumn(
        "is_new", F.coalesce(~F.lag("content").over(w).eqNullSafe(F.col("content")), F.lit(True))
    ).withColumn("version_number", F.sum(F.col("is_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return marked.groupBy("event_id", "version_number").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.first("severity").alias("severity"),
        F.first("message").alias("message"),
    ).select(
        "event_id",
        F.col("version_number").cast("int"),
        "first_seen",
        "last_seen",
        "sightings",
        "severity",
        "message",
    )


# Reference SQL (DuckDB) over the disruption_docs table. The first CTE is the
# insert-only load: candidates per event and period, local times parsed in the
# compact or ISO form only, first candidate per event id.
LOADED_DISRUPTIONS_CTE = r"""
WITH el AS (
    SELECT file_path, fetched_at, z[2] AS pos, z[1] AS e
    FROM (
        SELECT file_path, fetched_at, UNNEST(list_zip(disruptions, range(len(disruptions)))) AS z
        FROM disruption_docs WHERE disruptions IS NOT NULL
    )
), cand AS (
    SELECT file_path, fetched_at, pos, 0 AS ppos, e, NULL::VARCHAR AS b, NULL::VARCHAR AS en
    FROM el WHERE e.applicationPeriods IS NULL
    UNION ALL
    SELECT file_path, fetched_at, pos, p[2] AS ppos, e, p[1].begin AS b, p[1]."end" AS en
    FROM (
        SELECT *, UNNEST(list_zip(e.applicationPeriods, range(len(e.applicationPeriods)))) AS p
        FROM el WHERE e.applicationPeriods IS NOT NULL
    )
), parsed AS (
    SELECT e.id AS event_id,
           CASE WHEN regexp_full_match(b, '\d{8}T\d{6}') THEN try_strptime(b, '%Y%m%dT%H%M%S')
                WHEN regexp_full_match(b, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(b, '%Y-%m-%dT%H:%M:%S') END AS start_ts,
           CASE WHEN regexp_full_match(en, '\d{8}T\d{6}') THEN try_strptime(en, '%Y%m%dT%H%M%S')
                WHEN regexp_full_match(en, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(en, '%Y-%m-%dT%H:%M:%S') END AS end_ts,
           e.cause AS cause, e.severity AS severity, e.title AS title, e.message AS message,
           CAST(fetched_at AS DATE) AS ingestion_date, CAST(hour(fetched_at) AS INTEGER) AS ingestion_hour,
           fetched_at, file_path, pos, ppos, e.impactedObjects AS impacted
    FROM cand WHERE e.id IS NOT NULL
), first_seen AS (
    SELECT * FROM parsed
    QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY fetched_at, file_path, pos, ppos) = 1
), loaded AS (
    SELECT event_id, start_ts, end_ts, cause, severity, title, message, ingestion_date, ingestion_hour
    FROM parsed
    QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY fetched_at, file_path, pos, ppos) = 1
), flagged AS (
    SELECT *,
           CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN 'persistent'
                WHEN epoch(end_ts) - epoch(start_ts) < 3600 THEN 'short'
                WHEN epoch(end_ts) - epoch(start_ts) <= 86400 THEN 'medium'
                WHEN epoch(end_ts) - epoch(start_ts) <= 7 * 86400 THEN 'long'
                WHEN epoch(end_ts) - epoch(start_ts) <= 30 * 86400 THEN 'extended'
                ELSE 'persistent' END AS duration_category,
           coalesce(end_ts > TIMESTAMP '2025-11-02 13:00:00', false) AS is_active,
           coalesce(start_ts > TIMESTAMP '2025-11-02 13:00:00', false) AS is_planned
    FROM loaded
)
"""

LOADED_DISRUPTIONS_SQL = LOADED_DISRUPTIONS_CTE + "SELECT * FROM loaded"

DISRUPTIONS_START_AFTER_END_SQL = LOADED_DISRUPTIONS_CTE + """
SELECT event_id, start_ts, end_ts, CAST(trunc((epoch(end_ts) - epoch(start_ts)) / 60) AS BIGINT) AS duration_minutes
FROM loaded WHERE start_ts > end_ts
"""

CAUSE_DURATION_MIX_SQL = LOADED_DISRUPTIONS_CTE + """
SELECT cause, duration_category, COUNT(*) AS events, COUNT(*) FILTER (WHERE is_planned) AS planned
FROM flagged GROUP BY cause, duration_category
"""

ACTIVE_OR_PLANNED_SQL = LOADED_DISRUPTIONS_CTE + """
SELECT event_id, start_ts, end_ts, cause, severity, title, is_active, is_planned, duration_category
FROM flagged WHERE is_active OR is_planned
"""

# The daily fact with an explicit range join of kept events to calendar days.
DAILY_DISRUPTION_FACT_SQL = LOADED_DISRUPTIONS_CTE + """
, kept AS (
    SELECT *, epoch(end_ts) - epoch(start_ts) AS secs FROM flagged
    WHERE (cause IS NOT NULL AND cause <> 'INFORMATION') OR (severity IS NOT NULL AND severity <> 'INFORMATION')
), days AS (
    SELECT CAST(d AS DATE) AS date_cet FROM range(DATE '2025-09-29', DATE '2029-01-01', INTERVAL 1 DAY) t(d)
), on_day AS (
    SELECT d.date_cet, k.* FROM days d JOIN kept k
      ON k.start_ts IS NOT NULL AND k.end_ts IS NOT NULL
     AND CAST(k.start_ts AS DATE) <= d.date_cet AND d.date_cet <= CAST(k.end_ts AS DATE)
), counts AS (
    SELECT date_cet,
           COUNT(DISTINCT event_id) AS num_active_disruptions,
           COUNT(DISTINCT event_id) FILTER (WHERE is_planned) AS num_planned_disruptions,
           to_microseconds(CAST(median(DISTINCT secs) FILTER (WHERE duration_category <> 'persistent') * 1000000 AS BIGINT)) AS median_disruption_duration,
           COUNT(DISTINCT event_id) FILTER (WHERE duration_category = 'short') AS num_short_disruptions,
           COUNT(DISTINCT event_id) FILTER (WHERE duration_category = 'medium') AS num_medium_disruptions,
           COUNT(DISTINCT event_id) FILTER (WHERE duration_category = 'long') AS num_long_disruptions,
           COUNT(DISTINCT event_id) FILTER (WHERE duration_category = 'extended') AS num_extended_disruptions,
           COUNT(DISTINCT event_id) FILTER (WHERE duration_category = 'persistent') AS num_persistent_disruptions,
           COUNT(DISTINCT event_id) FILTER (WHERE cause = 'TRAVAUX') AS num_construction_disruptions,
           COUNT(DISTINCT event_id) FILTER (WHERE cause IN ('PERTURBATION', 'INFORMATION')) AS num_incident_disruptions,
           COUNT(DISTINCT event_id) FILTER (WHERE severity = 'BLOQUANTE') AS num_blocking_disruptions,
           COUNT(DISTINCT event_id) FILTER (WHERE severity IN ('PERTURBEE', 'INFORMATION')) AS num_delayed_disruptions
    FROM on_day GROUP BY date_cet
)
SELECT d.date_cet,
       coalesce(num_active_disruptions, 0) AS num_active_disruptions,
       coalesce(num_planned_disruptions, 0) AS num_planned_disruptions,
       median_disruption_duration,
       coalesce(num_short_disruptions, 0) AS num_short_disruptions,
       coalesce(num_medium_disruptions, 0) AS num_medium_disruptions,
       coalesce(num_long_disruptions, 0) AS num_long_disruptions,
       coalesce(num_extended_disruptions, 0) AS num_extended_disruptions,
       coalesce(num_persistent_disruptions, 0) AS num_persistent_disruptions,
       coalesce(num_construction_disruptions, 0) AS num_construction_disruptions,
       coalesce(num_incident_disruptions, 0) AS num_incident_disruptions,
       coalesce(num_blocking_disruptions, 0) AS num_blocking_disruptions,
       coalesce(num_delayed_disruptions, 0) AS num_delayed_disruptions
FROM days d LEFT JOIN counts c USING (date_cet)
"""

FLAGGED_DISRUPTIONS_SQL = LOADED_DISRUPTIONS_CTE + """
SELECT event_id, start_ts AS started_at_cet, end_ts AS ended_at_cet, cause AS disruption_cause_fr,
       severity AS disruption_severity_fr, title AS message_title_fr,
       to_microseconds(CAST((epoch_us(end_ts) - epoch_us(start_ts)) AS BIGINT)) AS disruption_duration,
       duration_category, is_active, is_planned
FROM flagged
"""

BACKFILL_SQL = LOADED_DISRUPTIONS_CTE + """
SELECT event_id, start_ts, end_ts, cause, severity, title, message, ingestion_date, ingestion_hour
FROM loaded WHERE ingestion_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-07'
"""

DISRUPTION_VERSIONS_SQL = r"""
WITH el AS (
    SELECT fetched_at, file_path, z[2] AS pos, z[1] AS e
    FROM (SELECT file_path, fetched_at, UNNEST(list_zip(disruptions, range(len(disruptions)))) AS z
          FROM disruption_docs WHERE disruptions IS NOT NULL)
), s AS (
    SELECT e.id AS event_id, fetched_at, file_path, pos, e.severity AS severity, e.message AS message,
           struct_pack(c := e.cause, s := e.severity, t := e.title, m := e.message,
                       p := e.applicationPeriods, o := e.impactedObjects) AS content
    FROM el WHERE e.id IS NOT NULL
), marked AS (
    SELECT *, SUM(CASE WHEN prev IS NOT DISTINCT FROM content AND has_prev THEN 0 ELSE 1 END)
               OVER (PARTITION BY event_id ORDER BY fetched_at, pos, file_path) AS version_number
    FROM (SELECT *, LAG(content) OVER (PARTITION BY event_id ORDER BY fetched_at, pos, file_path) AS prev,
                 ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY fetched_at, pos, file_path) > 1 AS has_prev
          FROM s)
)
SELECT event_id, CAST(version_number AS INTEGER) AS version_number, MIN(fetched_at) AS first_seen,
       MAX(fetched_at) AS last_seen, COUNT(*) AS sightings, MIN(severity) AS severity, MIN(message) AS message
FROM marked GROUP BY event_id, version_number
"""

LINES_DAILY_SQL = LOADED_DISRUPTIONS_CTE + """
, lines AS (
    SELECT DISTINCT event_id, severity, start_ts, end_ts, o.ptObject.line.id AS line_id
    FROM (SELECT *, UNNEST(impacted) AS o FROM first_seen WHERE impacted IS NOT NULL)
    WHERE o.ptObject.line.id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
), on_day AS (
    SELECT *, CAST(UNNEST(range(CAST(start_ts AS DATE), CAST(end_ts AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date_cet
    FROM lines WHERE CAST(start_ts AS DATE) <= CAST(end_ts AS DATE)
)
SELECT date_cet, line_id, COUNT(DISTINCT event_id) AS disruptions,
       COUNT(DISTINCT event_id) FILTER (WHERE severity = 'BLOQUANTE') AS blocking
FROM on_day GROUP BY date_cet, line_id
"""

FEED_PROFILE_SQL = r"""
WITH ev AS (
    SELECT file_path, fetched_at, coalesce(disruptions, []) AS d FROM disruption_docs
), parsed AS (
    SELECT file_path, fetched_at, d,
           list_transform(d, lambda e: CASE
               WHEN regexp_full_match(e.applicationPeriods[1].begin, '\d{8}T\d{6}') THEN try_strptime(e.applicationPeriods[1].begin, '%Y%m%dT%H%M%S')
               WHEN regexp_full_match(e.applicationPeriods[1].begin, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(e.applicationPeriods[1].begin, '%Y-%m-%dT%H:%M:%S')
           END) AS begins,
           list_sort(list_distinct(list_filter(flatten(list_transform(d, lambda e: coalesce(list_transform(e.impactedObjects, lambda o: o.ptObject.line.id), []))), lambda x: x IS NOT NULL))) AS lines
    FROM ev
)
SELECT file_path, fetched_at, CAST(len(d) AS BIGINT) AS num_events,
       CAST(len(list_filter(d, lambda e: coalesce(len(e.applicationPeriods), 0) = 0 OR e.applicationPeriods[1]."end" IS NULL)) AS BIGINT) AS num_open_ended,
       list_min(begins) AS first_begin_min, list_max(begins) AS first_begin_max,
       CAST(len(lines) AS BIGINT) AS num_lines, lines[1:20] AS lines_preview
FROM parsed
"""

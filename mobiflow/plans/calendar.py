"""Jobs over holiday documents: the holiday table and the calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobiflow.operators.dimensions import dim_calendar, holidays_from_maps, yearly_holiday_maps
from mobiflow.plans.loads import load_holiday_years
from mobiflow.session import configure_session, work_dir
from mobiflow.sources.sinks import replace_table
from mobiflow.sources.tables import read_table


def holiday_table(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    docs = read_table(spark, root, "holiday_docs", ["fetched_at", "holidays"])
    return holidays_from_maps(yearly_holiday_maps(docs))


def load_holidays(spark: SparkSession, root: str) -> DataFrame:
    """The holiday table rebuilt in full from one stored map per year from 2024.

    Each year's map is stored separately and replaced only by a fetch that
    contains that year.
    """
    configure_session(spark)
    docs = read_table(spark, root, "holiday_docs", ["fetched_at", "holidays"])
    stored = load_holiday_years(spark, yearly_holiday_maps(docs), work_dir(spark, "holiday_years"))
    table = work_dir(spark, "raw_french_holidays")
    replace_table(holidays_from_maps(stored), table)
    return spark.read.parquet(table)


def build_dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension from 2024-01-01 to the end of the third year after now."""
    return dim_calendar(spark, holiday_table(spark, root))


# Reference SQL (DuckDB) over holiday_docs: each year keeps the map of the
# latest fetch that holds it; keys that are not valid dates are dropped.
HOLIDAYS_SQL = r"""
WITH entries AS (
    SELECT fetched_at, e.key AS key, e.value AS holiday_name,
           CASE WHEN regexp_matches(e.key, '^\d{4}-') THEN CAST(left(e.key, 4) AS INTEGER) END AS year
    FROM (SELECT fetched_at, UNNEST(map_entries(holidays)) AS e FROM holiday_docs)
), kept AS (
    SELECT * FROM entries WHERE year >= 2024
    QUALIFY fetched_at = MAX(fetched_at) OVER (PARTITION BY year)
)
SELECT CAST(try_strptime(key, '%Y-%m-%d') AS DATE) AS date, holiday_name, true AS is_national
FROM kept
WHERE regexp_full_match(key, '\d{4}-\d{2}-\d{2}') AND try_strptime(key, '%Y-%m-%d') IS NOT NULL
"""

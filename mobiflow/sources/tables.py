"""Reading the input tables of a data folder.

Each feed table lives at ``{root}/{name}.parquet`` (a file or a folder of
part files). Readers select only the columns a job needs so that the Parquet
scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "station_reports",
    "status_messages",
    "station_info_docs",
    "weather_responses",
    "disruption_docs",
    "aq_locations",
    "aq_responses",
    "holiday_docs",
    "run_results",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table of a data folder, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to ``spark.sql`` under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

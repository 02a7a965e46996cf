"""City-mobility marts on Spark.

Turns bike-share status reports, station lists, weather responses, transit
disruptions, air-quality measurements, public holidays and check-run logs
into a tested star schema. Every transform is a plain ``DataFrame -> DataFrame``
function; the jobs in :mod:`mobiflow.plans` compose them over a folder of
tables and return lazy DataFrames.
"""

from mobiflow.session import configure_session, work_dir

__all__ = ["configure_session", "work_dir"]

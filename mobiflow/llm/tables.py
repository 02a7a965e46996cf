"""Intermediate tables of a job, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mobiflow.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then start from files instead of from the plan above them: the
    work is not repeated, a lost executor costs only its running tasks, and a
    join on the result shuffles both sides anew, so that adaptive execution can
    split a key that holds many rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

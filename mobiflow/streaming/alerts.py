"""Live station alerts: each station's last state is carried from batch to batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mobiflow.functions.times import utc_now
from mobiflow.operators.stations import without_epoch
from mobiflow.operators.status_feed import flatten_station_status

KEYS = ["kafka_partition", "station_id"]
ALERT_COLUMNS = [*KEYS, "reported_at", "state", "previous_state", "kafka_offset"]
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def station_states(messages: DataFrame) -> DataFrame:
    """One row per station report of the status topic, with the station's state."""
    rows = flatten_station_status(messages, utc_now(messages.sparkSession), position="place")
    state = (
        F.when(~(F.col("is_installed") & F.col("is_renting")), "closed")
        .when(F.col("num_bikes_available") == 0, "no_bikes")
        .when(F.col("num_docks_available") == 0, "no_docks")
        .otherwise("ok")
    )
    return without_epoch(rows).where(F.col("station_id").isNotNull()).select(
        *KEYS, "kafka_offset", "place",
        F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col("last_reported")).alias("reported"),
        state.alias("state"),
    )


def changes_of_state(reports: pd.DataFrame, newest: int | None, state: str | None) -> tuple[pd.DataFrame, int | None, str | None]:
    """Reports at which one station's state changes, and its newest report time and state afterwards.

    Reports go by offset and place in their message. One that is not newer than all before it is ignored.
    """
    reports = reports.sort_values(["kafka_offset", "place"])
    times = reports["reported"].to_numpy()
    floor = np.iinfo(np.int64).min if newest is None else newest
    before = np.maximum.accumulate(np.concatenate(([floor], times)))[:-1]
    counted = reports[times > before]
    if counted.empty:
        return counted.assign(previous_state=None), newest, state
    previous = [state, *counted["state"].iloc[:-1]]
    counted = counted.assign(previous_state=pd.Series(previous, index=counted.index, dtype=object))
    news = [now != (old or "ok") for now, old in zip(counted["state"], previous, strict=True)]
    return counted[news], int(counted["reported"].iloc[-1]), counted["state"].iloc[-1]


def _follow(key: tuple, parts: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
    newest, state = held.get if held.exists else (None, None)
    alerts, newest, state = changes_of_state(pd.concat(list(parts)), newest, state)
    if newest is not None:
        held.update((newest, state))
    yield alerts[[*KEYS, "reported", "state", "previous_state", "kafka_offset"]]


def station_alert_stream(messages: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append an alert to ``table`` each time a station runs out of bikes or docks, closes or recovers.

    ``messages`` is a stream of the status topic. Stations are followed per
    topic partition, in which offsets give the order. The checkpoint holds each
    station's newest report time and state, so a restart goes on where the
    stream stopped; the file sink commits each batch once.
    """
    alerts = station_states(messages).groupBy(*KEYS).applyInPandasWithState(
        _follow,
        "kafka_partition int, station_id string, reported long, state string, previous_state string, kafka_offset long",
        "newest long, state string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    seconds = (F.col("reported") / 1_000_000).cast("decimal(18,6)")
    reported_at = F.expr(_EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return (
        alerts.withColumn("reported_at", reported_at).select(*ALERT_COLUMNS)
        .writeStream.format("parquet").outputMode("append")
        .option("path", table).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )

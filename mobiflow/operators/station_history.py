"""Station lists: change capture into an append-only log, and validity periods.

A monthly snapshot lists every station of a bike-share system. Applying a
snapshot appends a version for each station that is new, returned after a
deletion, or changed, and a tombstone for each live station missing from it.

What a non-empty snapshot says of a station depends only on that snapshot and
the previous one of its system: the station is listed with attributes, or no
longer listed. One equi-join of each listing with its predecessor's gives all
these steps; put in order per station, each is compared with the one before.
There is no loop over snapshots and no per-station state on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Station attributes compared between versions, as named in the feed.
INFO_ATTRS = ["stationCode", "name", "lat", "lon", "capacity", "station_opening_hours", "rental_methods"]

# The opening-hours text that marks a tombstone version.
DELETED_MARK = "DELETED"

CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("system_id", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("station_opening_hours", T.StringType()),
        T.StructField("rental_methods", T.ArrayType(T.StringType())),
        T.StructField("is_tombstone", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

CHANGE_LOG_COLUMNS = [f.name for f in CHANGE_LOG_SCHEMA.fields if f.name != "source_file"]


def chosen_station_list() -> F.Column:
    """``data.stations`` when it has elements, else top-level ``stations``."""
    data = F.col("data.stations")
    return F.when(F.coalesce(F.size(data), F.lit(0)) > 0, data).otherwise(F.col("stations"))


def snapshot_listings(docs: DataFrame) -> DataFrame:
    """One row per (snapshot, station): the station's last element in the list.

    Elements without ``station_id`` are left out.
    """
    exploded = docs.select(
        "file_path",
        "system_id",
        "landed_at",
        F.posexplode(chosen_station_list()).alias("pos", "st"),
    ).where(F.col("st.station_id").isNotNull())
    last = exploded.groupBy("file_path", "system_id", "landed_at", F.col("st.station_id").alias("station_id")).agg(
        F.max_by(F.struct(*[F.col(f"st.{a}").alias(a) for a in INFO_ATTRS]), F.col("pos")).alias("attrs")
    )
    return last


def flatten_station_info(docs: DataFrame) -> DataFrame:
    """One raw row per listed station of each snapshot, as the monthly load stores it.

    The ingestion date is the first of the snapshot's month and the hour 0;
    ``rental_methods`` is kept as a list.
    """
    rows = docs.select(
        "file_path", "landed_at", F.posexplode(chosen_station_list()).alias("pos", "st")
    ).where(F.col("st").isNotNull())
    return rows.select(
        *[F.col(f"st.{a}").alias(a) for a in ["station_id", *INFO_ATTRS]],
        F.trunc(F.to_date("landed_at"), "month").alias("ingestion_date"),
        F.lit(0).alias("ingestion_hour"),
        "file_path",
        "pos",
    )


def _latest_versions(log: DataFrame, keys: list[str]) -> DataFrame:
    """Latest stored version per key, with its load time."""
    return log.groupBy(*keys).agg(
        F.max("loaded_at").alias("loaded_at"),
        F.max_by(
            F.struct(
                F.col("system_id"),
                F.col("is_tombstone"),
                F.struct(
                    F.col("station_code").alias("stationCode"),
                    F.col("station_name").alias("name"),
                    F.col("latitude").alias("lat"),
                    F.col("longitude").alias("lon"),
                    F.col("capacity"),
                    F.col("station_opening_hours"),
                    F.col("rental_methods"),
                ).alias("attrs"),
            ),
            F.col("loaded_at"),
        ).alias("v")
    )


def apply_snapshots(log: DataFrame, docs: DataFrame) -> DataFrame:
    """Versions appended when ``docs`` are applied to the change ``log``.

    Snapshots apply in ``landed_at`` order, each to its ``system_id``. Snapshots
    whose list is empty change nothing. A station that several systems list has
    one history: its latest version is what each listing is compared with, and it
    has at most one version per landing time. Returns only the new rows, in the
    change-log schema; the caller appends them. ``docs`` holds snapshots that were
    not applied before and are newer than the log.
    """
    listings = snapshot_listings(docs)

    # Order the non-empty snapshots of each system: one row per document.
    named = F.filter(chosen_station_list(), lambda s: s["station_id"].isNotNull())
    snaps = docs.where(F.size(named) > 0).select("file_path", "system_id", "landed_at")
    order = Window.partitionBy("system_id").orderBy("landed_at", "file_path")
    snaps = snaps.withColumn("seq", F.row_number().over(order))

    cur = listings.join(snaps.select("file_path", "seq"), "file_path").select(
        "system_id", "station_id", "seq", "attrs"
    )
    # The stored state acts as snapshot 0: stations whose latest version is live.
    base = (
        _latest_versions(log, ["system_id", "station_id"])
        .where(~F.col("v.is_tombstone"))
        .select("system_id", "station_id", F.lit(0).alias("seq"), F.col("v.attrs").alias("attrs"))
    )
    prev = cur.unionByName(base).select(
        "system_id",
        "station_id",
        (F.col("seq") + 1).alias("seq"),
        F.col("attrs").alias("prev_attrs"),
    )
    paired = cur.join(prev, ["system_id", "station_id", "seq"], "full_outer").join(
        snaps.select("system_id", "seq", "landed_at", "file_path"), ["system_id", "seq"], "inner"
    )
    # What each snapshot says of a station: listed with attributes, or no longer listed by that system.
    seen = paired.select(
        "station_id", "landed_at", F.struct(F.col("attrs").isNotNull().alias("listed"), "file_path", "system_id", "attrs").alias("e")
    )
    latest = _latest_versions(log, ["station_id"]).select(
        "station_id", "loaded_at",
        F.struct((~F.col("v.is_tombstone")).alias("listed"), F.lit(None).cast("string").alias("file_path"), "v.system_id", "v.attrs").alias("e"),
    )
    # Systems that land at the same time count as one step: a stored version beats a listing, a
    # listing an absence, and a later file an earlier one.
    steps = seen.union(latest).groupBy("station_id", "landed_at").agg(
        F.max_by("e", F.struct(F.col("e.file_path").isNull(), "e.listed", "e.file_path")).alias("e")
    )
    by_time = Window.partitionBy("station_id").orderBy("landed_at")
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    listed, system = F.col("e.listed"), F.col("e.system_id")
    # Only the system that listed a station last can take it away.
    lister = F.last(F.when(listed, system), ignorenulls=True).over(earlier)
    told = steps.where(F.col("e").isNotNull()).withColumn("lister", lister).where(listed | F.col("lister").eqNullSafe(system))
    told = told.withColumn("before", F.lag("e").over(by_time))
    was_live = F.coalesce(F.col("before.listed"), F.lit(False))
    changed = listed & (~was_live | ~F.col("e.attrs").eqNullSafe(F.col("before.attrs")))
    tombstone = ~listed
    out = told.where(F.col("e.file_path").isNotNull() & (changed | (tombstone & was_live))).select("station_id", "landed_at", "e.*")
    listed, tombstone = F.col("listed"), ~F.col("listed")
    null_attr = F.lit(None)
    return out.select(
        "system_id",
        "station_id",
        F.when(listed, F.col("attrs.stationCode")).cast("string").alias("station_code"),
        F.when(listed, F.col("attrs.name")).cast("string").alias("station_name"),
        F.when(listed, F.col("attrs.lat")).cast("double").alias("latitude"),
        F.when(listed, F.col("attrs.lon")).cast("double").alias("longitude"),
        F.when(listed, F.col("attrs.capacity")).cast("int").alias("capacity"),
        F.when(listed, F.col("attrs.station_opening_hours"))
        .otherwise(F.lit(DELETED_MARK))
        .alias("station_opening_hours"),
        F.when(listed, F.col("attrs.rental_methods"))
        .otherwise(null_attr.cast("array<string>"))
        .alias("rental_methods"),
        tombstone.alias("is_tombstone"),
        F.col("landed_at").cast("timestamp_ntz").alias("loaded_at"),
        F.col("file_path").alias("source_file"),
    )


def changed_rows(log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Versions a snapshot adds for stations that are new, returned or changed."""
    return apply_snapshots(log, snapshot).where(~F.col("is_tombstone"))


def tombstones(log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Tombstones a non-empty snapshot adds for live stations it no longer lists."""
    return apply_snapshots(log, snapshot).where(F.col("is_tombstone"))


def empty_change_log(spark) -> DataFrame:
    return spark.createDataFrame([], CHANGE_LOG_SCHEMA)


def build_change_log(docs: DataFrame) -> DataFrame:
    """The change log obtained by applying every snapshot to an empty log."""
    return apply_snapshots(empty_change_log(docs.sparkSession), docs)


def station_history(log: DataFrame) -> DataFrame:
    """Validity periods: one row per version with ``valid_from``/``valid_to``.

    ``valid_to`` is the station's next version's load time; the last version is
    current, tombstones included.
    """
    w = Window.partitionBy("station_id").orderBy("loaded_at")
    return log.select(
        "system_id",
        "station_id",
        "station_code",
        "station_name",
        "latitude",
        "longitude",
        "capacity",
        "station_opening_hours",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
        F.col("is_tombstone").alias("is_deleted"),
    ).withColumn("is_current", F.col("valid_to").isNull())


DIM_STATION_COLUMNS = [
    "system_id",
    "station_id",
    "station_code",
    "station_name",
    "latitude",
    "longitude",
    "capacity",
    "valid_from",
    "valid_to",
    "is_current",
    "is_deleted",
]


def dim_station(history: DataFrame) -> DataFrame:
    """The station dimension: every version with a station id."""
    return history.where(F.col("station_id").isNotNull()).select(*DIM_STATION_COLUMNS)


def capacity_periods(history: DataFrame) -> DataFrame:
    """The report-time ranges in which each station's capacity stays the same.

    Neighbouring versions with equal capacity form one range. The first range
    also covers all earlier times, so reports sent before the first snapshot
    still get a capacity.
    """
    w = Window.partitionBy("station_id").orderBy("valid_from")
    starts = history.select(
        "station_id",
        "valid_from",
        F.col("capacity").alias("station_capacity"),
        (F.row_number().over(w) == 1).alias("is_first"),
        F.lag("capacity").over(w).alias("before"),
    ).where(F.col("is_first") | ~F.col("station_capacity").eqNullSafe(F.col("before")))
    return starts.select(
        "station_id",
        F.when(~F.col("is_first"), F.col("valid_from")).alias("cap_from"),
        F.lead("valid_from").over(w).alias("cap_to"),
        "station_capacity",
    )


def attach_capacity(reports: DataFrame, history: DataFrame, match: str = "as_of") -> DataFrame:
    """Add ``station_capacity`` to each report.

    ``match="as_of"``: the version valid at ``last_reported`` (the first version
    for earlier reports); NULL for unknown stations and tombstones. Each report
    keeps exactly one row.

    ``match="all"``: pair each report with every stored version of its station,
    tombstones included, for comparison with figures built that way. Versions of
    equal capacity share one row, which ``version_count`` counts; it is 1 for
    unknown stations.

    The capacities are broadcast, so the reports are not shuffled and a busy
    station does not meet its versions in one task: there is one row per station
    and change of capacity, however many reports it sends.
    """
    if match == "all":
        versions = history.groupBy("station_id", F.col("capacity").alias("station_capacity")).agg(
            F.count(F.lit(1)).alias("versions")
        )
        valid = F.lit(True)
    elif match == "as_of":
        versions = capacity_periods(history)
        valid = (F.col("p.cap_from").isNull() | (F.col("p.cap_from") <= F.col("r.last_reported"))) & (
            F.col("p.cap_to").isNull() | (F.col("r.last_reported") < F.col("p.cap_to"))
        )
    else:
        raise ValueError(f"unknown match {match!r}")
    same = F.col("r.station_id") == F.col("p.station_id")
    joined = reports.alias("r").join(F.broadcast(versions).alias("p"), same & valid, "left")
    added = [F.col("p.station_capacity")]
    if match == "all":
        added.append(F.coalesce("p.versions", F.lit(1).cast("long")).alias("version_count"))
    return joined.select("r.*", *added)

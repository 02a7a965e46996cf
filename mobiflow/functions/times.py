"""Time expressions on ``timestamp_ntz`` columns.

All stored times are wall-clock values without zone. These helpers never go
through the session time zone, so results do not depend on it.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from mobiflow.config import LOCAL_TZ

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.expr(f"timestamp_ntz'{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def date_lit(value: date) -> Column:
    return F.expr(f"date'{value.isoformat()}'")


def utc_now(spark) -> Column:
    """The current time as UTC wall clock, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), F.localtimestamp())


def local_to_utc(value: datetime, tz: str = LOCAL_TZ) -> datetime:
    """A wall-clock time of ``tz`` as UTC wall clock (the earlier instant when ambiguous)."""
    from zoneinfo import ZoneInfo

    return value.replace(tzinfo=ZoneInfo(tz), fold=0).astimezone(ZoneInfo("UTC")).replace(tzinfo=None)


def to_local(c: ColumnLike, tz: str = LOCAL_TZ) -> Column:
    """UTC wall clock to the wall clock of ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(c))


def to_utc(c: ColumnLike, tz: str = LOCAL_TZ) -> Column:
    """Wall clock of ``tz`` to UTC wall clock."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(c))


def floor_hour(c: ColumnLike) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hour_start(d: ColumnLike, h: ColumnLike) -> Column:
    """The ``timestamp_ntz`` of a date and an hour of that day."""
    d, h = _col(d), _col(h)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), h, F.lit(0), F.lit(0))


def epoch_seconds(c: ColumnLike) -> Column:
    """Seconds since 1970-01-01 00:00 of a ``timestamp_ntz`` (no zone applied)."""
    return F.timestamp_diff("SECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), _col(c))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole seconds from ``start`` to ``end``, negative when ``end`` is earlier."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def from_epoch_seconds(c: ColumnLike) -> Column:
    """Epoch seconds to a UTC ``timestamp_ntz``."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), _col(c).cast("decimal(18,6)")
    )


_COMPACT = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})([0-5]\d)$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)$"
_ISO_UTC = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)(?:\.(\d{1,6}))?(?:Z|\+00:00)$"
_ISO_MINUTE = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})$"


def _from_parts(s: Column, pattern: str, with_seconds: bool = True) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(s, pattern, i).cast("int")

    sec = part(6) if with_seconds else F.lit(0)
    return F.when(
        s.rlike(pattern),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), sec),
    )


def parse_local_time(c: ColumnLike) -> Column:
    """Parse ``yyyyMMdd'T'HHmmss`` or ``yyyy-MM-dd'T'HH:mm:ss`` text.

    Anything else, including impossible dates, gives NULL.
    """
    s = _col(c)
    return F.coalesce(_from_parts(s, _COMPACT), _from_parts(s, _ISO))


def parse_iso_utc(c: ColumnLike) -> Column:
    """Parse an ISO UTC time such as ``2025-10-01T10:00:00Z``; NULL otherwise."""
    s = _col(c)
    base = _from_parts(s, _ISO_UTC)
    frac = F.regexp_extract(s, _ISO_UTC, 7)
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 6, "0").cast("int"))
    return base + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def parse_utc_minute(c: ColumnLike) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` text (weather hours); NULL otherwise."""
    s = _col(c)
    return _from_parts(s, _ISO_MINUTE, with_seconds=False)


def iso_week_monday(c: ColumnLike) -> Column:
    """Monday of the ISO week of a date."""
    return F.trunc(_col(c), "week")

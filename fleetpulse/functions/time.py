"""Event-time expressions.

Devices send epoch seconds with a microsecond fraction, but some send epoch
milliseconds. A value below 1e12 is read as seconds, anything else as
milliseconds. All helpers return plain column expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_THRESHOLD = 1e12
DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts, null_as_zero: bool = False) -> Column:
    """Epoch milliseconds from a seconds-or-milliseconds double, truncated toward zero.

    With ``null_as_zero`` a missing time becomes 0 (the window jobs place such
    readings at the epoch); otherwise it stays null.
    """
    ts = _col(ts).cast("double")
    if null_as_zero:
        ts = F.coalesce(ts, F.lit(0.0))
    scaled = F.when(ts < MS_THRESHOLD, ts * 1000.0).otherwise(ts)
    return scaled.try_cast("long")


def epoch_timestamp(ts) -> Column:
    """UTC timestamp from a seconds-or-milliseconds double, rounded to the microsecond."""
    ts = _col(ts).cast("double")
    micros = F.when(ts < MS_THRESHOLD, ts * 1e6).otherwise(ts * 1000.0)
    return F.timestamp_micros(F.round(micros).try_cast("long"))


def ms_timestamp(ms) -> Column:
    """Timestamp of an epoch-millisecond long."""
    return F.timestamp_millis(_col(ms))


def utc_day(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / DAY_MS).cast("int"))


def utc_hour(ms) -> Column:
    """Start of the UTC hour holding an epoch-millisecond value, as a timestamp."""
    ms = _col(ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(HOUR_MS)))


def local_ms(ms, zone: str) -> Column:
    """Wall-clock milliseconds in ``zone`` for an epoch-millisecond instant.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant, so daylight-saving changes are honoured row by row.
    """
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(_col(ms)), zone))


def local_day(ms, zone: str) -> Column:
    """Calendar date in ``zone`` of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(local_ms(ms, zone) / DAY_MS).cast("int"))


def format_local(ms, zone: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss+hh:mm`` wall time of an instant in ``zone``.

    The wall time is rendered from the shifted value as if it were UTC, and
    the offset is derived from the shift, so the text does not depend on the
    session time zone.
    """
    ms = _col(ms)
    wall = local_ms(ms, zone)
    off_min = F.floor((wall - ms) / 60000).cast("long")
    sign = F.when(off_min < 0, F.lit("-")).otherwise(F.lit("+"))
    hh = F.lpad(F.floor(F.abs(off_min) / 60).cast("string"), 2, "0")
    mm = F.lpad(F.pmod(F.abs(off_min), F.lit(60)).cast("string"), 2, "0")
    wall_ts = F.to_utc_timestamp(F.timestamp_millis(wall), F.current_timezone())
    return F.concat(F.date_format(wall_ts, "yyyy-MM-dd HH:mm:ss"), sign, hh, F.lit(":"), mm)

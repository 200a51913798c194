"""Epoch-millisecond time as native column expressions.

All event times are BIGINT milliseconds since 1970-01-01T00:00:00Z.  Window
bounds stay in that unit, and every conversion to or from text goes through a
zone-free ``TIMESTAMP_NTZ`` wall time, so the session time zone never shifts an
instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
DAY_MS = 86_400_000

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window holding ``ms``: ``ms - pmod(ms - offset, size)``."""
    m = _col(ms)
    return m - F.pmod(m - F.lit(offset_ms).cast("bigint"), F.lit(size_ms).cast("bigint"))


def ntz_to_ms(ts: Column | str) -> Column:
    """Whole milliseconds from the epoch to a ``TIMESTAMP_NTZ`` read as UTC, truncated."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), _col(ts))


def ms_to_ntz(ms: Column | str) -> Column:
    """UTC wall time of an epoch-ms instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH_NTZ))


def ms_to_timestamp(ms: Column | str) -> Column:
    """The instant ``ms`` after the epoch as a ``TIMESTAMP``; no zone shift."""
    return F.timestamp_millis(_col(ms))


def timestamp_to_ms(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))


def floor_seconds(ms: Column | str) -> Column:
    """``floor(ms / 1000)`` in exact integer arithmetic."""
    m = _col(ms)
    return (m - F.pmod(m, F.lit(1000).cast("bigint"))) / 1000


def unix_time_text(ms: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC for ``floor(ms / 1000)`` seconds after the epoch."""
    whole = _col(ms) - F.pmod(_col(ms), F.lit(1000).cast("bigint"))
    return F.date_format(ms_to_ntz(whole), "yyyy-MM-dd HH:mm:ss")


def zone_wall_time(ms: Column | str, zone: str) -> Column:
    """Wall time of an epoch-ms instant in ``zone``, as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ms_to_ntz(ms))


def _offset_text(ms: Column | str, zone: str) -> Column:
    """ISO offset such as '+08:00' of ``zone`` at the instant ``ms``."""
    minutes = F.timestamp_diff("MINUTE", ms_to_ntz(ms), zone_wall_time(ms, zone))
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(minutes)
    return F.concat(sign, F.lpad((a / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.pmod(a, F.lit(60)).cast("string"), 2, "0"))


def iso_zoned_text(ms: Column | str, zone: str) -> Column:
    """ISO zoned date-time text, e.g. '2019-03-18T10:01:37+08:00[Asia/Shanghai]'.

    The fraction of a second is printed with as many digits as needed and is
    left out when zero.
    """
    m = _col(ms)
    frac_ms = F.pmod(m, F.lit(1000).cast("bigint"))
    frac = F.when(frac_ms == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac_ms.cast("string"), 3, "0"), "0+$", "")))
    wall = F.date_format(zone_wall_time(m, zone), "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(wall, frac, _offset_text(m, zone), F.lit(f"[{zone}]"))


def zone_wall_text(ms: Column | str, zone: str, pattern: str) -> Column:
    """``floor(ms / 1000)`` seconds shown as wall time of ``zone`` with ``pattern``."""
    whole = _col(ms) - F.pmod(_col(ms), F.lit(1000).cast("bigint"))
    return F.date_format(zone_wall_time(whole, zone), pattern)


RFC3339_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"


def rfc3339_utc_to_timestamp(text: Column | str) -> Column:
    """The instant of 'yyyy-MM-ddTHH:mm:ss[.fraction]Z' text; NULL for any other form.

    The text carries its own zero offset, so the session time zone plays no part.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(t.rlike(RFC3339_UTC_PATTERN), parsed)


def rfc3339_utc_to_ms(text: Column | str) -> Column:
    """Epoch ms (truncated) of RFC 3339 UTC text; NULL for any other form."""
    return F.unix_millis(rfc3339_utc_to_timestamp(text))

"""Time columns that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
_MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_offset_minutes(ts: ColumnOrName, zone: str) -> Column:
    """Minutes that wall-clock time in ``zone`` is ahead of UTC at the instant ``ts``."""
    shifted = F.from_utc_timestamp(_col(ts), zone)
    return ((F.unix_micros(shifted) - F.unix_micros(_col(ts))) / F.lit(60_000_000)).cast("int")


def local_wallclock(ts: ColumnOrName, zone: str) -> Column:
    """Wall-clock time of the instant ``ts`` in ``zone`` as a zone-less timestamp."""
    micros = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros - days * F.lit(_MICROS_PER_DAY), midnight)


def parse_event_time(c: ColumnOrName) -> Column:
    """ISO-8601 text to an instant; NULL if unparseable.

    Accepts ``T`` or a space between date and time, optional fractional seconds, and a ``Z`` or
    numeric offset; text without a zone is read as UTC (never as the session zone).
    """
    text = F.regexp_replace(F.trim(_col(c)), " ", "T")
    zoned = F.when(text.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.coalesce(
        F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )


def epoch_millis_to_time(c: ColumnOrName) -> Column:
    """Epoch milliseconds to an instant."""
    return F.timestamp_millis(_col(c))

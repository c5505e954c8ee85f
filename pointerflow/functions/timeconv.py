"""Time conversions that do not depend on the session time zone.

Message times are epoch milliseconds; stored tables use UTC wall time
without zone.  These helpers give the same answer whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


# Times that a timestamp column can hold: the years 1 to 9999.
MIN_MS, MAX_MS = -62_135_596_800_000, 253_402_300_799_999
# Wall times without zone are counted from here, so no zone's clock changes matter.
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def held(ms: Column) -> Column:
    """Epoch milliseconds, or null where no timestamp can hold them."""
    return F.when(ms.between(MIN_MS, MAX_MS), ms)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_from_millis(ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP (an instant); null outside the years 1 to 9999."""
    return F.timestamp_millis(held(_c(ms)))


def utc_ntz_from_millis(ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ holding UTC wall time; null outside the years 1 to 9999."""
    return F.timestamp_add("MILLISECOND", held(_c(ms)), F.expr(EPOCH))


def utc_ntz_from_instant(ts: Column | str) -> Column:
    """A TIMESTAMP (instant) as a TIMESTAMP_NTZ holding UTC wall time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), F.expr(EPOCH))


def _floor_millis_of(micros: Column) -> Column:
    """Microseconds as milliseconds, rounded down in whole numbers, as doubles are too coarse for far years."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000))


def millis_from_utc_ntz(ntz: Column | str) -> Column:
    """A TIMESTAMP_NTZ read as UTC wall time, in epoch milliseconds (floor)."""
    return _floor_millis_of(F.timestamp_diff("MICROSECOND", F.expr(EPOCH), _c(ntz)))


def millis_from_instant(ts: Column | str) -> Column:
    """A TIMESTAMP in epoch milliseconds, truncated toward the past."""
    return _floor_millis_of(F.unix_micros(_c(ts)))


def floor_millis(ms: Column | str, unit_ms: int) -> Column:
    """Epoch milliseconds rounded down to a multiple of ``unit_ms`` (null if that exceeds 64 bits)."""
    return F.try_subtract(_c(ms), F.pmod(_c(ms), F.lit(unit_ms).cast("bigint")))


def truncate_to_instant(ms: Column | str, unit_ms: int) -> Column:
    """Epoch milliseconds truncated to ``unit_ms`` (epoch aligned), as a TIMESTAMP."""
    return instant_from_millis(floor_millis(ms, unit_ms))


def utc_date_from_millis(ms: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds; null outside the years 1 to 9999."""
    return F.date_from_unix_date(F.floor(held(_c(ms)) / F.lit(MS_PER_DAY)).cast("int"))


def utc_date_from_ntz(ntz: Column | str) -> Column:
    """The calendar date of a TIMESTAMP_NTZ (zone independent by definition)."""
    return F.to_date(_c(ntz))

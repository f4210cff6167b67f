"""Date and time expressions.

Timestamps are ``timestamp_ntz`` (wall-clock, no zone), so every result here
is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Accepted invoice time layouts, as regular expressions over trimmed text:
# 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss' and 'yyyy-MM-dd' (midnight).
DATE_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"
DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Parse trimmed text in one of the accepted layouts; anything else is null.

    The layouts are fixed-width, so one pattern test picks the layout and the
    parts are cut out by position. Impossible calendar dates (``2023-02-30``)
    are null as well, because the parts go through ``try_make_timestamp_ntz``.
    """
    s = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    date = [part(1, 4), part(6, 2), part(9, 2)]
    with_time = F.try_make_timestamp_ntz(*date, part(12, 2), part(15, 2), part(18, 2))
    date_only = F.try_make_timestamp_ntz(*date, F.lit(0), F.lit(0), F.lit(0))
    return (F.when(s.rlike(DATE_TIME_PATTERN), with_time)
            .when(s.rlike(DATE_PATTERN), date_only))


def date_parts(c) -> list[Column]:
    """Year, month, day and ``yyyy-MM`` of a timestamp."""
    ts = _col(c)
    return [F.year(ts).alias("year"), F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"), F.date_format(ts, "yyyy-MM").alias("year_month")]


def calendar_features(c) -> list[Column]:
    """Month, day of week (Monday 0 .. Sunday 6) and month start/end flags."""
    ts = _col(c)
    return [
        F.month(ts).alias("month"),
        F.weekday(ts).alias("dayofweek"),
        (F.dayofmonth(ts) == 1).cast("int").alias("is_month_start"),
        (F.to_date(ts) == F.last_day(ts)).cast("int").alias("is_month_end"),
    ]


def floor_div(c, divisor: int) -> Column:
    """Exact floor division of a bigint column by a positive integer."""
    x = _col(c)
    return ((x - F.pmod(x, F.lit(divisor))) / F.lit(divisor)).cast("long")


def _micros_of_day(ts: Column) -> Column:
    return (F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))


def elapsed_micros(end, start) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock, whatever the session time zone.

    Built from the calendar-day difference and the time of day, so no
    conversion through a zone (and no daylight-saving shift) is involved.
    """
    e, s = _col(end), _col(start)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * MICROS_PER_DAY + _micros_of_day(e) - _micros_of_day(s)


def elapsed_days(end, start) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    Unlike ``datediff``, which counts midnights, 23:00 to 01:00 two days later
    is one period.
    """
    return floor_div(elapsed_micros(end, start), MICROS_PER_DAY)


def month_end(c) -> Column:
    """The last calendar day of the month of a date or timestamp."""
    return F.last_day(_col(c))

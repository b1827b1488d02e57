"""Date, number and string column helpers with the conventions used throughout (UTC, Monday = 0)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_parts(col) -> list[Column]:
    """Year, quarter, month, day, hour, minute, second, weekday (Monday 0), ISO week,
    day of year, month and weekday names, and month/quarter/year start and end flags."""
    c = _c(col)
    d = F.to_date(c)
    return [
        F.year(c).alias("year"), F.quarter(c).alias("quarter"), F.month(c).alias("month"), F.dayofmonth(c).alias("day"),
        F.hour(c).alias("hour"), F.minute(c).alias("minute"), F.second(c).alias("second"),
        F.weekday(c).alias("weekday"), F.weekofyear(c).alias("iso_week"), F.dayofyear(c).alias("day_of_year"),
        F.date_format(c, "MMMM").alias("month_name"), F.date_format(c, "EEEE").alias("day_name"),
        (F.dayofmonth(c) == 1).alias("is_month_start"), (d == F.last_day(d)).alias("is_month_end"),
        (d == F.trunc(d, "quarter")).alias("is_quarter_start"),
        (d == F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)).alias("is_quarter_end"),
        ((F.month(c) == 1) & (F.dayofmonth(c) == 1)).alias("is_year_start"),
        ((F.month(c) == 12) & (F.dayofmonth(c) == 31)).alias("is_year_end"),
    ]


_UNIT_US = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def round_time(col, unit: str, mode: str = "floor") -> Column:
    """Floor, ceiling or nearest multiple of a unit on microseconds; ``nearest`` sends
    exact halves to the even multiple (``nearest_up`` rounds halves up)."""
    us = F.unix_micros(_c(col))
    u = _UNIT_US[unit]
    q = F.floor(us / u)
    r = us - q * u
    if mode == "floor":
        k = q
    elif mode == "ceil":
        k = F.when(r > 0, q + 1).otherwise(q)
    elif mode == "nearest_up":
        k = F.when(2 * r >= u, q + 1).otherwise(q)
    else:
        k = F.when(2 * r > u, q + 1).when((2 * r == u) & (F.pmod(q, F.lit(2)) == 1), q + 1).otherwise(q)
    return F.timestamp_micros((k * u).cast("long"))


def parse_datetime(col, formats: Sequence[str]) -> Column:
    """First format that parses; NULL when none does."""
    return F.coalesce(*[F.try_to_timestamp(_c(col), F.lit(f)) for f in formats])


def parse_epoch(col, unit: str = "s") -> Column:
    c = _c(col)
    return {"s": F.timestamp_seconds(c), "ms": F.timestamp_millis(c.cast("long")), "us": F.timestamp_micros(c.cast("long"))}[unit]


def parse_number(col) -> Column:
    """Text with ``%``, ``$`` and thousands separators to a double; NULL when not a number."""
    return F.regexp_replace(_c(col), r"[%$,\s]", "").try_cast("double")


def zero_pad(col, width: int) -> Column:
    """Leading zeros up to ``width``; longer values are kept whole (``lpad`` would cut them)."""
    c = _c(col).cast("string")
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def regex_extract(col, pattern: str, group: int = 1) -> Column:
    """Capture group of the first match, NULL when the pattern does not match (not an empty string)."""
    c = _c(col)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def json_get(col, path: str, type_: str = "string") -> Column:
    """Typed value at a JSON path (``$.a.b``); NULL when absent or of another type."""
    return F.get_json_object(_c(col), path).try_cast(type_)


def to_period(col, freq: str) -> tuple[Column, Column]:
    """Start and end date of the month, quarter or year holding ``col``."""
    d = F.to_date(_c(col))
    start = F.trunc(d, {"M": "month", "Q": "quarter", "Y": "year"}[freq])
    months = {"M": 1, "Q": 3, "Y": 12}[freq]
    return start, F.date_sub(F.add_months(start, months), 1)

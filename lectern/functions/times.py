"""Time expressions on timestamp_ntz columns that never pass through the
session time zone (casting to TIMESTAMP would, and would shift or repeat
wall-clock hours at daylight-saving changes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """The start of the wall-clock hour of ``ts``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def week_start(ts: Column | str) -> Column:
    """The Monday (a date) of the ISO week of ``ts``."""
    t = _col(ts)
    return F.date_sub(F.to_date(t), F.pmod(F.dayofweek(t) + 5, F.lit(7)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds (fractional), exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / 1e6

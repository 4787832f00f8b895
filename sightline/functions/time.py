"""Zone-free arithmetic on ``timestamp_ntz`` columns.

Detection times carry no time zone.  Spark's ``date_trunc``, casts to
``timestamp`` and even some ``timestamp_ntz`` arithmetic pass through the
session time zone, which moves wall-clock times that fall into a
daylight-saving gap.  Everything here is computed from the wall-clock fields
(date, hour, minute, second) instead, so results do not depend on the
session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

_MICROS = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock time ``c``."""
    c = _col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * _MICROS
    seconds = (F.date_part(F.lit("SECOND"), c) * _MICROS).cast("long")
    return days * (DAY * _MICROS) + clock + seconds


def micros_between(start: str | Column, end: str | Column) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(_MICROS)).cast("long")


def truncate(c: str | Column, unit: str) -> Column:
    """``c`` truncated to the start of its ``minute``, ``hour`` or ``day``."""
    c = _col(c)
    zero = F.lit(0)
    parts = {"minute": (F.hour(c), F.minute(c)), "hour": (F.hour(c), zero), "day": (zero, zero)}
    if unit not in parts:
        raise ValueError(f"unit must be minute, hour or day, not {unit!r}")
    hour, minute = parts[unit]
    return F.when(c.isNotNull(), F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), hour, minute, F.lit(0)))


def bucket(c: str | Column, seconds: int) -> Column:
    """Index of the ``seconds``-wide bucket holding ``c``."""
    return F.floor(epoch_micros(c) / F.lit(seconds * _MICROS))


def day_of(c: str | Column) -> Column:
    return F.to_date(_col(c))


def week_start(c: str | Column) -> Column:
    """The Monday on or before the date of ``c``."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))

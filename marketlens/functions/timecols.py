"""Calendar expressions over zone-less timestamps.

Order times carry no zone, so every expression here works on
``timestamp_ntz`` values and reads the stored clock time directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, indexed by day number with Sunday as 0.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts: Column | str) -> Column:
    """The month of a time as ``yyyy-MM`` text; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    """Midnight on the first day of the month of a time, as ``timestamp_ntz``."""
    return F.trunc(_col(ts), "month").cast("timestamp_ntz")


def month_index(ts: Column | str) -> Column:
    """Months since year 0 (``12·year + month - 1``); differences give calendar months."""
    c = _col(ts)
    return (F.year(c).cast("bigint") * 12 + F.month(c) - 1).cast("bigint")


def weekday_number(ts: Column | str) -> Column:
    """Day of the week as an int with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def weekday_name(ts: Column | str) -> Column:
    """English name of the day of the week."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(_col(ts).isNotNull(), F.element_at(names, weekday_number(ts) + 1))


def hour_label(ts: Column | str) -> Column:
    """Clock hour of a time as two-digit text ``00`` to ``23``."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))

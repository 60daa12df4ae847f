"""Exact arithmetic for money, shares and durations.

Floating-point sums depend on the order in which partitions are merged, so a
rounded float total can change from one run to the next. Every report here
therefore sums money as ``decimal(18,2)`` cents and durations as whole
microseconds, and divides with :func:`div_round`, which rounds the exact
quotient of two integers half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000

MONEY = "decimal(18,2)"
_WIDE = "decimal(38,0)"


def wide_int(value: int) -> Column:
    """An integer literal of any size as ``decimal(38,0)``."""
    return F.lit(str(value)).cast(_WIDE)


def money(col: Column | str) -> Column:
    """A money column as exact cents: ``decimal(18,2)``, rounded half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(MONEY)


def cents(amount: Column) -> Column:
    """An exact decimal money amount as a whole number of cents."""
    return (amount * 100).cast(_WIDE)


def div_round(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` must be integral. The quotient is formed exactly as
    ``(2·|a|·10^d + |b|) div (2·|b|)`` in 38-digit decimals, the sign is applied
    afterwards, and the result is NULL when ``den`` is 0 or either side is NULL.
    """
    scale = 10**places
    a = F.abs(num).cast(_WIDE)
    b = F.abs(den).cast(_WIDE)
    x = a * wide_int(2 * scale) + b
    two_b = b * 2
    q = ((x - x % two_b) / two_b).cast(_WIDE)
    sign = F.signum(num) * F.signum(den)
    return F.when(b != 0, (q.cast("double") * sign) / F.lit(float(scale)))


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 · part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return div_round(part.cast(_WIDE) * 100, whole, places)


def money_total(amount_sum: Column) -> Column:
    """An exact decimal sum of money, as a double with two places."""
    return amount_sum.cast("double")


def money_mean(amount_sum: Column, n: Column) -> Column:
    """Mean of money from its exact sum and the count of non-null values, to cents."""
    return div_round(cents(amount_sum), n.cast(_WIDE) * 100, 2)


def days(micros: Column, places: int = 1) -> Column:
    """A duration in microseconds as days, rounded to ``places`` decimals."""
    return div_round(micros, F.lit(MICROS_PER_DAY), places)


def micros_sum(micros: Column, times: Column | None = None) -> Column:
    """The exact sum of durations, each taken ``times`` times. A bigint would overflow at about ten million deliveries."""
    wide = micros.cast(_WIDE)
    return F.sum(wide if times is None else (wide * times).cast(_WIDE))


def mean_days(micros_sum: Column, n: Column, places: int = 1) -> Column:
    """Mean duration in days from the exact sum of microseconds and a count."""
    return div_round(micros_sum, n.cast(_WIDE) * MICROS_PER_DAY, places)


def fractional_days(micros: Column) -> Column:
    """A duration in microseconds as unrounded fractional days."""
    return micros.cast("double") / float(MICROS_PER_DAY)

"""Exact rounding of rates and means computed from integer counts.

Rounding a double is fragile: ``100 * 23 / 80`` is 28.749999... in binary
floating point, so a plain ``round(x, 1)`` gives 28.7 where the exact value
28.75 rounds half away from zero to 28.8. These helpers round the exact
fraction ``scale * num / den`` with integer arithmetic instead, so the result
does not depend on the engine, the summation order or the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for sums of cents over very large tables times the scale factor.
_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_round(num, den, scale: int = 1, digits: int = 1) -> Column:
    """``round(scale * num / den, digits)`` half away from zero, exactly.

    ``num`` and ``den`` are integer-valued columns (counts, sums of flags or
    cents); ``den`` must be non-negative. Null when ``den`` is 0 or null.
    """
    num_c = _col(num).cast(_WIDE)
    den_c = _col(den).cast(_WIDE)
    factor = F.lit(scale * 10 ** digits).cast(_WIDE)
    top = F.abs(num_c) * factor * 2 + den_c
    magnitude = F.call_function("div", top, den_c * 2)
    rounded = (F.signum(num_c) * magnitude).cast("double") / (10 ** digits)
    return F.when(den_c > 0, rounded)


def pct(num, den, digits: int = 1) -> Column:
    """Percentage ``100 * num / den`` rounded half away from zero to ``digits``."""
    return exact_round(num, den, scale=100, digits=digits)


def ratio(num, den) -> Column:
    """Unrounded ``num / den`` as a double; null when ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct_unrounded(num, den) -> Column:
    """Unrounded ``100 * num / den``; null when ``den`` is 0."""
    return F.try_divide(_col(num).cast("double") * 100.0, _col(den).cast("double"))


def cents(c) -> Column:
    """Dollar amount (cents precision) as exact integer cents.

    ``rint`` snaps ``x * 100`` to the nearest integer (exact for amounts kept
    to the cent) and stays in fast primitive arithmetic; the wide decimal
    keeps sums over very large tables from overflowing.
    """
    return F.rint(_col(c) * 100).cast("long").cast("decimal(20,0)")


def sum_cents(c) -> Column:
    """Aggregate: exact sum of a dollar column in cents (nulls skipped)."""
    return F.sum(cents(c))


def mean_dollars(c) -> Column:
    """Aggregate: mean of a dollar column from exact cents; null when no value.

    Summing cents is exact and order-independent, so the mean is the same on
    any partitioning.
    """
    return F.try_divide(F.sum(cents(c)).cast("double"), F.count(_col(c)).cast("double")) / 100.0


def mean_dollars_rounded(c, digits: int = 0) -> Column:
    """Aggregate: mean of a dollar column, rounded half away from zero exactly."""
    return exact_round(F.sum(cents(c)), F.count(_col(c)) * 100, scale=1, digits=digits)


def round_difference(difference: Column, digits: int = 1) -> Column:
    """A difference of unrounded rates, rounded half away from zero.

    Rates of 12.5 and 12.6 differ from their mean by exactly 0.05, but the doubles by
    0.0499999...; digits that only binary fractions bring in are rounded off first.
    """
    return F.round(F.round(difference, 9), digits)

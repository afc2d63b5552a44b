"""Exact arithmetic helpers used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage_half_even(part: Column, whole: Column, decimals: int = 2) -> Column:
    """``100 * part / whole`` rounded half to even on its exact rational value.

    Floating point cannot hold values such as 2.675 exactly, so the rounding is
    done in integers: with ``s = 10**decimals``, ``100 * s * part = q * whole + r``
    and the tie ``2r == whole`` goes to the even ``q``. The result is 0 when
    ``whole`` is 0.
    """
    scale = 10 ** decimals
    num = part.cast("long") * F.lit(100 * scale)
    den = whole.cast("long")
    safe_den = F.when(den == 0, F.lit(1)).otherwise(den)
    r = F.pmod(num, safe_den)
    q = ((num - r) / safe_den).cast("long")
    twice = r * 2
    rounded = (
        F.when(twice > safe_den, q + 1)
        .when((twice == safe_den) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    return F.when(den == 0, F.lit(0.0)).otherwise(rounded.cast("double") / F.lit(float(scale)))


def clip(c: Column, low: float, high: float) -> Column:
    """Clip a numeric column to ``[low, high]``."""
    return F.least(F.greatest(c, F.lit(low)), F.lit(high))


def round_for_compare(c: Column, decimals: int = 12) -> Column:
    """Round distances before comparing them, so summation order does not decide ties."""
    return F.round(c, decimals)

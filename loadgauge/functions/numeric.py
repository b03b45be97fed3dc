"""Numeric expressions with one definition each, so every table rounds alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(col: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals by scaling first.

    ``rint(x * 10^d) / 10^d`` is how NumPy rounds floats, so 172.25 becomes
    172.2 (Spark's ``round`` is half-up and would give 172.3).
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def trunc_long(col: Column) -> Column:
    """Truncate toward zero to a long (``int(x)`` in Python)."""
    return F.when(col.isNull(), F.lit(None).cast("long")).otherwise(
        F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col)).cast("long"))


def exact_pct_value(x_lo: Column, x_hi: Column, frac_num: Column, frac_den: int) -> Column:
    """Linear interpolation ``x_lo + frac * (x_hi - x_lo)`` truncated toward zero.

    The fraction is the exact rational ``frac_num / frac_den``, multiplied
    before it is divided, which is exact for whole values.  Noise of
    fractional ones is snapped, so that 840 never becomes 839.999... and
    loses a millisecond on truncation.
    """
    lo, hi = x_lo.cast("double"), x_hi.cast("double")
    return snapped_trunc(lo + (hi - lo) * frac_num / F.lit(float(frac_den)))


def snapped_trunc(col: Column, digits: int = 6) -> Column:
    """Truncate toward zero after snapping float noise at ``digits`` decimals.

    For interpolated percentiles computed in floating point (the streaming
    path), 839.9999999999999 snaps to 840 before truncation.
    """
    return trunc_long(F.bround(col, digits))

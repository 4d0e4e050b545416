"""Rounding and division as the reports define them.

All of these are plain Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_negative_zero(c) -> Column:
    """Adds 0.0 so that a product or rounding that gives -0.0 shows as 0.0."""
    return _col(c) + F.lit(0.0)


def round2(c) -> Column:
    """Two decimals: x * 100 rounded to the nearest integer, ties to even, / 100."""
    return no_negative_zero(F.rint(_col(c) * 100.0) / 100.0)


def round1(c) -> Column:
    """One decimal, ties to even, as ``round2``."""
    return no_negative_zero(F.rint(_col(c) * 10.0) / 10.0)


def round_half_up(c) -> Column:
    """Nearest whole number, halves upward (2.5 gives 3, -2.5 gives -2), as a long."""
    return F.floor(_col(c) + 0.5).cast("long")


def trunc_toward_zero(c) -> Column:
    """Drops the fraction, toward zero (-2.7 gives -2), as a double."""
    x = _col(c)
    return F.when(x < 0, F.ceil(x)).otherwise(F.floor(x)).cast("double")


def ratio(a, b) -> Column:
    """a / b as a double; null when b is 0 or either side is null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def finite_or_null(c) -> Column:
    """Null for NaN and infinities, the value otherwise."""
    x = _col(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(INF)), F.lit(None).cast("double")).otherwise(x)


SUM_SCALE = 6  # decimals kept per term by exact_sum


def exact_sum(c, scale: int = SUM_SCALE) -> Column:
    """Sum of doubles that does not depend on the order of the terms.

    Each term is rounded to `scale` decimals as a decimal, summed exactly, and
    the total turned back into a double; so a total is the same however the
    rows are partitioned, and equal to what another engine gets the same way.
    """
    return F.sum(_col(c).cast(f"decimal(38,{scale})")).cast("double")

"""Guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column, default: Column | float | None = None) -> Column:
    """num ÷ den as a double; a zero or NULL divisor gives ``default`` (NULL by default)."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    out = F.when(den.isNull() | (den == 0), F.lit(default) if not isinstance(default, Column) else default)
    return out.otherwise(ratio)


def round_half_up(c: Column, digits: int) -> Column:
    """Half-up rounding (Spark's ``round`` rounds half up for decimals and doubles)."""
    return F.round(c, digits)

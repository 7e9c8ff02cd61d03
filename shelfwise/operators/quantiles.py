"""Interquartile fences from mergeable quantile sketches."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quartile_fences(df: DataFrame, keys: Sequence[str], value: str, k: float = 3.0, accuracy: int = 9999) -> DataFrame:
    """Per group: q1, q3 and the inclusive fences q1 − k·IQR and q3 + k·IQR.

    ``percentile_approx`` returns data values of the group within a rank error of
    n ÷ accuracy; it aggregates partially on each map task, so a hot group never has to be
    gathered whole in one place.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.75], accuracy)
    stats = df.groupBy(*keys).agg(q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    # k as an exact decimal keeps decimal fences exact, so boundary values compare exactly
    width = F.lit(Decimal(str(k))) * (q3 - q1)
    return stats.select(
        *keys,
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - width).alias("lower_fence"),
        (q3 + width).alias("upper_fence"),
    )


def within_fences(df: DataFrame, fences: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose value lies inside their group's fences (inclusive), with q1 and q3 attached."""
    joined = df.join(fences, list(keys), "inner")
    v = F.col(value)
    return joined.where((v >= F.col("lower_fence")) & (v <= F.col("upper_fence"))).drop("lower_fence", "upper_fence")


def null_outside_fences(df: DataFrame, fences: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The same rows with values outside their group's fences set to NULL."""
    joined = df.join(fences, list(keys), "left")
    v = F.col(value)
    inside = (v >= F.col("lower_fence")) & (v <= F.col("upper_fence"))
    return joined.withColumn(value, F.when(inside, F.col(value))).drop("lower_fence", "upper_fence", "q1", "q3")

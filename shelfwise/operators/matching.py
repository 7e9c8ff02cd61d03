"""Pairing off supply with demand inside groups, without joining every supplier with every taker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_off(rows: DataFrame, group: Sequence[str], party: str, supply: str, demand: str) -> DataFrame:
    """Hand each group's supply to its demand: one row per (giver, taker) with the quantity ``qty``.

    Both sides are laid end to end on one line, largest first. Each stretch between two neighbouring
    ends belongs to one giver and one taker, so a group gives fewer pairs than it has rows and hands
    over the smaller of its two totals. No party may have supply and demand in the same group.
    """
    amount = F.col(supply) + F.col(demand)
    gives = F.col(supply) > 0
    laid = Window.partitionBy(*group, gives).orderBy(amount.desc(), party)
    ends = rows.where(amount > 0).select(
        *group,
        F.when(gives, F.col(party)).alias("_giver"),
        F.when(~gives, F.col(party)).alias("_taker"),
        F.sum(amount).over(laid.rowsBetween(Window.unboundedPreceding, 0)).alias("_end"),
    )
    # from the far end back, the last giver and taker seen are those whose stretch this is
    back = Window.partitionBy(*group).orderBy(F.col("_end").desc(), F.col("_giver").asc_nulls_last())
    seen = back.rowsBetween(Window.unboundedPreceding, 0)
    pairs = ends.select(
        *group,
        F.last("_giver", ignorenulls=True).over(seen).alias("giver"),
        F.last("_taker", ignorenulls=True).over(seen).alias("taker"),
        (F.col("_end") - F.coalesce(F.lead("_end").over(back), F.lit(0))).cast("long").alias("qty"),
    )
    return pairs.where(F.col("giver").isNotNull() & F.col("taker").isNotNull() & (F.col("qty") > 0))

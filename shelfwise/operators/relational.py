"""Relational building blocks: newest-row selection, batch selection, measure merges, ranks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (e.g. newest version of a line).

    ``row_number() == 1`` lets Spark insert a partial window group limit before the shuffle,
    so only one candidate per key and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_batch(df: DataFrame, batch_keys: Sequence[str], version: str) -> DataFrame:
    """Rows of the newest production of each batch key (rows of a batch share ``version``).

    The newest version per batch key is a tiny aggregate (one row per batch), so it is
    broadcast back to the rows; the large side is never shuffled.
    """
    newest = df.groupBy(*batch_keys).agg(F.max(version).alias("_newest"))
    cond = [df[k].eqNullSafe(newest[k]) for k in batch_keys] + [df[version] == newest["_newest"]]
    return df.join(F.broadcast(newest), cond, "left_semi")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """N-way bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def merge_measures(frames: Iterable[DataFrame], keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Outer-merge frames that carry different measures on the same keys in one shuffle.

    Each frame is padded with zeros for the measures it lacks, the frames are unioned and
    summed per key; a key present in any frame appears once with missing parts 0.
    """
    padded = []
    for f in frames:
        cols = [F.col(k) for k in keys]
        for m in measures:
            cols.append((F.col(m) if m in f.columns else F.lit(0)).cast("long").alias(m))
        padded.append(f.select(*cols))
    merged = union_all(padded)
    return merged.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures])


def count_rank(df: DataFrame, partition: Sequence[str], value: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """Rank with gaps: 1 + number of rows in the partition with a larger (smaller) value."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def running_total_range(df: DataFrame, partition: Sequence[str], order: Column, value: str, name: str) -> DataFrame:
    """Cumulative sum on a RANGE frame: rows tied on the order value share one total."""
    w = Window.partitionBy(*partition).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def zero_fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in cols else F.col(c) for c in df.columns])


def carry_forward_snapshot(df: DataFrame, date_col: str, as_of, same_month: bool = True) -> DataFrame:
    """Rows dated ``as_of``, or when there are none, the newest earlier snapshot (of the same
    month by default) re-dated to ``as_of``.

    The newest date ≤ as_of is a one-row aggregate, so it is broadcast back to the rows.
    """
    from shelfwise.functions.dates import lit_date

    d = lit_date(as_of)
    cond = F.col(date_col) <= d
    if same_month:
        cond = cond & (F.trunc(F.col(date_col), "month") == F.trunc(d, "month"))
    eligible = df.where(cond)
    newest = eligible.agg(F.max(date_col).alias("_newest"))
    picked = eligible.join(F.broadcast(newest), F.col(date_col) == F.col("_newest"), "inner").drop("_newest")
    return picked.withColumn(date_col, d)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and return a frame reading it.

    The input is persisted while the checkpoint is written, so it is computed once (an
    eager checkpoint otherwise computes it for the count and again for the write). The
    result has no lineage back to its inputs, so later stages survive executor loss
    without recomputing it.
    """
    from shelfwise.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()

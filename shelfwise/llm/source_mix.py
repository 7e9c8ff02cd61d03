"""Mixing sources towards target word counts by repeating or leaving out whole documents.

Every document of a source should occur target / source size times on average, which is a
fraction. Pivotal rounding makes the fractions whole without moving the total: a document with
fractional copies hands words to its partners or takes words from them until one of them has a
whole number of copies; chance decides the direction so that each keeps its expected copies.
What is left of a group of documents, one fraction at most, goes up a tree of groups, level by
level, until one fraction is left of each source.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.store import stored
from shelfwise.llm.text import blocks, mix, split_words

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
GROUP_ROWS = 128


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source, ``size`` (words of the whole text, 0 without one) and ``row_key``, a hash
    of id and text that equal rows share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [split_words(b).counts for b in blocks(batch.column(3))]
            size = pa.array(np.concatenate(sizes) if sizes else [], pa.int64())
            yield pa.record_batch([*batch.columns[:3], size], names=["doc_id", "source", "row_key", "size"])

    keyed = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("doc_id", "source", "text").alias("row_key"), F.col("text").cast("string")
    )
    return keyed.mapInArrow(count, "doc_id long, source string, row_key long, size long")


def ranked_sources(sizes: DataFrame) -> DataFrame:
    """Sources with their total size, rows and ``rank`` (0, 1, ...) by code point, NULL last.

    The sources are sorted over all tasks; each task's ranks are shifted by the rows before it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    order = [F.col("source").isNull(), F.col("source")]
    sliced = stored(totals.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sliced.groupBy("slice").count().select("slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("slice").orderBy(*order)
    return (
        sliced.join(F.broadcast(shifts), "slice")  # one row per task of the sort
        .withColumn("rank", F.row_number().over(within) - 1 + F.col("shift"))
        .drop("slice", "shift")
    )


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, most_copies=MOST_COPIES) -> DataFrame:
    """source, source_size, rows and ``target``: the words that the mix should take from it.

    The sources share ``total_share`` of all words by ``weights``, which repeat in the order of
    the sources. A target stops at ``most_copies`` times its source; the rest is shared anew by
    the others until no target is above its limit.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = stored(ranked_sources(sizes).withColumn("weight", weight).withColumn("limit", most_copies * F.col("source_size").cast("double")))
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    unit, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * unit >= F.col("limit")
        count, taken, open_weight = sources.agg(
            F.count(F.when(at_limit, 1)), F.sum(F.when(at_limit, F.col("limit"))), F.sum(F.when(~at_limit, F.col("weight")))
        ).first()
        if count == full or not open_weight:
            break
        full, unit = count, (total - (taken or 0.0)) / open_weight
    return sources.select("source", "source_size", "rows", F.least(F.col("weight") * unit, "limit").alias("target"))


def round_group(keys: np.ndarray, sizes: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Make all copies but one at most whole, keeping the sum of sizes * copies and what each
    document gets on average.

    The largest open document is paired with the smaller ones together, which give or take words
    in fixed proportions, so that what stays open in the end is a small document.
    """
    base = np.floor(copies)
    part = np.where(sizes > 0, copies - base, 0.0)
    chance = mix(keys.view(np.uint64)) / 2.0**64
    order = np.lexsort((keys, -sizes))
    for at, i in enumerate(order):
        step = 0
        while 0 < part[i] < 1:
            rest = order[at + 1 :]
            rest = rest[(part[rest] > 0) & (part[rest] < 1)]
            if not len(rest):
                break
            words = part[rest] * (1 - part[rest]) * sizes[rest]
            up = min((1 - part[i]) * sizes[i], words.sum() / (1 - part[rest]).max())
            down = min(part[i] * sizes[i], words.sum() / part[rest].max())
            draw = (chance[i] + step * 0.6180339887498949) % 1.0
            moved = up if draw * (up + down) < down else -down
            part[i] += moved / sizes[i]
            part[rest] -= moved * words / words.sum() / sizes[rest]
            part[np.abs(part - np.rint(part)) < 1e-9] = np.rint(part[np.abs(part - np.rint(part)) < 1e-9])
            step += 1
    return base + part


def document_copies(docs: DataFrame, group_rows: int = GROUP_ROWS, **targets) -> DataFrame:
    """How often the mix takes each document: doc_id, source, row_key, size, source_size, target, copies.

    One row per row of ``docs``, which needs doc_id, source and text. ``copies`` is whole and at
    most ``most_copies``; documents without words and sources without words are taken 0 times.
    Equal rows (same id, source and text) share one decision. Chance comes from hashes of the
    rows, so that a rerun decides alike however the rows are distributed.
    """
    sizes = stored(word_counts(docs))
    sources = stored(source_targets(sizes, **targets))
    named = sources.withColumnRenamed("source", "name")
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    distinct = rows.groupBy("row_key").agg(
        F.first("source").alias("source"), F.sum("size").alias("size"), F.first("rows").alias("rows"),
        F.first(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)).alias("copies"),
    )
    open_rows = distinct.withColumn("group", F.pmod(F.xxhash64("row_key", F.lit(1)), F.ceil(F.col("rows") / group_rows)))
    most_groups = -(-(sources.agg(F.max("rows")).first()[0] or 1) // group_rows)

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        frame["copies"] = round_group(frame["row_key"].to_numpy(), frame["size"].to_numpy(), frame["copies"].to_numpy())
        return frame

    decided = []
    whole = F.col("copies") == F.floor("copies")
    while True:
        level = stored(open_rows.groupBy("source", "group").applyInPandas(settle, open_rows.schema))
        if most_groups <= 1:
            break
        decided.append(level.where(whole))
        open_rows = level.where(~whole).withColumn("group", F.floor(F.col("group") / group_rows))
        most_groups = -(-most_groups // group_rows)
    # the last fraction of a source is decided by chance alone
    draw = F.pmod(F.xxhash64("row_key", F.lit(2)), F.lit(1 << 30)) / (1 << 30)
    decided.append(level.withColumn("copies", F.floor("copies") + (draw < F.col("copies") - F.floor("copies")).cast("int")))
    copies = reduce(DataFrame.unionAll, decided).select("row_key", F.col("copies").cast("int"))
    return rows.drop("rows").join(copies, "row_key")


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns as they were."""
    copies = document_copies(docs, **options).where("copies > 0").select(F.col("row_key").alias("_key"), F.col("copies").alias("_copies")).distinct()
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    return keyed.join(copies, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)

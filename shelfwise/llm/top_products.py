"""Exact search for the vectors with the largest inner products.

Vectors are grouped by length, the longest first, and long groups are split into blocks of
bounded size. Each query first meets a block of the longest vectors; its k-th best product there
is a floor that its answers can't fall below. In every other block that floor, divided by the
query's length and the longest vector's, is the cosine that a vector needs. Above 1 the block is
skipped. A high cosine also bounds each coordinate, so the query's largest coordinate selects
the vectors worth a product; with a low one only vectors that are too short are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.store import stored

SCALE = 256
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
# lengths that differ by less than this factor share a bucket
LENGTH_STEP = 1.1
HIGH_COSINE = 0.7

BLOCK = "part long, longest double, ids binary, keys binary, vectors binary, width int"


def whole_vectors(table: DataFrame) -> DataFrame:
    """vec_id, row_key (a number for each row), ``vector`` of floor(256 * x) and its length.

    Vectors that are NULL, empty or hold NULL or non-finite components take no part.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = table.where(sound).select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * SCALE).cast("double")).alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    return stored(whole.withColumn("length", length).withColumn("row_key", F.monotonically_increasing_id()))


def packed_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors as matrices of about ``rows`` rows of similar length, one per row."""
    step = float(np.log(LENGTH_STEP))
    bucketed = vectors.withColumn("bucket", F.floor(F.log(F.greatest("length", F.lit(1.0))) / step)).withColumn("width", F.size("vector"))
    sizes = bucketed.groupBy("bucket", "width").agg(F.ceil(F.count("*") / rows).alias("parts"))
    dealt = bucketed.join(F.broadcast(sizes), ["bucket", "width"]).withColumn("part", F.pmod(F.xxhash64("row_key"), "parts"))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["vec_id", "row_key"])
        matrix = np.stack(frame["vector"].to_list()).astype(np.float64)
        ids = frame["vec_id"].fillna(np.iinfo(np.int64).max).to_numpy(np.int64)
        return pd.DataFrame({
            "part": [0], "longest": [frame["length"].max()], "ids": [ids.tobytes()], "keys": [frame["row_key"].to_numpy(np.int64).tobytes()],
            "vectors": [matrix.tobytes()], "width": [matrix.shape[1]],
        })

    return dealt.groupBy("bucket", "width", "part").applyInPandas(pack, BLOCK).withColumn("part", F.monotonically_increasing_id())


def worth_a_product(q: np.ndarray, floor: float, matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which vectors of a block can reach the product ``floor`` with the query."""
    size = np.sqrt(q @ q)
    if size == 0 or floor <= 0:
        return np.ones(len(matrix), bool)
    fits = lengths * size >= floor * (1 - 1e-9)
    cosine = floor / (size * lengths.max()) if lengths.max() > 0 else np.inf
    if cosine < HIGH_COSINE or cosine > 1 + 1e-9:
        return fits
    at = int(np.abs(q).argmax())
    main, cosine = q[at] / size, min(cosine, 1.0)
    reach = np.sqrt(max(1 - main * main, 0) * (1 - cosine * cosine)) + 1e-9
    part = matrix[:, at] / np.maximum(lengths, 1e-300)
    # with a cosine of at least c to the query, a coordinate lies within main * c - reach .. upper
    low, high = main * cosine - reach, main * cosine + reach
    return fits & (part >= low if main > 0 else part <= high)


def best_in_block(queries: np.ndarray, keys: np.ndarray, floors: np.ndarray, block: dict, k: int) -> tuple[np.ndarray, ...]:
    """Row of the query, id, key and product of each query's k best vectors in a block."""
    ids, own = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["keys"], np.int64)
    matrix = np.frombuffer(block["vectors"], np.float64).reshape(len(ids), block["width"])
    lengths = np.sqrt((matrix**2).sum(1))
    limit = np.sqrt((queries**2).sum(1)) * lengths.max()
    meets = np.flatnonzero((floors <= 0) | (limit >= floors * (1 - 1e-9)))
    out = []
    by_need = limit[meets] * HIGH_COSINE >= floors[meets]
    low = meets[by_need]
    if len(low):
        products = queries[low] @ matrix.T
        products[keys[low][:, None] == own[None, :]] = -np.inf
        for i, row in zip(low, products, strict=True):
            out.append((i, np.arange(len(ids)), row))
    for i in meets[~by_need]:
        some = np.flatnonzero(worth_a_product(queries[i], floors[i], matrix, lengths) & (own != keys[i]))
        out.append((i, some, matrix[some] @ queries[i]))
    rows, found, scores = [], [], []
    for i, at, row in out:
        if len(row) > k:
            best = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
            best = best[np.argsort(-row[best], kind="stable")[:k]]  # vectors stand in the order of their ids
        else:
            best = np.argsort(-row, kind="stable")
        best = best[np.isfinite(row[best])]
        rows.append(np.full(len(best), i))
        found.append(at[best])
        scores.append(row[best])
    if not rows:
        return (np.empty(0, np.int64),) * 4
    found = np.concatenate(found)
    return np.concatenate(rows), ids[found], own[found], np.concatenate(scores)


def largest_products(table: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The k vectors with the largest integer inner product for each query vector.

    ``table`` holds vec_id and embedding; ``is_query`` is a condition on its rows. Candidates are
    all rows but the query's own. Returns query_id, rank (from 1), vec_id and score; ties go to
    the smaller vec_id, rows without one come last. Only vectors of the query's width count.
    Products are exact up to 2**53.
    """
    vectors = whole_vectors(table)
    blocks = stored(packed_blocks(vectors, BLOCK_ROWS))
    queries = stored(packed_blocks(vectors.where(is_query), QUERY_ROWS).withColumnRenamed("part", "query_part"))

    # one block of the longest vectors of each width gives the floors; it is of bounded size
    widest = Window.partitionBy("width").orderBy(F.desc("longest"), F.desc(F.length("ids")), "part")
    seeds = blocks.select("width", "longest", "part", "ids").withColumn("n", F.row_number().over(widest)).where("n = 1").select("part")
    seeds = {b["width"]: b.asDict() for b in blocks.join(seeds, "part").collect()}

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for q in batch.to_pylist():
                keys = np.frombuffer(q["keys"], np.int64)
                matrix = np.frombuffer(q["vectors"], np.float64).reshape(len(keys), q["width"])
                rows, _, _, scores = best_in_block(matrix, keys, np.zeros(len(keys)), seeds[q["width"]], k)
                reached = np.bincount(rows, minlength=len(keys)) >= k
                floor = np.where(reached, 0.0, -np.inf)
                lowest = np.full(len(keys), np.inf)
                np.minimum.at(lowest, rows, scores)
                floor[reached] = lowest[reached]
                out.append(floor.tobytes())
            yield pa.record_batch([*batch.columns, pa.array(out, pa.binary())], names=[*batch.schema.names, "floors"])

    ready = queries.mapInArrow(floors, BLOCK.replace("part", "query_part") + ", floors binary")
    ready = stored(ready.withColumnsRenamed({c: f"query_{c}" for c in ("longest", "ids", "keys", "vectors")}))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                keys = np.frombuffer(pair["query_keys"], np.int64)
                ids = np.frombuffer(pair["query_ids"], np.int64)
                matrix = np.frombuffer(pair["query_vectors"], np.float64).reshape(len(keys), pair["width"])
                rows, found, own, scores = best_in_block(matrix, keys, np.frombuffer(pair["floors"], np.float64), pair, k)
                columns = [keys[rows], ids[rows], found, own, scores.astype(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["query_key", "query_id", "vec_id", "row_key", "score"])

    # every block of queries meets every block of vectors of its width
    pairs = blocks.join(ready, "width").repartition("part", "query_part")
    found = pairs.mapInArrow(search, "query_key long, query_id long, vec_id long, row_key long, score long")
    rank = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id", "row_key"))
    no_id = F.lit((1 << 63) - 1)
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.nullif("vec_id", no_id).alias("vec_id"), "score")

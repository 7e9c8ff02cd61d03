"""Approximate nearest neighbours by inner product, with vantage-point trees.

The vectors are dealt into shards of bounded size, and each shard gets a tree: a node halves its
vectors by their distance to a vantage point. Distances need a metric, which the inner product is
not. One more coordinate therefore brings all vectors of a shard to the length of the longest one;
then the nearest vector to a query of that length is the one with the largest inner product.

By the triangle inequality, a half whose distances to the vantage point differ from the query's by
more than the distance of the query's k-th best find so far can hold no answer. With a ``factor``
above 1 a half is already skipped when ``factor`` times that difference is more, which is faster
and may miss neighbours. Factor 1 gives the exact answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.store import stored

FACTOR = 4.0
# a shard holds a 64th of the vectors, but no fewer and no more rows than these
SHARDS, FEWEST_ROWS, MOST_ROWS = 64, 4096, 32768
LEAF_ROWS = 256
QUERY_ROWS = 4096
# so many blocks of queries meet a shard in one task
QUERY_BLOCKS = 8
NO_ID = (1 << 63) - 1

INDEX = "width int, part int, ids binary, keys binary, bounds binary, vectors binary, nodes binary"
FOUND = "query_key long, query_id long, vec_id long, row_key long, score double"


def sound_vectors(table: DataFrame) -> DataFrame:
    """vec_id, row_key (a number for each row) and ``vector`` as doubles, of all rows that take part."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.col("embedding").isNotNull() & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    rows = table.where(sound).select(F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("vec_id"), x.alias("vector"), F.size("embedding").alias("width"))
    return stored(rows.withColumn("row_key", F.monotonically_increasing_id()))


def dealt(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors`` with a ``part`` for each row, so that the parts of a width hold about ``rows`` rows."""
    sizes = vectors.groupBy("width").agg(F.ceil(F.count("*") / rows).cast("int").alias("parts"))
    return vectors.join(F.broadcast(sizes), "width").withColumn("part", F.pmod(F.xxhash64("row_key"), "parts").cast("int")).drop("parts")


def matrix_of(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def distances(points: np.ndarray, point: np.ndarray, length: float) -> np.ndarray:
    """Distances between points that all have the same length."""
    return np.sqrt(np.maximum(2 * length * length - 2 * (points @ point), 0))


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more coordinate that gives them all the same length."""
    rest = np.sqrt(np.maximum(length * length - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def grow_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors in which each node's halves stand side by side, and the nodes.

    Node i has the children 2i + 1 and 2i + 2. It holds its vantage point and the least and
    largest distance to it in either half.
    """
    length = np.sqrt((vectors**2).sum(1).max())
    points, order = lifted(vectors, length), np.arange(len(vectors))
    levels = max(0, int(np.ceil(np.log2(len(vectors) / LEAF_ROWS))))
    nodes = np.zeros(((1 << levels) - 1, points.shape[1] + 4))

    def split(node: int, low: int, high: int) -> None:
        if node >= len(nodes):
            return
        part = order[low:high]
        # points far from the centre tell the others apart best
        vantage = points[part[np.argmin(points[part] @ points[part].mean(0))]]
        away = distances(points[part], vantage, length)
        by = np.argsort(away, kind="stable")
        half = (high - low) // 2
        order[low:high], away = part[by], away[by]
        nodes[node] = [*vantage, away[0], away[half - 1], away[half], away[-1]]
        split(2 * node + 1, low, low + half)
        split(2 * node + 2, low + half, high)

    split(0, 0, len(order))
    return order, nodes


def index_shards(vectors: DataFrame) -> DataFrame:
    """One row for each shard: its distinct vectors in the order of its tree, with the ids of each."""
    shard_rows = min(max(vectors.count() // SHARDS, FEWEST_ROWS), MOST_ROWS)

    def grow(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("vec_id", "ascending"), ("row_key", "ascending")])
        every = np.ascontiguousarray(matrix_of(rows) + 0.0)  # no -0.0, so that equal vectors have equal bytes
        _, first, same = np.unique(every.view(f"V{every.strides[0]}").ravel(), return_index=True, return_inverse=True)
        order, nodes = grow_tree(every[first])
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        by = np.argsort(place[same], kind="stable")  # rows with equal vectors stay in the order of their ids
        bounds = np.searchsorted(place[same][by], np.arange(len(order) + 1))
        binary = [rows["vec_id"].to_numpy()[by], rows["row_key"].to_numpy()[by], bounds, every[first][order], nodes]
        return pa.table(
            {n: pa.array(v, pa.int32()) for n, v in (("width", [every.shape[1]]), ("part", [rows["part"][0].as_py()]))}
            | {n: pa.array([v.tobytes()], pa.binary()) for n, v in zip(("ids", "keys", "bounds", "vectors", "nodes"), binary, strict=True)}
        )

    return stored(dealt(vectors, shard_rows).groupBy("width", "part").applyInArrow(grow, INDEX))


class Search:
    """A block of queries on its way through the tree of a shard.

    ``best`` and ``at`` hold the products and places of the k + 1 best distinct vectors so far; the
    query itself may be one of them.
    """

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, k: int, factor: float):
        self.queries, self.vectors, self.factor = queries, vectors, factor
        self.nodes = nodes.reshape(-1, vectors.shape[1] + 5) if len(nodes) else np.empty((0, vectors.shape[1] + 5))
        self.length = np.sqrt((vectors**2).sum(1).max())
        self.stretch = self.length / np.sqrt((queries**2).sum(1))
        self.best = np.full((len(queries), k + 1), -np.inf)
        self.at = np.full((len(queries), k + 1), -1)
        self.home = np.full(len(queries), -1)  # the leaf that each query falls into
        self.find_home(0, 0, len(vectors), np.arange(len(queries)))
        self.descend(0, 0, len(vectors), np.arange(len(queries)))

    def to_vantage(self, node: int, who: np.ndarray) -> np.ndarray:
        lengthened = self.queries[who] @ self.nodes[node, : self.vectors.shape[1]] * self.stretch[who]
        return np.sqrt(np.maximum(2 * self.length**2 - 2 * lengthened, 0))

    def meet(self, low: int, high: int, who: np.ndarray) -> None:
        products = self.queries[who] @ self.vectors[low:high].T
        better = products.max(1) > self.best[who].min(1)
        who, products = who[better], products[better]
        both = np.concatenate([self.best[who], products], 1)
        top = np.argpartition(-both, self.best.shape[1] - 1, 1)[:, : self.best.shape[1]]
        places = np.concatenate([self.at[who], np.broadcast_to(np.arange(low, high), products.shape)], 1)
        self.best[who], self.at[who] = np.take_along_axis(both, top, 1), np.take_along_axis(places, top, 1)

    def find_home(self, node: int, low: int, high: int, who: np.ndarray) -> None:
        if not len(who):
            return
        if node >= len(self.nodes):
            self.home[who] = low
            self.meet(low, high, who)
            return
        away, half = self.to_vantage(node, who), low + (high - low) // 2
        near = away < (self.nodes[node, -3] + self.nodes[node, -2]) / 2
        self.find_home(2 * node + 1, low, half, who[near])
        self.find_home(2 * node + 2, half, high, who[~near])

    def descend(self, node: int, low: int, high: int, who: np.ndarray) -> None:
        """Visit all leaves below a node that may hold something better, for the queries ``who``."""
        if node >= len(self.nodes):
            who = who[self.home[who] != low]
            if len(who):
                self.meet(low, high, who)
            return
        away, half = self.to_vantage(node, who), low + (high - low) // 2
        for child, (least, most), ends in ((1, self.nodes[node, -4:-2], (low, half)), (2, self.nodes[node, -2:], (half, high))):
            # the distance of the worst find so far; rounding may put equal points this far apart
            reach = np.sqrt(np.maximum(2 * self.length**2 - 2 * self.best[who].min(1) * self.stretch[who], 0)) + 1e-6 * self.length
            hit = self.factor * np.maximum(least - away, away - most) <= reach
            if hit.any():
                self.descend(2 * node + child, *ends, who[hit])


def search_shard(shard: dict, block: dict, k: int, factor: float) -> pa.Table:
    """The k best rows of a shard for each query of a block."""
    queries = np.frombuffer(block["vectors"]).reshape(-1, shard["width"])
    vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["width"])
    ids, keys, bounds = (np.frombuffer(shard[n], np.int64) for n in ("ids", "keys", "bounds"))
    query_ids, query_keys = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["keys"], np.int64)
    search = Search(queries, vectors, np.frombuffer(shard["nodes"]), k, factor)
    who, column = np.nonzero(search.at >= 0)
    at = search.at[who, column]
    # summed in the same order for every pair, so that equal vectors tie
    scores = np.concatenate([(queries[who[i : i + 65536]] * vectors[at[i : i + 65536]]).sum(1) for i in range(0, len(who), 65536)])
    # of rows with equal vectors only those with the smallest ids can be answers
    copies = np.minimum(bounds[at + 1] - bounds[at], k + 1)
    one = np.repeat(np.arange(len(at)), copies)
    row = bounds[at][one] + np.arange(len(one)) - np.repeat(np.cumsum(copies) - copies, copies)
    other = keys[row] != query_keys[who[one]]
    one, row = one[other], row[other]
    order = np.lexsort((keys[row], ids[row], -scores[one], who[one]))
    one, row = one[order], row[order]
    rank = np.arange(len(one)) - np.searchsorted(who[one], who[one])
    one, row = one[rank < k], row[rank < k]
    return pa.table({"query_key": query_keys[who[one]], "query_id": query_ids[who[one]], "vec_id": ids[row], "row_key": keys[row], "score": scores[one]})


def nearest(table: DataFrame, is_query: Column | str, k: int = 20, factor: float = FACTOR) -> DataFrame:
    """The k vectors with about the largest inner products for each query: query_id, rank, vec_id, score.

    ``table`` holds vec_id and embedding, other columns are ignored; ``is_query`` is a condition on
    vec_id and embedding. Candidates are all rows but the query's own, so a copy of a query's row is
    one. Ranks count from 1, ties go to the smaller vec_id, and rows without an id come last. A query
    with fewer than k candidates gets them all. Scores are exact. Vectors that are NULL, empty, all
    zero or hold NULL or non-finite components take no part, and vectors of different widths don't
    meet. An empty table gives no rows.
    """
    if factor < 1:
        raise ValueError("a factor below 1 only costs time: factor 1 is exact")
    vectors = sound_vectors(table)
    shards = index_shards(vectors)

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row_key")
        binary = {"ids": rows["vec_id"].to_numpy(), "keys": rows["row_key"].to_numpy(), "vectors": matrix_of(rows)}
        numbers = {"width": rows["width"][0].as_py(), "block": rows["part"][0].as_py()}
        return pa.table({n: pa.array([v], pa.int32()) for n, v in numbers.items()} | {n: pa.array([v.tobytes()], pa.binary()) for n, v in binary.items()})

    queries = vectors.withColumn("embedding", F.col("vector")).withColumn("vec_id", F.nullif("vec_id", F.lit(NO_ID))).where(is_query)
    queries = dealt(queries.withColumn("vec_id", F.coalesce("vec_id", F.lit(NO_ID))).drop("embedding"), QUERY_ROWS)
    blocks = stored(queries.groupBy("width", "part").applyInArrow(pack, "width int, block int, ids binary, keys binary, vectors binary"))

    # every block of queries meets every shard of its width, a few blocks at a time
    group = F.floor(F.col("block") / QUERY_BLOCKS).cast("int")
    groups = blocks.groupBy("width").agg(F.max(group).alias("last"))
    parts = shards.groupBy("width").agg(F.max("part").alias("last"))
    left = shards.join(F.broadcast(groups), "width").withColumn("group", F.explode(F.sequence(F.lit(0), "last")))
    right = blocks.withColumn("group", group).join(F.broadcast(parts), "width").withColumn("part", F.explode(F.sequence(F.lit(0), "last")))

    def meet(shard: pa.Table, some: pa.Table) -> pa.Table:
        found = [search_shard(s, b, k, factor) for s in shard.to_pylist() for b in some.to_pylist()]
        return pa.concat_tables(found) if found else pa.table({n.split()[0]: pa.array([], t) for n, t in zip(FOUND.split(", "), [pa.int64()] * 4 + [pa.float64()], strict=True)})

    key = ["width", "part", "group"]
    found = left.drop("last").groupBy(*key).cogroup(right.drop("last").groupBy(*key)).applyInArrow(meet, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id", "row_key"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    no_id = F.lit(NO_ID)
    return ranked.select(F.nullif("query_id", no_id).alias("query_id"), "rank", F.nullif("vec_id", no_id).alias("vec_id"), "score")

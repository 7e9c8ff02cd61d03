"""Groups of near-duplicate documents: an exact join of word-shingle sets by Jaccard similarity.

Two sets of sizes a and b with a similarity of 0.8 differ in (a + b) / 9 shingles at most. Sets
of about the same size form a band, and a hash deals all shingles of a band into more segments
than the sets may differ in. By the pigeonhole principle two similar sets then agree on a whole
segment, or on one but for a single shingle. So every set is indexed by the contents of its
segments, for some of them also with each shingle left out in turn, and only sets that share a
key are compared. How many segments get those neighbourhoods depends on what either choice
costs for the sets of the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.store import key_filter, may_contain, stored
from shelfwise.llm.text import Block, blocks, hash_runs, lists, mix, signed, split_words, word_hashes
from shelfwise.operators.graph import connected_components

SHINGLE_WORDS = 5
# two sets are linked when LINK[1] * common >= LINK[0] * all
LINK = (4, 5)
# one shingle in SAMPLE_EVERY tells whether a document has enough in common with any other
SAMPLE_EVERY = 4


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every row, row after row and sorted, and how many each row has.

    A row with fewer words than a shingle has its whole sequence as one; without words, none.
    """
    words = split_words(block)
    hashes, counts = word_hashes(block, words), words.counts
    whole = hash_runs(hashes, SHINGLE_WORDS)
    short = {k: hash_runs(hashes, k) ^ np.uint64(k) for k in range(1, SHINGLE_WORDS)}
    sets = []
    for first, n in zip(words.bounds[:-1].tolist(), counts.tolist(), strict=True):
        if n >= SHINGLE_WORDS:
            row = np.sort(whole[first : first + n - SHINGLE_WORDS + 1])
            sets.append(row[np.append(True, row[1:] != row[:-1])])
        else:
            sets.append(short[n][first : first + 1] if n else whole[:0])
    return np.concatenate(sets) if sets else whole[:0], np.array([len(s) for s in sets], np.int64)


def set_hashes(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash for each set, the same for equal sets."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values), out=sums[1:])
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64))


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, n_shingles and ``node``, the hash of the document's set (NULL for an empty set).

    ``row_key`` is a hash of id and text that equal rows share.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                values, counts = shingle_sets(block)
                node = pa.array(signed(set_hashes(values, counts)), mask=counts == 0)
                ids = [batch.column(i).slice(block.first, len(block)) for i in (0, 1)]
                yield pa.record_batch([*ids, pa.array(counts), node], names=["doc_id", "row_key", "n_shingles", "node"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("string"))
    return keyed.mapInArrow(hashed, "doc_id long, row_key long, n_shingles long, node long")


def lone_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes that can't be similar to any other: too many of their shingles stand nowhere else.

    Similar sets have four fifths of their shingles in common. A fixed part of all shingles is
    counted over the corpus; a set is out when the shingles of that part which only it holds are
    more than a fifth of all that it holds.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                values, counts = shingle_sets(block)
                node = np.repeat(signed(set_hashes(values, counts)), counts)
                take = values % np.uint64(SAMPLE_EVERY) == 0
                yield pa.record_batch([pa.array(signed(values[take])), pa.array(node[take])], names=["shingle", "node"])

    held = texts.mapInArrow(sampled, "shingle long, node long").groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    own = held.where("node = last").groupBy("node").agg(F.count("*").alias("own"))
    return own.join(nodes, "node").where(F.col("own") * LINK[1] > F.col("n_shingles") * (LINK[1] - LINK[0])).select("node")


def band_starts(longest: int) -> np.ndarray:
    """Smallest set size of each band. A set's similar sets lie in its own band or a neighbouring one."""
    starts = [0, 1]
    while starts[-1] <= longest:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * LINK[1] // LINK[0] + 1))
    return np.array(starts)


def allot_segments(size: int, sets: int) -> tuple[int, int, int]:
    """Segments for sets of up to ``size`` shingles: indexed whole, with neighbourhoods, and spare.

    A segment with neighbourhoods counts for two. It makes a key for each shingle, but as fewer
    segments are needed, each holds more shingles. That pays where segments are so small that
    many of the ``sets`` would share a key by chance. There are ``spare`` more whole segments
    than needed, so that each set can do without as many, namely its commonest.
    """
    needed = 2 * size * (LINK[1] - LINK[0]) // (LINK[1] + LINK[0]) + 1
    near = np.arange(needed // 2 + 1)
    whole = needed - 2 * near
    spare = whole // 2
    each = size / (whole + near + spare)
    empty = np.exp(-each)
    lone = np.maximum(whole * empty - spare, 0)
    cost = whole + spare + lone * sets * empty + near * (1 + each + sets * (empty * (1 + each)) ** 2)
    best = int(cost.argmin())
    return int(whole[best]), best, int(spare[best])


def segment_keys(values: np.ndarray, band: int, whole: int, near: int, spare: int) -> tuple[np.ndarray, int]:
    """The keys under which one set is indexed in a band; first those of the whole segments, and how many."""
    parts = whole + spare + near
    spread = mix(values + np.uint64(band))
    segment = (spread % np.uint64(parts)).astype(np.int64)
    sums = np.zeros(parts, np.uint64)
    np.add.at(sums, segment, spread)
    salt = mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32))
    around = segment >= whole + spare
    left_out = mix(sums[segment[around]] - spread[around] + salt[segment[around]])
    return np.concatenate([mix(sums + salt), left_out]), whole + spare


def index_keys(sets: DataFrame) -> DataFrame:
    """Every set under the keys of its own band and the next one: key, node, band and ``spare``.

    Keys with ``spare`` are of whole segments; a set can do without that many of them in the band.
    """
    starts = band_starts(sets.agg(F.max("n_shingles")).first()[0] or 0)
    band = F.size(F.filter(F.array(*[F.lit(int(x)) for x in starts]), lambda x: x <= F.col("n_shingles"))) - 1
    in_band = dict(sets.groupBy(band.alias("band")).count().collect())  # a few dozen bands
    allotted = [allot_segments(int(starts[b + 1]) - 1, in_band.get(b, 0) + in_band.get(b - 1, 0)) for b in range(len(starts) - 1)]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, shingles = batch.column(0).to_numpy(), batch.column(1)
            offsets = shingles.offsets.to_numpy()
            values = shingles.values.to_numpy().view(np.uint64)
            found, rows, bands, spares, sizes = [], [], [], [], []
            for i in range(len(nodes)):
                own = values[offsets[i] : offsets[i + 1]]
                b = int(np.searchsorted(starts, len(own), "right")) - 1
                for k in (b, b + 1):
                    if k < len(allotted):
                        made, n = segment_keys(own, k, *allotted[k])
                        found.append(made)
                        rows += [i, i]
                        bands += [k, k]
                        spares += [allotted[k][2], 0]
                        sizes += [n, len(made) - n]
            if found:
                each = [np.repeat(np.array(x, t), sizes) for x, t in ((nodes[rows], np.int64), (bands, np.int16), (spares, np.int32))]
                yield pa.record_batch([pa.array(signed(np.concatenate(found))), *map(pa.array, each)], names=["key", "node", "band", "spare"])

    return sets.select("node", "shingles").mapInArrow(keys, "key long, node long, band short, spare int").distinct()


def similar_candidates(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The sets that may be similar to another one: node, n_shingles, shingles.

    The first filter counts a part of the shingles of all documents, the second one all
    shingles of the sets that are left.
    """
    left = stored(nodes.join(lone_sets(texts, nodes), "node", "left_anti"))
    known = key_filter(left, "node")

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                values, counts = shingle_sets(block)
                node = set_hashes(values, counts)
                hit = may_contain(known.value, node) & (counts > 0)
                shingles = lists(signed(values[np.repeat(hit, counts)]), counts[hit])
                yield pa.record_batch([pa.array(signed(node[hit])), pa.array(counts[hit]), shingles], names=["node", "n_shingles", "shingles"])

    sets = texts.mapInArrow(held, "node long, n_shingles long, shingles array<long>")
    sets = stored(sets.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles")))
    holders = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    own = holders.where("node = last").groupBy("node").agg(F.count("*").alias("own"))
    few = F.coalesce(F.col("own"), F.lit(0)) * LINK[1] <= F.col("n_shingles") * (LINK[1] - LINK[0])
    return stored(sets.join(own, "node", "left").where(few).select("node", "n_shingles", "shingles"))


def rare_keys(keys: DataFrame) -> DataFrame:
    """key, node: the keys that several sets share, without the commonest ones a set can spare.

    All sets rank keys alike. Similar sets agree on more whole segments than they can spare, so
    the rarest of these keys is left to both.
    """
    shared = keys.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    rank = F.row_number().over(Window.partitionBy("node", "band", "spare").orderBy(F.desc("sets"), "key"))
    return keys.join(shared, "key").withColumn("rank", rank).where("rank > spare").select("key", "node")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose sets are similar, by exact comparison."""
    a = sets.select(F.col("node").alias("src"), F.col("shingles").alias("a"))
    b = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    similar = LINK[1] * common >= LINK[0] * (F.size("a") + F.size("b") - common)
    return pairs.join(b, "dst").join(a, "src").where(similar).select("src", "dst")


def central_pairs(keys: DataFrame) -> DataFrame:
    """Each node with the set that it shares most keys with, among the sets central to a key.

    The central set of a key shares most keys with others. In a family of copies that is the
    original, so these few pairs already join most of the family.
    """
    degree = keys.groupBy("node").agg(F.count("*").alias("degree"))
    centre = keys.join(degree, "node").groupBy("key").agg(F.max_by("node", F.struct("degree", "node")).alias("centre"))
    shared = keys.join(centre, "key").where("node != centre").groupBy("node", "centre").count()
    return shared.groupBy(F.col("node").alias("src")).agg(F.max_by("centre", F.struct("count", "centre")).alias("dst"))


def remaining_pairs(keys: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different components that can still be similar.

    Sets that share a key with another component are taken once more with the finest partition:
    every shingle is a segment, the rarest first. Of two similar sets of sizes a and b that share
    c shingles at least, the rarest common shingle is among the first a - c + 1 and b - c + 1.
    """
    named = keys.join(components, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    open_nodes = stored(named.join(mixed, "key").select("node", "component").distinct())
    held = sets.join(open_nodes, "node").select("node", "component", F.col("n_shingles").alias("n"), F.explode("shingles").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle")) - 1
    ranked = held.join(holders, "shingle").withColumn("place", place)
    # a partner is no smaller than LINK[0] / LINK[1] of the set
    first = stored(ranked.where((F.col("low") < F.col("high")) & (F.col("place") * LINK[1] <= F.col("n") * (LINK[1] - LINK[0]))).drop("holders", "low", "high"))
    a, b = first.alias("a"), first.alias("b")
    total = F.col("a.n") + F.col("b.n")
    common = F.ceil(total * LINK[0] / (LINK[0] + LINK[1]) - 1e-9)
    fits = (F.col("a.place") <= F.col("a.n") - common) & (F.col("b.place") <= F.col("b.n") - common)
    order = (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & order & fits)
    return pairs.select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id, row_key and ``component``.

    Two documents are linked when their sets of distinct five-word shingles have a Jaccard
    similarity of 0.8 or more; a group is all that links reach, named by its smallest doc_id.
    Needs doc_id and text. Words are split at white space, with A-Z in lower case. A document
    without words is a group of its own; rows with equal words are in one group. Sets and shingles are told apart by 64-bit hashes. ``component`` is the
    hash that names the group, NULL without words.
    """
    rows = stored(document_sets(docs))
    nodes = stored(rows.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n_shingles")))
    sets = similar_candidates(docs.select(F.col("text").cast("string")), nodes)
    keys = stored(rare_keys(stored(index_keys(sets))))
    links = stored(linked(central_pairs(keys), sets))
    components = connected_components(links)
    rest = linked(stored(remaining_pairs(keys, components, sets)), sets)
    components = stored(connected_components(links.unionByName(rest)))
    grouped = rows.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "component", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row_key", "component")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest doc_id.

    All columns stay as they are. Documents without words all stay.
    """
    groups = stored(near_duplicate_groups(docs))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    kept = groups.where("component is not null").groupBy("component").agg(first).select(F.col("first.row_key").alias("_key"))
    wordless = groups.where("component is null").select(F.col("row_key").alias("_key")).distinct()
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    single = keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(keyed.join(wordless, "_key", "left_semi")).select(*docs.columns)

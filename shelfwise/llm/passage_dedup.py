"""Removing passages that stand in earlier documents or earlier in the same one.

A passage is a run of ``fewest_words`` words or more, wherever it starts and ends, or three
neighbouring lines of any length. One that occurs again is cut everywhere but in the document with
the smallest id, and there everywhere but at its first place. Cuts start and end at the very words
where the repeat does; only a word or two beyond a line break stay with their line.

Comparing the runs at all words would be costly, so each run is first known by its anchor: of the
shorter runs in it, the one with the smallest hash. Equal runs have equal anchors, and neighbouring
runs mostly share one. Only runs whose anchor occurs again are compared themselves. Neighbouring runs
with the same anchor form a group, and where all groups with an anchor are equal, as in copies, each
is compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfwise.llm.store import key_filter, may_contain, stored
from shelfwise.llm.text import BASE, BASE_INVERSE, Block, Words, blocks, hash_runs, mix, powers, signed, split_words

WINDOW_LINES = 3
FEWEST_WORDS = 32
# so few words beyond a line break are taken for the neighbouring line's own, equal by chance
CHANCE_WORDS = 2

NO_ID = (1 << 63) - 1
SLOT_BITS = 20
# what is made from a block mostly fits a processor's cache
BLOCK_BYTES = 1 << 19


def lowest(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` neighbouring values."""
    width = 1
    while width * 2 <= length:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - length + width], values[length - width :])


def repeats(values: np.ndarray) -> np.ndarray:
    """Where the values stand that occur earlier too."""
    # only values that share a slot with others can be equal, and ordering those few is fast
    slot = values >> np.uint64(64 - SLOT_BITS)
    place = np.arange(len(values), dtype=np.int32)
    last = np.empty(1 << SLOT_BITS, np.int32)
    last[slot] = place
    shared = last[slot] != place
    shared[last[slot[shared]]] = True
    places = np.flatnonzero(shared)
    places = places[np.argsort(values[places], kind="stable")]
    return places[1:][values[places[1:]] == values[places[:-1]]]


def hash_words(block: Block, words: Words) -> np.ndarray:
    """Hashes of the words with A-Z in lower case, made from eight bytes at a time."""
    data = np.zeros(len(block.data) + 8, np.uint8)
    data[:-8] = block.data | ((block.data - np.uint8(65) < 26).view(np.uint8) << 5)
    eight = np.ndarray(len(block.data) + 1, "<u8", data, strides=(1,))

    def piece(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return eight[starts] << (np.uint64(64) - np.minimum(sizes, 8).astype(np.uint64) * np.uint64(8))

    sizes = words.ends - words.starts
    out = mix(piece(words.starts, sizes) + sizes.astype(np.uint64) * np.uint64(BASE))
    done, longer = 8, np.flatnonzero(sizes > 8)
    while len(longer):
        out[longer] = mix(out[longer] * np.uint64(BASE) + piece(words.starts[longer] + done, sizes[longer] - done))
        done += 8
        longer = longer[sizes[longer] > done]
    return out


class Windows:
    """What can repeat in a block: all runs of ``length`` words and all of three lines.

    They come in groups: neighbouring runs with the same anchor, and each three lines on their own.
    Group i covers the words ``low[i]`` .. ``high[i]``, and ``keys[i]`` is a hash of them all. The
    first ``runs`` groups are those of runs.
    """

    def __init__(self, block: Block, length: int):
        self.words = split_words(block)
        self.length, bounds = length, self.words.bounds
        hashes, self.row = hash_words(block, self.words), self.words.rows
        n = len(hashes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers(BASE, n), out=self.sums[1:])

        fresh = np.zeros(n + 1, bool)
        fresh[bounds] = True
        fresh[np.searchsorted(self.words.starts, np.flatnonzero(block.data == 10))] = True
        fresh[n] = True
        self.edges = np.flatnonzero(fresh)  # the first word of each line, and the end
        first = self.edges[:-1]
        lines = hash_runs(mix(self.hashes(first, self.edges[1:])), WINDOW_LINES)
        k = np.flatnonzero(self.row[first[: len(lines)]] == self.row[first[WINDOW_LINES - 1 :]]) if len(lines) else np.empty(0, np.int64)
        lines = lines[k]

        anchors = np.empty(0, np.uint64)
        low = high = np.empty(0, np.int64)
        if n >= length:
            short = (length + 1) // 2
            anchors = lowest(self.hashes(slice(0, n - short + 1), slice(short, n + 1)), length - short + 1)
            inside = self.row[: len(anchors)] == self.row[length - 1 :]  # in one row from the first word to the last
            new = np.ones(len(anchors) + 1, bool)
            new[1:-1] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
            new[bounds[bounds < len(anchors)]] = True
            low, high = np.flatnonzero(new[:-1] & inside), np.flatnonzero(new[1:] & inside) + length
        self.runs = len(low)
        self.anchors = np.concatenate([anchors[low], lines])
        self.keys = np.concatenate([self.hashes(low, high), lines])
        self.low = np.concatenate([low, first[k]])
        self.high = np.concatenate([high, self.edges[k + WINDOW_LINES]])

    def hashes(self, low: np.ndarray | slice, high: np.ndarray | slice) -> np.ndarray:
        """Hashes of the words ``low`` .. ``high``, the same wherever they stand."""
        return (self.sums[high] - self.sums[low]) * powers(BASE_INVERSE, len(self.sums))[low]

    def parts(self, wanted: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words, ends and hashes of the ``wanted`` groups, with every run by itself in those ``apart``."""
        apart = wanted & apart
        apart[self.runs :] = False
        whole, apart = np.flatnonzero(wanted & ~apart), np.flatnonzero(apart)
        counts = self.high[apart] - self.low[apart] - self.length + 1
        low = np.repeat(self.low[apart] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        high = low + self.length
        return np.concatenate([low, self.low[whole]]), np.concatenate([high, self.high[whole]]), np.concatenate([self.hashes(low, high), self.keys[whole]])

    def by_row(self, keys: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Hashes that are equal only for equal keys in the same row."""
        return mix(keys + self.row[low].astype(np.uint64) * np.uint64(BASE))


def keyed(docs: DataFrame) -> DataFrame:
    """id (the largest possible for NULL), a hash that equal rows share, and the text."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("string").alias("text")
    )


def repeated_anchors(rows: DataFrame, length: int) -> DataFrame:
    """Anchors of several groups: anchor, and whether the groups differ."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), BLOCK_BYTES):
                found = Windows(block, length)
                new = np.ones(len(found.keys), bool)
                new[repeats(found.by_row(found.keys, found.low))] = False
                yield pa.record_batch([pa.array(signed(found.anchors[new])), pa.array(signed(found.keys[new]))], names=["anchor", "key"])

    found = rows.select("text").mapInArrow(groups, "anchor long, key long")
    found = found.groupBy("anchor").agg(F.count("*").alias("times"), F.min("key").alias("low"), F.max("key").alias("high"))
    return found.where("times > 1").selectExpr("anchor", "low < high as differ")


def covered_words(rows: DataFrame, length: int) -> DataFrame:
    """For each row_key, the words that an earlier document holds too, as numbers first << 32 | end."""
    repeated = stored(repeated_anchors(rows, length))
    anchors, differ = key_filter(repeated, "anchor"), key_filter(repeated.where("differ"), "anchor")

    def parts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What is compared: row, first word and end in the row, and hash."""
        found = Windows(block, length)
        low, high, keys = found.parts(may_contain(anchors.value, found.anchors), may_contain(differ.value, found.anchors))
        row = found.row[low]
        return row, low - found.words.bounds[row], high - found.words.bounds[row], keys

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2), BLOCK_BYTES):
                row, _, _, keys = parts(block)
                row = pa.array(row + block.first)
                yield pa.record_batch([batch.column(0).take(row), batch.column(1).take(row), pa.array(signed(keys))], names=["id", "row_key", "window"])

    # documents with equal ids or none are told apart by their text; a single number is aggregated without sorting
    equal = rows.groupBy("id").agg(F.min("row_key").alias("low"), F.max("row_key").alias("high")).where("low < high")
    document = F.col("id") if equal.isEmpty() else F.struct("id", "row_key")
    found = rows.mapInArrow(windows, "id long, row_key long, window long")
    repeated = stored(found.groupBy("window").agg(F.count("*").alias("times"), F.min(document).alias("first")).where("times > 1").drop("times"))
    known = key_filter(repeated, "window")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2), BLOCK_BYTES):
                row, low, high, keys = parts(block)
                hit = may_contain(known.value, keys)
                row = pa.array(row[hit] + block.first)
                yield pa.record_batch(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(signed(keys[hit])), pa.array(low[hit] << 32 | high[hit])],
                    names=["id", "row_key", "window", "words"],
                )

    found = rows.mapInArrow(candidates, "id long, row_key long, window long, words long")
    later = found.join(repeated, "window").where(document > F.col("first"))
    return later.groupBy("row_key").agg(F.collect_set("words").alias("covered"))


def cut_passages(block: Block, covered: pa.Array, length: int) -> tuple[list[str | None], np.ndarray]:
    """The texts that lose passages (None for the others) and the number of words cut from each row.

    ``covered`` has the words of each row that earlier documents hold, as ``covered_words`` gives them.
    """
    windows = Windows(block, length)
    words = windows.words
    n = len(words.starts)
    every = np.ones(len(windows.keys), bool)
    low, high, keys = windows.parts(every, every)
    again = repeats(windows.by_row(keys, low))
    start = np.repeat(words.bounds[:-1], pc.fill_null(pc.list_value_length(covered), 0).to_numpy(zero_copy_only=False))
    earlier = covered.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    cover = np.bincount(np.concatenate([low[again], start + (earlier >> 32)]), minlength=n + 1)
    cover -= np.bincount(np.concatenate([high[again], start + (earlier & 0xFFFFFFFF)]), minlength=n + 1)
    inside = np.cumsum(cover[:n]) > 0
    texts: list[str | None] = [None] * len(block)
    cut = np.zeros(len(block), np.int64)
    for i in np.unique(np.searchsorted(words.bounds, np.flatnonzero(inside), "right") - 1):
        low, high = words.bounds[i], words.bounds[i + 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside[low:high], [False]])))
        kept, at = [], block.offsets[i]
        for first, last in zip(edges[::2] + low, edges[1::2] + low, strict=True):
            next_line = windows.edges[np.searchsorted(windows.edges, first)]
            last_line = windows.edges[np.searchsorted(windows.edges, last, "right") - 1]
            if next_line - first <= CHANCE_WORDS and next_line < last:
                first = next_line
            if last - last_line <= CHANCE_WORDS and last_line > first:
                last = last_line
            start, end = words.starts[first], words.starts[last] if last < high else block.offsets[i + 1]
            if first > low and 10 in block.data[words.ends[last - 1] : end] and 10 not in block.data[words.ends[first - 1] : start]:
                # the white space behind the passage stays instead of that before it, as it ends a line
                start, end = words.ends[first - 1], words.ends[last - 1]
            kept.append(block.data[at:start].tobytes())
            at = end
            cut[i] += last - first
        kept.append(block.data[at : block.offsets[i + 1]].tobytes())
        texts[i] = b"".join(kept).decode().rstrip()
    return texts, cut


def without_repeats(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``, and ``cut_words``.

    Needs doc_id and text; all other columns stay as they are. Words are compared without regard
    to white space and to the case of A-Z. Rows without id come last; different texts with the same
    id, or without one, are ordered by a hash. Rows equal in both count as one document and keep
    their text. Texts without repeats, NULL and empty
    texts stay as they are; a text that is all repeats becomes empty. A column ``cut_words`` of the input
    is replaced.
    """
    docs = docs.drop("cut_words")
    rows = keyed(docs)
    covered = stored(covered_words(rows, fewest_words))
    names = docs.columns
    joined = docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(covered.select(F.col("row_key").alias("_key"), F.col("covered").alias("_covered")), "_key", "left")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, cover = batch.column(names.index("text")), batch.column(len(names))
            out, cut = [], []
            for block in blocks(text, BLOCK_BYTES):
                new, n = cut_passages(block, cover.slice(block.first, len(block)), fewest_words)
                out += new
                cut.append(n)
            changed = pa.array(out, text.type)
            columns = [pc.coalesce(changed, text) if n == "text" else batch.column(i) for i, n in enumerate(names)]
            yield pa.record_batch([*columns, pa.array(np.concatenate(cut) if cut else [], pa.int64())], names=[*names, "cut_words"])

    schema = StructType([*docs.schema.fields, StructField("cut_words", LongType())])
    return joined.select(*names, "_covered").mapInArrow(rewrite, schema)

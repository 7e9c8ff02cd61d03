"""Packing tokenized documents into sequences of a fixed length with little padding.

Only the lengths of the pieces matter for the plan, and there are at most ``capacity`` of them.
Spark counts the pieces of each length, the plan is made from those counts, and Spark then
gives every piece its place. The plan fills the gap beside the longest piece exactly: by one
piece, a pair or a triple whose lengths add up to the gap, as long as such pieces are left.
What can't be filled exactly takes the longest piece that still fits (best fit).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.store import stored
from shelfwise.llm.text import SPACE, Block, blocks, hash_spans, spans

CAPACITY = 2048
END_OF_DOCUMENT = 0
# most rows of one length that are numbered in one group
ROWS_PER_GROUP = 256
MOST_GROUPS = 4096

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


# second bytes from the end, and last bytes, of the Unicode white space beyond ASCII
WIDE_SPACE_BEFORE = np.array([0x80, 0x81, 0x9A, 0xC2], np.uint8)
WIDE_SPACE_LAST = np.array([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF], np.uint8)
STRETCHES_PER_TEXT = 256


def end_in_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each end may be white space to a tokenizer, which knows more
    kinds of it than the six that part words."""
    last, before = data[ends - 1], data[np.maximum(ends - 2, 0)]
    return (last <= 32) | (np.isin(last, WIDE_SPACE_LAST) & np.isin(before, WIDE_SPACE_BEFORE))


class TokenIds:
    """Token ids of whole texts, each distinct stretch of text tokenized once per worker.

    Byte-level tokenizers never join a word with the white space behind it, so a text's ids are
    those of its stretches (white space, then a word) one after the other. Stretches are known
    by a 64-bit hash. New ones are tokenized together, and the byte lengths of the tokens tell
    where each stretch ends.
    """

    def __init__(self, path: str, most_known: int = 1_500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_known = most_known
        added = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # one character stands for each byte
            self.token_bytes[i] = len(token.encode()) if token in added else len(token)
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.begins = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Tokenize new stretches; ``keys`` are their hashes in order."""
        apart = ~SPACE[data[starts]]
        apart[1:] |= end_in_space(data, ends)[:-1]
        apart[::STRETCHES_PER_TEXT] = True
        stops = np.cumsum(ends - starts)
        joined = data[np.repeat(ends - stops, ends - starts) + np.arange(stops[-1])].tobytes()
        cuts = [*(stops - ends + starts)[apart].tolist(), len(joined)]
        texts = [joined[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        token_ends = np.cumsum(self.token_bytes[ids])
        last = np.searchsorted(token_ends, stops)
        if token_ends[-1] != stops[-1] or (token_ends[last] != stops).any():
            raise ValueError("packing needs a byte-level tokenizer that parts words at white space")
        sizes = np.diff(last + 1, prepend=0)
        at = np.searchsorted(self.keys, keys)
        self.begins = np.insert(self.begins, at, len(self.ids) + last + 1 - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate([self.ids, ids])

    def of(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows of a block, and where each row's ids begin and end."""
        _, word_ends = spans(~SPACE[block.data], block.offsets)
        edge = np.zeros(len(block.data) + 1, bool)
        edge[word_ends[~end_in_space(block.data, word_ends)]] = True
        edge[block.offsets] = True
        cuts = np.flatnonzero(edge)
        starts, ends = cuts[:-1], cuts[1:]
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(block.offsets), np.int64)
        keys, first, which = np.unique(hash_spans(block.data, starts, ends), return_index=True, return_inverse=True)
        new = np.searchsorted(self.keys, keys) == np.searchsorted(self.keys, keys, "right")
        if len(self.keys) + new.sum() > self.most_known:
            self.forget()
            new[:] = True
        if new.any():
            self.learn(keys[new], block.data, starts[first[new]], ends[first[new]])
        at = np.searchsorted(self.keys, keys)[which]
        begins, sizes = self.begins[at], self.sizes[at]
        ends_out = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.repeat(begins - ends_out + sizes, sizes) + np.arange(ends_out[-1])]
        return ids, np.concatenate([[0], ends_out])[np.searchsorted(starts, block.offsets)]


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents: doc_id, piece, start, length and the CRC-32 of the ids.

    A document is the ids of its text and an end mark; a NULL or empty text is the end mark
    alone. A document longer than ``capacity`` is cut so that only its first piece is shorter.
    """
    import zlib

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0)
            for block in blocks(batch.column(1)):
                ids, bounds = token_ids(tokenizer).of(block)
                row, piece, start, length, crc = [], [], [], [], []
                for i in range(len(block)):
                    own = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    begin, end, k = 0, (len(own) - 1) % capacity + 1, 0
                    while begin < len(own):
                        row.append(block.first + i)
                        piece.append(k)
                        start.append(begin)
                        length.append(end - begin)
                        crc.append(zlib.crc32(own[begin:end].tobytes()))
                        begin, end, k = end, end + capacity, k + 1
                yield pa.record_batch(
                    [doc_ids.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int32()), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def fill_gap(counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """Lengths of one to three pieces at hand that add up to ``gap``; empty if there are none.

    Longer pieces are used first, so that short ones are left for later gaps.
    """
    if gap <= 0:
        return ()
    if counts[gap]:
        return (gap,)

    def pair(total: int, longest: int) -> tuple[int, ...]:
        a = np.arange(min(longest, total - 1), (total - 1) // 2, -1)
        fits = (counts[a] > 0) & (counts[total - a] > (a * 2 == total))
        return (int(a[fits.argmax()]), int(total - a[fits.argmax()])) if fits.any() else ()

    if two := pair(gap, gap - 1):
        return two
    for a in np.flatnonzero(counts[: max(gap - 1, 0)])[::-1]:
        if a * 3 < gap:
            break
        counts[a] -= 1
        two = pair(gap - int(a), int(a))
        counts[a] += 1
        if two:
            return (int(a), *two)
    return ()


def plan_sequences(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """How often each combination of lengths makes a sequence.

    ``counts[n]`` is the number of pieces of length n; the last entry is the capacity. Every
    step repeats one combination until a length in it runs out, so the plan has no more steps
    than a few times the capacity, however many pieces there are.
    """
    counts = counts.astype(np.int64).copy()
    capacity = len(counts) - 1
    plan = []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            chosen = [longest, *fill_gap(counts, capacity - longest)]
            if len(chosen) == 1:
                gap = capacity - longest
                while gap > 0 and len(fits := np.flatnonzero(counts[: gap + 1])):
                    chosen.append(int(fits[-1]))
                    counts[fits[-1]] -= 1
                    gap -= int(fits[-1])
                counts += np.bincount(chosen[1:], minlength=capacity + 1)
            counts[longest] += 1
            lengths, each = np.unique(chosen, return_counts=True)
            times = int((counts[lengths] // each).min())
            counts[lengths] -= times * each
            plan.append((times, tuple(chosen)))
    return plan


def numbered(parts: DataFrame, totals: DataFrame) -> DataFrame:
    """``parts`` with ``place``: 0, 1, 2 ... among the pieces of the same length.

    The pieces of a common length are dealt over many groups, numbered within each and shifted
    by the size of the groups before, so that no task holds all of them.
    """
    groups = F.least(F.ceil(F.col("pieces") / ROWS_PER_GROUP), F.lit(MOST_GROUPS)).cast("long")
    dealt = parts.join(F.broadcast(totals), "length").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), groups)
    )
    sizes = dealt.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (
        dealt.withColumn("number", F.row_number().over(within) - 1)
        .join(shifts, ["length", "part"])
        .withColumn("place", F.col("number") + F.col("shift"))
        .select(*parts.columns, "place")
    )


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, in as few as it can.

    ``docs`` needs doc_id and text; other columns are ignored. ``tokenizer`` is the path of a
    byte-level tokenizer file, readable on every executor. Returns one row per piece: doc_id,
    piece, start, length, ids_crc32, sequence_id and offset. Repeated rows are packed once each;
    an empty table gives no rows.
    """
    parts = stored(pieces(docs, tokenizer, capacity))
    totals = parts.groupBy("length").agg(F.count("*").alias("pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in totals.collect():  # one row per length, so never more than the capacity
        counts[length] = n

    keys, shift, offset = [], [], []
    used, sequences = np.zeros(capacity + 1, np.int64), 0
    for times, lengths in plan_sequences(counts):
        at = 0
        for length in lengths:
            keys.append((length << 44) + int(used[length]))
            shift.append(sequences - int(used[length]))
            offset.append(at)
            used[length] += times
            at += length
        sequences += times
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    keys, shift, offset = (np.array(x, np.int64)[order] for x in (keys, shift, offset))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy().astype(np.int64) << 44) + place, "right") - 1
            columns = [batch.column(c) for c in ("doc_id", "piece", "start")]
            columns += [batch.column("length").cast(pa.int64()), batch.column("ids_crc32")]
            yield pa.record_batch(
                [*columns, pa.array(place + shift[at]), pa.array(offset[at])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered(parts, totals).mapInArrow(settle, schema)

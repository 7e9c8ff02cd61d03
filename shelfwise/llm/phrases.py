"""Phrases of two to five words that stand together more often than chance, by dynamic itemset counting.

The texts are dealt into shards, which are scanned in turn, again and again. Single words are counted
from the first scan on. A longer phrase becomes active once both phrases that lack its last or its
first word have reached the threshold. It is then counted in the following scans until it has seen
every shard once, so phrases of all lengths are counted in the same scans and most are done after
two cycles instead of five.

When a phrase has reached the threshold is kept in a table of fixed size with one slot for many
phrases. A phrase that only shares the slot of a frequent one is taken for frequent. That costs
some needless counting, but the counts stay exact: from the table's slots every shard derives the
same first scan for a phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.store import discard, key_bits, key_filter, may_contain, stored
from shelfwise.llm.text import BASE, LOWER, Block, blocks, hash_spans, mix, signed, spans

LONGEST = 5
FEWEST = 100
SHARDS = 3
TOP = 2000
NEVER = 255

BREAK = np.zeros(256, bool)
BREAK[list(b".,;:!?\n\v\f\r")] = True
GAP = BREAK.copy()
GAP[[9, 32]] = True
WORD = re.compile(rb"[^ \t.,;:!?\n\v\f\r]+")


def hashed_words(block: Block, langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block, and the bounds of its rows.

    Equal words of different languages have different hashes. The lowest bit of a hash says
    whether a piece of text begins with the word.
    """
    starts, ends = spans(~GAP[block.data], block.offsets)
    bounds = np.searchsorted(starts, block.offsets)
    salts = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    salt = np.repeat(np.array([salts[lang] for lang in langs], np.uint64), np.diff(bounds))
    hashes = mix(hash_spans(LOWER[block.data], starts, ends) + salt) & ~np.uint64(1)
    piece = np.cumsum(BREAK[block.data])[starts] if len(starts) else starts
    fresh = np.ones(len(starts), bool)
    fresh[1:] = piece[1:] != piece[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(starts)]] = True
    return hashes | fresh.astype(np.uint64), bounds


def phrase_keys(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of phrases, whose lowest three bits are the length."""
    return mix(sums) & ~np.uint64(7) | np.uint64(length)


def phrases(words: np.ndarray, reached: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Length, first words, keys and first scans of the active phrases, shortest first.

    ``reached`` holds, for each slot of keys, the scan after which a phrase in it had reached the threshold.
    """
    slot = np.uint64(64 - (len(reached).bit_length() - 1))
    fresh, words = (words & np.uint64(1)).astype(bool), words & ~np.uint64(1)
    at, sums, since = np.arange(len(words)), words, np.full(len(words), -1, np.int16)
    for length in range(1, LONGEST + 1):
        if length > 1:
            both = np.flatnonzero(at[1:] == at[:-1] + 1)
            both = both[~fresh[at[both] + length - 1]]
            since = np.maximum(since[both], since[both + 1])
            at, sums = at[both], sums[both] * np.uint64(BASE) + words[at[both] + length - 1]
        keys = phrase_keys(sums, length)
        yield length, at, keys, since + 1
        own = reached[keys >> slot].astype(np.int16)
        known = own != NEVER
        # not before its parts, as another phrase may have filled the slot earlier
        at, sums, since = at[known], sums[known], np.maximum(own, since)[known]


def word_table(docs: DataFrame, shards: int) -> DataFrame:
    """Each text with a number, its language and its hashed words, by shard."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for block in blocks(batch.column("text")):
                words, bounds = hashed_words(block, langs[block.first : block.first + len(block)])
                packed = [words[low:high].tobytes() for low, high in zip(bounds[:-1], bounds[1:], strict=True)]
                rows = batch.slice(block.first, len(block))
                yield pa.record_batch([*rows.columns, pa.array(np.diff(bounds)), pa.array(packed, pa.binary())], names=[*batch.schema.names, "n", "words"])

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    numbered = docs.select(F.monotonically_increasing_id().alias("doc"), lang, F.col("text").cast("string").alias("text"))
    texts = numbered.withColumn("shard", (F.col("doc") % shards).cast("int"))
    return stored(texts.mapInArrow(split, "doc long, lang string, text string, shard int, n long, words binary"), "shard", compression="zstd")


def joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts of a batch, and the row that each stands in."""
    packed = batch.column("words").to_pylist()
    return np.frombuffer(b"".join(packed), np.uint64), np.repeat(np.arange(len(packed)), [len(p) // 8 for p in packed])


def scan(words: DataFrame, step: int, shards: int, reached: np.ndarray) -> DataFrame:
    """Counts of the active phrases in one shard: key, n, and one of the texts that hold it."""
    known = words.sparkSession.sparkContext.broadcast(reached)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows = joined(batch)
            docs = batch.column("doc").to_numpy()
            for _, at, keys, first in phrases(hashes, known.value):
                active = first + shards > step
                at, keys = at[active], keys[active]
                order = np.argsort(keys)
                keys = keys[order]
                new = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
                n = np.diff(np.append(new, len(keys)))
                yield pa.record_batch([pa.array(signed(keys[new])), pa.array(n), pa.array(docs[rows[at[order[new]]]])], names=["key", "n", "doc"])

    found = words.where(F.col("shard") == step % shards).select("doc", "words").mapInArrow(count, "key long, n long, doc long")
    counts = stored(found.groupBy("key").agg(F.sum("n").alias("n"), F.min("doc").alias("doc")))
    known.destroy()
    return counts


def found_often(counts: DataFrame, often: Broadcast) -> DataFrame:
    """Without the phrases that a bit map leaves out, which are nearly all."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(often.value, batch.column("key").to_numpy().view(np.uint64))))

    return counts.mapInArrow(keep, counts.schema)


def summed(counts: list[DataFrame], fewest: int) -> DataFrame:
    """key, n and doc of the phrases that some scans together found ``fewest`` times."""
    return reduce(DataFrame.unionAll, counts).groupBy("key").agg(F.sum("n").alias("n"), F.min("doc").alias("doc")).where(F.col("n") >= fewest)


def frequent_phrases(words: DataFrame, total: int, fewest: int, shards: int) -> tuple[DataFrame, np.ndarray]:
    """key, n and doc of all phrases with at least ``fewest`` occurrences, and the table of their slots."""
    # at most LONGEST * total / fewest phrases can be frequent
    bits = min(max(total // 8, 1 << 16).bit_length(), 26)
    reached = np.full(1 << bits, NEVER, np.uint8)
    often = np.zeros(1 << (bits - 6), np.uint64)
    cycle: list[DataFrame] = []  # counts of the last scans, which phrases may still add to
    settled: list[DataFrame] = []  # of the scans before them, only what may be frequent
    step = last = 0  # ``last`` is the last scan after which a phrase reached the threshold that longer ones wait for
    while step < shards or step <= last + shards:
        cycle.append(scan(words, step, shards, reached))
        # what occurs so often in all shards does so often in one of them
        often |= key_bits(cycle[-1].where(F.col("n") >= -(-fewest // shards)), "key", bits)
        known = words.sparkSession.sparkContext.broadcast(often)
        now = key_bits(summed([found_often(c, known) for c in cycle], fewest).where(F.col("key").bitwiseAND(7) < LONGEST), "key", bits)
        new = np.unpackbits(now.view(np.uint8), bitorder="little").astype(bool) & (reached == NEVER)
        if new.any():
            reached[new] = last = step
        step += 1
        if len(cycle) == shards:
            settled.append(stored(found_often(cycle[0], known)))
            discard(cycle.pop(0))
        known.destroy()
    # every phrase has ended its cycle by now, so the last scans count as they are
    return stored(summed([*settled, *cycle], fewest)), reached


def pair_hash(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    return mix(keys ^ mix(docs.view(np.uint64)))


def spelled(words: DataFrame, frequent: DataFrame, reached: np.ndarray) -> DataFrame:
    """lang, words and parts of every frequent phrase, by key, as the text ``doc`` has them.

    ``parts`` lists, for each way to cut the phrase in two, the keys of both parts.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(signed(pair_hash(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy())))], names=["pair"])

    wanted = key_filter(frequent.select("key", "doc").mapInArrow(pairs, "pair long"), "pair", len(reached).bit_length() - 1)
    known = words.sparkSession.sparkContext.broadcast(reached)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows = joined(batch)
            docs, first = batch.column("doc").to_numpy(), np.searchsorted(rows, np.arange(batch.num_rows))
            split: dict[int, list[bytes]] = {}
            by_length = []
            for length, at, keys, _ in phrases(hashes, known.value):
                every = np.zeros(len(hashes), np.uint64)
                every[at] = keys
                by_length.append(every)
                hit = np.flatnonzero(may_contain(wanted.value, pair_hash(keys, docs[rows[at]]))) if length > 1 else []
                if not len(hit):
                    continue
                found, one = np.unique(keys[hit], return_index=True)
                at = at[hit[one]]
                texts = []
                for row, i in zip(rows[at].tolist(), (at - first[rows[at]]).tolist(), strict=True):
                    if row not in split:
                        split[row] = WORD.findall(batch.column("text")[row].as_py().encode().translate(LOWER.tobytes()))
                    texts.append(b" ".join(split[row][i : i + length]).decode())
                parts = np.stack([by_length[k][at + j] for cut in range(1, length) for k, j in ((cut - 1, 0), (length - cut - 1, cut))], 1)
                cuts = pa.FixedSizeListArray.from_arrays(pa.array(signed(parts.ravel())), 2 * length - 2).cast(pa.list_(pa.int64()))
                row = pa.array(rows[at])
                yield pa.record_batch([pa.array(signed(found)), batch.column("lang").take(row), pa.array(texts, pa.string()), cuts], names=["key", "lang", "phrase", "parts"])

    found = words.select("doc", "lang", "text", "words").mapInArrow(spell, "key long, lang string, phrase string, parts array<long>")
    return found.groupBy("key").agg(F.any_value(F.struct("lang", "phrase", "parts")).alias("x")).select("key", "x.*")


def collocations(docs: DataFrame, fewest: int = FEWEST, top: int = TOP, shards: int = SHARDS) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Needs text and lang; other columns are ignored. A-Z count as lower case. Texts break into pieces
    at ``. , ; : ! ?`` and line ends, and a phrase lies within one. Texts without a language belong to
    ``und``; NULL and empty texts hold no words; repeated rows count each.

    ``a`` is how often the phrase occurs, at least ``fewest`` times, and ``n`` the number of words in the
    language. The phrase is cut in two where ``score``, 1000 * a * n / (l * r) rounded down, is lowest; ``l``
    and ``r`` are the occurrences of the two parts. A phrase that only occurs inside one longer phrase
    is left out. Ties of the score go to the more frequent phrase, then to the first one by its bytes.
    """
    words = word_table(docs, shards)
    sizes = stored(words.groupBy("lang").agg(F.sum("n").alias("n")))
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent, reached = frequent_phrases(words, total, fewest, shards)
    longer = frequent.where(F.col("key").bitwiseAND(7) > 1)
    found = stored(longer.select("key", F.col("n").alias("a")).join(spelled(words, longer, reached), "key"))

    # a phrase whose extension by one word is as frequent never occurs without it
    extended = found.where(F.size("parts") > 2).select("a", F.explode(F.array(F.expr("parts[size(parts) - 2]"), F.expr("parts[1]"))).alias("key"))
    inside = extended.groupBy("key").agg(F.max("a").alias("most"))
    apart = found.join(inside, "key", "left").where("most is null or most < a")

    cuts = apart.select("key", "a", "lang", F.explode(F.expr("transform(sequence(1, int(size(parts) / 2)), k -> struct(k, parts[2 * k - 2] as first, parts[2 * k - 1] as rest))")).alias("cut"))
    sides = [frequent.select(F.col("key").alias(part), F.col("n").alias(name)) for part, name in (("first", "l"), ("rest", "r"))]
    counted = cuts.select("key", "a", "lang", "cut.*").join(sides[0], "first").join(sides[1], "rest").join(sizes, "lang")
    # decimals, as the products may pass 64 bits
    score = F.expr("(1000 * cast(a as decimal(20, 0)) * cast(n as decimal(20, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = counted.withColumn("score", score).groupBy("key").agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("low"))
    scored = apart.select("key", "lang", "phrase", "a").join(lowest, "key").select("key", "lang", "phrase", "a", "low.*")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # first the best of each part of a language, as one language may hold most phrases
    part = F.row_number().over(Window.partitionBy("lang", F.pmod("key", F.lit(61))).orderBy(*order))
    few = scored.withColumn("place", part).where(F.col("place") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Scoring texts with a class-based bigram language model.

Exchange clustering starts with units: a common word is its own, other words share one with the
words that end alike. Units move between classes as long as the bigrams of classes become likelier.
Then every other word leaves its unit for the class that suits its own neighbours best. A text's
probability is the product, over its words, of the chance that the word's class follows the last
one and of the word in its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored
from shelfwise.llm.text import LOWER, Block, blocks, hash_spans, lists, signed, split_words, word_hashes

COMMON_WORDS = 599
ENDINGS = 424
ENDING_BYTES = 3
CLASSES = 48
UNITS = 1 + COMMON_WORDS + ENDINGS
PASSES = 6
# words whose counts and classes every task holds; those of all others come by a join
HELD_WORDS = 1 << 18
# marks the classes of words that a task doesn't hold
NOT_HELD = 128

END = np.uint64(0x9E3779B97F4A7C15)


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending group of every token, and the bounds of the rows; each row ends with END."""
    words = split_words(block)
    hashes = word_hashes(block, words)
    endings = hash_spans(LOWER[block.data], np.maximum(words.ends - ENDING_BYTES, words.starts), words.ends) % np.uint64(ENDINGS)
    last = words.bounds[1:]
    bounds = words.bounds + np.arange(len(words.bounds))
    return np.insert(hashes, last, END), np.insert(endings.astype(np.int64), last, 0), bounds


def word_counts(texts: DataFrame) -> DataFrame:
    """word, ending, n: how often each token occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), 8 << 20):
                hashes, endings, _ = tokens(block)
                found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(signed(found)), pa.array(endings[first], pa.int32()), pa.array(n)], names=["word", "ending", "n"])

    return texts.mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def to_units(common: np.ndarray, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Unit of each token: 0 for the end of a text, then the common words, then the endings."""
    at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
    own = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
    return np.where(hashes == END, 0, np.where(own, 1 + at, 1 + COMMON_WORDS + endings))


def unit_bigrams(texts: DataFrame, common: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one; every text starts behind an END."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes, endings, _ = tokens(block)
                units = to_units(common, hashes, endings)
                total += np.bincount(np.insert(units[:-1], 0, 0)[: len(units)] * UNITS + units, minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()  # UNITS squared at most
    total = np.zeros(UNITS * UNITS)
    total[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return total.reshape(UNITS, UNITS)


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> np.ndarray:
    """A class for each unit, so that the bigrams of classes tell most about each other.

    The end of a text keeps class 0 for itself.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-300))

    order = np.argsort(-bigrams.sum(0), kind="stable")
    order = order[order > 0]
    of = np.zeros(len(bigrams), np.int64)
    of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[of]
    between = member.T @ bigrams @ member
    for _ in range(passes):
        moved = 0
        for u in order:
            own = bigrams[u, u]
            after, before = bigrams[u] @ member, bigrams[:, u] @ member
            now = of[u]
            after[now] -= own
            before[now] -= own
            between[now] -= after
            between[:, now] -= before
            between[now, now] -= own
            rows, columns, diagonal = between.sum(1), between.sum(0), np.diag(between)
            gain = (f(between + after) - f(between)).sum(1) + (f(between + before[:, None]) - f(between)).sum(0)
            gain -= f(diagonal + after) + f(diagonal + before) - f(diagonal) - f(diagonal + after + before + own)
            gain -= f(rows + after.sum() + own) - f(rows) + f(columns + before.sum() + own) - f(columns)
            best = 1 + int(gain[1:].argmax())
            between[best] += after
            between[:, best] += before
            between[best, best] += own
            if best != now:
                of[u] = best
                member[u] = 0
                member[u, best] = 1
                moved += 1
        if moved * 200 < len(order):
            break
    return of


def word_classes(texts: DataFrame, common: np.ndarray, of: np.ndarray, between: np.ndarray, groups: int) -> DataFrame:
    """word, n, class: the class that suits the neighbours of each word best, for all but the common words.

    ``of`` has the classes of the units and ``between`` the bigrams of those classes. The words are
    dealt with in ``groups`` groups.
    """
    classes = len(between)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), 8 << 20):
                hashes, endings, _ = tokens(block)
                units = to_units(common, hashes, endings)
                found = of[units].astype(np.uint8)
                at = np.flatnonzero(units > COMMON_WORDS)
                at = at[np.argsort(hashes[at], kind="stable")]
                words = hashes[at]
                new = np.ones(len(at), bool)
                new[1:] = words[1:] != words[:-1]
                first = np.flatnonzero(new)
                # a class before and one behind each occurrence; an END stands last, and so before the first word too
                around = np.stack([found[at - 1], found[at + 1]], 1)
                offsets = pa.py_buffer(np.append(first * 2, around.size).astype(np.int32))
                around = pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(around)])
                yield pa.record_batch([pa.array(signed(words[first])), pa.array(found[at[first]], pa.int32()), around], names=["word", "class", "around"])

    # chances of a class k behind each class c, then of each class c behind k
    beside = np.vstack([between, between.T])
    logs = np.log(beside + 0.5)
    rows, columns = between.sum(1) + 0.5 * classes, between.sum(0) + 0.5 * classes

    def choose(table: pa.Table) -> pa.Table:
        words, first, word = np.unique(table["word"].to_numpy(), return_index=True, return_inverse=True)
        around = table["around"].to_pylist()
        word = np.repeat(word, [len(a) // 2 for a in around]) * 2 * classes
        around = np.frombuffer(b"".join(around), np.uint8).reshape(-1, 2)
        counts = np.bincount(word + around[:, 0], minlength=len(words) * 2 * classes)
        counts += np.bincount(word + classes + around[:, 1], minlength=len(counts))
        counts = counts.reshape(-1, 2 * classes).astype(float)
        n = counts[:, :classes].sum(1)
        fit = counts @ logs - n[:, None] * np.log(rows * columns)
        # in its present class, a word must not speak for itself
        now = table["class"].to_numpy()[first]
        others = np.log(np.maximum(beside.T[now] - counts, 0) + 0.5)
        fit[np.arange(len(now)), now] = (counts * others).sum(1) - n * np.log((rows[now] - n) * (columns[now] - n))
        best = 1 + fit[:, 1:].argmax(1)
        return pa.table({"word": words, "n": n.astype(np.int64), "class": pa.array(best, pa.int32())})

    found = texts.mapInArrow(neighbours, "word long, class int, around binary")
    return found.groupBy(F.pmod("word", F.lit(groups)).alias("group")).applyInArrow(choose, "word long, n long, class int")


@dataclass
class ClassModel:
    """Fitted counts; ``follow`` has log10 probabilities of a class behind another.

    ``held`` are the hashes of the most frequent words in order, with their counts and classes.
    Unknown words take the class of their ending. ``sizes`` are log10 of what the counts of a class are divided by.
    """

    held: np.ndarray
    held_counts: np.ndarray
    held_classes: np.ndarray
    ending_classes: np.ndarray
    follow: np.ndarray
    sizes: np.ndarray
    total: int
    distinct: int
    ends: int


def fit_model(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learn from the column ``text``: the model, and counts and classes of the words it doesn't hold itself."""
    counts = stored(word_counts(texts))
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    end = int(signed(np.array([END]))[0])
    top = counts.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas().sort_values("word")
    common = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    common, common_counts = common[order], top["n"].to_numpy(np.int64)[order]

    bigrams = unit_bigrams(texts, common)
    of = exchange_classes(bigrams)
    member = np.eye(CLASSES)[of]
    # some 16,000 words and 4 million tokens to a group
    words = stored(word_classes(texts, common, of, member.T @ bigrams @ member, 1 + max(distinct >> 14, total >> 22)))

    # words of about the same count make a step; the highest steps that fit together are held
    step, held_from = F.floor(F.log2("n") * 32), 0
    steps = words.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect()  # some hundreds
    for size, (at, _) in zip(np.cumsum([s.words for s in steps]), steps, strict=True):
        if size > HELD_WORDS:
            held_from = at + 1
            break
    top = words.where(step >= held_from).toPandas()
    held = np.concatenate([common, top["word"].to_numpy(np.int64).view(np.uint64)])
    order = np.argsort(held)
    held_counts = np.concatenate([common_counts, top["n"].to_numpy(np.int64)])[order]
    held_classes = np.concatenate([of[1 : 1 + len(common)], top["class"].to_numpy(np.int64)])[order].astype(np.uint8)
    rest = words.where(step < held_from)

    # a class has its words' counts, with one more for each word and one for all unseen words; class 0 has only the end
    ends = int(bigrams[:, 0].sum())
    sizes = np.bincount(of[1 : 1 + len(common)], common_counts + 1, CLASSES) + 1
    for k, n in words.groupBy("class").agg(F.sum(F.col("n") + 1)).collect():
        sizes[k] += n
    sizes[0] = ends + 1
    ending_classes = of[1 + COMMON_WORDS :].astype(np.uint8)
    model = ClassModel(held[order], held_counts, held_classes, ending_classes, np.zeros((CLASSES, CLASSES)), np.log10(sizes), total, distinct, ends)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            classes, _ = whole_sequences(batch)
            found += np.bincount(np.insert(classes[:-1], 0, 0)[: len(classes)] * CLASSES + classes, minlength=len(found))
        yield pa.record_batch([pa.array(np.arange(len(found))), pa.array(found)], names=["pair", "n"])

    pairs = class_sequences(texts.select(F.lit(None).alias("doc_id"), "text"), model, rest).mapInArrow(count, "pair long, n long")
    between = np.zeros(CLASSES * CLASSES)
    for pair, n in pairs.groupBy("pair").agg(F.sum("n")).collect():
        between[pair] = n
    between = between.reshape(CLASSES, CLASSES)
    share = (between.sum(0) + 1) / (between.sum() + CLASSES)
    follow = (between + 0.1 * CLASSES * share) / (between.sum(1, keepdims=True) + 0.1 * CLASSES)
    return replace(model, follow=np.log10(follow)), rest


def class_sequences(docs: DataFrame, model: ClassModel, rest: DataFrame) -> DataFrame:
    """Every row's doc_id, n_tokens, n_known, gain (the sum of log10 of its tokens' counts plus one) and classes.

    ``classes`` has a byte for each token; ``others`` has the classes of the words that only
    ``rest`` knows. ``whole_sequences`` puts the two together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, endings, bounds = tokens(block)
                ends = hashes == END
                at = np.minimum(np.searchsorted(m.held, hashes), max(len(m.held) - 1, 0))
                held = m.held[at] == hashes if len(m.held) else np.zeros(len(hashes), bool)
                n = np.where(held, m.held_counts[at] if len(m.held) else 0, 0)
                n[ends] = m.ends
                classes = np.where(held, m.held_classes[at] if len(m.held) else 0, m.ending_classes[endings] | NOT_HELD).astype(np.uint8)
                classes[ends] = 0
                rare = classes >= NOT_HELD
                known, gain, n_rare = (np.add.reduceat(x, bounds[:-1]) for x in ((n > 0).astype(np.int64), np.log10(n + 1.0), rare.astype(np.int64)))
                texts = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(classes)])
                columns = [batch.column(0).slice(block.first, len(block)), pa.array(np.diff(bounds)), pa.array(known), pa.array(gain), texts]
                yield pa.record_batch([*columns, lists(signed(hashes[rare]), n_rare)], names=names)

    names = ["doc_id", "n_tokens", "n_known", "gain", "classes", "rare"]
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        classify, "doc_id long, n_tokens long, n_known long, gain double, classes binary, rare array<long>"
    )
    found = stored(found.withColumn("row", F.monotonically_increasing_id()))
    rare = found.select("row", F.posexplode("rare").alias("at", "word")).join(rest, "word")
    rare = rare.groupBy("row").agg(
        F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more"), F.collect_list(F.col("at").cast("long") * 256 + F.col("class")).alias("others")
    )
    return found.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), (F.col("gain") + F.coalesce("more", F.lit(0.0))).alias("gain"), "classes", "others"
    )


def whole_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all tokens of a batch of ``class_sequences``, and the bounds of the rows."""
    classes = np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.uint8).astype(np.int64)
    bounds = np.append(0, np.cumsum(batch.column("n_tokens").to_numpy()))
    rare = np.flatnonzero(classes >= NOT_HELD)
    classes[rare] -= NOT_HELD
    others = batch.column("others")
    row = np.repeat(np.arange(len(batch)), pc.fill_null(pc.list_value_length(others), 0).to_numpy())
    others = others.flatten().to_numpy()
    classes[rare[np.searchsorted(rare, bounds[row]) + (others >> 8)]] = others & 255
    return classes, bounds


def score_texts(docs: DataFrame, model: ClassModel, rest: DataFrame) -> DataFrame:
    """Every row's doc_id, n_tokens, n_known, base_score (a smoothed unigram model) and score.

    Both scores are log10 probabilities of the whole text with its end. NULL texts are empty.
    """
    follow, sizes = model.follow, model.sizes

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                classes, bounds = whole_sequences(batch)
                found = np.add.reduceat(follow[np.insert(classes[:-1], 0, 0), classes] - sizes[classes], bounds[:-1])
                yield pa.record_batch([*batch.columns[:4], pa.array(found + batch.column("gain").to_numpy())], names=names)

    names = ["doc_id", "n_tokens", "n_known", "gain", "score"]
    scored = class_sequences(docs, model, rest).mapInArrow(score, "doc_id long, n_tokens long, n_known long, gain double, score double")
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("gain") - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"), "score",
    )

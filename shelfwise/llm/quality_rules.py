"""Readable quality rules, learned from labelled documents as an ordered decision list.

Everything that touches the documents is a Spark expression. Labelled documents are counted by
the ranges that their features fall in; from these counts, sequential covering learns one rule
after the other. A rule is a conjunction of thresholds that rejects documents: it grows by the
threshold that separates the labels best on one part of the labels and is cut back on the other.
Documents that a rule covers are taken out before the next rule is learned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# ranges per feature; their combinations bound what is collected
RANGES = 8
MOST_TESTS = 4
FEWEST_COVERED = 5
PRECISION = 0.7

FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that stand twice or more in the text."""

    def covered(windows: Column) -> Column:
        def repeats(w: Column, i: Column) -> Column:
            return F.get(windows, i - 1)["h"].eqNullSafe(w["h"]) | F.get(windows, i + 1)["h"].eqNullSafe(w["h"])

        places = F.sort_array(F.transform(F.filter(windows, repeats), lambda w: w["p"]))
        return bound(places, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda s, x: s + x))

    def windows(w: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("p")))
        return F.when(F.size(w) < 3, F.lit(0)).otherwise(bound(F.sort_array(hashed), covered))

    return bound(words, windows).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    Words are runs of characters other than ASCII white space. NULL texts have none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        F.col("doc_id").cast("long"),
        bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    flat = counted.select("doc_id", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")
    return flat.withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


@dataclass(frozen=True)
class Test:
    """A feature is at least (or below) a threshold."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold


def learn_rules(cells: np.ndarray, bad: np.ndarray, good: np.ndarray, thresholds: dict[str, list[float]]) -> list[list[Test]]:
    """Conjunctions that reject, in order.

    ``cells`` holds the range of each feature for every combination that occurs; ``bad`` and
    ``good`` count its documents, in one column to grow rules and in one to cut them back.
    """
    tests, covers = [], []
    for f, (name, cuts) in enumerate(thresholds.items()):
        for i, cut in enumerate(cuts):
            for at_least in (True, False):
                tests.append(Test(name, at_least, cut))
                covers.append((cells[:, f] > i) == at_least)
    rules: list[list[Test]] = []
    open_cells = np.ones(len(cells), bool)
    while tests and bad[open_cells].sum():
        inside, chosen = open_cells.copy(), []
        while len(chosen) < MOST_TESTS and good[inside, 0].sum():
            p, n = bad[inside, 0].sum(), good[inside, 0].sum()
            best, gain = -1, 1e-9
            for i, cover in enumerate(covers):
                p1, n1 = bad[inside & cover, 0].sum(), good[inside & cover, 0].sum()
                if p1 and (found := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(max(p, 1e-9) / (p + n)))) > gain:
                    best, gain = i, found
            if best < 0:
                break
            chosen.append(best)
            inside &= covers[best]

        def value(some: list[int]) -> float:
            mask = np.logical_and.reduce([open_cells, *(covers[i] for i in some)])
            p, n = bad[mask, 1].sum(), good[mask, 1].sum()
            return (p + 1) / (p + n + 2)

        while len(chosen) > 1 and value(chosen[:-1]) >= value(chosen):
            chosen.pop()
        mask = np.logical_and.reduce([open_cells, *(covers[i] for i in chosen)])
        p, n = bad[mask].sum(), good[mask].sum()
        if not chosen or p < FEWEST_COVERED or p < PRECISION * (p + n):
            break
        rules.append([tests[i] for i in chosen])
        open_cells &= ~mask
    return rules


def fit_rules(statistics: DataFrame, labels: DataFrame) -> list[list[Test]]:
    """Learn from labels (doc_id, quality 1 good or 0 bad) of documents that pass the base rules."""
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.avg("quality").alias("quality")).where("quality != 0.5")
    values = [F.expr(e).alias(n) for n, e in FEATURES.items()]
    known = stored(statistics.where(~F.col("base_failed")).join(marks, "doc_id").select("doc_id", (F.col("quality") > 0.5).alias("is_good"), *values))
    parts = [i / RANGES for i in range(1, RANGES)]
    # ranges follow the spread of the bad documents as well as that of all
    cuts = known.agg(*[F.percentile_approx(F.when(c, F.col(n)), parts, 10_000) for n in FEATURES for c in (~F.col("is_good"), F.lit(True))]).first()
    thresholds = {n: sorted({x for part in cuts[2 * i : 2 * i + 2] for x in part or []}) for i, n in enumerate(FEATURES)}
    ranges = [reduce(add, [(F.col(n) >= cut).cast("int") for cut in t], F.lit(0)).alias(n) for n, t in thresholds.items()]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    is_good = F.col("is_good")
    counts = [F.count(F.when(mark & side, 1)) for mark in (~is_good, is_good) for side in (~part, part)]
    rows = known.select("doc_id", "is_good", *ranges).groupBy(*FEATURES).agg(*counts).collect()
    table = np.array([list(r) for r in rows], np.int64).reshape(len(rows), len(FEATURES) + 4)
    k = len(FEATURES)
    return learn_rules(table[:, :k], table[:, k : k + 2], table[:, k + 2 :], thresholds)


def rejected_by(rules: list[list[Test]]) -> Column:
    """Number of the first rule that holds, from 1; NULL if none does."""
    found = F.when(F.lit(False), F.lit(0))
    for i, rule in enumerate(rules, 1):
        held = rule[0].column()
        for test in rule[1:]:
            held = held & test.column()
        found = found.when(held, F.lit(i))
    return found


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every document, ``kept`` and the number of the ``rule`` that rejected it.

    A document is kept if it passes the base rules (enough words, not mostly repeats) and no
    learned rule rejects it. Without labels only the base rules hold.
    """
    statistics = stored(text_statistics(docs))
    rule = rejected_by(fit_rules(statistics, labels))
    return statistics.withColumn("rule", rule).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())

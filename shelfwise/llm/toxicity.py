"""Toxicity of documents by a factorization machine over hashed terms.

Terms are words and their first four bytes, which catch inflected forms. Besides a weight, each
term has a short vector; the product of two terms' vectors is the weight of both standing in one
document. So an insult can count more beside the mention of a group than the two count alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import bounded_sample, stored
from shelfwise.llm.text import LOWER, Block, blocks, hash_spans, lists, signed, spans

# about how many labelled documents the model is fitted on at most, chosen by the hash of their id
LABELLED_ROWS = 20_000
TERMS = 512
FACTORS = 6
PREFIX_BYTES = 4

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True


def document_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a block and the row of each."""
    data = LOWER[block.data]
    starts, ends = spans(LETTER[block.data], block.offsets)
    row = np.searchsorted(block.offsets, starts, "right") - 1
    long = ends - starts > PREFIX_BYTES
    starts = np.concatenate([starts, starts[long]])
    ends = np.concatenate([ends, starts[len(ends) :] + PREFIX_BYTES])
    return hash_spans(data, starts, ends), np.concatenate([row, row[long]])


def distinct_pairs(rows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, ordered by row."""
    order = np.lexsort((items, rows))
    rows, items = rows[order], items[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (items[1:] != items[:-1])
    return rows[new], items[new]


class FactorizationMachine:
    """Logistic factorization machine over the presence of chosen terms."""

    def __init__(self, terms: np.ndarray, bias: float):
        self.terms = np.sort(terms)
        self.bias = bias
        self.weights = np.zeros(len(terms), np.float32)
        self.vectors = np.random.default_rng(0).normal(0, 0.05, (len(terms), FACTORS)).astype(np.float32)

    def odds(self, x: np.ndarray) -> np.ndarray:
        sums = x @ self.vectors
        return self.bias + x @ self.weights + 0.5 * ((sums**2).sum(1) - x @ (self.vectors**2).sum(1))

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 200, rate: float = 0.05, penalty: float = 1e-4) -> None:
        """Adam on all rows at once; both labels weigh alike in the steps."""
        params = [np.array([self.bias], np.float32), self.weights, self.vectors]
        first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
        for step in range(1, steps + 1):
            self.bias = float(params[0][0])
            error = ((1 / (1 + np.exp(-np.clip(self.odds(x), -30, 30))) - y) / len(y)).astype(np.float32)
            sums = x @ self.vectors
            pull = x.T @ error
            gradients = [np.array([error.sum()], np.float32), pull + penalty * self.weights]
            gradients.append(x.T @ (error[:, None] * sums) - pull[:, None] * self.vectors + penalty * self.vectors)
            for p, g, m, v in zip(params, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.bias = float(params[0][0])

    def score(self, block: Block) -> np.ndarray:
        hashes, rows = document_terms(block)
        at = np.minimum(np.searchsorted(self.terms, hashes), max(len(self.terms) - 1, 0))
        hit = self.terms[at] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
        rows, at = distinct_pairs(rows[hit], at[hit])
        odds = np.full(len(block), self.bias)
        np.add.at(odds, rows, self.weights[at] - 0.5 * (self.vectors[at] ** 2).sum(1))
        sums = np.zeros((len(block), FACTORS))
        np.add.at(sums, rows, self.vectors[at])
        return 1 / (1 + np.exp(-np.clip(odds + 0.5 * (sums**2).sum(1), -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on about LABELLED_ROWS documents of ``labels`` (doc_id, toxic 0 or 1) at most.

    The terms are those whose share differs most surely between the two labels.
    """
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.avg("toxic").alias("toxic")).where("toxic != 0.5")
    sample = bounded_sample(marks, "doc_id", LABELLED_ROWS)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, rows = document_terms(block)
                rows, hashes = distinct_pairs(rows, hashes)
                held = lists(signed(hashes), np.bincount(rows, minlength=len(block)))
                yield pa.record_batch([batch.column(0).slice(block.first, len(block)), held], names=["toxic", "terms"])

    chosen = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")  # LABELLED_ROWS bound it
    rows = stored(chosen.select("toxic", "text").mapInArrow(terms, "toxic double, terms array<long>"))
    toxic, total = rows.agg(F.sum(F.col("toxic").cast("int")), F.count("*")).first()
    if not total:
        return FactorizationMachine(np.empty(0, np.uint64), -3.0)
    if not toxic or toxic == total:
        return FactorizationMachine(np.empty(0, np.uint64), -3.0 if not toxic else 3.0)
    share = (F.col("held") / total).alias("share")
    gap = F.abs(F.col("toxic_held") / toxic - (F.col("held") - F.col("toxic_held")) / (total - toxic))
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held"), F.sum("toxic").alias("toxic_held"))
    top = counts.where("held >= 3").select("term", share, gap.alias("gap")).orderBy(F.desc(F.col("gap") / F.sqrt(F.col("share") * (1.0001 - F.col("share")))), "term")
    terms_ = np.array([r.term for r in top.limit(TERMS).collect()], np.int64).view(np.uint64)
    model = FactorizationMachine(terms_, float(np.log(toxic / (total - toxic))))
    slim = rows.select("toxic", F.array_intersect("terms", F.array(*[F.lit(int(t)) for t in signed(model.terms)])).alias("terms")).toPandas()
    x = np.zeros((len(slim), len(model.terms)), np.float32)
    for i, held in enumerate(slim["terms"]):
        x[i, np.searchsorted(model.terms, np.array(held, np.int64).view(np.uint64))] = 1
    model.fit(x, slim["toxic"].to_numpy(np.float32))
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and ``score``, the chance that the document is toxic, for every row.

    NULL and empty texts get the score of a document without known terms.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(block.first, len(block)), pa.array(model.score(block))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")

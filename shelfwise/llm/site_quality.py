"""Quality of documents from their text and from the site they stand on.

A logistic regression on simple statistics of the text gives each document's evidence. The mean
of what it says about a site's documents is the site's own rate of good ones. Empirical Bayes
shrinks these rates: a section of a site towards the site, a site towards the corpus, the more
the fewer documents it has. The shrunken rate is the prior that a document's evidence updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwise.llm.store import bounded_sample, stored
from shelfwise.llm.text import Block, blocks, hash_runs, split_words, word_hashes

# about how many labelled documents the classifier is fitted on at most, chosen by the hash of their id
LABELLED_ROWS = 50_000
KEEP_FROM = 0.5

BYTE_CLASSES = {
    "symbols": b"#*$%&|<>{}[]\\^~=_@",
    "marks": b"!?",
    "capitals": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)),
    "bars": b"|",
}
FEATURES = [*BYTE_CLASSES, "word_length", "log_words", "repeated_words", "repeated_runs", "repeated_lines"]


def describe(block: Block) -> np.ndarray:
    """The features of every row of a block, one column each."""
    words = split_words(block)
    hashes, counts = word_hashes(block, words), words.counts
    size = np.maximum(np.diff(block.offsets), 1)
    columns = []
    for members in BYTE_CLASSES.values():
        chosen = np.zeros(256, np.int32)
        chosen[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(chosen[block.data])])
        columns.append(np.diff(sums[block.offsets]) / size)
    columns += [np.minimum(size / np.maximum(counts, 1), 50), np.log1p(counts)]

    breaks = np.flatnonzero(block.data == 10)
    line_of = np.searchsorted(breaks, words.starts)
    runs = hash_runs(hashes, 3)
    repeated = np.zeros((3, len(block)))
    for i, (low, high) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
        if high - low < 3:
            continue
        repeated[0, i] = 1 - len(np.unique(hashes[low:high])) / (high - low)
        repeated[1, i] = 1 - len(np.unique(runs[low : high - 2])) / (high - low - 2)
        edges = np.flatnonzero(np.diff(line_of[low:high], prepend=-1))
        lines = np.add.reduceat(hashes[low:high], edges)
        repeated[2, i] = 1 - len(np.unique(lines)) / len(lines)
    return np.column_stack([*columns, *repeated])


def described(docs: DataFrame) -> DataFrame:
    """``docs`` with the features of its text as double columns named ``_f_...``."""
    names = docs.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(b) for b in blocks(batch.column(names.index("text")))]
            values = np.concatenate(found) if found else np.empty((0, len(FEATURES)))
            yield pa.record_batch([*batch.columns, *map(pa.array, values.T.copy())], names=[*names, *(f"_f_{f}" for f in FEATURES)])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, *(StructField(f"_f_{f}", DoubleType()) for f in FEATURES)]))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the constant last."""
    if not len(y):
        return np.zeros(x.shape[1] + 1)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale < 1e-12] = np.inf
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    ridge = np.full(z.shape[1], penalty)
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z.T * (p * (1 - p))) @ z + np.diag(ridge), z.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    weights = w[:-1] / scale
    return np.append(weights, w[-1] - weights @ mean)


def log_odds(rate: Column) -> Column:
    bounded = F.greatest(F.lit(1e-6), F.least(rate, F.lit(1 - 1e-6)))
    return F.log(bounded / (1 - bounded))


def chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def prior_strength(rates: DataFrame, overall: float) -> float:
    """How many documents the prior counts for: few if the groups differ more than chance explains."""
    spread, noise = rates.agg(
        F.avg(F.pow(F.col("good") / F.col("docs") - overall, 2)), F.avg(overall * (1 - overall) / F.col("docs"))
    ).first()
    between = max((spread or 0.0) - (noise or 0.0), 1e-6)
    return float(np.clip(overall * (1 - overall) / between - 1, 5.0, 10_000.0))


RESULTS = ["evidence", "prior", "quality", "kept"]


def score_documents(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """``docs`` with ``evidence`` (log odds from the text alone), ``prior`` (the rate of good
    documents of its section and site), ``quality`` (the chance that it is good) and ``kept``.

    ``labels`` holds doc_id and quality (1 good, 0 bad; other values are ignored). ``site`` and
    ``section`` name columns of ``docs``; NULL is a site or section like any other. Documents
    without text are judged like the others. Repeated rows each count and get the same result. Without
    labels every document is kept, and an empty table gives no rows. Columns of ``docs`` with the name
    of a result are replaced by it.
    """
    scored = judged(docs, labels, site, section)
    return scored.select(*[c for c in docs.columns if c not in RESULTS], *[F.col(f"_{c}").alias(c) for c in RESULTS])


def good_documents(docs: DataFrame, labels: DataFrame, **groups: str) -> DataFrame:
    """The documents that ``score_documents`` keeps, with all columns as they were."""
    return judged(docs, labels, **groups).where("_kept").select(*docs.columns)


def judged(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """``docs`` with the results, their names led by an underscore."""
    features = [f"_f_{f}" for f in FEATURES]
    slim = docs.select(F.col("doc_id").alias("_id"), F.col(site).alias("_site"), F.col(section).alias("_section"), "text")
    seen = stored(described(slim).drop("text"))
    marks = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(F.avg("quality").alias("_good")).where("_good != 0.5")
    sample = bounded_sample(seen.join(marks, "_id").select("_id", *features, "_good"), "_id", LABELLED_ROWS).toPandas()
    good = (sample["_good"] > 0.5).to_numpy(float)
    weights = fit_logistic(sample[features].to_numpy(float), good)
    evidence = F.lit(float(weights[-1]))
    for name, weight in zip(features, weights, strict=False):
        evidence = evidence + F.col(name) * float(weight)

    sections = stored(seen.groupBy("_site", "_section").agg(F.sum(chance(evidence)).alias("good"), F.count("*").alias("docs")))
    sites = sections.groupBy("_site").agg(F.sum("good").alias("good"), F.sum("docs").alias("docs"))
    total, count = sites.agg(F.sum("good"), F.sum("docs")).first()
    overall = float(np.clip((total or 0.5) / (count or 1), 1e-3, 1 - 1e-3))
    by_site, by_section = prior_strength(sites, overall), prior_strength(sections, overall)
    site_rate = ((F.col("site_good") + by_site * overall) / (F.col("site_docs") + by_site)).alias("site_rate")
    sites = sites.select(F.col("_site").alias("of_site"), F.col("good").alias("site_good"), F.col("docs").alias("site_docs")).select("of_site", site_rate)
    rates = stored(
        sections.join(sites, F.col("_site").eqNullSafe(F.col("of_site"))).select(
            "_site", "_section", ((F.col("good") + by_section * F.col("site_rate")) / (F.col("docs") + by_section)).alias("_prior")
        )
    )

    same = F.col(site).eqNullSafe(F.col("_site")) & F.col(section).eqNullSafe(F.col("_section"))
    priors = docs.join(rates, same).drop("_site", "_section")
    base = float(np.log(overall / (1 - overall)))
    scored = described(priors).withColumn("_evidence", evidence)
    scored = scored.withColumn("_quality", chance(F.col("_evidence") - base + log_odds(F.col("_prior"))))
    return scored.withColumn("_kept", (F.col("_quality") >= KEEP_FROM) if len(good) else F.lit(True))

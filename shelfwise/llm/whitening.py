"""Whitening of embeddings: projections on the principal components, each with variance one.

Entries become whole numbers of 1/64, so that sums and the scatter around their mean are exact in
any order. The scatter is factored by Cholesky with pivots, largest variance first. One-sided
Jacobi rotations then make the columns of that triangular factor orthogonal: their squared lengths
are the eigenvalues of the covariance, and the columns brought to length one are its components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored

STEPS = 64
SHIFT = 1_000_000
COMPONENTS = 32
# entries beyond this don't fit into a long after scaling
LARGEST = float(1 << 52)
# products of whole numbers are summed in doubles, which hold whole numbers up to this exactly
EXACT = 1 << 53
WHOLE = "decimal(38,0)"


@dataclass
class Fit:
    """Mean and components of the vectors of one width."""

    n: int
    sums: np.ndarray  # Python numbers, as they may pass 64 bits
    components: np.ndarray  # one column each
    variances: np.ndarray
    trace: float


def whole_entries(table: DataFrame) -> DataFrame:
    """vec_id, width and ``x``, the entries as whole numbers, of all rows that take part."""
    sound = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= LARGEST))
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * STEPS) + SHIFT)
    return stored(table.where(sound).select("vec_id", F.size("embedding").alias("width"), x.alias("x")))


def by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Width, row numbers and matrix of the vectors of each width in a batch with width and x."""
    widths = batch.column("width").to_numpy(zero_copy_only=False)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield int(width), rows, batch.column("x").take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed_products(z: np.ndarray) -> np.ndarray:
    """z.T @ z of whole numbers, exactly, as Python numbers where they need it."""
    largest = max(1, int(np.abs(z).max()))
    rows = EXACT // (largest * largest)
    if not rows:
        z = z.astype(object)
        return z.T @ z
    parts = (z[i : i + rows].astype(float) for i in range(0, len(z), rows))
    return sum(((p.T @ p).astype(np.int64).astype(object) for p in parts), np.zeros((z.shape[1],) * 2, object))


def exact_sums(x: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number of vectors and sum of each entry, by width."""
    entries = x.select("width", F.posexplode("x").alias("i", "v")).groupBy("width", "i").agg(F.count("*").alias("n"), F.sum(F.col("v").cast(WHOLE)).cast(WHOLE).alias("s"))
    found: dict[int, tuple[int, np.ndarray]] = {}
    for r in entries.toArrow().to_pylist():
        found.setdefault(r["width"], (r["n"], np.zeros(r["width"], object)))[1][r["i"]] = int(r["s"])
    return found


def covariances(x: DataFrame, sums: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """The covariance of the vectors of each width, by whole numbers near their mean."""
    centres = {w: np.array([s // n for s in total], np.int64) for w, (n, total) in sums.items()}

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, _, part in by_width(batch):
                total[width] = total.get(width, 0) + summed_products(part - centres[width])
        for width, products in total.items():
            i, j = np.triu_indices(width)
            values = pa.array([Decimal(v) for v in products[i, j]], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(np.full(len(i), width), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], names=["width", "i", "j", "v"])

    parts = x.mapInArrow(scatter, f"width int, i int, j int, v {WHOLE}").groupBy("width", "i", "j").agg(F.sum("v").alias("v"))
    found = {w: np.zeros((w, w)) for w in sums}
    for r in parts.toArrow().to_pylist():
        width, i, j = r["width"], r["i"], r["j"]
        n, total = sums[width]
        off_i, off_j = (int(total[k]) - n * int(centres[width][k]) for k in (i, j))
        found[width][i, j] = found[width][j, i] = float(Fraction(n * int(r["v"]) - off_i * off_j, n * n))
    return found


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """A factor L of full column rank with L @ L.T = v: triangular, but for the order of its rows."""
    rest, columns = v.copy(), []
    left = np.ones(len(v), bool)
    least = len(v) * np.finfo(float).eps * max(np.diag(v).max(), 0)
    for _ in range(len(v)):
        pivot = int(np.where(left, np.diag(rest), -np.inf).argmax())
        if rest[pivot, pivot] <= least:
            break
        column = np.where(left, rest[:, pivot], 0) / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        left[pivot] = False
    return np.column_stack(columns) if columns else np.empty((len(v), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor after one-sided Jacobi rotations, which turn pairs of its columns until all are orthogonal."""
    a = factor.copy()
    seats = np.arange(a.shape[1] + a.shape[1] % 2)  # an even number, the last one may stay empty
    while len(seats) > 1:
        turned = False
        for _ in range(len(seats) - 1):
            p, q = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            both = np.maximum(p, q) < a.shape[1]
            p, q = p[both], q[both]
            alpha, beta, gamma = (a[:, p] ** 2).sum(0), (a[:, q] ** 2).sum(0), (a[:, p] * a[:, q]).sum(0)
            some = np.abs(gamma) > 1e-15 * np.sqrt(alpha * beta)
            turned |= bool(some.any())
            zeta = (beta - alpha)[some] / (2 * gamma[some])
            t = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
            c = 1 / np.hypot(1, t)
            p, q, s = p[some], q[some], c * t
            a[:, p], a[:, q] = c * a[:, p] - s * a[:, q], s * a[:, p] + c * a[:, q]
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])  # every pair meets once a round
        if not turned:
            break
    return a


def components_of(v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors of a covariance as columns, and their eigenvalues, largest first."""
    turned = orthogonal_columns(pivoted_cholesky(v))
    variances = (turned**2).sum(0)
    order = np.argsort(-variances, kind="stable")[:most]
    return turned[:, order] / np.sqrt(variances[order]), variances[order]


def fit(x: DataFrame, most: int = COMPONENTS) -> dict[int, Fit]:
    """The components of the vectors of each width."""
    sums, fits = exact_sums(x), {}
    for width, v in covariances(x, sums).items():
        components, variances = components_of(v, most)
        fits[width] = Fit(*sums[width], components, variances, float(np.trace(v)))
    return fits


def deviations(x: np.ndarray, one: Fit) -> list[Decimal]:
    """The exact sum over all entries of (n * x - sum)**2."""
    centre = np.array([s // one.n for s in one.sums], np.int64)
    rest = np.array([s - one.n * int(c) for s, c in zip(one.sums, centre, strict=True)], np.int64)
    near = x - centre
    if (int(np.abs(near).max()) + 1) ** 2 * one.n**2 * x.shape[1] < 1 << 63:
        return [Decimal(int(v)) for v in ((one.n * near - rest) ** 2).sum(1)]
    return [Decimal(int(v)) for v in ((one.n * near.astype(object) - rest) ** 2).sum(1)]


def projected(x: np.ndarray, one: Fit) -> np.ndarray:
    """The whitened vectors, one row each."""
    whole = np.array([s // one.n for s in one.sums], np.int64)
    part = np.array([float(Fraction(int(s) % one.n, one.n)) for s in one.sums])
    return ((x - whole) - part) @ (one.components / np.sqrt(one.variances))


def identity_errors(x: DataFrame, fits: dict[int, Fit]) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity at most, measured over all of them."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, _, part in by_width(batch):
                w = np.column_stack([projected(part, fits[width]), np.ones(len(part))])
                total[width] = total.get(width, 0) + w.T @ w
        for width, products in total.items():
            i, j = np.indices(products.shape)
            yield pa.record_batch([pa.array(np.full(i.size, width), pa.int32()), pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(products.ravel())], names=["width", "i", "j", "v"])

    found = {w: np.zeros((len(f.variances) + 1,) * 2) for w, f in fits.items()}
    parts = x.mapInArrow(moments, "width int, i int, j int, v double").groupBy("width", "i", "j").agg(F.sum("v").alias("v"))
    for r in parts.toArrow().to_pylist():
        found[r["width"]][r["i"], r["j"]] = r["v"]
    errors = {}
    for width, m in found.items():
        mean = m[:-1, -1] / m[-1, -1]
        errors[width] = float(np.abs(m[:-1, :-1] / m[-1, -1] - np.outer(mean, mean) - np.eye(len(mean))).max(initial=0))
    return errors


def whiten(table: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Every vector's projections on the first components: vec_id, component, n, deviation, whitened,
    explained and identity_error.

    ``table`` holds vec_id and embedding, other columns are ignored; repeated rows count each. Vectors
    that are NULL, empty or hold entries that are NULL, not finite or beyond 2**52 take no part. The
    others are fitted and whitened with those of their width. ``n`` is their number, ``deviation`` the exact sum of
    (n * x - sum of x)**2 over the entries x, ``explained`` the component's share of all variance, and
    ``identity_error`` how far the whitened covariance is from the identity. Components without any
    variance, as of constant entries, can't be brought to variance one: their ``whitened`` and
    ``explained`` are NULL. An empty table gives no rows.
    """
    x = whole_entries(table)
    fits = fit(x, most)
    errors = identity_errors(x, fits)
    id_type = table.schema["vec_id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows, part in by_width(batch):
                one, k = fits[width], min(width, most)
                flat = np.full((len(part), k), np.nan)
                flat[:, : len(one.variances)] = projected(part, one)
                share = np.full(k, np.nan)
                share[: len(one.variances)] = one.variances / one.trace if one.trace else np.nan
                each = pa.array(np.repeat(np.arange(len(part)), k))
                yield pa.record_batch(
                    [
                        batch.column("vec_id").take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, k + 1), len(part)), pa.int32()), pa.array(np.full(len(each), one.n)),
                        pa.array(deviations(part, one), pa.decimal128(38, 0)).take(each), pa.array(flat.ravel(), from_pandas=True), pa.array(np.tile(share, len(part)), from_pandas=True),
                        pa.array(np.full(len(each), errors[width])),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return x.mapInArrow(project, f"vec_id {id_type}, component int, n long, deviation {WHOLE}, whitened double, explained double, identity_error double")

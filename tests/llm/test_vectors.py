"""Neighbour search and whitening on small invented vectors, against plain computations."""

import collections

import numpy as np
import pytest

from shelfwise.llm import neighbours, whitening

SCHEMA = "vec_id long, embedding array<float>, score string"
ODD = [(9000, None), (9020, []), (9040, [0.0] * 8), (9060, [1.0, None] * 4), (9080, [float("nan")] * 8), (9100, [float("inf")] * 8), (None, [0.5] * 8), (9120, [1.0, 2.0]), (9140, [3.0, 1.0])]


def table(spark, vectors):
    # a column of the input may bear the name of a result
    return spark.createDataFrame([(i, v, "extra") for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] * (1 + i % 3) + rng.normal(size=8) * 0.2).astype(np.float32).tolist()) for i in range(900)]
    return rows + [(900 + i, rows[20][1]) for i in range(60)]  # copies of a query


def brute_force(rows, k):
    out = {}
    for q, v in rows:
        if q is None or q % 20:
            continue
        others = [(-float((np.array(v, float) * np.array(w, float)).sum()), i is None, i or 0) for i, w in rows if i != q and len(w) == len(v)]
        out[q] = [(None if none else i, -s) for s, none, i in sorted(others)[:k]]
    return out


@pytest.mark.parametrize("factor", [1.0, neighbours.FACTOR])
def test_neighbours_match_brute_force(spark, vectors, factor, monkeypatch):
    monkeypatch.setattr(neighbours, "FEWEST_ROWS", 400)  # several shards and tree levels
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    sound = [(i, v) for i, v in vectors + ODD if v and any(v) and None not in v and np.isfinite(v).all()]
    got = collections.defaultdict(list)
    for r in neighbours.nearest(table(spark, vectors + ODD), "vec_id % 20 = 0", factor=factor).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    expected = brute_force(sound, 20)
    assert got.keys() == expected.keys()
    if factor == 1:
        assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in expected.items()}
        assert all(s == pytest.approx(t) for q in got for (_, s), (_, t) in zip(got[q], expected[q], strict=True))
    recall = [len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / len(expected[q]) for q in expected]
    assert np.mean(recall) > 0.95


def test_neighbours_of_nothing(spark):
    assert neighbours.nearest(table(spark, ODD[:2]), "vec_id % 20 = 0").count() == 0
    with pytest.raises(ValueError):
        neighbours.nearest(table(spark, ODD), "true", factor=0.5)


def test_trees_skip_what_is_far_away():
    """Queries inside tight groups meet few of the vectors, and still find the exact answer."""
    rng = np.random.default_rng(1)
    rows = np.repeat(rng.normal(size=(64, 16)), 100, 0) + rng.normal(size=(6400, 16)) * 1e-3
    rows /= np.sqrt((rows**2).sum(1))[:, None]
    order, nodes = neighbours.grow_tree(rows)
    met = []

    class Counted(neighbours.Search):
        def meet(self, low, high, who):
            met.append((high - low) * len(who))
            super().meet(low, high, who)

    found = Counted(rows[::50], rows[order], nodes.ravel(), 20, 1.0)
    exact = np.sort(rows[::50] @ rows.T, 1)[:, ::-1][:, :21]
    assert np.allclose(np.sort(found.best, 1)[:, ::-1], exact)
    assert sum(met) < 0.2 * len(rows) * len(rows[::50])


def test_whitening_matches_a_plain_eigendecomposition(spark, vectors):
    same_width = [r for r in ODD if r[1] is None or len(r[1]) != 2]
    rows = [(r.vec_id, r.component, int(r.deviation), r.whitened, r.explained, r.n, r.identity_error) for r in whitening.whiten(table(spark, vectors + same_width), 5).collect()]
    sound = [(i, v) for i, v in vectors + same_width if v and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.array([v for _, v in sound], float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    assert len(rows) == 5 * n and {r[5] for r in rows} == {n} and rows[0][6] < 1e-9
    deviation = ((n * x - total) ** 2).sum(1)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for k in range(5):
        mine = sorted((r[0] or -1, r[2], abs(r[3])) for r in rows if r[1] == k + 1)
        plain = sorted((i or -1, int(d), float(abs(c @ axes[:, -1 - k]) / np.sqrt(values[-1 - k]))) for (i, _), d, c in zip(sound, deviation, centred, strict=True))
        assert [m[:2] for m in mine] == [p[:2] for p in plain]
        assert np.allclose([m[2] for m in mine], [p[2] for p in plain], atol=1e-8)
        assert all(r[4] == pytest.approx(values[-1 - k] / values.sum()) for r in rows if r[1] == k + 1)


def test_whitening_of_odd_tables(spark):
    assert whitening.whiten(table(spark, ODD[:2])).count() == 0
    # constant entries have no variance, vectors of different widths are fitted apart
    rows = whitening.whiten(table(spark, [(i, [float(i), 7.0, float(i)]) for i in range(4)] + [(9, [1.0])])).collect()
    assert len(rows) == 4 * 3 + 1
    assert all((r.whitened is None) == (r.component > 1 or r.vec_id == 9) for r in rows)
    assert sum(r.whitened**2 for r in rows if r.whitened is not None) == pytest.approx(4)


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = whitening.whiten(table(spark, [(i, [float(i << 40), 1.0]) for i in range(4)])).where("component = 1").collect()
    total = sum((i << 40) * 64 for i in range(4))
    assert {r.vec_id: int(r.deviation) for r in rows} == {i: (4 * (i << 40) * 64 - total) ** 2 for i in range(4)}


def test_components_of_a_matrix_of_lower_rank():
    rng = np.random.default_rng(2)
    factor = rng.normal(size=(12, 7))
    axes, values = whitening.components_of(factor @ factor.T, 12)
    assert np.allclose(values, np.linalg.eigvalsh(factor @ factor.T)[::-1][:7])
    assert np.allclose(axes.T @ axes, np.eye(7)) and np.allclose(axes * values @ axes.T, factor @ factor.T)

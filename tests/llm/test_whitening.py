"""Whitened embeddings against numpy."""

import numpy as np

from mealgrid.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, row string, component string"


def vectors():
    """Made-up vectors of unequal variance, one of them copied many times, with broken ones between."""
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 6)) @ np.diag([3, 2, 1.5, 1, 0.5, 0.2]) + 5).astype(np.float32)
    rows = [(i, v.tolist(), None, "x", "y") for i, v in enumerate(good)] + [(900 + i, good[0].tolist(), None, None, None) for i in range(200)]
    rows += [(0, good[0].tolist(), None, None, None), (None, good[1].tolist(), None, None, None)]
    broken = [None, [], [1.0] * 5, [1.0] * 7, [None] * 6, [1.0] * 5 + [None], [float("nan")] + [1.0] * 5, [float("-inf")] * 6]
    return rows, [(2000 + i, v, None, None, None) for i, v in enumerate(broken)]


def test_matches_numpy(spark):
    good, broken = vectors()
    got = whiten(spark.createDataFrame(good + broken, SCHEMA).repartition(7)).collect()
    x = {key: np.floor(256 * np.array(v, np.float64)).astype(np.int64) for key, v, *_ in good}
    fit = np.unique(list(x.values()), axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * len(good) and {r.component for r in got} == {1, 2, 3, 4}
    signs = {}
    for r in got:
        k = r.component - 1
        want = (x[r.vec_id] - total / n) @ axes[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(want * r.whitened))
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - total)
        assert abs(r.whitened - sign * want) < 1e-9 and abs(r.explained - values[k] / values.sum()) < 1e-9
        assert r.identity_error < 1e-9


def test_vectors_without_variance(spark):
    """One vector alone varies nowhere; two vary along one line; extreme entries don't fail."""
    one = whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in one] == [(1, 0, None, None, None)] * 6
    two = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")).collect()
    assert sorted((r.component, r.whitened and round(abs(r.whitened), 9)) for r in two) == [(1, 1.0), (1, 1.0), (2, None), (2, None)]
    far = whiten(spark.createDataFrame([(1, [1e300]), (2, [-1e300]), (3, [0.0])], "vec_id long, embedding array<double>")).collect()
    assert len(far) == 3 and all(abs(r.whitened) < 2 for r in far) and any(r.deviation is None for r in far)


def test_no_rows(spark):
    empty = whiten(spark.createDataFrame(vectors()[1][:2], SCHEMA))
    assert empty.columns == ["vec_id", "n", "deviation", "component", "whitened", "explained", "identity_error"] and not empty.collect()

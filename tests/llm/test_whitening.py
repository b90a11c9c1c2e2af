"""Whitened vectors against a direct eigendecomposition and exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest

from tableworks.llm.whitening import count_above, leading_components, whiten


@pytest.mark.parametrize("values", [[4, 3, 2, 1], [5, 5, 5, 1, 0], [0, 0], [7], [9, 8.999999999, 1], [1e-9, 1e-10, 1e-11]])
def test_components_of_known_matrices(values):
    g = np.random.default_rng(4)
    turn, _ = np.linalg.qr(g.standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = leading_components(matrix, 3)
    top = np.array(values[:3], float)
    assert np.allclose(found, top, rtol=1e-9, atol=1e-14 * max(values)) and np.allclose(axes @ axes.T, np.eye(len(top)), atol=1e-12)
    assert np.allclose(matrix @ axes.T, axes.T * found, atol=1e-12 * max(values))
    for shift in (0.5, 2.5, 6):
        assert count_above(matrix, shift) == sum(v > shift for v in values)


def test_whitened_rows(spark):
    g = np.random.default_rng(5)
    good = (g.standard_normal((300, 6)) * [900, 500, 300, 200, 50, 0] + 100_000).astype(int).tolist()
    odd = [None, [1, 2], [], [1, None, 3, 4, 5, 6], good[0]]
    rows = [(i, v, "x") for i, v in enumerate(good + odd)]
    got = whiten(spark.createDataFrame(rows, "vec_id int, vector array<long>, n string").repartition(3), components=8).collect()
    used = good + [good[0]]
    x, ids = np.array(used), [*range(300), 304]
    n, total = len(x), x.sum(axis=0)
    centre = x - total / n
    values, axes = np.linalg.eigh(centre.T @ centre / n)
    assert len(got) == 5 * n and {r.component for r in got} == set(range(1, 6))
    white = {(r.vec_id, r.component): r.whitened for r in got}
    for k in range(1, 6):
        own = np.array([white[i, k] for i in ids])
        expected = centre @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(own, expected) or np.allclose(own, -expected)
    deviation = {i: int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, total))) for i, v in zip(ids, used)}
    assert all(r.deviation == deviation[r.vec_id] and r.n == n and r.identity_error < 1e-9 for r in got)
    assert np.isclose({r.component: r.explained for r in got}[1], values[-1] / values.sum())


def test_tables_without_variance(spark):
    schema = "vec_id long, vector array<long>"
    for rows in ([], [(1, None)], [(1, [1, 2]), (2, [1, 2])], [(1, [])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
    large = whiten(spark.createDataFrame([(1, [0]), (2, [4_000_000_000])], schema)).collect()
    assert [r.deviation for r in large] == [None, None]

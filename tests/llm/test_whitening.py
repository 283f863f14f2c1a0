import math

import numpy as np
import pytest

from tablework.llm import bidiagonal, whitening

COLUMNS = "vec_id long, embedding array<float>, x string, n int"


def close_values(rng, size):
    left, right = (np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(2))
    return left @ np.diag(np.repeat([5.0, 3.0, 1e-3], size // 3)) @ right


def test_small_singular_values_are_relatively_exact():
    # the product of the singular values is that of the diagonal, though they span 40 orders of magnitude
    diagonal, above = 10.0 ** -np.arange(0, 40, 2.0), 0.5 * 10.0 ** -np.arange(0, 38, 2.0)
    values = bidiagonal.singular_values(diagonal, above)
    assert math.isclose(np.log(values).sum(), np.log(diagonal).sum(), rel_tol=1e-13)


def sample_rows(count=300, width=6):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((count, width)) * np.linspace(2, 0.3, width)).astype("float32").tolist()
    vectors += [vectors[0]] * 40  # copies don't count
    odd = [None, [], [None] * width, [1.0] * (width - 1) + [math.nan], [math.inf] * width, [1e30] * width, [0.5] * (width + 1)]
    return [(n, v, "kept", 1) for n, v in enumerate(vectors + odd)], len(vectors)


def test_whitening_agrees_with_a_dense_decomposition(spark):
    rows, good = sample_rows()
    found = whitening.whiten(spark.createDataFrame(rows, COLUMNS).repartition(7), components=4).select("row.*", "component", *[
        "deviation", "whitened", "explained", "identity_error", "n"]).toDF(
        "vec_id", "embedding", "x", "own_n", "component", "deviation", "whitened", "explained", "identity_error", "n").collect()
    x = np.floor(64 * np.array([r[1] for r in rows[:good]])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T - sums[:, None] / n, bias=True))
    order = np.argsort(-values)[:4]
    assert len(found) == good * 4 and {r.n for r in found} == {n} and {r.x for r in found} == {"kept"}
    assert max(r.identity_error for r in found) < 1e-9
    expected = (x - sums / n) @ vectors[:, order] / np.sqrt(values[order])
    got = np.zeros_like(expected)
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert math.isclose(r.explained, values[order][r.component - 1] / values.sum(), rel_tol=1e-9)
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * signs - expected).max() < 1e-7


def test_components_without_variance(spark):
    rows = [(n, [float(n % 5), 1.0, 2.0], "", 0) for n in range(50)]
    found = whitening.whiten(spark.createDataFrame(rows, COLUMNS), components=16).collect()
    assert {r.component for r in found} == {1, 2, 3}
    assert all((r.whitened is None) == (r.component > 1) and (r.explained > 0.999) == (r.component == 1) for r in found)


@pytest.mark.parametrize("rows", [[], [(1, None, "", 0)], [(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)]])
def test_nothing_to_fit_on(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [r.whitened for r in found] == [None] * (2 * sum(r[1] is not None for r in rows))


def test_deviations_beyond_a_long_are_null(spark):
    rows = [(n, [n * 1e9, 0.0], "", 0) for n in range(20)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, n int")).collect()
    assert all(r.deviation is None for r in found) and all(r.identity_error < 1e-9 for r in found)

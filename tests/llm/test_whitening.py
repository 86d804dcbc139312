"""Whitening against numpy's eigenvectors, on rows where a plain covariance fails, and on odd rows."""

import numpy as np
import pytest

from skylag.llm.whitening import fit_whitening, identity_error, whiten


def table(spark, rows, kind="double"):
    return spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], f"id long, embedding array<{kind}>, whitened string")


def test_components_match_eigenvectors(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(400, 12)) @ np.diag(10.0 ** np.arange(4, -2, -0.5)) * 10) + 100_000
    df = table(spark, x.astype(int).tolist(), "bigint")
    model = fit_whitening(df, components=5)
    variances, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 400 and model.sums.tolist() == x.sum(0).tolist() and np.isclose(model.total, variances.sum())
    assert np.allclose(model.variances, variances[::-1][:5], rtol=1e-9)
    assert np.allclose(np.abs((model.components @ vectors[:, ::-1][:, :5]).diagonal()), 1)
    got = np.array([r.whitened for r in whiten(df, model).orderBy("id").collect()])
    assert np.allclose(got, (x - x.mean(0)) @ model.components.T / np.sqrt(model.variances)) and identity_error(df, model) < 1e-10


def test_directions_far_apart_in_scale_stay_exact(spark):
    # The smallest direction has 1e-16 of the largest one's variance: squaring the rows would lose it.
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 3)) * [1e8, 1.0, 1.0]
    model = fit_whitening(table(spark, x.tolist()))
    exact = np.linalg.svd(x - x.mean(0), compute_uv=False) ** 2 / 300
    assert np.allclose(model.variances, exact, rtol=1e-6) and identity_error(table(spark, x.tolist()), model) < 1e-6


def test_odd_rows_are_left_out(spark):
    good = [[1.0, 2.0], [2.0, 1.0], [4.0, 4.0], [1.0, 2.0]]
    df = table(spark, [*good, None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]])
    model = fit_whitening(df)
    found = whiten(df, model)
    assert model.n == 4 and found.count() == 4 and found.columns == ["id", "embedding", "whitened"]


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_components(spark, rows):
    df = table(spark, rows)
    model = fit_whitening(df)
    assert len(model.components) == 0 and identity_error(df, model) == 0 and all(r.whitened == [] for r in whiten(df, model).collect())


def test_one_direction_gives_one_component(spark):
    model = fit_whitening(table(spark, [[float(i), 2.0 * i, 0.0] for i in range(10)]))
    assert len(model.components) == 1 and np.isclose(model.variances[0], model.total)

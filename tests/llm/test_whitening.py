"""Whitening against numpy on the same vectors."""

from __future__ import annotations

import random

import numpy as np

from tuneflow.llm import jobs
from tuneflow.llm.whitening import bit_planes, common_bits, whiten


def test_common_bits_give_cross_products():
    x = np.random.default_rng(1).integers(0, 900, (150, 3))
    counts = common_bits(bit_planes(x, [10, 10, 10]))
    powers = np.kron(np.eye(3, dtype=int), 2 ** np.arange(10))
    assert (powers @ counts @ powers.T == x.T @ x).all()


def test_job_matches_numpy(spark, tmp_path):
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 1) * (1 + d % 5) + d for d in range(20)] for _ in range(300)]
    vectors += [vectors[0]] * 40 + [None, vectors[1][:-1] + [None], vectors[1][:-1] + [float("nan")],
                                    vectors[2][:-1] + [float("inf")]]
    rows = list(enumerate(vectors))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4).write.parquet(
        str(tmp_path / "embeddings.parquet"))
    got = jobs.whiten_embeddings(spark, str(tmp_path)).toPandas()

    kept = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) + 1_000_000
            for i, v in rows[:340]}
    fit = np.unique(np.array(list(kept.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(got) == 340 * 16 and set(got.n) == {n}
    assert got.identity_error.max() < 1e-9
    want = {i: (x - total / n) @ axes / np.sqrt(values) for i, x in kept.items()}
    signs = np.sign([got[(got.vec_id == 3) & (got.component == k + 1)].whitened.iloc[0] / want[3][k]
                     for k in range(16)])
    for row in got.itertuples():
        k = row.component - 1
        assert abs(row.whitened - signs[k] * want[row.vec_id][k]) < 1e-6
        assert row.deviation == ((n * kept[row.vec_id] - total) ** 2).sum()
        assert abs(row.explained * np.trace(np.cov(fit.T, bias=True)) / values[k] - 1) < 1e-9


def test_odd_tables(spark):
    schema = "x int, v array<double>, whitened string"
    same = spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], None)], schema)
    rows, fitted = whiten(same, "v")
    assert fitted is None and [r.whitened for r in rows.collect()] == [[], []]
    assert whiten(spark.createDataFrame([], schema), "v")[0].count() == 0
    # Two directions at most, one vector of another length, and a wide range of entries.
    mixed = spark.createDataFrame(
        [(i, [float(i), 1e5 * (i % 3), 7.0], "") for i in range(50)] + [(99, [1.0], "")], schema)
    rows, fitted = whiten(mixed, "v")
    assert rows.count() == 50 and fitted.directions.shape == (3, 2) and fitted.identity_error < 1e-6
    assert {len(r.whitened) for r in rows.collect()} == {2}

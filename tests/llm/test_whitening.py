import math
import random

import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm.topk_search import whole_weights
from fleetscope.llm.whitening import equally_long, fit_whitening, leading_eigenpairs, run_whitened_embeddings, whiten


def vectors(spark, rows):
    made = spark.createDataFrame(rows, "id long, embedding array<float>, component string")
    return equally_long(made.select("id", whole_weights(F.col("embedding"), 64).alias("weights")).filter("weights is not null"))


def result(spark, rows, k):
    given = vectors(spark, rows)
    return fit_whitening(given, k), whiten(given, fit_whitening(given, k)).collect()


def test_equals_a_dense_eigendecomposition(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1 + d / 8) for d in range(24)], "x") for i in range(400)]
    rows += [(1000 + i, rows[0][1], "x") for i in range(200)] + [(3, rows[3][1], "x"), (None, rows[4][1], "x")]
    rows += [(2000, None, "x"), (2001, [None] * 24, "x"), (2002, [math.nan] * 24, "x"), (2003, [math.inf] * 24, "x"), (2004, [1.0], "x"), (2005, [], "x")]
    usable = {i: np.floor(64 * np.float32(v + [0.0] * (24 - len(v))).astype(float)).astype(int) for i, v, _ in rows
              if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.unique(np.array(list(usable.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    model, found = result(spark, rows, 5)
    assert model.count == n == 402 and model.identity_error < 1e-10
    assert np.allclose(model.variances, values[:5], rtol=1e-12)
    assert len(found) == 5 * (400 + 200 + 2 + 2)
    signs = np.sign((model.directions * directions[:, :5]).sum(axis=0))
    for r in found:
        if r.id is not None:
            x, c = usable[r.id], r.component - 1
            assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
            assert math.isclose(r.whitened, signs[c] * ((x - sums / n) @ directions[:, c]) / math.sqrt(values[c]), abs_tol=1e-9)
            assert math.isclose(r.explained, values[c] / values.sum(), rel_tol=1e-9)


def test_few_vectors_have_few_components(spark):
    model, found = result(spark, [(i, [float(i), 1.0, 2.0 * i], "x") for i in range(4)], 3)
    assert len(model.variances) == 1 and len(found) == 4 and abs(sum(r.whitened for r in found)) < 1e-9
    assert result(spark, [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], 2)[1] == []
    assert result(spark, [], 2)[1] == []


def test_eigenpairs_of_steep_flat_and_deficient_spectra():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    for spectrum in (np.logspace(0, -12, 90), np.linspace(100, 60, 90), np.r_[5.0, 5.0, 3.0, np.zeros(87)], np.r_[1e6, np.linspace(2, 1, 89)]):
        matrix = (basis * spectrum) @ basis.T
        values, found = leading_eigenpairs(lambda q: matrix @ q, 90, 8)
        assert np.allclose(values, spectrum[:8], rtol=1e-9, atol=1e-12 * spectrum[0])
        assert np.abs(matrix @ found - found * values).max() < 1e-9 * spectrum[0]


def test_stored_vectors_become_uncorrelated(spark, sf001):
    rows = run_whitened_embeddings(spark, sf001)
    assert rows.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    stored = spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    own = rows.groupBy("component").agg(F.count("*").alias("rows"), F.var_pop("whitened").alias("v"), F.avg("whitened").alias("m")).collect()
    assert len(own) == 16 and all(r.rows == stored and abs(r.v - 1) < 1e-9 and abs(r.m) < 1e-9 for r in own)

"""Whitened vectors against numpy's covariance matrix and whole-number arithmetic in Python."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def _vectors(count: int, size: int) -> list[tuple]:
    draw = np.random.default_rng(3)
    return [(i, v.tolist(), "x") for i, v in enumerate((draw.normal(size=(count, size)) @ draw.normal(size=(size, size)) / 4)
                                                       .astype(np.float32))]


def test_components_match_numpy(spark):
    rows = _vectors(300, 12)
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 11 + [None], "x"), (903, [math.nan] * 12, "x"), (904, [1.0, 2.0], "x"),
           (None, rows[0][1], "x"), rows[1]]
    data = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    model = whitening.fit(data)
    found = whitening.whiten(data, model).collect()

    kept = rows + [(None, rows[0][1]), rows[1]]
    values = np.floor(1024 * np.array([r[1] for r in kept], float)).astype(int) + 100_000
    n, sums = len(kept), values.sum(axis=0)
    centred = values - sums / n
    falling, axes = (v[..., ::-1] for v in np.linalg.eigh(centred.T @ centred / n))
    expected = centred @ axes[:, :8] / np.sqrt(falling[:8])
    assert len(found) == 8 * n and model.identity_error < 1e-9
    by_place = {(r.vec_id, r.component): r for r in found}
    for place, (vec_id, *_) in enumerate(kept):
        for k in range(8):
            row = by_place[vec_id, k + 1]
            assert row.n == n and int(row.deviation) == sum((n * int(v) - int(s)) ** 2 for v, s in zip(values[place], sums, strict=True))
            assert abs(abs(row.whitened) - abs(expected[place, k])) < 1e-6
            assert abs(row.explained - falling[k] / falling.sum()) < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    equal = spark.createDataFrame([(1, [0.5, 1.0], "x"), (2, [0.5, 1.0], "x")], SCHEMA)
    rows = whitening.whiten(equal, whitening.fit(equal)).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.explained) for r in rows] == [(2, 0, None, None)] * 4
    empty = equal.where(F.lit(False))
    assert whitening.fit(empty) is None
    assert whitening.whiten(empty, None).collect() == []

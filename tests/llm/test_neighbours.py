"""Recall against brute force, and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from evstar.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label string"


def test_recall_and_scores(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(3000, 24)).astype(np.float32) * draw.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    x[7] = x[8]
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)]
    rows += [(5000, None, None), (5020, [0.0] * 24, None), (5040, [float("nan")] * 24, None), (5060, [1.0, None], None)]
    found = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=10).toPandas()
    asked = np.arange(0, 3000, 20)
    exact = x[asked].astype(float) @ x.T.astype(float)
    exact[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-exact, axis=1, kind="stable")[:, :10]
    got = found.groupby("query_id")["vec_id"].apply(set)
    assert sorted(got.index) == asked.tolist() and (found.groupby("query_id").size() == 10).all()
    assert np.mean([len(got[q] & set(b)) / 10 for q, b in zip(asked, best)]) >= 0.9
    assert np.allclose(found["score"], exact[found["query_id"] // 20, found["vec_id"]])


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], None), (1, [0.5, 0.5], None), (2, [0.5, 0.1], None)], SCHEMA)
    found = neighbours.nearest(few, F.col("vec_id") == 0).collect()
    assert [tuple(r)[1:3] for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert neighbours.nearest(few.limit(0), F.lit(True)).count() == 0

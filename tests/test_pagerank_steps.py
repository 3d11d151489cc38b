"""PageRank of a symmetric graph settles in few steps."""

import numpy as np
import pytest

from venuelake.operators.graph import weighted_pagerank


@pytest.mark.parametrize("symmetric, steps", [(True, 45), (False, 160)])
def test_pagerank_reaches_the_fixed_point(spark, symmetric, steps):
    n = 12  # a ring with one chord: scores spread slowly
    w = np.zeros((n, n))
    for i in range(n):
        w[i, (i + 1) % n] = w[(i + 1) % n, i] = 1 + i % 3
    w[0, 5] = w[5, 0] = 9
    if not symmetric:
        w[3, 8] = 4
    rows = [(i, j, float(w[i, j])) for i in range(n) for j in range(n) if w[i, j]]
    edges = spark.createDataFrame(rows, "src long, dst long, w double")
    got = {r.node: r.score for r in weighted_pagerank(edges, max_iter=steps, block=15, symmetric=symmetric).collect()}
    exact = np.linalg.solve(np.eye(n) - 0.85 * (w / w.sum(1, keepdims=True)).T, np.full(n, 0.15 / n))
    assert [got[i] for i in range(n)] == pytest.approx(exact, rel=1e-8)

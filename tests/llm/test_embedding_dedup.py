"""Near-duplicate vectors against the cosines of all pairs."""

import math

import numpy as np

from revbuzz.llm import embedding_dedup
from revbuzz.llm.embedding_dedup import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def test_links_equal_all_pairs(rows, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(3)
    vectors = []
    for group in range(8):
        base = rng.standard_normal(16)
        for copy in range(rng.integers(1, 70)):
            noise = rng.choice([0, 0.005, 0.05]) * rng.standard_normal(16)
            vectors.append((len(vectors) * 2, (base + noise).astype(np.float32).tolist(), group % 3, "extra"))
    got = {r.vec_id: r for r in near_vectors(rows(SCHEMA, *vectors)).collect()}
    x = np.array([v[1] for v in vectors], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([v[2] for v in vectors])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    assert len(got) == len(vectors)
    assert sum(r.n_links for r in got.values()) >= 0.99 * near.sum()
    assert all(got[2 * i].n_links <= n for i, n in enumerate(near.sum(axis=1)))
    reach = near | np.eye(len(x), dtype=bool)
    for _ in range(8):
        reach = reach @ reach
    assert [got[2 * i].component_id for i in range(len(x))] == (2 * reach.argmax(axis=1)).tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors(spark, rows):
    a = [1.0, 2.0]
    odd = [(1, a, 1), (2, a, 1), (3, [2.0, 4.0], 1), (4, a, 2), (5, a, None), (6, a, None), (7, None, 1), (8, [0.0, 0.0], 1),
           (9, [1.0, None], 1), (10, [math.nan, 1.0], 1), (11, [math.inf, 1.0], 1), (12, [], 1), (13, [1.0, 2.0, 0.0], 1), (14, a, 2), (14, a, 2)]
    got = sorted(tuple(r) for r in near_vectors(rows(SCHEMA, *((*v, None) for v in odd))).collect())
    linked = {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (2, 4), 14: (2, 4)}
    assert got == sorted((v[0], *linked.get(v[0], (0, v[0])), v[0] == linked.get(v[0], (0, v[0]))[1]) for v in odd)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0

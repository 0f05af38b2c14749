import math

import numpy as np

from martflow.llm.embedding_links import embedding_links

SCHEMA = "vec_id long, embedding array<double>, label int, id string, key int"


def links(spark, rows):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links(table).collect()}


def brute_force(rows):
    vectors = np.array([r[1] for r in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (vectors @ vectors.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    return near


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(300, 32))
    rows = [(i, (centres[i % 300] + rng.normal(size=32) * rng.uniform(0.1, 0.4)).tolist(), i % 300 % 3) for i in range(1500)]
    near, found = brute_force(rows), links(spark, rows)
    total = sum(n for n, _, _ in found.values())
    assert all(found[i][0] <= near[i].sum() for i in range(len(rows)))
    assert total >= 0.97 * near.sum() > 1000


def test_vectors_that_link_with_nothing(spark):
    rows = [(1, [1.0, 2.0], 1), (2, [2.0, 4.0], 1), (3, [1.0, 2.0], 1), (4, [1.0, 2.0], 2), (5, [1.0, 2.0], None), (6, None, 1),
            (7, [0.0, 0.0], 1), (8, [1.0, None], 1), (9, [math.nan, 1.0], 1), (10, [math.inf, 1.0], 1), (11, [], 1), (12, [1.0, 2.0, 0.0], 1)]
    found = links(spark, rows)
    assert [found[i] for i in (1, 2, 3)] == [(2, 1, True), (2, 1, False), (2, 1, False)]
    assert all(found[i] == (0, i, True) for i in range(4, 13))
    assert links(spark, []) == {}


def test_a_vector_that_a_third_of_rows_have(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [1.0] * 16 if i % 3 == 0 else rng.normal(size=16).tolist(), 0) for i in range(3000)]
    found = links(spark, rows)
    assert found[0] == (999, 0, True) and found[2997] == (999, 0, False)

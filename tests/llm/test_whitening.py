import numpy as np
import pytest

from graph_overlap.llm.whitening import grid, leading_components, whiten

SCHEMA = "vec_id long, embedding array<double>, label int, n long"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("size", [1, 2, 3, 12, 60])
def test_components_equal_those_of_a_dense_solver(size):
    r = np.random.default_rng(size)
    for spread in (1.0, 1e-6, 1e6):
        a = r.standard_normal((size, 3 * size)) * spread
        matrix = a @ a.T
        values, vectors = leading_components(matrix, 8)
        count = min(8, size)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-11)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * values[0])


def test_equal_eigenvalues_have_orthogonal_vectors():
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((9, 9)))[0]
    for matrix in (np.eye(9), turn @ np.diag([5.0, 5, 5, 5 - 1e-9, 2, 2, 1, 0, 0]) @ turn.T):
        values, vectors = leading_components((matrix + matrix.T) / 2, 8)
        assert len(values) == min(8, np.linalg.matrix_rank(matrix))
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_rows_equal_a_plain_whitening(spark):
    r = np.random.default_rng(3)
    usable = (r.standard_normal((300, 10)) @ r.standard_normal((10, 10)) + 5).tolist()
    # Made up for the test: vectors that cannot be used.
    unusable = [None, [], [1.0] * 9, [None] * 10, [1.0] * 9 + [None], [float("nan")] * 10, [1.0] * 9 + [float("inf")]]
    rows = sorted(whiten(table(spark, usable + unusable + usable[:20]), 8).collect())
    x = grid(np.array(usable + usable[:20]))
    n, sums = len(x), x.sum(axis=0)
    assert [row.vec_id for row in rows] == [*range(300), *range(307, 327)]
    assert [row.deviation for row in rows] == [sum(int(n * a - s) ** 2 for a, s in zip(v.tolist(), sums.tolist())) for v in x]
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = (x - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    white = np.array([row.whitened for row in rows])
    assert np.allclose(white * np.sign(white[0]), plain * np.sign(plain[0]), atol=1e-9)
    assert np.allclose(rows[0].explained, values[::-1][:8] / values.sum())
    assert {row.n for row in rows} == {n} and all(row.identity_error < 1e-9 for row in rows)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_tell_apart_gives_no_rows(spark, vectors):
    assert whiten(table(spark, vectors)).isEmpty()

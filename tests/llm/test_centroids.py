import hashlib

import numpy as np
import pytest

from fabscope.llm import centroids


def plain_clusters(vectors, ids, clusters, rounds):
    """The same clustering, with every vector compared in every round."""
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{'' if ids[i] is None else ids[i]}".encode()).hexdigest(), vectors[i].tolist()))
    means = vectors[order[:clusters]]
    for _ in range(rounds):
        nearest = ((vectors[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([vectors[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else means[k] for k in range(len(means))])
    squares = ((vectors[:, None] - means) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1), means


def rows_of(spark, values, ids):
    rows = [(i, v, 0, "clash") for i, v in zip(ids, values)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int, v string")


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_clusters_are_those_of_a_full_comparison(spark, spread):
    r = np.random.default_rng(1)
    groups = r.normal(size=(5, 4)) * 5
    values = np.vstack([groups[r.integers(0, 5, 400)] + r.normal(size=(400, 4)) * spread, np.zeros((9, 4)), np.ones((9, 4)) / 7])
    ids = [None, 2**60 + 1, *range(2, len(values))]
    odd = [([1.0, None, 2.0, 3.0]), [float("nan")] * 4, [float("inf")] * 4, [1.0] * 3, [], None]
    table = rows_of(spark, [*values.tolist(), *odd], [*ids, *range(1000, 1006)])
    got, means = centroids.cluster_vectors(table, clusters=5, components=4)
    cluster, distance, expected = plain_clusters(np.floor(values * 1024).astype(np.int64), ids, 5, 10)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(zip(ids, cluster.tolist(), distance.tolist()), key=str)
    assert (means == expected).all()


def test_vectors_far_from_any_border_are_not_read_again(spark):
    values = np.repeat([[0.0, 0.0], [100.0, 0.0]], 200, axis=0) + np.random.default_rng(2).normal(size=(400, 2))
    state = centroids.Clustering(centroids.whole_vectors(rows_of(spark, values.tolist(), range(400)), 2), np.array([[0, 500], [102400, -500]]))
    state.move_centroids()
    assert state.newest.count() == 0 and state.assigned().count() == 400


def test_no_vector_comes_closer_than_the_bound():
    r = np.random.default_rng(5)
    smaller = 0
    for _ in range(300):
        before = r.integers(-100, 100, (2, 3))
        after = before + r.integers(-20, 20, (2, 3))
        points = r.normal(size=(500, 3)) * 40 + before[0]
        apart = np.sqrt(((points[:, None] - before) ** 2).sum(axis=2))
        points, apart = points[apart[:, 0] <= apart[:, 1]], apart[apart[:, 0] <= apart[:, 1]]
        if len(points):
            bound = centroids.closest_approach(before, after, np.array([apart[:, 0].max(), 0]))[0, 1]
            closer = apart[:, 1] - np.sqrt(((points - after[1]) ** 2).sum(axis=1))
            assert closer.max() <= bound + 1e-9
            smaller += bound < 0.99 * np.sqrt(((after[1] - before[1]) ** 2).sum())
    assert smaller > 100


def test_few_or_no_vectors(spark):
    table = rows_of(spark, [[0.5, 0.5]] * 3, [1, 1, 2])
    rows, means = centroids.cluster_vectors(table, components=2)
    assert sorted(map(tuple, rows.collect())) == [(1, 0, 0), (1, 0, 0), (2, 0, 0)] and len(means) == 3
    rows, means = centroids.cluster_vectors(table.limit(0), components=2)
    assert rows.count() == 0 and len(means) == 0
    with pytest.raises(Exception, match="no exact distance"):
        centroids.cluster_vectors(rows_of(spark, [[1e9, 0.0]], [1]), components=2)


def test_embedding_clusters(spark, tmp_path):
    r = np.random.default_rng(7)
    values = r.normal(size=(60, 64)).astype(np.float32).astype(float)
    rows_of(spark, values.tolist(), range(60)).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {row["vec_id"]: row for row in centroids.embedding_clusters(spark, str(tmp_path)).collect()}
    cluster, distance, means = plain_clusters(np.floor(values * 1024).astype(np.int64), list(range(60)), 8, 10)
    for i in range(60):
        digest = hashlib.sha256(",".join(map(str, means[cluster[i]].tolist())).encode()).hexdigest()
        expected = (i, cluster[i], distance[i], distance[cluster == cluster[i]].sum(), distance.sum(), digest)
        assert tuple(got[i]) == expected

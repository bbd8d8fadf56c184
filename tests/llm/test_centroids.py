"""Clustering against a plain calculation that measures every distance. All vectors are made up."""

import random

from pitwatch.llm.centroids import cluster_vectors


def plain(vectors, ids, k, rounds, seed):
    from hashlib import sha256
    order = sorted(range(len(ids)), key=lambda i: (sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), vectors[i]))
    centroids = [list(vectors[i]) for i in order[:k]]
    square = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))

    def assign():
        return [min((square(v, c), j) for j, c in enumerate(centroids)) for v in vectors]
    for _ in range(rounds):
        nearest = [j for _, j in assign()]
        for j in range(len(centroids)):
            own = [v for v, n in zip(vectors, nearest) if n == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centroids


def test_clusters_equal_a_plain_calculation(spark):
    rng = random.Random(5)
    for size, k, rounds in ((400, 6, 9), (60, 8, 4), (3, 8, 3)):
        # Few different values, so that distances tie and vectors repeat.
        rows = [(i, [rng.randint(-6, 6) / 4 for _ in range(3)]) for i in range(size)]
        rows += rows[:5]
        got, centroids = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k, rounds, 3, 11)
        want, final = plain([tuple(int(1024 * x // 1) for x in v) for _, v in rows], [i for i, _ in rows], k, rounds, 11)
        assert centroids.tolist() == final
        assert sorted((r.vec_id, r.distance, r.cluster) for r in got.collect()) == sorted((i, *w) for (i, _), w in zip(rows, want))


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (None, [0.0, 0.0]), (8, [3e38, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got, _ = cluster_vectors(frame, 2, 3, 2)
    assert {r.vec_id for r in got.collect()} == {1, None, 8}
    empty, centroids = cluster_vectors(frame.limit(0), 2, 3, 2)
    assert empty.columns == got.columns and empty.count() == 0 and len(centroids) == 0

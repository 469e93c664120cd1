import hashlib
import math

import pytest

from martforge.llm.clustering import cluster_vectors, embedding_clusters


def expected(rows, clusters, rounds, dimensions):
    """Every distance from all components, in every round."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def assigned():
        found = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in found]

    for _ in range(rounds):
        nearest = [c for c, _ in assigned()]
        for c in set(nearest):
            own = [v for (_, v), at in zip(kept, nearest) if at == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((str(i), *x) for (i, _), x in zip(kept, assigned())), centroids


def table(spark, rows):
    return spark.createDataFrame([(i, v, 5, 6) for i, v in rows],
                                 "id long, v array<double>, cluster int, x int")


def test_small_tables_equal_full_distances(spark):
    rows = [(i, [math.sin(i * 7.3 + j) * (1 + i % 3) for j in range(3)]) for i in range(60)]
    rows += [(7, rows[7][1]), (61, [0.5, 0.5, 0.5]), (62, [0.5, 0.5, 0.5]), (None, [1.0, 1.0, 1.0]),
             (63, None), (64, []), (65, [1.0, 2.0]), (66, [1.0, None, 2.0]), (67, [math.nan, 1.0, 1.0]),
             (68, [math.inf, 1.0, 1.0])]
    for clusters, rounds in ((4, 0), (4, 1), (5, 10), (100, 3)):
        got, centroids = cluster_vectors(table(spark, rows).repartition(3), "id", "v", clusters, rounds, 3)
        assert (sorted((str(r["id"]), r["cluster"], r["distance"]) for r in got.collect()),
                centroids) == expected(rows, clusters, rounds, 3)


def test_tables_without_whole_vectors(spark):
    for rows in ([], [(1, None), (2, [1.0])]):
        got, centroids = cluster_vectors(table(spark, rows), "id", "v", dimensions=3)
        assert got.count() == 0 and centroids == []


def test_components_too_large_for_exact_distances_raise(spark):
    with pytest.raises(Exception, match="would not fit"):
        cluster_vectors(table(spark, [(1, [1e6, 0.0, 0.0])]), "id", "v", dimensions=3)


def test_whole_table(spark, sf001):
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    want, centroids = expected(rows, 8, 10, 64)
    got = embedding_clusters(spark, sf001).collect()
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in got) == want
    for r in got:
        own = [d for _, c, d in want if c == r["cluster"]]
        text = ",".join(map(str, centroids[r["cluster"]]))
        assert (r["cluster_inertia"], r["inertia"], r["centroid_sha256"]) == (
            sum(own), sum(d for *_, d in want), hashlib.sha256(text.encode()).hexdigest())

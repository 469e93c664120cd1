"""Clusters of vectors around moving centroids, in exact whole numbers.

Every vector keeps its dot product with each centroid.  When a centroid moves,
only the components that changed are multiplied and added to the products kept;
with the squared lengths they give all distances, and the nearest centroid is
chosen anew.  All numbers are integers, so the result does not depend on how
the vectors are dealt out or added up.

A round writes the vectors with their products to the shared folder, in one of
two places in turn.  The driver sees only the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import read_table
from martforge.session import scratch_path

CLUSTERS, ROUNDS, DIMENSIONS, SCALE = 8, 10, 64, 1024
#: Within it, squared distances of 64 components fit 64 bits.
LARGEST = 1 << 27
STATE = "id {key}, x array<int>, square long, products array<long>, cluster int, distance long"


def whole_vectors(vectors: DataFrame, key: str, vector: str, dimensions: int = DIMENSIONS,
                  scale: int = SCALE) -> DataFrame:
    """``(id, x)``: components times ``scale``, rounded down, of the vectors
    that have all ``dimensions`` and no null, NaN or infinite component."""
    given = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(given, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    fits = F.forall(given, lambda v: F.abs(v) * scale < LARGEST)
    whole = F.transform(given, lambda v: F.floor(v * scale).cast("int"))
    return vectors.where((F.size(given) == dimensions) & finite).select(
        F.col(f"`{key}`").alias("id"),
        F.when(fits, whole).otherwise(F.raise_error(F.lit(
            f"a component times {scale} reaches {LARGEST}: distances would not fit"))).alias("x"))


def _moved(state: DataFrame, schema: str, change: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """The state after the centroids changed by ``change`` to ``centroids``."""
    squares = (centroids ** 2).sum(axis=1)
    parts = [np.flatnonzero(c) for c in change]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            x = b.column("x").flatten().to_numpy().reshape(b.num_rows, -1).astype(np.int64)
            products = b.column("products").flatten().to_numpy().reshape(b.num_rows, -1).copy()
            for c, part in enumerate(parts):
                products[:, c] += x[:, part] @ change[c, part]
            distances = b.column("square").to_numpy()[:, None] - 2 * products + squares
            nearest = distances.argmin(axis=1)
            stops = pa.array(np.arange(b.num_rows + 1) * len(parts), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), b.column("x"), b.column("square"),
                 pa.ListArray.from_arrays(stops, pa.array(products.ravel())),
                 pa.array(nearest, pa.int32()), pa.array(distances.min(axis=1))],
                ["id", "x", "square", "products", "cluster", "distance"])

    return state.mapInArrow(batches, schema)


def cluster_vectors(vectors: DataFrame, key: str, vector: str, clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE,
                    seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """``(key, cluster, distance)`` of every whole vector, and the centroids.

    The first centroids are the vectors whose ``seed:key`` has the smallest
    SHA-256 in hexadecimal; null keys come last, equal keys by their vectors.
    A round assigns every vector to the nearest centroid, the first of equally
    near ones, and moves each centroid to its vectors' mean, rounded down; one
    without vectors stays.  Rounds end early if no centroid moves, since
    nothing would change any more.  ``distance`` is squared.

    Vectors that are null, have another number of components, or a component
    that is null or not finite are left out; one too large for exact distances
    raises.  Repeated rows all stay.  With fewer vectors than ``clusters`` there
    are as many centroids as vectors.  Other columns are not read.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, key, vector, dimensions, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(F.asc_nulls_last(rank), "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(len(first), dimensions)
    schema = STATE.format(key=whole.schema["id"].dataType.simpleString())
    folders = [scratch_path(spark, "clusters") for _ in range(2)]
    state = whole.select(
        "id", "x", F.aggregate("x", F.lit(0).cast("long"), lambda s, v: s + v.cast("long") * v)
        .alias("square"), F.array_repeat(F.lit(0).cast("long"), len(first)).alias("products"))
    change = centroids
    for done in range(rounds + 1):
        if len(first):
            state = _moved(state, schema, change, centroids)
        else:
            state = spark.createDataFrame([], schema)
        state.write.mode("overwrite").parquet(folders[done % 2])
        state = spark.read.schema(schema).parquet(folders[done % 2])
        if done == rounds:
            break
        sums = state.groupBy("cluster").agg(
            F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(i))) for i in range(dimensions)]).collect()
        moved = centroids.copy()
        for cluster, n, *total in sums:
            moved[cluster] = [s // n for s in total]
        change, centroids = moved - centroids, moved
        if not change.any():
            break
    return (state.select(F.col("id").alias(key), "cluster", "distance"), centroids.tolist())


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every embedding, with its squared distance, the sums of these
    over the cluster and over all, and a checksum of the centroid."""
    found, centroids = cluster_vectors(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(c, inertia[c], sum(inertia.values()),
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c in inertia]
    totals = spark.createDataFrame(
        rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

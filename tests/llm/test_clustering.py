import hashlib
import math
import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit

from tenderlake.llm import clustering
from tenderlake.llm.clustering import cluster_vectors
from tests.llm.documents import assert_rows

CONFLICTING_COLUMNS = [
    "vector",
    "cluster",
    "distance",
    "nearest",
    "draw",
    "squared_length",
    "a.b",
]


def embeddings(spark, rows, num_partitions=3):
    data = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float64())),
    }
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(pa.table(data))
        .repartition(num_partitions)
        .select("*", *extra_cols)
    )


def reference_k_means(rows, num_clusters, dimensions, iterations, scale):
    points = [
        (vec_id, tuple(math.floor(scale * x) for x in vector))
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    keys = ["" if vec_id is None else vec_id for vec_id, _ in points]
    hashes = [hashlib.sha256(f"0:{key}".encode()).hexdigest() for key in keys]
    centroids = [
        vector
        for _, vector in sorted(zip(hashes, (v for _, v in points)))[:num_clusters]
    ]

    def find_nearest_centroid(vector):
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for _, vector in points:
            clusters[find_nearest_centroid(vector)[0]].append(vector)
        centroids = [
            tuple(sum(column) // len(cluster) for column in zip(*cluster))
            or previous_centroid
            for cluster, previous_centroid in zip(clusters, centroids)
        ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in points
    ]


@pytest.mark.parametrize("scale", [1, 256, 50_000, 10**8])
def test_matches_reference_k_means_at_any_scale(spark, scale):
    rng = Random(scale)
    rows = [(n, [rng.gauss(n % 3 - 1, 0.7) for _ in range(5)]) for n in range(300)]
    rows += [(1000 + n, rows[0][1]) for n in range(150)]
    rows += [rows[1], rows[1], (None, [0.5] * 5), (None, [-0.0] * 5), (-1, [-1e-9] * 5)]
    invalid_vectors = [None, [], [1.0] * 4, [1.0] * 6]
    invalid_vectors += [[1.0] * 4 + [x] for x in (None, math.nan, math.inf, -math.inf)]
    rows += enumerate(invalid_vectors, 2000)
    centroids, expected = reference_k_means(rows, 11, 5, 4, scale)

    result = cluster_vectors(embeddings(spark, rows), 11, 5, iterations=4, scale=scale)

    assert result.centroids == centroids
    assert_rows(result.assignments, expected)
    assert result.inertias() == [
        sum(distance for _, cluster, distance in expected if cluster == n)
        for n in range(11)
    ]


def test_ties_use_lowest_index_and_empty_clusters_keep_centroids(spark):
    result = cluster_vectors(
        embeddings(spark, [(n, [1.0, 2.0]) for n in range(3)]), 5, 2, scale=1
    )
    assert result.centroids == [(1, 2)] * 3
    assert_rows(result.assignments, [(n, 0, 0) for n in range(3)])


def test_negative_mean_is_rounded_down(spark):
    result = cluster_vectors(
        embeddings(spark, [(1, [-1.0]), (2, [-2.0])]), 1, 1, scale=1
    )
    assert result.centroids == [(-2,)] and result.inertias() == [1]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    result = cluster_vectors(embeddings(spark, rows), 3, 2)
    assert result.centroids == result.inertias() == result.assignments.collect() == []


@pytest.mark.parametrize("component", [1e7, 1e300])
def test_raises_when_distances_overflow_64_bits(spark, component):
    with pytest.raises(ValueError, match="64 bits"):
        cluster_vectors(embeddings(spark, [(1, [component]), (2, [0.0])]), 2, 1)


def test_distances_are_computed_in_the_jvm_without_a_join(spark, capsys):
    points_df = spark.range(5).select(array("id", "id").alias("vector"))
    points_df.select(clustering._find_nearest_centroid([(0, 0), (3, 3)], 32)).explain()
    plan = capsys.readouterr().out
    assert all(name in plan for name in ("array_min", "aggregate", "zip_with"))
    assert not re.search("Python|Arrow|Join|Exchange", plan)

"""K-means clustering of embeddings using integer arithmetic and no Python UDFs.

Components are scaled and floored to integers. Sums and distances are then exact, so the result is
independent of row order and partitioning. The centroids are a literal in the query plan, and each
iteration is a single scan that shuffles one row of partial sums per cluster and task.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    call_function,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    floor,
    forall,
    from_json,
    least,
    lit,
    sha2,
    struct,
    transform,
    try_add,
    try_multiply,
    zip_with,
)

from tenderlake.arguments import validate_count
from tenderlake.sources.workspace import materialize, staged

# Squared distances fit in 64 bits as long as both squared norms are below this limit.
MAX_SQUARED_LENGTH = 2**60

_PACKED_CENTROIDS_SCHEMA = """array<struct<
    components: array<bigint>,
    start: bigint,
    members: array<struct<cluster: int, place: bigint, base: bigint>>>>"""

Centroid = tuple[int, ...]


@dataclass(frozen=True)
class ClusteringResult:
    """The final `centroids`, indexed by cluster id, and each vector's cluster assignment.

    `assignments` has one materialized row per valid input row: `vec_id`, `cluster` and the squared
    `distance` to its centroid.
    """

    centroids: list[Centroid]
    assignments: DataFrame

    def inertias(self) -> list[int]:
        """Return each cluster's sum of squared distances, or 0 for an empty cluster."""
        exact_sum = F.sum(col("distance").cast("decimal(38,0)"))
        sums = dict(self.assignments.groupBy("cluster").agg(exact_sum).collect())
        return [int(sums.get(cluster, 0)) for cluster in range(len(self.centroids))]


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    dimensions: int,
    iterations: int = 10,
    scale: int = 256,
    seed: int = 0,
) -> ClusteringResult:
    """Run k-means on `embedding`, quantizing each component x to floor(`scale` * x).

    The initial centroids are the vectors with the smallest SHA-256 of '`seed`:`vec_id`'. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and
    updates each centroid to the floor of its vectors' mean. An empty cluster keeps its centroid.

    Embeddings that are null, do not have length `dimensions`, or contain a null or non-finite
    component are dropped. With fewer valid vectors than `clusters` there is one centroid per
    vector, and none for empty input. Duplicate rows each count, and may seed separate centroids.
    A null id hashes as an empty string. Other columns are not read. Raises ValueError if vector
    norms are too large for 64-bit distances.
    """
    for name, value in (
        ("clusters", clusters),
        ("dimensions", dimensions),
        ("scale", scale),
    ):
        validate_count(name, value, at_least=1)
    validate_count("iterations", iterations)
    with staged(_quantize_vectors(vectors, dimensions, scale)) as points:
        max_sq_norm = points.agg(F.max("squared_length")).first()[0] or 1
        if max_sq_norm >= MAX_SQUARED_LENGTH:
            raise ValueError(
                f"at scale {scale} squared distances would pass 64 bits; lower it"
            )
        centroids = _init_centroids(points, clusters, seed)
        for _ in range(iterations):
            centroids, previous = (
                _update_centroids(points, centroids, max_sq_norm, dimensions),
                centroids,
            )
            if centroids == previous:
                break
        assigned = points.withColumn(
            "nearest", _find_nearest_centroid(centroids, max_sq_norm)
        )
        distance = col("squared_length") + col("nearest.excess")
        assignments = assigned.select(
            "vec_id", "nearest.cluster", distance.alias("distance")
        )
        return ClusteringResult(centroids, materialize(assignments))


def _quantize_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Return valid rows as `vec_id`, integer `vector` and `squared_length`, capped at the limit."""
    embedding = col("embedding").cast("array<double>")
    is_valid = (F.size(embedding) == dimensions) & forall(
        embedding, lambda x: F.abs(x) < math.inf
    )
    vector = transform(embedding, lambda x: floor(x * scale))
    sq_norm = aggregate(
        "vector", lit(0).cast("bigint"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    return (
        vectors.filter(is_valid)
        .select("vec_id", vector.alias("vector"))
        .withColumn("squared_length", least(sq_norm, lit(MAX_SQUARED_LENGTH)))
    )


def _init_centroids(points: DataFrame, clusters: int, seed: int) -> list[Centroid]:
    seeded_id = concat_ws("", lit(f"{seed}:"), col("vec_id").cast("string"))
    ordered = points.select(sha2(seeded_id, 256).alias("draw"), "vector").orderBy(
        "draw", "vector"
    )
    return [tuple(row.vector) for row in ordered.take(clusters)]


def _update_centroids(
    points: DataFrame, centroids: list[Centroid], max_sq_norm: int, dimensions: int
) -> list[Centroid]:
    """Run one k-means iteration. Partial aggregation keeps large clusters from causing skew."""
    sums = (expr(f"sum(vector[{dim}])") for dim in range(dimensions))
    assigned = points.select(
        "vector",
        _find_nearest_centroid(centroids, max_sq_norm)["cluster"].alias("cluster"),
    )
    new_centroids = list(centroids)
    for cluster, size, *totals in (
        assigned.groupBy("cluster").agg(count("*"), *sums).collect()
    ):
        new_centroids[cluster] = tuple(total // size for total in totals)
    return new_centroids


def _find_nearest_centroid(centroids: list[Centroid], max_sq_norm: int) -> Column:
    """Return the nearest `cluster` and `excess`, its squared distance minus the vector's |x|^2.

    Uses |x - c|^2 = |x|^2 + |c|^2 - 2 dot(x, c). One dot product covers every centroid in a pack.
    """
    packs_json, radix = _pack_centroids(centroids, max_sq_norm)

    def score_pack(pack: Column) -> Column:
        def unpack(digits: Column) -> Column:
            def score_centroid(member: Column) -> Column:
                digit = call_function("div", digits, member["place"]) % radix
                excess = member["base"] - 2 * digit
                return struct(
                    excess.alias("excess"), member["cluster"].alias("cluster")
                )

            return transform(pack["members"], score_centroid)

        products = zip_with("vector", pack["components"], lambda x, c: x * c)
        return aggregate(products, pack["start"], lambda acc, x: acc + x, unpack)

    return array_min(
        flatten(
            transform(from_json(lit(packs_json), _PACKED_CENTROIDS_SCHEMA), score_pack)
        )
    )


def _pack_centroids(centroids: list[Centroid], max_sq_norm: int) -> tuple[str, int]:
    """Pack several centroids into each array, and return the packs as JSON with their radix.

    A dot product needs far fewer than 64 bits, so components of several centroids are packed as
    digits of one integer and share one multiplication. By Cauchy-Schwarz, no dot product exceeds
    `dot_bound` in magnitude, so a digit offset by `dot_bound` never carries or borrows.
    """
    dot_bound = (
        math.isqrt(max_sq_norm * max(map(_squared_length, centroids), default=0)) + 1
    )
    radix = 2 * dot_bound + 1
    place_values = [radix**digit for digit in range(64) if radix ** (digit + 1) < 2**63]
    packs = []
    for cluster_ids in batched(range(len(centroids)), len(place_values)):
        members = [centroids[cluster] for cluster in cluster_ids]
        bases = [_squared_length(member) + 2 * dot_bound for member in members]
        packs.append(
            {
                "components": [
                    sum(map(mul, column, place_values)) for column in zip(*members)
                ],
                "start": dot_bound * sum(place_values),
                "members": [
                    {"cluster": cluster, "place": place_value, "base": base}
                    for cluster, place_value, base in zip(
                        cluster_ids, place_values, bases
                    )
                ],
            }
        )
    return json.dumps(packs), radix


def _squared_length(vector: Sequence[int]) -> int:
    return sum(component * component for component in vector)

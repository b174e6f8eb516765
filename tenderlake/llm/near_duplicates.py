"""Cluster near-duplicate documents using a Hamming join on b-bit MinHash signatures.

Documents with the same shingle set form one node. Signatures within the join radius are candidate
pairs, and a pair becomes an edge only if its full shingle sets meet the similarity threshold.

Only the connected components are needed, so nodes already known to be connected are not compared.
Each node is first compared with its most central candidate. This resolves a large cluster of near
duplicates in linear time, and the join then covers all candidates between the remaining groups.
Candidate pairs are never shuffled: only bounded cells of nodes and their spanning edges are.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tenderlake.llm import arrays, corpus, minhash
from tenderlake.llm.arrays import Batches
from tenderlake.llm.hamming import TILE_ROWS, MultiIndex, repartition_by_tile
from tenderlake.operators.components import connected_components
from tenderlake.operators.joins import with_group_aggregates
from tenderlake.sources.workspace import StageFn, materialize, staging

CELL_SHINGLES = 50_000

# Comparisons are quadratic in a cell's node count, so each set counts as at least this size.
_MIN_SHINGLES = 500


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    max_miss_rate: float = 1e-6,
    tile_rows: int = TILE_ROWS,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `similarity`.

    Returns one row per input row: `doc_id`, `text_hash`, `n_shingles`, `component_id` (the lowest
    id in the connected component) and `kept` (whether the document has that id). The false negative
    rate is at most `max_miss_rate` for pairs at the threshold, and far lower for more similar ones.

    Texts with no words match nothing. Duplicate rows get the same result. A component's id is null
    only if it has no non-null id. `tile_rows` and `cell_shingles` set the block sizes for comparing
    signatures and full sets, and do not affect the result.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0 and at most 1"
        )
    index = minhash.choose_index(similarity, max_miss_rate)
    confirm = partial(_confirm, index, shingle_words, Fraction(str(similarity)))
    schema = f"doc {corpus.DOC_KEY_SCHEMA}, n_shingles long, content binary, signature array<long>"
    with staging() as stage:
        texts = corpus.select_keyed_texts(docs)
        signatures = stage(
            texts.mapInArrow(partial(_compute_signatures, index, shingle_words), schema)
        )
        unique_sets = stage(_deduplicate_shingle_sets(signatures))
        buckets = index.buckets(unique_sets, stage)
        centrality = buckets.groupBy("node").agg(F.sum("size").alias("reach"))
        nodes = stage(unique_sets.join(centrality, "node"))
        verify_edges = partial(_verify_candidate_edges, docs, nodes, confirm, stage)
        edges = _build_edges(
            index, buckets, nodes, verify_edges, stage, tile_rows, cell_shingles
        )
        members = connected_components(edges)
        members = stage(members.join(unique_sets.select("node", "doc.doc_id"), "node"))
        labeled = with_group_aggregates(
            members, "component", "node", lowest=F.min("doc_id")
        )
        labels = unique_sets.join(
            labeled.select("node", "lowest"), "node", "left"
        ).select("content", coalesce("lowest", "doc.doc_id").alias("lowest"))
        component_id = coalesce("lowest", "doc.doc_id")
        return materialize(
            signatures.join(stage(labels), "content", "left").select(
                "doc.*",
                "n_shingles",
                component_id.alias("component_id"),
                col("doc.doc_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep only the row with the lowest id in each cluster of near duplicates."""
    return corpus.deduplicate_docs(
        docs, find_near_duplicates(docs, shingle_words, similarity)
    )


def _compute_signatures(
    index: MultiIndex, shingle_words: int, batches: Batches
) -> Batches:
    """Compute each shingle set's MinHash signature and 128-bit fingerprint (`content`)."""
    for batch in arrays.split_batches(batches):
        hashes, offsets = minhash.build_shingle_sets(batch["text"], shingle_words)
        sums = [
            arrays.segmented_sum(h.view(np.int64), offsets)
            for h in (hashes, arrays.mix64(hashes))
        ]
        fingerprints = arrays.strings(
            np.stack(sums, axis=1), 16 * np.arange(len(batch) + 1)
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_shingles": np.diff(offsets),
                "content": fingerprints.view(pa.binary()),
                "signature": index.pack(
                    minhash.compute_minhashes(hashes, offsets, index.symbols)
                ),
            }
        )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with its lowest document key.

    Node ids are stable only once materialized.
    """
    sort_key = struct(col("doc.doc_id").isNull(), "doc", "n_shingles", "signature")
    unique_sets = (
        signatures.filter(col("n_shingles") > 0)
        .groupBy("content")
        .agg(F.min(sort_key).alias("set"))
    )
    node_id = monotonically_increasing_id().alias("node")
    return unique_sets.select(
        node_id, "content", "set.doc", "set.n_shingles", "set.signature"
    )


def _verify_candidate_edges(
    docs: DataFrame,
    nodes: DataFrame,
    confirm: Callable[[Batches], Batches],
    stage: StageFn,
    tiles: DataFrame,
) -> DataFrame:
    """Return the verified edges within `tiles`.

    Most nodes are not in any tile, so texts are fetched only for those that are.
    """
    tiles = stage(tiles.join(nodes.select("node", "doc", "signature"), "node"))
    texts = corpus.fetch_texts(docs, stage(tiles.select("doc").distinct()))
    tiles_with_text = tiles.hint("shuffle_hash").join(texts, "doc").drop("doc")
    return repartition_by_tile(tiles_with_text).mapInArrow(
        confirm, "node long, other long"
    )


def _build_edges(
    index: MultiIndex,
    buckets: DataFrame,
    nodes: DataFrame,
    verify_edges: Callable[[DataFrame], DataFrame],
    stage: StageFn,
    tile_rows: int,
    cell_shingles: int,
) -> DataFrame:
    """Build enough edges (`node`, `other`) to span each component of matching candidates."""
    cells = stage(_assign_cells(index, buckets, nodes, stage, cell_shingles))
    followers = cells.filter(col("node") != col("leader"))
    follower_side = followers.select(
        col("cell").alias("tile"), lit(-1).alias("side"), "node"
    )
    leader_tiles = follower_side.union(
        followers.select("cell", lit(1), "leader").distinct()
    )
    leader_edges = stage(verify_edges(leader_tiles.withColumn("group", col("node"))))

    group = coalesce("other", "node").alias("group")
    grouped = stage(
        cells.join(leader_edges, "node", "left").select(
            "node", "signature", "cell", group
        )
    )
    cell_pair_nodes = (
        index.tiles(buckets, grouped, stage, tile_rows)
        .mapInArrow(
            partial(_find_candidate_cell_pairs, index),
            "low long, high long, nodes array<long>",
        )
        .groupBy("low", "high")
        .agg(explode(array_distinct(flatten(collect_set("nodes")))).alias("node"))
        .join(grouped.drop("signature"), "node")
    )
    cell = col("cell")
    side = (cell == col("high")).cast("int") - (cell == col("low")).cast("int")
    tiles = cell_pair_nodes.select(
        xxhash64("low", "high").alias("tile"), side.alias("side"), "node", "group"
    )
    return leader_edges.union(verify_edges(tiles))


def _assign_cells(
    index: MultiIndex,
    buckets: DataFrame,
    nodes: DataFrame,
    stage: StageFn,
    cell_shingles: int,
) -> DataFrame:
    """Assign each node a `leader` and a `cell`, a bounded-size block of that leader's nodes.

    A bucket's centre is its node with the highest centrality (`reach`), which has the fewest edits
    in a cluster of near duplicates. A node's leader is its highest-ranked centre within the radius,
    or the node itself if there is none.
    """
    sort_key = struct("reach", col("node").alias("leader"))
    centres = buckets.join(nodes.select("node", "reach"), "node").groupBy("bucket")
    centres = stage(centres.agg(F.max(sort_key).alias("centre")))
    candidates = buckets.join(centres, "bucket").select("node", "centre.*").distinct()
    leader_signatures = nodes.select(
        col("node").alias("leader"), col("signature").alias("theirs")
    )
    node_signatures = nodes.select("node", "signature", "n_shingles")
    within_radius = index.distance(col("signature"), col("theirs")) <= index.radius
    best_leader = F.max(when(within_radius, struct("reach", "leader")))["leader"]
    assignments = stage(
        candidates.join(leader_signatures, "leader")
        .join(node_signatures, "node")
        .groupBy(*node_signatures.columns)
        .agg(coalesce(best_leader, "node").alias("leader"))
    )
    salt = pmod(xxhash64("node"), ceil(col("shingles") / cell_shingles))
    total_shingles = F.sum(greatest("n_shingles", lit(_MIN_SHINGLES)))
    with_totals = with_group_aggregates(
        assignments, "leader", "node", shingles=total_shingles
    )
    return with_totals.select(
        "node", "signature", "leader", xxhash64("leader", salt).alias("cell")
    )


def _find_candidate_cell_pairs(index: MultiIndex, batches: Batches) -> Batches:
    """Yield each pair of cells that contains candidate pairs, with the nodes in those pairs."""
    for batch in arrays.rebatch_by_key(batches, "tile"):
        cells = batch["cell"].to_numpy()
        nodes = batch["node"].to_numpy()
        tables = []
        for pairs in map(np.stack, index.close_rows(batch)):
            low, high = np.tile(np.sort(cells[pairs], axis=0), 2)
            endpoints = pa.table(
                {"low": low, "high": high, "node": nodes[pairs].ravel()}
            )
            tables.append(
                endpoints.group_by(endpoints.column_names, use_threads=False).aggregate(
                    []
                )
            )
        grouped = pa.concat_tables(tables).group_by(["low", "high"], use_threads=False)
        cell_pairs = grouped.aggregate([("node", "distinct")]).rename_columns(
            ["low", "high", "nodes"]
        )
        yield from cell_pairs.to_batches()


def _confirm(
    index: MultiIndex, shingle_words: int, threshold: Fraction, batches: Batches
) -> Batches:
    """Verify each tile's candidates by exact Jaccard similarity, skipping connected pairs."""
    for batch in arrays.rebatch_by_key(arrays.split_batches(batches), "tile"):
        hashes, offsets = minhash.build_shingle_sets(batch["text"], shingle_words)
        nodes, sets = batch["node"].to_pylist(), np.split(hashes, offsets[1:-1])
        parents = {node: node for node in nodes}
        edges = []
        for left_rows, right_rows in index.close_rows(batch):
            for left, right in zip(left_rows.tolist(), right_rows.tolist()):
                roots = _find_root(parents, nodes[left]), _find_root(
                    parents, nodes[right]
                )
                if roots[0] != roots[1] and _meets_jaccard_threshold(
                    sets[left], sets[right], threshold
                ):
                    parents[roots[0]] = roots[1]
                    edges.append((nodes[left], nodes[right]))
        endpoints = np.array(edges, dtype=np.int64).reshape(-1, 2)
        yield pa.record_batch({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _find_root(parents: dict[int, int], node: int) -> int:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    union_size = len(left) + len(right) - int(intersection_size)
    return (
        int(intersection_size) * threshold.denominator
        >= union_size * threshold.numerator
    )

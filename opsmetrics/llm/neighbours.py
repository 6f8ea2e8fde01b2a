"""Approximate nearest neighbour search by inner product, merging the results of one HNSW graph per shard."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from opsmetrics.llm.hnsw import MAX_BATCH_SIZE, HnswGraph
from opsmetrics.llm.tasks import Columns, map_groups
from opsmetrics.session import snapshot

NODE_SCHEMA = "shard int, dimensions int, node int, vector array<double>, vec_ids array<long>, links array<int>"
# Lower bound on shard size when adding shards to use all cores.
MIN_SHARD_VECTORS = 1_000


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index with one row per node, holding its ``vector``, ``vec_ids`` and flattened ``links``."""

    nodes: DataFrame
    shards: int
    degree: int


def build_index(
    embeddings: DataFrame,
    shard_vectors: int = 25_000,
    degree: int = 32,
    beam_width: int = 64,
) -> VectorIndex:
    """Index every valid (``vec_id``, ``embedding``) row and save the graphs to the shared directory.

    Rows are hash-partitioned by id into shards of at most about ``shard_vectors``, so a very common vector does not
    cause skew; within a shard, duplicate vectors share one node. ``degree`` is the number of links created for a new
    node, selected from ``beam_width`` candidates.

    A row is dropped if its id is null, or if its vector is null, empty or zero, or has a null or non-finite
    component. Duplicate rows are indexed once. Each dimensionality gets separate graphs. Empty input produces an
    empty index, and other columns are ignored.
    """
    row_count = embeddings.count()
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(row_count / shard_vectors),
        min(parallelism, row_count // MIN_SHARD_VECTORS),
        1,
    )
    sharded = _filter_valid_embeddings(embeddings).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), num_shards).cast("int")
    )
    build_shard = partial(_build_shard, degree=degree, beam_width=beam_width)
    nodes = map_groups(
        sharded.repartitionById(num_shards, "shard"),
        ["shard", "dimensions"],
        build_shard,
        NODE_SCHEMA,
    )
    return VectorIndex(snapshot(nodes), num_shards, degree)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    beam_width: int = 160,
    block_queries: int = 50_000,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same columns and validation rules as the indexed table. A query only matches vectors of the
    same dimensionality, and never its own id. The score is the double-precision inner product, with ties broken by the
    smaller id. Each task searches one shard for a block of about ``block_queries``. A wider beam improves recall.
    """
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(index.shards - 1)))
    shard_queries = _filter_valid_embeddings(queries).withColumns(
        {"block": F.pmod(F.xxhash64("vec_id"), num_blocks), "shard": shard_ids}
    )
    nodes = index.nodes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    tasks = (
        nodes.unionByName(shard_queries, allowMissingColumns=True)
        .withColumn(
            "task", (F.col("block") * index.shards + F.col("shard")).cast("int")
        )
        .repartitionById(num_blocks * index.shards, "task")
    )
    search_shard = partial(
        _search_shard, degree=index.degree, k=k, beam_width=max(beam_width, k + 1)
    )
    candidates = map_groups(
        tasks,
        ["task", "dimensions"],
        search_shard,
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark sorts NaN above infinity.
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return df.filter(is_valid).withColumn("dimensions", F.size("vector"))


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def _deduplicate_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct vectors, followed by the sorted distinct (vector index, id) pairs as two arrays."""
    vectors, vector_idx = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    return vectors, *np.unique(
        np.stack([vector_idx, rows["vec_id"].to_numpy()]), axis=1
    )


def _build_shard(rows: pa.Table, degree: int, beam_width: int) -> Iterator[Columns]:
    vectors, vector_idx, ids = _deduplicate_vectors(rows)
    num_nodes, dimensions = vectors.shape
    order = np.random.default_rng(0).permutation(num_nodes)
    graph = HnswGraph.build(vectors[order], degree, beam_width)
    yield (
        np.full(num_nodes, rows["shard"][0].as_py()),
        np.full(num_nodes, dimensions),
        np.arange(num_nodes),
        to_list_array(graph.vectors.ravel(), np.arange(num_nodes + 1) * dimensions),
        to_list_array(
            np.ascontiguousarray(ids), lengths_to_offsets(np.bincount(vector_idx))
        ).take(order),
        to_list_array(graph.links, graph.offsets),
    )


def _search_shard(
    rows: pa.Table, degree: int, k: int, beam_width: int
) -> Iterator[Columns]:
    is_query = pc.is_null(rows["node"])
    nodes = rows.filter(pc.invert(is_query)).sort_by("node")
    query_rows = rows.filter(is_query)
    if not len(nodes) or not len(query_rows):
        return
    links, ids = (
        pc.list_flatten(nodes[name]).to_numpy() for name in ("links", "vec_ids")
    )
    slot_counts, id_counts = (
        pc.list_value_length(nodes[name]).to_numpy() for name in ("links", "vec_ids")
    )
    graph = HnswGraph(_to_matrix(nodes), links, lengths_to_offsets(slot_counts), degree)
    id_offsets = lengths_to_offsets(id_counts)
    unique_vectors, vector_idx, all_query_ids = _deduplicate_vectors(query_rows)
    for start in range(0, len(vector_idx), MAX_BATCH_SIZE):
        batch = slice(start, start + MAX_BATCH_SIZE)
        queries, query_ids = unique_vectors[vector_idx[batch]], all_query_ids[batch]
        beams = graph.search(queries, beam_width)
        query_idx, node_idx = np.nonzero(beams >= 0)[0], beams[beams >= 0]
        # Sum from left to right so that identical vectors get the same score in every shard.
        scores = sum(
            queries[query_idx, dim] * graph.vectors[node_idx, dim]
            for dim in range(queries.shape[1])
        )
        ids_per_hit = np.minimum(id_counts[node_idx], k + 1)
        hit_idx = lengths_to_parent_indices(ids_per_hit)
        vec_ids = ids[concat_ranges(id_offsets[node_idx], ids_per_hit)]
        order = np.lexsort([vec_ids, -scores[hit_idx], query_idx[hit_idx]])
        order = order[(vec_ids != query_ids[query_idx[hit_idx]])[order]]
        sorted_query_idx = query_idx[hit_idx[order]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(sorted_query_idx, sorted_query_idx)
            < k
        ]
        yield query_ids[query_idx[hit_idx[top_k]]], vec_ids[top_k], scores[
            hit_idx[top_k]
        ]

"""Approximate maximum inner product search (MIPS) over a sharded graph index.

Vectors are hash-partitioned by id into shards of bounded size, so a heavily duplicated vector is spread across all
of them. Each shard has its own graph. Queries are sent to every shard in blocks, and the per-shard top-k results
are merged.

Edges are built after inverting the vectors in the unit sphere, which moves the high-norm vectors that dominate
inner products close to the centre
(Zhou et al., "Möbius transformation for fast inner product search on graph", NeurIPS 2019).
The graph only generates candidates; scores are computed on the original vectors.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.batches import (
    flat,
    to_list_array,
    lengths_to_offsets,
    find_run_boundaries,
)
from dealflow.llm.proximity_graph import Graph, build_edges
from dealflow.llm.tables import read_corpus_table
from dealflow.sources.scratch import materialize

DEFAULT_NEIGHBOUR_COUNT = 20
SEARCH_WIDTH = 128
QUERIES_PER_BLOCK = 4096
VECTORS_PER_SHARD = 8192

_NODE_SCHEMA = "dimensions int, shard int, vec_ids array<bigint>, vector array<double>, edges array<int>, entry boolean, node int"


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph with one row per distinct vector in each shard, holding its ids and its edges within the shard."""

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    shard_vectors: int = VECTORS_PER_SHARD,
    degree: int = 32,
    width: int = 64,
    relaxation: float = 1.2,
) -> GraphIndex:
    """Index every valid ``(vec_id, embedding)`` row; other columns are ignored.

    A row is skipped if its id is null or its vector is null, empty, zero, or has a null or non-finite component.
    Rows are deduplicated by id, keeping the greatest vector. Vectors of different dimensions are indexed
    separately and never compared. Empty input produces an index that returns no results.
    """
    if min(shard_vectors, degree, width, relaxation) < 1:
        raise ValueError(
            "shard_vectors, degree, width and relaxation must be at least 1"
        )

    def build_shard(rows: pa.Table) -> pa.Table:
        return _build_shard(rows, degree, width, relaxation)

    n_shards = max(1, math.ceil(vectors.count() / shard_vectors))
    sharded = _select_valid_vectors(vectors).withColumn(
        "shard", F.pmod(F.hash("vec_id"), n_shards)
    )
    return GraphIndex(
        materialize(
            sharded.groupBy("dimensions", "shard").applyInArrow(
                build_shard, _NODE_SCHEMA
            )
        ),
        n_shards,
    )


def find_nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    count: int = DEFAULT_NEIGHBOUR_COUNT,
    width: int = SEARCH_WIDTH,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``count`` matches of each valid ``(vec_id, embedding)`` query.

    ``score`` is the inner product in double precision, and ties are broken by lowest id. A query never matches
    its own id, and matches all others if there are at most ``count``. A larger ``width`` trades speed for recall.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    n_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    query_blocks = _select_valid_vectors(queries).withColumn(
        "block", F.pmod(F.hash("vec_id"), n_blocks)
    )
    query_blocks = query_blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(index.shards - 1)))
    )
    nodes = index.nodes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )

    tile_key = ("dimensions", "shard", "block")
    search = partial(_search_shard, count, max(width, count + 1))
    cogrouped = query_blocks.groupBy(*tile_key).cogroup(nodes.groupBy(*tile_key))
    candidates = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= count
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark sorts NaN above infinity, so this comparison excludes both.
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid_rows = rows.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return (
        valid_rows.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _to_matrix(rows: pa.Table, column: str = "vector") -> np.ndarray:
    return flat(rows[column]).reshape(len(rows), -1)


def _invert_norms(vectors: np.ndarray) -> np.ndarray:
    """Invert each vector's norm, keeping its direction. Norms are rescaled to start at 1 and capped to suit float32."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    relative_norms = max_abs / max_abs.max() * scaled_norms
    return (
        vectors
        / max_abs
        / scaled_norms
        / np.maximum(relative_norms / relative_norms.max(), 1e-3)
    ).astype(np.float32)


def _build_shard(
    rows: pa.Table, degree: int, width: int, relaxation: float
) -> pa.Table:
    """Build one shard's graph. Duplicate vectors share a node so that they don't fill each other's adjacency lists."""
    vectors, node_indices = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    ids = rows["vec_id"].to_numpy()
    points = _invert_norms(vectors)
    entry_node = int(np.square(points).sum(axis=1).argmin())
    edges = build_edges(points, entry_node, degree, width, relaxation)
    offsets = np.arange(len(vectors) + 1, dtype=np.int32)
    return pa.table(
        {
            **{
                name: pa.repeat(rows[name][0], len(vectors))
                for name in ("dimensions", "shard")
            },
            "vec_ids": to_list_array(
                ids[np.lexsort((ids, node_indices))],
                lengths_to_offsets(np.bincount(node_indices)),
            ),
            "vector": to_list_array(vectors.ravel(), offsets * vectors.shape[1]),
            "edges": to_list_array(edges.ravel(), offsets * edges.shape[1]),
            "entry": offsets[:-1] == entry_node,
            "node": offsets[:-1],
        }
    )


def _search_shard(
    count: int, width: int, queries: pa.Table, nodes: pa.Table
) -> pa.Table:
    """Return the top ``count`` matches in one shard for each query in one block."""
    if not len(queries) or not len(nodes):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes)
    query_vectors = _to_matrix(queries)
    scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
    graph = Graph(
        scaled, _to_matrix(nodes, "edges"), int(nodes["entry"].to_numpy().argmax())
    )
    beams = graph.search(
        (query_vectors / np.abs(query_vectors).max(axis=1, keepdims=True)).astype(
            np.float32
        ),
        width,
    )

    query_idx = np.nonzero(beams >= 0)[0]
    node_idx = beams[beams >= 0]
    # Sum in component order so that equal vectors get exactly equal scores in every shard.
    scores = sum(
        q[query_idx] * v[node_idx]
        for q, v in zip(query_vectors.T, vectors.T, strict=True)
    )

    vec_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, count + 1).take(
        node_idx
    )
    pair_idx = np.repeat(np.arange(len(node_idx)), vec_ids.value_lengths().to_numpy())
    candidates = pa.table(
        {
            "query_id": queries["vec_id"].take(query_idx[pair_idx]),
            "vec_id": flat(vec_ids),
            "score": scores[pair_idx],
        }
    )
    ranked = candidates.filter(
        pc.not_equal(candidates["query_id"], candidates["vec_id"])
    ).sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    offsets = find_run_boundaries(ranked["query_id"].to_numpy())
    return ranked.filter(
        np.arange(len(ranked)) - np.repeat(offsets[:-1], np.diff(offsets)) < count
    )


def query_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0)
    )

"""Build and beam-search a directed proximity graph over the vectors of one shard, using robust pruning.

Based on Subramanya et al., "DiskANN" (NeurIPS 2019). The nodes expanded by a greedy search for each point are its
candidate neighbours, and pruning keeps those that lead in different directions. Searches run in batches so that
the work is vectorised. Rows of ``edges`` are adjacency lists padded with -1.
"""

from dataclasses import dataclass

import numpy as np

from dealflow.llm.batches import find_run_boundaries

_SEARCHES_PER_BATCH = 256
_EXPANSIONS_PER_STEP = 4
_PRUNE_CELLS_PER_BATCH = 2**22
# Sentinel for an empty beam slot. It sorts last and decodes to node -1 with the expanded flag set.
_EMPTY_BEAM_ENTRY = 2**63 - 1


@dataclass(frozen=True)
class Graph:
    """A proximity graph: float32 vectors, their out-neighbours, and the entry node for searches."""

    vectors: np.ndarray
    edges: np.ndarray
    entry: int

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return each query's approximate top ``width`` nodes by inner product, using a beam of that width."""
        batches = (
            queries[start : start + _SEARCHES_PER_BATCH]
            for start in range(0, len(queries), _SEARCHES_PER_BATCH)
        )
        return np.concatenate(
            [_beam_search(self, batch, width)[0] for batch in batches]
        )


def build_edges(
    points: np.ndarray, entry_node: int, degree: int, width: int, relaxation: float
) -> np.ndarray:
    """Build adjacency lists by Euclidean distance, inserting shuffled points in batches that grow with the graph.

    Each node gets at most ``degree`` edges, plus one if needed to make every node reachable from ``entry_node``.
    """
    # Add a dimension so that maximising the inner product minimises the distance.
    keys = np.column_stack([points, -np.square(points).sum(axis=1) / 2])
    queries = np.pad(points, ((0, 0), (0, 1)), constant_values=1)
    # Let adjacency lists grow to twice the degree, to avoid pruning on every new edge.
    graph = Graph(keys, np.full((len(points), 2 * degree), -1, np.int32), entry_node)
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(points)), entry_node)
    )
    while len(pending):
        batch_size = min(1 + (len(points) - len(pending)) // 4, _SEARCHES_PER_BATCH)
        nodes = pending[:batch_size]
        pending = pending[batch_size:]
        _, candidates = _beam_search(graph, queries[nodes], width)
        graph.edges[nodes, :degree] = robust_prune(
            points, nodes, candidates, degree, relaxation
        )
        _add_reverse_edges(points, graph.edges, nodes, degree, relaxation)

    edges = graph.edges[:, :degree].copy()
    overfull_nodes = np.flatnonzero(graph.edges[:, degree] >= 0)
    edges[overfull_nodes] = robust_prune(
        points, overfull_nodes, graph.edges[overfull_nodes], degree, relaxation
    )
    return _reconnect_unreachable_nodes(edges, entry_node)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's distinct candidates, nearest first.

    A candidate is skipped if it is closer to a selected neighbour than to the node. Remaining slots are filled
    under a relaxed rule, which skips a candidate only if that neighbour is ``relaxation`` times closer.
    """
    selected = np.full((len(nodes), degree), -1, np.int32)
    batch_size = max(
        1,
        _PRUNE_CELLS_PER_BATCH
        // (candidates.shape[1] * max(candidates.shape[1], points.shape[1])),
    )
    for start in range(0, len(nodes), batch_size):
        batch = candidates[start : start + batch_size]
        rows = np.arange(len(batch))
        deltas = points[batch] - points[nodes[start : start + batch_size], None]
        # All distances are squared.
        gram = deltas @ deltas.transpose(0, 2, 1)
        node_dist = np.einsum("ncc->nc", gram).copy()
        selected_dist = np.where(batch >= 0, np.inf, -np.inf).astype(np.float32)
        penalised_dist = node_dist + 2 * node_dist.max(axis=1, keepdims=True)
        for slot in range(degree):
            relaxed_priority = np.where(
                relaxation**2 * selected_dist >= node_dist, penalised_dist, np.inf
            )
            priority = np.where(selected_dist >= node_dist, node_dist, relaxed_priority)
            best = priority.argmin(axis=1)
            selected[start + rows, slot] = np.where(
                priority[rows, best] < np.inf, batch[rows, best], -1
            )
            np.minimum(
                selected_dist,
                node_dist + node_dist[rows, best, None] - 2 * gram[rows, best],
                out=selected_dist,
            )
            selected_dist[rows, best] = -np.inf
    return selected


def _beam_search(
    graph: Graph, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each beam's best unexpanded nodes until none remain. Return the beams and all expanded nodes."""
    beams = np.full((len(queries), width), _EMPTY_BEAM_ENTRY)
    # Per query, one cell for padding and then one per node, holding its 1-based candidate slot when first visited.
    stride = len(graph.vectors) + 1
    visited = np.zeros(len(queries) * stride, np.uint16)
    visited[::stride] = 1

    active, candidates, frontiers = (
        np.arange(len(queries)),
        np.full((len(queries), 1), graph.entry),
        [],
    )
    while len(active):
        cells = (candidates + (active * stride + 1)[:, None]).ravel()
        unvisited = np.flatnonzero(visited.take(cells) == 0)
        cells = cells[unvisited]
        slots = unvisited % candidates.shape[1] + 1
        visited[cells] = slots
        unvisited = unvisited[visited.take(cells) == slots]

        nodes, query_ids = (
            candidates.take(unvisited),
            active[unvisited // candidates.shape[1]],
        )
        scores = np.einsum(
            "nd,nd->n",
            graph.vectors.take(nodes, axis=0),
            queries.take(query_ids, axis=0),
        )
        entries = np.full(candidates.shape, _EMPTY_BEAM_ENTRY)
        entries.put(unvisited, _encode_beam_entries(scores, nodes))
        merged = np.sort(np.hstack([beams[active], entries]))[:, :width]

        is_unexpanded = (merged & 1) == 0
        rank = is_unexpanded.cumsum(axis=1, dtype=np.int32) - 1
        row, column = np.nonzero(is_unexpanded & (rank < _EXPANSIONS_PER_STEP))
        merged[row, column] |= 1
        frontier = np.full((len(queries), _EXPANSIONS_PER_STEP), -1, np.int32)
        frontier[active[row], rank[row, column]] = _decode_node_ids(merged[row, column])
        frontiers.append(frontier)

        beams[active], active = merged, active[is_unexpanded.any(axis=1)]
        candidates = np.hstack(
            [
                np.where(nodes[:, None] < 0, -1, graph.edges[nodes])
                for nodes in frontier[active].T
            ]
        )

    expanded = np.sort(np.hstack(frontiers))
    return _decode_node_ids(beams), expanded[:, (expanded >= 0).any(axis=0)]


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack each entry's score sort key, node id and "expanded" flag into an int64 that sorts best first."""
    bits = scores.view(np.int32).astype(np.int64)
    return np.where(bits < 0, bits & 0x7FFFFFFF, -bits) << 32 | nodes << 1


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add an edge to each new node from its neighbours, and prune any adjacency lists that overflow."""
    row, column = np.nonzero(edges[nodes] >= 0)
    neighbours = edges[nodes[row], column]
    order = np.argsort(neighbours, kind="stable")
    bounds = find_run_boundaries(neighbours[order])
    sources = neighbours[order[bounds[:-1]]]
    n_new = np.diff(bounds)

    capacity = edges.shape[1]
    n_used = (edges[sources] >= 0).sum(axis=1)
    adjacency = np.pad(
        edges[sources],
        ((0, 0), (0, max(0, (n_used + n_new).max() - capacity))),
        constant_values=-1,
    )
    source_rows = np.repeat(np.arange(len(sources)), n_new)
    adjacency[
        source_rows, n_used[source_rows] + np.arange(len(order)) - bounds[source_rows]
    ] = nodes[row[order]]

    is_overfull = n_used + n_new > capacity
    pruned = robust_prune(
        points, sources[is_overfull], adjacency[is_overfull], degree, relaxation
    )
    adjacency[is_overfull, :capacity] = np.pad(
        pruned, ((0, 0), (0, capacity - degree)), constant_values=-1
    )
    edges[sources] = adjacency[:, :capacity]


def _reconnect_unreachable_nodes(edges: np.ndarray, entry_node: int) -> np.ndarray:
    """Add an edge to each node that pruning disconnected from a reachable node, preferring its own neighbours."""
    edges = np.pad(edges, ((0, 0), (0, 1)), constant_values=-1)
    visited = np.append(np.zeros(len(edges), bool), True)
    frontier = np.array([entry_node])
    while True:
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[~visited[neighbours]]
        if visited.all():
            return edges
        unreachable, is_eligible = visited.argmin(), visited[:-1] & (edges[:, -1] < 0)
        source = next(
            (node for node in edges[unreachable] if node >= 0 and is_eligible[node]),
            is_eligible.argmax(),
        )
        edges[source, -1], frontier = unreachable, np.array([unreachable])

"""A flat proximity graph over the vectors of one task, built and searched as in Vamana.

See Subramanya et al. (2019). Vectors have unit length, and searches run in batches. A graph is a
matrix with one row of neighbours per vector, padded with `NO_EDGE`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemart.llm.batches import expand_ranges

NO_EDGE = -1

# An edge is pruned if an already selected neighbour is closer to its target by this factor.
_ALPHA = 1.2
_NUM_ENTRY_POINTS = 4
_PRUNE_BATCH_SIZE = 256


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector with the highest total similarity to all others."""
    return int(np.argmax(vectors @ vectors.sum(axis=0)))


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Build padded adjacency lists from an edge list, which must be sorted by source."""
    degrees = np.bincount(sources, minlength=num_nodes)
    graph = np.full((num_nodes, degrees.max(initial=1)), NO_EDGE)
    graph[expand_ranges(0, degrees)] = targets
    return graph


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build the graph by inserting vectors in growing batches, in order, starting at the medoid.

    Each vector links to a pruned subset of the nodes visited while searching for it, and reverse
    edges are then added.
    """
    order = np.roll(np.arange(len(vectors)), -find_medoid(vectors))
    graph = np.full((len(vectors), degree), NO_EDGE)
    num_inserted = 1
    while num_inserted < len(order):
        batch = order[num_inserted : num_inserted + (num_inserted + 1) // 2]
        entry_points = np.tile(
            order[: min(num_inserted, _NUM_ENTRY_POINTS)], (len(batch), 1)
        )
        visited, _ = _greedy_search(vectors, graph, vectors[batch], entry_points, beam)
        _update_neighbours(vectors, graph, batch, visited)

        rows, slots = np.nonzero(graph[batch] != NO_EDGE)
        targets, target_idx = np.unique(graph[batch[rows], slots], return_inverse=True)
        edge_order = np.lexsort((slots, target_idx))
        incoming = build_adjacency(
            target_idx[edge_order], batch[rows[edge_order]], len(targets)
        )
        _update_neighbours(
            vectors, graph, targets, np.hstack([graph[targets], incoming[:, :degree]])
        )
        num_inserted += len(batch)
    return graph


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a boolean query-by-vector matrix of the matches found at or above `min_cosine`.

    A greedy search moves from the entry points towards the query. The search then expands along the
    edges of every match, in both directions, so the beam width does not limit the result size.
    """
    visited, cosines = _greedy_search(vectors, graph, queries, entry_points, beam)
    matches = np.zeros((len(queries), len(vectors)), bool)
    rows, steps = np.nonzero(cosines >= min_cosine)
    matches[rows, visited[rows, steps]] = True

    adjacency = np.zeros((len(vectors), len(vectors)), bool)
    sources, slots = np.nonzero(graph != NO_EDGE)
    adjacency[sources, graph[sources, slots]] = adjacency[
        graph[sources, slots], sources
    ] = True
    # A search whose beam also held out-of-range vectors has already expanded all its matches.
    rows = np.flatnonzero(matches.sum(axis=1) >= min(beam, graph.shape[1]) // 2)
    frontier, seen = matches[rows], matches[rows]
    while (frontier_nodes := np.flatnonzero(frontier.any(axis=0))).size:
        reached = (
            frontier[:, frontier_nodes].astype(np.float32) @ adjacency[frontier_nodes]
            > 0
        ) & ~seen
        seen |= reached
        new_nodes = np.flatnonzero(reached.any(axis=0))
        reached[:, new_nodes] &= queries[rows] @ vectors[new_nodes].T >= min_cosine
        matches[rows] |= (frontier := reached)
    return matches


def _greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a beam search, visiting the nearest unvisited of the top `beam` nodes until none remain.

    Returns the nodes that each query visited and their cosine similarities.
    """
    num_queries = len(queries)
    # The extra last column makes `NO_EDGE` count as seen.
    seen = np.zeros((num_queries, len(vectors) + 1), bool)
    seen[:, NO_EDGE] = True
    rows = np.arange(num_queries)[:, None]
    candidates = entry_points
    beam_nodes, cosines = np.full((num_queries, beam), NO_EDGE), np.full(
        (num_queries, beam), -np.inf, np.float32
    )
    visited, visited_cosines = [], []
    while len(rows):
        row_idx, slots = np.nonzero(~seen[rows, candidates])
        seen[rows, candidates] = True
        scores = np.full(candidates.shape, -np.inf, np.float32)
        pairs = vectors.take(candidates[row_idx, slots], axis=0), queries.take(
            rows[row_idx, 0], axis=0
        )
        scores[row_idx, slots] = np.einsum("pd,pd->p", *pairs)
        beam_nodes, cosines = np.hstack([beam_nodes, candidates]), np.hstack(
            [cosines, scores]
        )
        top_idx = np.argsort(-cosines, axis=1)[:, :beam]
        beam_nodes, cosines = (
            np.take_along_axis(array, top_idx, axis=1)
            for array in (beam_nodes, cosines)
        )

        # A visited node keeps its similarity in the beam, but its index is set to `NO_EDGE`.
        is_active = (beam_nodes != NO_EDGE).any(axis=1)
        rows, beam_nodes, cosines = (
            rows[is_active],
            beam_nodes[is_active],
            cosines[is_active],
        )
        nearest = np.arange(len(rows)), (beam_nodes != NO_EDGE).argmax(axis=1)
        visited.append(np.full(num_queries, NO_EDGE))
        visited_cosines.append(np.full(num_queries, -np.inf, np.float32))
        visited[-1][rows[:, 0]], visited_cosines[-1][rows[:, 0]] = (
            beam_nodes[nearest],
            cosines[nearest],
        )
        candidates, beam_nodes[nearest] = graph[beam_nodes[nearest]], NO_EDGE
    return np.column_stack(visited), np.column_stack(visited_cosines)


def _update_neighbours(
    vectors: np.ndarray, graph: np.ndarray, points: np.ndarray, candidates: np.ndarray
) -> None:
    for start in range(0, len(points), _PRUNE_BATCH_SIZE):
        batch = slice(start, start + _PRUNE_BATCH_SIZE)
        neighbours = robust_prune(
            vectors, points[batch], candidates[batch], graph.shape[1]
        )
        graph[points[batch], : neighbours.shape[1]] = neighbours


def robust_prune(
    vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to `degree` neighbours per point, nearest first, skipping occluded candidates.

    A strict pass (alpha = 1) keeps only edges in new directions, and a relaxed pass fills the rest.
    """
    distances = 1 - np.einsum("pcd,pd->pc", vectors[candidates], vectors[points])
    distances[candidates == NO_EDGE] = np.inf
    order = np.argsort(distances, axis=1)[:, : np.isfinite(distances).sum(axis=1).max()]
    candidates, distances = (
        np.take_along_axis(array, order, 1) for array in (candidates, distances)
    )
    candidate_vectors = vectors[candidates]
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)

    selected = np.zeros(candidates.shape, bool)
    degrees = np.zeros(len(points), int)
    for factor in (1.0, _ALPHA**2):
        eligible = (candidates != NO_EDGE) & ~selected
        for rank in range(candidates.shape[1]):
            accepted = eligible[:, rank] & (degrees < degree)
            selected[:, rank] |= accepted
            degrees += accepted
            remaining = slice(rank + 1, None)
            occluded = (
                factor * pairwise_distances[:, rank, remaining]
                <= distances[:, remaining]
            )
            eligible[:, remaining] &= ~(occluded & selected[:, rank, None])
    selected_idx = np.argsort(~selected, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(np.where(selected, candidates, NO_EDGE), selected_idx, 1)

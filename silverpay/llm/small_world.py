"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Node ids are assigned from the top level down, so each layer holds a prefix of the nodes and is
stored as one array of neighbour ids, padded with -1. Searches and insertions run in batches so that
NumPy can vectorize the inner loops.
"""

from __future__ import annotations

import numpy as np

from silverpay.llm.tasks import indices_within_runs

# Searches per batch, and nodes that each search expands per step.
_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4

# Vector components per block when computing distances, sized to fit in the CPU cache.
_CACHED_COMPONENTS = 1 << 16

# A beam entry is packed into an int64 that sorts by distance. From high to low bits: squared
# distance, node id, expanded flag. This sentinel marks an empty slot and counts as expanded.
_EMPTY = np.iinfo(np.int64).max


def layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (nodes, max neighbours) per layer, bottom up. One in ``degree`` nodes is promoted."""
    shapes = [(num_nodes, 2 * degree)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes


class HnswGraph:
    """HNSW index over vectors, which must be distinct and in random order."""

    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        shapes = layer_shapes(len(vectors), degree)
        ends = np.cumsum([num_nodes * width for num_nodes, width in shapes])
        self.neighbours = (
            np.full(ends[-1], -1, np.int32) if neighbours is None else neighbours
        )
        self._layers = list(
            map(np.reshape, np.split(self.neighbours, ends[:-1]), shapes)
        )
        self._degree = degree
        # Searches use float32, so centre and scale the vectors to suit its range and precision.
        self._centre = np.median(vectors, axis=0)
        self._scale = np.median(np.abs(vectors - self._centre).max(axis=1)) or 1.0
        self._points = self._as_points(vectors)

    def link_all(self, beam: int) -> None:
        """Insert all points in order, in batches no larger than the graph built so far."""
        start = 1
        while start < len(self._points):
            level_end = min(len(layer) for layer in self._layers if len(layer) > start)
            end = min(level_end, start + min(start, _BATCH_SIZE))
            self._insert(np.arange(start, end), beam)
            start = end

    def search(self, vectors: np.ndarray, beam: int) -> np.ndarray:
        """Return each vector's ``beam`` approximate nearest neighbours, padded with -1."""
        results = []
        for start in range(0, len(vectors), _BATCH_SIZE):
            queries = self._as_points(vectors[start : start + _BATCH_SIZE])
            nearest = np.zeros((len(queries), 1), np.int64)
            for layer in self._layers[:0:-1]:
                nearest = self._walk(layer, queries, nearest, 1)
            results.append(self._walk(self._layers[0], queries, nearest, beam))
        return np.concatenate(results)

    def _as_points(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self._centre) / self._scale, -1e15, 1e15).astype(
            np.float32
        )

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        queries = self._points[nodes]
        nearest = np.zeros((len(nodes), 1), np.int64)
        # Other nodes in this batch are not reachable yet, so add the closest as extra candidates.
        relative_distances = np.square(queries).sum(axis=1) - 2 * queries @ queries.T
        np.fill_diagonal(relative_distances, np.inf)
        peers = nodes[
            np.argsort(relative_distances, axis=1)[
                :, : min(self._degree, len(nodes) - 1)
            ]
        ]
        for layer in reversed(self._layers):
            in_layer = nodes[0] < len(layer)
            nearest = self._walk(layer, queries, nearest, beam if in_layer else 1)
            if in_layer:
                selected = self._diverse(
                    nodes, np.hstack([nearest, peers]), self._degree
                )
                layer[nodes, : selected.shape[1]] = selected
                self._link_back(layer, nodes, selected)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run a best-first search of one layer until no beam has unexpanded nodes."""
        beams = np.full((len(queries), width), _EMPTY)
        # A visited node stores one of its 1-based frontier positions. Column 0 is for -1 padding.
        visited = np.zeros((len(queries), len(layer) + 1), np.int16)
        visited[:, 0] = 1
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            visited_idx = (frontier + (active * visited.shape[1] + 1)[:, None]).ravel()
            new_idx = np.flatnonzero(visited.take(visited_idx) == 0)
            visited_idx = visited_idx[new_idx]
            positions = new_idx % frontier.shape[1] + 1
            visited.put(visited_idx, positions)
            new_idx = new_idx[visited.take(visited_idx) == positions]
            nodes = frontier.take(new_idx)
            query_idx = active[new_idx // frontier.shape[1]]
            dist_bits = (
                self._distances(nodes, queries, query_idx)
                .view(np.int32)
                .astype(np.int64)
            )
            new_entries = np.full(frontier.shape, _EMPTY)
            new_entries.put(new_idx, dist_bits << 32 | nodes << 1)

            best = np.sort(np.hstack([beams[active], new_entries]), axis=1)[:, :width]
            pending = best & 1 == 0
            rank = np.cumsum(pending, axis=1, dtype=np.int32)
            row, column = np.divmod(
                np.flatnonzero(pending & (rank <= _EXPANDED_PER_STEP)), width
            )
            best[row, column] |= 1
            beams[active] = best
            frontier = np.full(
                (len(active), _EXPANDED_PER_STEP, layer.shape[1]), -1, np.int32
            )
            frontier[row, rank[row, column] - 1] = layer[
                _decode_node_ids(best[row, column])
            ]
            is_active = rank[:, -1] > 0
            active = active[is_active]
            frontier = frontier.reshape(len(is_active), -1)[is_active]
        return _decode_node_ids(beams)

    def _distances(
        self, nodes: np.ndarray, queries: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each ``nodes[i]`` to ``queries[query_idx[i]]``."""
        result = np.empty(len(nodes), np.float32)
        step = 1 + _CACHED_COMPONENTS // queries.shape[1]
        for start in range(0, len(nodes), step):
            diffs = self._points.take(nodes[start : start + step], axis=0)
            diffs -= queries.take(query_idx[start : start + step], axis=0)
            np.einsum("ij,ij->i", diffs, diffs, out=result[start : start + step])
        return result

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select nearest neighbours, ranking last any closer to a selected one than to the node."""
        diffs = self._points.take(candidates, axis=0)
        diffs -= self._points[nodes, None]
        sq_dists = np.where(
            candidates < 0, np.inf, np.einsum("ijk,ijk->ij", diffs, diffs)
        )
        row = np.arange(len(nodes))[:, None]
        order = np.argsort(sq_dists, axis=1, kind="stable")
        candidates, diffs, sq_dists = (
            arr[row, order] for arr in (candidates, diffs, sq_dists)
        )
        occludes = sq_dists[:, :, None] < 2 * (diffs @ diffs.transpose(0, 2, 1))
        keep_mask = candidates >= 0
        for i in range(candidates.shape[1] - 1):
            keep_mask[:, i + 1 :] &= ~(occludes[:, i, i + 1 :] & keep_mask[:, i, None])
        return candidates[row, np.argsort(~keep_mask, axis=1, kind="stable")[:, :count]]

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges, pruning adjacency lists that overflow to leave spare capacity."""
        row, column = np.nonzero(selected >= 0)
        sources = nodes[row[np.argsort(selected[row, column], kind="stable")]]
        targets, num_added = np.unique(selected[row, column], return_counts=True)
        degrees = np.count_nonzero(layer[targets] >= 0, axis=1)
        width = layer.shape[1]
        adjacency = np.pad(
            layer[targets], ((0, 0), (0, num_added.max())), constant_values=-1
        )
        target_idx = np.repeat(np.arange(len(targets)), num_added)
        adjacency[target_idx, degrees[target_idx] + indices_within_runs(num_added)] = (
            sources
        )

        sizes = degrees + num_added
        overflowing = np.argsort(sizes)[np.count_nonzero(sizes <= width) :]
        for start in range(0, len(overflowing), _BATCH_SIZE):
            rows = overflowing[start : start + _BATCH_SIZE]
            pruned = self._diverse(
                targets[rows], adjacency[rows, : sizes[rows].max()], width * 3 // 4
            )
            adjacency[rows] = -1
            adjacency[rows, : pruned.shape[1]] = pruned
        layer[targets] = adjacency[:, :width]


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY, -1, (entries & 0xFFFFFFFF) >> 1)

"""Hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) for inner-product search in one shard.

Nodes are numbered in random order, and layer l holds the first ``n / degree ** l`` of them, so node 0 is the entry
point. Each layer is an adjacency array with a fixed number of slots per node, where -1 marks an empty slot. Searches
and insertions are batched so that NumPy can vectorize them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from threadpulse.llm.arrays import offsets_to_parent_indices, run_boundaries

# Maximum number of searches or insertions per batch.
BATCH_SIZE = 256


def scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Rescale and cast to float32. The scaling prevents overflow and preserves the order of inner products."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _sort_by_score(
    nodes: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


@dataclass
class HnswGraph:
    """An HNSW graph over distinct ``vectors``. ``layers`` holds the adjacency arrays, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Insert the vectors in order, linking each to ``degree`` of its top ``beam_width`` search results."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        widths = [2 * degree] + [degree] * (len(sizes) - 1)
        graph = cls(
            scale_to_float32(vectors),
            [np.full(shape, -1, np.int32) for shape in zip(sizes, widths)],
        )
        inserted = 1
        while inserted < len(vectors):
            # Nodes in the same batch cannot link to each other, so keep batches small relative to the graph.
            stop = min(
                inserted + min(BATCH_SIZE, 1 + inserted // 4),
                *(size for size in sizes if size > inserted),
            )
            graph._insert(np.arange(inserted, stop), degree, beam_width)
            inserted = stop
        # Pruning can disconnect a node. Link the bottom layer in a ring so that every node stays reachable.
        bottom = graph.layers[0]
        successors = np.roll(np.arange(len(vectors), dtype=np.int32), -1)
        successors[(bottom == successors[:, None]).any(axis=1)] = -1
        graph.layers[0] = np.column_stack([bottom, successors])
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found for each query, best first and padded with -1.

        Pass at most ``BATCH_SIZE`` queries per call.
        """
        queries, nearest = scale_to_float32(queries, axis=1), np.zeros(
            (len(queries), 1), np.int32
        )
        for level in reversed(range(len(self.layers))):
            nearest, _ = self._search_layer(
                self.layers[level], queries, nearest[:, 0], 1 if level else beam_width
            )
        return nearest

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search on one layer until no unexpanded candidates remain. Return the nodes and their scores."""
        query_ids = np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), -1, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], scores[:, 0] = entry_points, np.einsum(
            "ij,ij->i", queries, self.vectors[entry_points]
        )
        frontier_scores = scores.copy()
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[query_ids, entry_points] = visited[:, -1] = True
        while True:
            best = frontier_scores.argmax(axis=1)
            active = np.flatnonzero(frontier_scores[query_ids, best] > -np.inf)
            if not len(active):
                return _sort_by_score(nodes, scores)
            frontier_scores[active, best[active]] = -np.inf
            neighbours = links[nodes[active, best[active]]]
            unvisited = ~visited[active[:, None], neighbours]
            query_rows = np.repeat(active, unvisited.sum(axis=1))
            new_nodes = neighbours[unvisited]
            visited[query_rows, new_nodes] = True
            new_scores = np.full(neighbours.shape, -np.inf, np.float32)
            new_scores[unvisited] = np.einsum(
                "ij,ij->i", queries.take(query_rows, 0), self.vectors.take(new_nodes, 0)
            )
            merged = np.hstack([scores[active], new_scores])
            top_k = (
                np.argpartition(merged, -beam_width, axis=1)[:, -beam_width:]
                + merged.shape[1] * query_ids[: len(active), None]
            )
            nodes[active] = np.hstack(
                [nodes[active], np.where(unvisited, neighbours, -1)]
            ).take(top_k)
            frontier_scores[active] = np.hstack(
                [frontier_scores[active], new_scores]
            ).take(top_k)
            scores[active] = merged.take(top_k)

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Select ``count`` diverse neighbours per row from candidates sorted best first. A candidate is pruned if it
        is closer to a selected neighbour than to the row's own node. Pruned candidates fill any remaining slots.
        """
        vectors = self.vectors[nodes]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = nodes < 0
        for slot in range(nodes.shape[1] - 1):
            pruned[:, slot + 1 :] |= (
                dominates[:, slot, slot + 1 :] & ~pruned[:, slot, None]
            )
        return np.take_along_axis(
            nodes, np.argsort(pruned, axis=1, kind="stable")[:, :count], 1
        )

    def _insert(self, new_nodes: np.ndarray, degree: int, beam_width: int) -> None:
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for links in reversed(self.layers):
            in_layer = new_nodes[0] < len(links)
            nearest, scores = self._search_layer(
                links,
                self.vectors[new_nodes],
                nearest[:, 0],
                beam_width if in_layer else 1,
            )
            if in_layer:
                links[new_nodes, :degree] = self._diverse(nearest, scores, degree)
                self._link_back(links, new_nodes)

    def _link_back(self, links: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for ``new_nodes``.

        Each target reselects its neighbours from its current ones and the best new nodes that link to it.
        """
        width = links.shape[1]
        row, slot = np.nonzero(links[new_nodes] >= 0)
        source = new_nodes[row]
        target = links[new_nodes[row], slot]
        order = np.lexsort(
            (-np.einsum("ij,ij->i", self.vectors[source], self.vectors[target]), target)
        )
        bounds = run_boundaries(target[order])
        row = offsets_to_parent_indices(bounds)
        targets = target[order][bounds[:-1]]
        incoming = np.full((len(targets), np.diff(bounds).max()), -1, np.int32)
        incoming[row, np.arange(len(row)) - bounds[row]] = source[order]
        candidates = np.hstack([links[targets], incoming[:, :width]])
        by_incoming_count = np.argsort(np.diff(bounds))
        for rows in np.split(
            by_incoming_count, range(BATCH_SIZE, len(targets), BATCH_SIZE)
        ):
            nodes = candidates[rows, : width + np.diff(bounds)[rows[-1]]]
            scores = np.where(
                nodes < 0,
                -np.inf,
                (self.vectors[nodes] @ self.vectors[targets[rows], :, None])[..., 0],
            )
            links[targets[rows]] = self._diverse(*_sort_by_score(nodes, scores), width)

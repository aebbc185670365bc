"""Hierarchical navigable small world (HNSW) index over one shard of unit vectors (Malkov and Yashunin 2018).

Insertions and searches are batched so that NumPy can vectorize them.
"""

from __future__ import annotations

import numpy as np

from tagwarden.llm.arrays import segment_ids, segment_positions

BATCH = 256
NO_NODE = -1

# Each beam entry is packed into a sortable int64: the distance bits, the node ID, then an "expanded" flag bit.
_EMPTY_SLOT = np.int64(2**63 - 1)


class Graph:
    """HNSW graph. `layers[0]` holds every node's adjacency list; each higher layer covers a shorter prefix of nodes.

    The vectors must be in random order, because their position replaces random level assignment.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> Graph:
        """Build the index. Each node selects up to `links` neighbours per layer; its maximum degree is twice that."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > links:
            layer_sizes.append(layer_sizes[-1] // links)
        graph = cls(
            vectors,
            [np.full((size, 2 * links), NO_NODE, np.int32) for size in layer_sizes],
        )
        for start in range(0, len(vectors), BATCH):
            graph._insert(
                np.arange(start, min(start + BATCH, len(vectors))), links, beam
            )
        return graph

    def nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to `beam` nodes per query, nearest first, using greedy descent and a base-layer beam search."""
        entry_points = np.zeros(len(queries), np.int64)
        for layer in self.layers[:0:-1]:
            entry_points = self._search(layer, queries, entry_points, 1)[:, 0]
        return self._search(self.layers[0], queries, entry_points, beam)

    def within(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run an approximate range search, returning (query, node) pairs with similarity of at least `min_cosine`.

        The search expands breadth-first from the beam results, so the beam width does not limit the number of
        matches. It also traverses nodes within twice the threshold angle, since those may connect matches.
        """
        candidates = self.nearest(queries, beam)
        expansion_cosine = np.cos(min(2 * np.arccos(min_cosine), np.pi))
        is_seed = self._cosines(queries, candidates) >= expansion_cosine
        active = np.flatnonzero(is_seed.any(axis=1))
        frontier = np.unique(candidates[is_seed])
        visited = np.arange(len(self.vectors) + 1) == len(self.vectors)
        pairs = [(active[:0], frontier[:0])]
        while len(frontier):
            visited[frontier] = True
            cosines = queries[active] @ self.vectors[frontier].T
            rows, columns = (cosines >= min_cosine).nonzero()
            pairs.append((active[rows], frontier[columns]))
            neighbours = self._adjacent(
                frontier[(cosines >= expansion_cosine).any(axis=0)]
            )
            frontier = neighbours[~visited[neighbours]]
        return tuple(map(np.concatenate, zip(*pairs)))

    def _adjacent(self, nodes: np.ndarray) -> np.ndarray:
        """Return neighbours in both directions, since nodes bordering a dense cluster can lose all inbound links."""
        node_mask = np.zeros(len(self.vectors) + 1, bool)
        node_mask[nodes] = True
        return np.union1d(
            self.layers[0][nodes], np.flatnonzero(node_mask[self.layers[0]].any(axis=1))
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = np.einsum("qnd,qd->qn", self.vectors.take(nodes, axis=0), queries)
        cosines[nodes == NO_NODE] = -np.inf
        return cosines

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        active = np.arange(len(queries))
        nodes = entry_points[:, None]
        while len(active):
            distances = (
                np.maximum(1 - self._cosines(queries[active], nodes), 0)
                .view(np.int32)
                .astype(np.int64)
            )
            candidates = np.where(
                visited[active[:, None], nodes],
                _EMPTY_SLOT,
                distances << 32 | nodes << 1,
            )
            visited[active[:, None], nodes] = True
            beams[active] = merged = np.sort(
                np.hstack([beams[active], candidates]), kind="stable"
            )[:, :beam_width]
            expanded = merged & 1
            has_unexpanded = ~expanded.all(axis=1)
            active = active[has_unexpanded]
            best = expanded[has_unexpanded].argmin(axis=1)
            beams[active, best] |= 1
            nodes = layer[beams[active, best].astype(np.int32) >> 1]
        return beams.astype(np.int32) >> 1

    def _insert(self, batch: np.ndarray, links: int, beam: int) -> None:
        entry_points = np.zeros(len(batch), np.int64)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            # Nodes in this batch are not reachable through the graph yet, so compare them directly.
            cosines = self.vectors[new_nodes] @ self.vectors[new_nodes].T
            np.fill_diagonal(cosines, -np.inf)
            candidates = new_nodes[np.argsort(-cosines, axis=1)[:, :-1][:, :beam]]
            if batch[0]:
                nearest_nodes = self._search(
                    layer,
                    self.vectors[batch],
                    entry_points,
                    beam if len(new_nodes) else 1,
                )
                entry_points = nearest_nodes[:, 0]
                candidates = np.hstack([candidates, nearest_nodes[: len(new_nodes)]])
            if candidates.size:
                neighbours = self._diverse(
                    new_nodes, self._ranked(new_nodes, candidates)[:, :beam], links
                )
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                rows, columns = (neighbours != NO_NODE).nonzero()
                self._link_back(layer, neighbours[rows, columns], new_nodes[rows])

    def _link_back(
        self, layer: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add missing reverse links from targets to sources, pruning lists that exceed the maximum degree."""
        sources = np.where(
            (layer[targets] == sources[:, None]).any(axis=1), NO_NODE, sources
        )
        max_degree = layer.shape[1]
        order = np.argsort(targets, kind="stable")
        nodes, counts = np.unique(targets, return_counts=True)
        reverse_links = np.full((len(nodes), counts.max()), NO_NODE, np.int32)
        reverse_links[segment_ids(counts), segment_positions(counts)] = sources[order]
        adjacency = np.hstack([layer[nodes], reverse_links])
        adjacency = _compact_neighbours(adjacency, adjacency != NO_NODE)
        layer[nodes] = adjacency[:, :max_degree]
        overflow_rows = np.flatnonzero(adjacency[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), BATCH):
            rows = overflow_rows[start : start + BATCH]
            layer[nodes[rows]] = self._diverse(
                nodes[rows],
                self._ranked(nodes[rows], adjacency[rows])[:, : 2 * max_degree],
                max_degree,
            )

    def _ranked(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return np.take_along_axis(
            candidates,
            np.argsort(-self._cosines(self.vectors[nodes], candidates), axis=1),
            1,
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select from candidates sorted nearest first, skipping any closer to a selected one than to the node."""
        cosines = self._cosines(self.vectors[nodes], candidates)
        candidate_vectors = self.vectors[candidates]
        occludes = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > cosines[:, None, :]
        )
        selected = candidates != NO_NODE
        for rank in range(candidates.shape[1]):
            selected[:, rank + 1 :] &= ~(
                selected[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        return _compact_neighbours(candidates, selected)[:, :max_neighbours]


def _compact_neighbours(adjacency: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    return np.take_along_axis(
        np.where(keep_mask, adjacency, NO_NODE),
        np.argsort(~keep_mask, axis=1, kind="stable"),
        1,
    )

"""Hierarchical Navigable Small World (HNSW) graph for inner-product search in one shard (Malkov and Yashunin, 2018).

All adjacency lists share one flat array: a node has ``2 * degree`` slots for the bottom layer, then ``degree`` for each
layer above, with -1 in empty slots. Searches and insertions are vectorized in batches.

With inner product alone, all near-duplicates of a vector would link to the few with the largest norm, leaving the rest
unreachable. A quarter of the slots are therefore reserved for the nearest neighbours by distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from opsmetrics.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_starts,
)

# Size limit for the visited mask, which uses one byte per query and node.
MAX_VISITED_BYTES = 1 << 25
MAX_BATCH_SIZE = 512
# Beam width in the upper layers. Greater than one so the descent does not get stuck in a cluster of near-duplicates.
DESCENT_BEAM_WIDTH = 6


@dataclass(frozen=True)
class HnswGraph:
    """Node ``n`` has ``vectors[n]`` and neighbours ``links[offsets[n]:offsets[n + 1]]``. Node 0 is in every layer."""

    vectors: np.ndarray
    links: np.ndarray
    offsets: np.ndarray
    degree: int

    @staticmethod
    def build(vectors: np.ndarray, degree: int, width: int) -> HnswGraph:
        """Build a graph from randomly ordered vectors with beam width ``width``, inserting higher-level nodes first."""
        levels = (
            -np.sort(-np.random.default_rng(0).geometric(1 - 1 / degree, len(vectors)))
            - 1
        )
        squared_norms = np.square(vectors).sum(axis=1)
        # An extra dimension gives all vectors the same norm, so that inner products rank them by distance.
        augmented = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        by_distance = HnswGraph._linked(
            augmented, levels, max(degree // 4, 1), max(width // 2, DESCENT_BEAM_WIDTH)
        )
        by_product = HnswGraph._linked(
            vectors, levels, degree - by_distance.degree, width
        )
        links = np.hstack(
            [part.links.reshape(-1, part.degree) for part in (by_product, by_distance)]
        ).ravel()
        graph = HnswGraph(
            vectors, links, by_product.offsets + by_distance.offsets, degree
        )
        for layer in range(levels[0] + 1):
            slots = graph._slots(np.flatnonzero(levels >= layer), layer)
            sorted_links = np.sort(links[slots])
            links[slots] = np.where(
                np.diff(sorted_links, prepend=-1) > 0, sorted_links, -1
            )
        return graph

    @staticmethod
    def _linked(
        vectors: np.ndarray, levels: np.ndarray, degree: int, width: int
    ) -> HnswGraph:
        offsets = lengths_to_offsets((levels + 2) * degree)
        graph = HnswGraph(vectors, np.full(offsets[-1], -1, np.int32), offsets, degree)
        inserted = 1
        while inserted < len(vectors):
            # Nodes in the same batch cannot find each other, so keep batches small relative to the current graph.
            batch = np.arange(
                inserted,
                min(
                    inserted + min(inserted // 8 + 1, graph._side_by_side()),
                    len(vectors),
                ),
            )
            batch = batch[levels[batch] == levels[inserted]]
            graph._insert(batch, levels[inserted], width)
            inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return the ``width`` nearest nodes found for each query, nearest first and padded with -1."""
        results, batch_size = [], self._side_by_side()
        for batch in np.split(queries, range(batch_size, len(queries), batch_size)):
            nodes = np.zeros((len(batch), 1), np.int64)
            for layer in range(self._top_layer(), -1, -1):
                nodes, _ = self._search_layer(
                    batch, nodes, layer, DESCENT_BEAM_WIDTH if layer else width
                )
            results.append(nodes)
        return np.concatenate(results)

    def _insert(self, batch: np.ndarray, level: int, width: int) -> None:
        vectors = self.vectors[batch]
        nodes = np.zeros((len(batch), 1), np.int64)
        for layer in range(self._top_layer(), -1, -1):
            nodes, scores = self._search_layer(
                vectors, nodes, layer, DESCENT_BEAM_WIDTH if layer > level else width
            )
            if layer <= level:
                neighbours = self._choose(nodes, scores, self.degree)
                self.links[self._slots(batch, layer)[:, : neighbours.shape[1]]] = (
                    neighbours
                )
                self._link_back(batch, neighbours, layer)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search of one layer, expanding each beam's best open node until none remain."""
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, -1] = True
        nodes = np.full((len(queries), width), -1)
        scores = np.full((len(queries), width), -np.inf)
        is_open = np.zeros(nodes.shape, bool)
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            candidates = np.where(unvisited, candidates, -1)
            merged = np.hstack(
                [scores[active], self._scores(queries[active], candidates)]
            )
            best = (
                np.argsort(-merged, kind="stable")[:, :width]
                + merged.shape[1] * np.arange(len(active))[:, None]
            )
            scores[active] = merged.take(best)
            nodes[active] = np.hstack([nodes[active], candidates]).take(best)
            is_open[active] = still_open = np.hstack([is_open[active], unvisited]).take(
                best
            )
            has_open = still_open.any(axis=1)
            active = active[has_open]
            beam_idx = still_open.argmax(axis=1)[has_open]
            is_open[active, beam_idx] = False
            candidates = self.links[self._slots(nodes[active, beam_idx], layer)]
        return nodes, scores

    def _choose(
        self, candidates: np.ndarray, scores: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to ``count`` neighbours from each row of candidates, which must be sorted nearest first.

        Candidates closer to the node than to any already selected neighbour take priority, which keeps links diverse.
        """
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = candidates < 0
        for i in range(candidates.shape[1]):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, kind="stable")[:, :count], axis=1
        )

    def _link_back(self, batch: np.ndarray, neighbours: np.ndarray, layer: int) -> None:
        """Add reverse links to the new nodes, reselecting each neighbour's links from its existing and new ones."""
        row, column = np.nonzero(neighbours >= 0)
        order = np.lexsort([column, neighbours[row, column]])
        targets = neighbours[row, column][order]
        sources = batch[row][order]
        run_starts = find_run_starts(targets)
        run_idx = lengths_to_parent_indices(np.diff(run_starts, append=len(targets)))
        rank = np.arange(len(targets)) - run_starts[run_idx]
        incoming = np.full((len(run_starts), min(rank.max() + 1, self.degree)), -1)
        in_bounds = rank < incoming.shape[1]
        incoming[run_idx[in_bounds], rank[in_bounds]] = sources[in_bounds]
        for start in range(0, len(run_starts), MAX_BATCH_SIZE):
            chunk = slice(start, start + MAX_BATCH_SIZE)
            slots = self._slots(targets[run_starts[chunk]], layer)
            candidates = np.hstack([self.links[slots], incoming[chunk]])
            scores = self._scores(self.vectors[targets[run_starts[chunk]]], candidates)
            nearest = np.argsort(-scores, kind="stable")
            ranked = np.take_along_axis(
                candidates, nearest, axis=1
            ), np.take_along_axis(scores, nearest, axis=1)
            self.links[slots] = self._choose(*ranked, slots.shape[1])

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, products, -np.inf)

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        start = (layer + 1) * self.degree if layer else 0
        return self.offsets[nodes, None] + np.arange(start, (layer + 2) * self.degree)

    def _top_layer(self) -> int:
        return self.offsets[1] // self.degree - 2

    def _side_by_side(self) -> int:
        return min(MAX_VISITED_BYTES // len(self.vectors) + 1, MAX_BATCH_SIZE)

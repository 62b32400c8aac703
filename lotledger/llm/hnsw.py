"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard.

Vectors are L2-normalized and in random order, so layer ``l`` is simply the first
``1 / degree ** l`` of them. Searches and insertions are vectorized over batches. Adjacency lists
are padded with a sentinel equal to the number of vectors, which is not a valid node id.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from lotledger.llm.batches import Ragged, lengths_to_offsets, concat_ranges, run_starts

_MAX_VISITED_CELLS = 1 << 23
_MAX_GATHER_ELEMENTS = 1 << 15
_INSERT_BATCH_SIZE = 512
_FRONTIER_BATCH_SIZE = 4096
# A beam entry packs (distance, node, expanded flag) into one integer that sorts by distance.
_EMPTY_SLOT = np.iinfo(np.int64).max


def layer_sizes(n_vectors: int, degree: int) -> list[int]:
    """Return the number of nodes in each layer, top layer first."""
    sizes = [n_vectors]
    while sizes[0] > 2 * degree:
        sizes.insert(0, -(-sizes[0] // degree))
    return sizes


class Graph:
    """An HNSW index. ``layers`` holds each layer's adjacency lists, top layer first."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.size, n_dimensions = vectors.shape
        self.vectors = np.vstack([vectors, np.zeros(n_dimensions)], dtype=np.float32)
        self.layers = layers
        self.at_once = max(
            1,
            min(_MAX_VISITED_CELLS // self.size, _MAX_GATHER_ELEMENTS // n_dimensions),
        )

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build the graph in batches. A node selects up to ``degree`` links and holds twice that."""
        graph = cls(vectors, [])
        for size in layer_sizes(len(vectors), degree):
            links = np.full((size, 2 * degree), graph.size, np.int32)
            n_inserted = 1
            while n_inserted < size:
                batch_size = min(
                    max(n_inserted // 4, degree), _INSERT_BATCH_SIZE, graph.at_once
                )
                graph._insert(
                    links,
                    np.arange(n_inserted, min(n_inserted + batch_size, size)),
                    degree,
                    beam,
                )
                n_inserted += batch_size
            graph.layers.append(links)
        return graph

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _entries(
        self, queries: np.ndarray, nodes: np.ndarray, is_valid: np.ndarray
    ) -> np.ndarray:
        distances = (
            (2 - self._similarities(queries, nodes)).view(np.int32).astype(np.int64)
        )
        return np.where(is_valid, distances << 32 | nodes << 1, _EMPTY_SLOT)

    def _nodes(self, entries: np.ndarray) -> np.ndarray:
        return np.minimum((entries & 0xFFFFFFFF) >> 1, self.size)

    def _beam_search(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """For each query, expand its ``beam`` best nodes, nearest first, until all are expanded."""
        active = np.arange(len(queries))
        unvisited = np.ones((len(queries), len(links) + 1), bool)
        unvisited[:, -1] = unvisited[active[:, None], entry_points] = False
        results = np.full((len(queries), beam), _EMPTY_SLOT)
        beams = results
        candidates = self._entries(queries, entry_points, entry_points < self.size)
        while len(active):
            beams = np.sort(np.hstack([beams, candidates]))[:, :beam]
            best_idx = np.arange(len(active)), (beams & 1).argmin(axis=1)
            selected = beams[best_idx]
            beams[best_idx] |= 1
            is_active = selected & 1 == 0
            results[active[~is_active]] = beams[~is_active]
            active = active[is_active]
            beams = beams[is_active]
            neighbours = links[self._nodes(selected[is_active])]
            flat_idx = active[:, None] * unvisited.shape[1] + np.minimum(
                neighbours, len(links)
            )
            candidates = self._entries(
                queries[active], neighbours, unvisited.take(flat_idx)
            )
            unvisited.put(flat_idx, False)
        return self._nodes(results)

    def _descend(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        nodes = np.zeros((len(queries), 1), np.int64)
        for links in layers:
            nodes = self._beam_search(links, queries, nodes, 1)
        return nodes

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select up to ``k`` neighbours, nearest first, pruning any closer to a selected one."""
        is_valid = (candidates < self.size) & (candidates != nodes[:, None])
        candidates = self._nodes(
            np.sort(self._entries(self.vectors[nodes], candidates, is_valid))
        )
        candidate_vectors = self.vectors.take(candidates, axis=0)
        similarities = self._similarities(self.vectors[nodes], candidates)
        is_diverse = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
            <= similarities[:, None, :]
        )
        selected = candidates < self.size
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= is_diverse[:, i, i + 1 :] | ~selected[:, i, None]
        top_idx = np.argsort(~selected, kind="stable")[:, :k]
        return np.take_along_axis(
            np.where(selected, candidates, self.size), top_idx, axis=1
        )

    def _insert(
        self, links: np.ndarray, new_nodes: np.ndarray, degree: int, beam: int
    ) -> None:
        queries = self.vectors[new_nodes]
        entry_points = self._descend(self.layers, queries)
        candidates = self._beam_search(
            links,
            queries,
            entry_points * (entry_points < new_nodes[0]),
            max(beam, degree),
        )
        # Nodes in the same batch are not yet reachable in the graph, so compare them directly.
        batch_neighbours = new_nodes[
            np.argsort(-queries @ queries.T)[:, : degree // 2 + 1]
        ]
        selected = self._diverse(
            new_nodes, np.hstack([candidates, batch_neighbours]), degree
        )
        links[new_nodes, :degree] = selected

        rows, slots = np.nonzero(selected < self.size)
        sources = new_nodes[rows]
        targets = selected[rows, slots]
        needs_backlink = (links[targets] != sources[:, None]).all(axis=1)
        order = np.flatnonzero(needs_backlink)[
            np.lexsort([slots[needs_backlink], targets[needs_backlink]])
        ]
        self._link_back(links, targets[order], sources[order], degree)

    def _link_back(
        self,
        links: np.ndarray,
        targets: np.ndarray,
        sources: np.ndarray,
        max_new_links: int,
    ) -> None:
        """Link each target back to its source and prune on overflow. ``targets`` must be sorted."""
        is_run_start = run_starts(targets)
        max_degree = links.shape[1]
        row = np.cumsum(is_run_start) - 1
        slot = np.arange(len(targets)) - np.flatnonzero(is_run_start)[row]
        nodes = targets[is_run_start]
        fits = slot < max_new_links
        adjacency = np.pad(
            links[nodes], ((0, 0), (0, max_new_links)), constant_values=self.size
        )
        adjacency[row[fits], max_degree + slot[fits]] = sources[fits]
        adjacency.sort()
        links[nodes] = adjacency[:, :max_degree]
        overflow_rows = np.flatnonzero(adjacency[:, max_degree] < self.size)
        for batch_start in range(0, len(overflow_rows), self.at_once):
            batch = overflow_rows[batch_start : batch_start + self.at_once]
            links[nodes[batch]] = self._diverse(
                nodes[batch], adjacency[batch], max_degree
            )

    def within(
        self, queries: np.ndarray, threshold: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, node) pairs with cosine of about ``threshold`` or more.

        The beam search only needs to reach a query's neighbourhood. From there, links are followed
        while the similarity meets the threshold, so a query can match any number of nodes. A beam
        as wide as the shard falls back to a brute-force scan.
        """
        for batch_start in range(0, len(queries), self.at_once):
            batch = queries[batch_start : batch_start + self.at_once].astype(np.float32)
            if beam >= self.size:
                rows, nodes = np.nonzero(batch @ self.vectors[:-1].T >= threshold)
            else:
                entry_points = self._descend(self.layers[:-1], batch)
                nearest = self._beam_search(self.layers[-1], batch, entry_points, beam)
                rows, slots = np.nonzero(
                    self._similarities(batch, nearest) >= threshold
                )
                nodes = nearest[rows, slots]
            for matched_rows, matched_nodes in self._flood(
                batch, rows, nodes, threshold
            ):
                yield batch_start + matched_rows, matched_nodes

    @cached_property
    def _both_ways(self) -> Ragged:
        """Undirected adjacency lists for the bottom layer, as dense clusters have one-way links."""
        nodes, slots = np.nonzero(self.layers[-1] < self.size)
        neighbours = self.layers[-1][nodes, slots]
        sources = np.append(nodes, neighbours)
        targets = np.append(neighbours, nodes)
        degrees = np.bincount(sources, minlength=self.size)
        return Ragged(targets[np.argsort(sources)], lengths_to_offsets(degrees))

    def _flood(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        links = self._both_ways
        unvisited = np.ones(len(queries) * self.size, bool)
        frontier = []

        def extend_frontier(flat_idx: np.ndarray) -> None:
            flat_idx = np.sort(flat_idx[unvisited.take(flat_idx)])
            flat_idx = flat_idx[run_starts(flat_idx)]
            unvisited.put(flat_idx, False)
            starts = range(0, len(flat_idx), _FRONTIER_BATCH_SIZE)
            frontier.extend(
                flat_idx[start : start + _FRONTIER_BATCH_SIZE] for start in starts
            )

        extend_frontier((rows * self.size + nodes)[nodes < self.size])
        while frontier:
            rows, nodes = np.divmod(frontier.pop(), self.size)
            is_match = (
                np.einsum("ij,ij->i", queries[rows], self.vectors[nodes]) >= threshold
            )
            rows, nodes = rows[is_match], nodes[is_match]
            yield rows, nodes
            starts, degrees = (
                links.bounds[nodes],
                links.bounds[nodes + 1] - links.bounds[nodes],
            )
            extend_frontier(
                np.repeat(rows * self.size, degrees)
                + links.values[concat_ranges(starts, degrees)]
            )

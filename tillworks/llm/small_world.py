"""Array-backed hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, TPAMI 2018).

Nodes are numbered in random order, and each layer contains the first 1/degree of the nodes in the layer below, so
a layer is a single matrix of neighbours and node 0 is the entry point. Searches are batched so that numpy can
vectorize them; nodes are inserted in small batches for the same reason.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillworks.llm.arrays import concat_ranges, find_run_offsets

NO_NODE = -1

_SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_VALUES_PER_BATCH = 1 << 16

# Rows of candidate nodes and their squared distances, nearest first, padded with NO_NODE at infinite distance.
type Beam = tuple[np.ndarray, np.ndarray]


def layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return the node count and maximum degree of each layer, from the bottom up."""
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes


@dataclass(frozen=True)
class HnswGraph:
    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> Self:
        """Build a graph by inserting distinct vectors in order. The order must be independent of their coordinates."""
        graph = cls(
            vectors,
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in layer_shapes(len(vectors), degree)
            ],
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            # Nodes in the same batch cannot link to each other, so keep batches small relative to the graph.
            end = min(
                n_inserted + min(n_inserted // 16 + 1, _SEARCH_BATCH_SIZE), len(vectors)
            )
            graph._insert(np.arange(n_inserted, end), degree, beam_width)
            n_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the approximate nearest nodes for each query, sorted by ascending distance."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            beam = self._entry(batch)
            for layer in reversed(self.layers):
                beam = self._search_layer(
                    layer, batch, beam, beam_width if layer is self.layers[0] else 1
                )
            results.append(beam[0])
        return np.concatenate(results)

    def _entry(self, queries: np.ndarray) -> Beam:
        nodes = np.zeros((len(queries), 1), np.int32)
        return nodes, self._distances(queries, nodes)

    def _insert(self, nodes: np.ndarray, degree: int, beam_width: int) -> None:
        queries = self.vectors[nodes]
        beam = self._entry(queries)
        for layer in reversed(self.layers):
            layer_nodes = nodes[nodes < len(layer)]
            beam = self._search_layer(
                layer, queries, beam, beam_width if len(layer_nodes) else 1
            )
            if len(layer_nodes):
                neighbours = self._diverse(
                    (beam[0][: len(layer_nodes)], beam[1][: len(layer_nodes)]), degree
                )
                layer[layer_nodes, :degree] = neighbours
                self._link_back(
                    layer, neighbours.ravel(), np.repeat(layer_nodes, degree)
                )

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, entry_points: Beam, width: int
    ) -> Beam:
        """Run a best-first search, expanding the nearest unexpanded nodes until the top ``width`` are all expanded."""
        width = min(width, len(layer))
        padding = ((0, 0), (0, max(width - entry_points[0].shape[1], 0)))
        nodes = np.pad(entry_points[0], padding, constant_values=NO_NODE)[:, :width]
        distances = np.pad(entry_points[1], padding, constant_values=np.inf)[:, :width]
        is_open = nodes != NO_NODE
        # The extra last column is a sentinel for NO_NODE.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[np.arange(len(queries))[:, None], nodes] = True

        while len(active := np.flatnonzero(is_open.any(axis=1))):
            discovered = []
            for _ in range(min(_EXPANSIONS_PER_STEP, width)):
                nearest = is_open[active].argmax(axis=1)
                neighbours = layer[nodes[active, nearest]]
                discovered.append(
                    np.where(visited[active[:, None], neighbours], NO_NODE, neighbours)
                )
                is_open[active, nearest], visited[active[:, None], neighbours] = (
                    False,
                    True,
                )
            new_nodes = np.hstack(discovered)
            merged_distances = np.hstack(
                [distances[active], self._distances(queries[active], new_nodes)]
            )
            top_indices = (
                np.arange(len(active))[:, None],
                np.argsort(merged_distances, axis=1, kind="stable")[:, :width],
            )
            distances[active] = merged_distances[top_indices]
            nodes[active] = np.hstack([nodes[active], new_nodes])[top_indices]
            is_open[active] = np.hstack([is_open[active], new_nodes != NO_NODE])[
                top_indices
            ]
        return nodes, distances

    def _diverse(self, candidates: Beam, max_degree: int) -> np.ndarray:
        """Select neighbours nearest first, pruning candidates closer to a selected neighbour than to the base node."""
        nodes, distances = candidates
        selected = np.full((len(nodes), max_degree), NO_NODE, np.int32)
        batch_size = max(
            16 * _VALUES_PER_BATCH // (nodes.shape[1] * self.vectors.shape[1]), 1
        )
        for start in range(0, len(nodes), batch_size):
            batch_nodes = nodes[start : start + batch_size]
            batch_selected = selected[start : start + batch_size]
            # Centre on the nearest candidate to keep dot products precise in tight clusters far from the origin.
            centred = self.vectors[batch_nodes] - self.vectors[batch_nodes[:, :1]]
            dot_products = centred @ centred.transpose(0, 2, 1)
            squared_norms = np.einsum("ijj->ij", dot_products)
            rows = np.arange(len(batch_nodes))
            is_eligible = batch_nodes != NO_NODE
            for slot in range(max_degree):
                nearest = is_eligible.argmax(axis=1)
                batch_selected[:, slot] = np.where(
                    is_eligible[rows, nearest], batch_nodes[rows, nearest], NO_NODE
                )
                distances_to_selected = (
                    squared_norms
                    + squared_norms[rows, nearest][:, None]
                    - 2 * dot_products[rows, nearest]
                )
                is_eligible &= ~(
                    distances_to_selected < distances[start : start + batch_size]
                )
                is_eligible[rows, nearest] = False
        return selected

    def _link_back(
        self, layer: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, reselecting neighbours for nodes over the maximum degree."""
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == NO_NODE) :
        ]
        offsets = find_run_offsets(targets[order])
        unique_targets = targets[order[offsets[:-1]]]
        n_new_edges = np.diff(offsets)
        max_degree = layer.shape[1]
        degrees = np.count_nonzero(layer[unique_targets] != NO_NODE, axis=1)
        neighbours = np.pad(
            layer[unique_targets],
            ((0, 0), (0, n_new_edges.max())),
            constant_values=NO_NODE,
        )
        neighbours[
            np.repeat(np.arange(len(unique_targets)), n_new_edges),
            concat_ranges(degrees, n_new_edges),
        ] = sources[order]
        layer[unique_targets] = neighbours[:, :max_degree]
        if len(overflow_rows := np.flatnonzero(degrees + n_new_edges > max_degree)):
            distances = self._distances(
                self.vectors[unique_targets[overflow_rows]], neighbours[overflow_rows]
            )
            nearest_first = np.arange(len(overflow_rows))[:, None], np.argsort(
                distances, axis=1, kind="stable"
            )
            layer[unique_targets[overflow_rows]] = self._diverse(
                (neighbours[overflow_rows][nearest_first], distances[nearest_first]),
                max_degree,
            )

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the squared Euclidean distance from each query to the nodes in its row."""
        distances = np.full(nodes.shape, np.inf)
        rows, columns = np.nonzero(nodes != NO_NODE)
        batch_size = max(_VALUES_PER_BATCH // queries.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            indices = (
                rows[start : start + batch_size],
                columns[start : start + batch_size],
            )
            diffs = self.vectors.take(nodes[indices], axis=0)
            diffs -= queries.take(indices[0], axis=0)
            distances[indices] = np.einsum("ij,ij->i", diffs, diffs)
        return distances

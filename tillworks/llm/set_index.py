"""Single-task Jaccard self-join that exploits set relations (Wang, Qin, Lin, Zhang and Chang, VLDB 2017).

Two optimizations are used. Index-level skipping splits each token's posting list into blocks of equal set size,
sorted by position, so a block scan stops at the first entry that fails the positional filter. Answer-level
skipping avoids probing the index for a set that is similar to one already processed: its overlaps are computed
incrementally from that set's overlaps and the few tokens in which the two differ.
"""

from collections.abc import Iterator

import numpy as np

from tillworks.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets


def prefix_length(size, percent: int):
    """Return the length of the prefix guaranteed to contain the first token shared with any similar set."""
    return size * (100 - percent) // 100 + 1


def min_required_overlap(size, other_size, percent: int):
    """Return the minimum intersection size that satisfies ``100 * intersection >= percent * union``."""
    return -(-percent * (size + other_size) // (100 + percent))


class SetIndex:
    """An inverted index over sets of the given ``sizes``, whose tokens follow one global ordering.

    ``tokens`` lists only each set's trailing tokens. The omitted tokens are unique to their set and sort first.
    """

    def __init__(
        self, tokens: np.ndarray, bounds: np.ndarray, sizes: np.ndarray, percent: int
    ):
        self._bounds = bounds
        self._sizes = sizes
        self._percent = percent
        listed_counts = np.diff(bounds)
        set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), listed_counts)
        order = np.argsort(tokens)
        self._list_bounds = find_run_offsets(tokens[order])
        self._list_sets = set_ids[order]
        self._tokens = np.empty(len(tokens), np.int64)
        self._tokens[order] = np.repeat(
            np.arange(len(self._list_bounds) - 1), np.diff(self._list_bounds)
        )
        self._flags = np.zeros(len(self._list_bounds) - 1, bool)

        self._unlisted = sizes - listed_counts
        self._prefixes = np.clip(
            prefix_length(sizes, percent) - self._unlisted, 0, listed_counts
        )
        entries = concat_ranges(bounds[:-1], self._prefixes)
        positions = concat_ranges(self._unlisted, self._prefixes)
        block_keys = self._tokens[entries] << 32 | sizes[set_ids[entries]]
        order = np.lexsort((positions, block_keys))
        self._block_bounds = find_run_offsets(block_keys[order])
        self._block_keys = block_keys[order[self._block_bounds[:-1]]]
        blocks = np.repeat(
            np.arange(len(self._block_keys)), np.diff(self._block_bounds)
        )
        self._entry_keys = blocks << 32 | positions[order]
        self._entry_sets = set_ids[entries[order]]

    def answers(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each set's id, the smallest id in its connected component, and the ids of its similar sets.

        Only the first set of each component probes the index. Every other set's result is derived from that of
        its parent in the traversal.
        """
        visited = np.zeros(len(self._sizes), bool)
        for root in range(len(self._sizes)):
            if visited[root]:
                continue
            similar_ids = self.probe(root)
            yield root, root, similar_ids
            visited[root] = visited[similar_ids] = True
            stack = (
                [(root, self._overlaps(self._set(root)), similar_ids)]
                if len(similar_ids)
                else []
            )
            while stack:
                parent, parent_overlaps, children = stack.pop()
                for child in children.tolist():
                    added = self._without(child, parent)
                    removed = self._without(parent, child)
                    overlaps = (
                        parent_overlaps
                        + self._overlaps(added)
                        - self._overlaps(removed)
                    )
                    is_similar = overlaps >= min_required_overlap(
                        self._sizes[child], self._sizes, self._percent
                    )
                    is_similar[child] = False
                    yield child, root, np.flatnonzero(is_similar)
                    if len(unvisited := np.flatnonzero(is_similar & ~visited)):
                        visited[unvisited] = True
                        stack.append((child, overlaps, unvisited))

    def probe(self, set_id: int) -> np.ndarray:
        """Return the sets similar to ``set_id`` by generating and verifying candidates."""
        candidates = self.candidates(set_id)
        if not len(candidates):
            return candidates
        listed_counts = self._bounds[candidates + 1] - self._bounds[candidates]
        is_shared = self._held_by(
            set_id, self._tokens[concat_ranges(self._bounds[candidates], listed_counts)]
        )
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(listed_counts)[:-1], dtype=np.int64
        )
        return candidates[
            overlaps
            >= min_required_overlap(
                self._sizes[set_id], self._sizes[candidates], self._percent
            )
        ]

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the other sets that pass the prefix, length and positional filters for ``set_id``."""
        size = self._sizes[set_id]
        percent = self._percent
        prefix = self._prefix(set_id)
        n_remaining = size - self._unlisted[set_id] - np.arange(len(prefix))
        min_size = -(-size * percent // 100)
        max_sizes = n_remaining * (100 + percent) // percent - size
        start_blocks = np.searchsorted(self._block_keys, prefix << 32 | min_size)
        end_blocks = np.searchsorted(
            self._block_keys, prefix << 32 | np.minimum(max_sizes, 0xFFFFFFFF), "right"
        )
        blocks = concat_ranges(start_blocks, np.maximum(end_blocks - start_blocks, 0))
        sizes = self._block_keys[blocks] & 0xFFFFFFFF
        starts = self._block_bounds[blocks]
        ends = np.searchsorted(
            self._entry_keys,
            (blocks << 32) + sizes - min_required_overlap(size, sizes, percent),
            "right",
        )
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[self._entry_sets[concat_ranges(starts, ends - starts)]] = True
        is_candidate[set_id] = False
        return np.flatnonzero(is_candidate)

    def first_shared(self, set_id: int, similar_ids: np.ndarray) -> np.ndarray:
        """Return the position, in the listed tokens of ``set_id``, of the first token shared with each similar set."""
        prefix = self._prefix(set_id)
        postings, counts = self._holders(prefix)
        first_positions = np.full(len(self._sizes), len(prefix))
        np.minimum.at(
            first_positions, postings, np.repeat(np.arange(len(prefix)), counts)
        )
        return first_positions[similar_ids]

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]

    def _prefix(self, set_id: int) -> np.ndarray:
        return self._set(set_id)[: self._prefixes[set_id]]

    def _held_by(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        set_tokens = self._set(set_id)
        self._flags[set_tokens] = True
        is_member = self._flags[tokens]
        self._flags[set_tokens] = False
        return is_member

    def _without(self, set_id: int, other_id: int) -> np.ndarray:
        return self._set(set_id)[~self._held_by(other_id, self._set(set_id))]

    def _holders(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self._list_bounds[tokens + 1] - self._list_bounds[tokens]
        return self._list_sets[concat_ranges(self._list_bounds[tokens], counts)], counts

    def _overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        return np.bincount(self._holders(tokens)[0], minlength=len(self._sizes))
